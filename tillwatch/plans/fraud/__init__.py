"""Fraud detection, reporting and investigation jobs."""
