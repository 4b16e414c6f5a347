"""Data sources: Parquet tables, delivered files and the operational database."""
