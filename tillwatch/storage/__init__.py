"""Storage layer: atomically published tables and shared scratch space."""
