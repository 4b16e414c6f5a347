"""Activity metrics, sketches and ML models built on the transaction fact table."""
