"""A PySpark data warehouse for card transactions: daily loads, SCD Type 2 dimensions and fraud reporting."""
