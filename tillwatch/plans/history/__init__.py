"""Jobs that audit, repair and report on the SCD Type 2 dimensions."""
