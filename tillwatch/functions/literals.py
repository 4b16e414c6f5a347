"""Helpers that convert Python values to literals in a Spark plan."""

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def timestamp_literal(timestamp: datetime | None) -> str:
    """Format a datetime as a TIMESTAMP_NTZ literal. `F.lit` would convert it using the system time zone."""
    return (
        f"TIMESTAMP_NTZ '{timestamp.isoformat(' ')}'"
        if timestamp
        else "CAST(NULL AS timestamp_ntz)"
    )


def interval_literal(duration: timedelta) -> str:
    """Format a duration as a SQL interval literal."""
    return f"INTERVAL '{duration.total_seconds():.6f}' SECOND"


def struct_array(rows: Iterable[Mapping], schema: str) -> Column:
    """Build a literal array of structs, sent to the JVM as one JSON string and constant-folded by the optimizer."""
    return from_json(
        lit(json.dumps(list(rows), default=str)), f"array<struct<{schema}>>"
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows without requiring a Python worker."""
    return spark.range(1, numPartitions=1).select(inline(struct_array(rows, schema)))
