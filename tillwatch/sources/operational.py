"""Sources for the operational system's clients, accounts and cards: daily extracts or live JDBC reads."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.literals import timestamp_literal
from tillwatch.model import OPERATIONAL_DIMENSIONS, Dimension
from tillwatch.sources.tables import TableSource


class OperationalSource(Protocol):
    def snapshot(self, dimension: Dimension, day: date) -> DataFrame:
        """Return the dimension's full source snapshot for `day`, unmaterialized to allow predicate pushdown."""

    def state(self, day: date) -> object:
        """Return a fingerprint that stays the same as long as that day's snapshots do not change."""


@dataclass(frozen=True)
class ExtractSource:
    """A source backed by full end-of-day extracts stored as tables."""

    tables: TableSource

    def snapshot(self, dimension: Dimension, day: date) -> DataFrame:
        return self.tables.read(dimension.snapshots).where(
            f"extract_date = DATE '{day}'"
        )

    def state(self, day: date) -> object:
        return day


@dataclass(frozen=True)
class Database:
    """A JDBC source that reads the live `clients`, `accounts` and `cards` tables as the load day's snapshots.

    `bucket` is an expression in the database's SQL dialect that hashes `{key}` into [0, `{buckets}`), such
    as `MOD(ORA_HASH({key}), {buckets})`. If set, each table is read over `connections` parallel connections.
    `as_of` is the database's point-in-time query clause, such as `AS OF SCN 4711`, which gives all
    connections a consistent snapshot. Pass credentials in `properties`.
    """

    spark: SparkSession
    url: str = field(repr=False)
    schema: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    bucket: str | None = None
    connections: int = 8
    as_of: str = ""

    def snapshot(self, dimension: Dimension, day: date) -> DataFrame:
        types = {
            name: data_type
            for name, data_type in dimension.snapshots.types.items()
            if name != "extract_date"
        }
        predicates = None
        if self.bucket:
            bucket_expr = self.bucket.format(
                key=dimension.snapshots.columns[0], buckets=self.connections
            )
            predicates = [
                f"{bucket_expr} = {bucket_id}" for bucket_id in range(self.connections)
            ]
        source_df = self._select(", ".join(types), dimension, predicates)
        cast_exprs = [
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in types.items()
        ]
        return source_df.selectExpr(*cast_exprs, f"DATE '{day}' AS extract_date")

    def state(self, day: date) -> object:
        """Return `as_of` if set, otherwise each table's row count and latest timestamps, computed in the database."""
        aggregates = "COUNT(*) AS row_total, MAX(create_dt) AS created, MAX(update_dt) AS updated"
        return self.as_of or [
            self._select(aggregates, dimension).first()
            for dimension in OPERATIONAL_DIMENSIONS
        ]

    def _select(
        self, columns: str, dimension: Dimension, predicates: list[str] | None = None
    ) -> DataFrame:
        query = f"(SELECT {columns} FROM {self.schema}.{dimension.entity} {self.as_of}) pulled"
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, query, predicates=predicates, properties=properties
        )


def filter_changed_after(
    snapshot_df: DataFrame, watermark: datetime | None
) -> DataFrame:
    """Return the rows whose change time is strictly after `watermark`, or no rows if it is None.

    The predicate avoids `coalesce` so that a JDBC source can push it down to the database.
    """
    after_watermark = f"> {timestamp_literal(watermark)}"
    return snapshot_df.where(
        f"update_dt {after_watermark} OR (update_dt IS NULL AND create_dt {after_watermark})"
    )
