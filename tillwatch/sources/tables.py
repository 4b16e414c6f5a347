"""Sources for a job's input tables."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.literals import create_literal_df, timestamp_literal
from tillwatch.model import TRANSACTIONS, Table
from tillwatch.operators.keyed import union_all
from tillwatch.storage.files import Folder, literal_path
from tillwatch.storage.scratch import materialize
from tillwatch.storage.store import MANIFESTS, Store


class TableSource(Protocol):
    """Interface for reading tables."""

    spark: SparkSession

    def read(
        self, table: Table, since: date | None = None, until: date | None = None
    ) -> DataFrame:
        """Read the table. `since` and `until` are inclusive pruning hints; rows outside them may still be returned."""

    def is_by_day(
        self, table: Table, since: date | None = None, until: date | None = None
    ) -> bool:
        """Return whether this date range can be read without scanning any other days."""

    def parts(self, table: Table) -> list[str]:
        """Return the sorted partition values, such as days, that have their own folders."""

    def paths(self, table: Table) -> list[str]:
        """Return the paths of the table's Parquet files or folders."""


class ParquetFolderSource:
    """A folder with one Parquet file or folder per table, named `<table>.parquet`."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = path.rstrip("/")

    def read(
        self, table: Table, since: date | None = None, until: date | None = None
    ) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(
            *map(literal_path, self.paths(table))
        )

    def is_by_day(
        self, table: Table, since: date | None = None, until: date | None = None
    ) -> bool:
        return False

    def parts(self, table: Table) -> list[str]:
        return []

    def paths(self, table: Table) -> list[str]:
        return [f"{self._path}/{table.name}.parquet"]


class PublishedStoreSource(Store):
    """A store opened for reading, which raises an error for a missing table instead of treating it as empty."""

    def _segments(self, table: Table) -> list:
        if not self.has(table):
            raise FileNotFoundError(
                f"the warehouse at {self.root} has no table {table.name}"
            )
        return super()._segments(table)


def open_tables(spark: SparkSession, data_dir: str) -> TableSource:
    """Open the tables in `data_dir`: a warehouse managed by the load jobs, or a plain folder of Parquet tables."""
    data_dir = str(data_dir)
    is_warehouse = Folder(spark, data_dir).has(MANIFESTS)
    return (
        PublishedStoreSource(spark, data_dir)
        if is_warehouse
        else ParquetFolderSource(spark, data_dir)
    )


def read_transactions_between(
    tables: TableSource, after: datetime, before: datetime | None = None
) -> DataFrame:
    """Read the transactions strictly between two timestamps into a DataFrame that is cheap to reuse.

    A fact table not partitioned by day needs a full scan, so it is scanned once and the result is materialized.
    """
    date_range = after.date(), before and before.date()
    filtered_df = tables.read(TRANSACTIONS, *date_range).where(
        f"trans_date > {timestamp_literal(after)}"
    )
    filtered_df = (
        filtered_df.where(f"trans_date < {timestamp_literal(before)}")
        if before
        else filtered_df
    )
    return (
        filtered_df
        if tables.is_by_day(TRANSACTIONS, *date_range)
        else materialize(filtered_df)
    )


def read_transactions_for_days(tables: TableSource, days: Iterable[date]) -> DataFrame:
    """Read the transactions for possibly non-contiguous days, pruning the days in between where possible."""
    days, one_day = sorted(days), timedelta(days=1)
    if not days:
        return create_literal_df(tables.spark, [], TRANSACTIONS.schema)
    if not tables.is_by_day(TRANSACTIONS, days[0], days[-1]):
        transactions_df = tables.read(TRANSACTIONS, days[0], days[-1])
        return transactions_df.where(transactions_df.trans_date.cast("date").isin(days))
    gap_indices = [
        index
        for index in range(1, len(days))
        if days[index] - days[index - 1] > one_day
    ]
    contiguous_ranges = zip([0, *gap_indices], [*gap_indices, len(days)])
    return union_all(
        tables.read(TRANSACTIONS, days[start], days[end - 1])
        for start, end in contiguous_ranges
    )
