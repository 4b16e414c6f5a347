"""A Parquet table store with atomic multi-table commits.

Plain Parquet supports neither updates nor transactions, so every write goes to a new directory and
a small versioned manifest lists the directories of each table. Writing the next manifest commits
all changes atomically. A job that fails before then leaves only orphan directories that readers ignore.
"""

import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Collection
from datetime import date
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.literals import create_literal_df
from tillwatch.model import Table
from tillwatch.storage.files import Folder, literal_path
from tillwatch.storage.scratch import new_scratch_path

MANIFESTS = "manifests"


class Segment(NamedTuple):
    """A data directory of a table, with its min and max partition values if known."""

    path: str
    low: str | None = None
    high: str | None = None

    def may_hold(self, partitions: Collection[str]) -> bool:
        if self.is_one_part:
            return self.low in partitions
        return any(
            self.low is None or self.low <= partition <= self.high
            for partition in partitions
        )

    @property
    def is_one_part(self) -> bool:
        return self.low is not None and self.low == self.high


class Store:
    """The latest committed snapshot of the tables under `root`, plus this instance's uncommitted changes.

    `progress` tracks job state, such as the last processed date, and is committed with the
    tables. Different tables may be written from different threads.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._root = Folder(spark, root)
        self.version = self._latest_version()
        manifest = (
            json.loads(self._root.read_text(_manifest_name(self.version)))
            if self.version
            else {}
        )
        self.progress: dict = manifest.get("progress", {})
        self._tables = {
            name: [Segment(*segment) for segment in segments]
            for name, segments in manifest.get("tables", {}).items()
        }

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> Self:
        """Open the store at `root`, or a new store in shared scratch storage if no root is given."""
        return cls(spark, root or new_scratch_path(spark, "store"))

    @property
    def root(self) -> str:
        return self._root.path

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def parts(self, table: Table) -> list[str]:
        """List the partitions that this store has written for the table."""
        return sorted(
            {segment.low for segment in self._segments(table) if segment.is_one_part}
        )

    def scattered_parts(self, table: Table, max_segments: int) -> list[str]:
        """List the partitions that appends have fragmented into more than `max_segments` segments."""
        segment_counts = Counter(
            segment.low for segment in self._segments(table) if segment.is_one_part
        )
        return [
            partition
            for partition, count in segment_counts.items()
            if count > max_segments
        ]

    def read(
        self, table: Table, since: date | None = None, until: date | None = None
    ) -> DataFrame:
        """Read the table. If it is partitioned by day, prune segments before `since` and after `until`."""
        return self._scan(table, self._between(table, since, until))

    def is_by_day(
        self, table: Table, since: date | None = None, until: date | None = None
    ) -> bool:
        """Return whether every segment read for this date range contains a single day."""
        return all(
            segment.is_one_part for segment in self._between(table, since, until)
        )

    def read_parts(self, table: Table, partitions: Collection) -> DataFrame:
        """Read only the rows in the given partitions."""
        partitions = {str(partition) for partition in partitions}
        segments = [s for s in self._segments(table) if s.may_hold(partitions)]
        df = self._scan(table, segments)
        return (
            df
            if all(s.is_one_part for s in segments)
            else df.where(_partition_predicate(table, partitions))
        )

    def append(self, table: Table, df: DataFrame) -> None:
        self._tables[table.name] = self._segments(table) + self._write(table, df)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows. `df` may read from the same table."""
        self._tables[table.name] = self._write(table, df)
        return self.read(table)

    def replace_parts(
        self, table: Table, partitions: Collection, df: DataFrame
    ) -> None:
        """Drop the given partitions and append `df`, whose rows may belong to any partition."""
        partitions = {str(partition) for partition in partitions}
        mixed_segments = [
            s
            for s in self._segments(table)
            if s.may_hold(partitions) and not s.is_one_part
        ]
        if mixed_segments:
            retained_df = self._scan(table, mixed_segments).where(
                f"NOT {_partition_predicate(table, partitions)}"
            )
            df = retained_df.unionByName(df.select(table.columns))
        retained_segments = [
            s for s in self._segments(table) if not s.may_hold(partitions)
        ]
        self._tables[table.name] = retained_segments + self._write(table, df)

    def append_staged(self, table: Table, staging_table: Table) -> None:
        """Append a staging table's files to a table with the same layout, without rewriting them."""
        self._tables[table.name] = self._segments(table) + self._segments(staging_table)

    def move_parts(
        self, source: Table, partitions: Collection[str], target: Table
    ) -> None:
        """Move the given partitions to a table with the same layout. Only metadata changes."""
        moved_segments = [
            s for s in self._segments(source) if s.is_one_part and s.low in partitions
        ]
        self._tables[source.name] = [
            s
            for s in self._segments(source)
            if not (s.is_one_part and s.low in partitions)
        ]
        self._tables[target.name] = self._segments(target) + moved_segments

    def adopt(
        self,
        table: Table,
        paths: Collection[str],
        date_range: tuple[date, date] | None = None,
    ) -> None:
        """Initialize a table from external Parquet data, which is never copied or modified.

        `date_range` is the first and last day in that data, so reads of other days can prune it.
        """
        bounds = [str(day) for day in date_range or ()]
        self._tables[table.name] = [
            Segment(Folder(self.spark, path).path, *bounds) for path in paths
        ]

    def paths(self, table: Table) -> list[str]:
        return [segment.path for segment in self._segments(table)]

    def publish(self) -> None:
        """Commit all changes atomically. Raises FileExistsError if another writer committed first."""
        manifest = json.dumps({"progress": self.progress, "tables": self._tables})
        self._root.write_text(_manifest_name(self.version + 1), manifest)
        self.version += 1

    def save(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite one table, commit and return the stored rows."""
        stored_df = self.replace(table, df)
        self.publish()
        return stored_df

    def superseded(self) -> list[str]:
        """List the directories that no table references. They are safe to delete while no job is running."""
        referenced_paths = {
            segment.path for segments in self._tables.values() for segment in segments
        }
        partition_dirs = self._root.find("tables/*/*/part=*")
        unpartitioned_dirs = set(self._root.find("tables/*/*")) - {
            path.rpartition("/")[0] for path in partition_dirs
        }
        return sorted(
            {self._root / name for name in [*partition_dirs, *unpartitioned_dirs]}
            - referenced_paths
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, since a stream writes too many manifests to list."""
        upper_bound = 1
        while self._root.has(_manifest_name(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._root.has(_manifest_name(version)),
        )

    def _segments(self, table: Table) -> list[Segment]:
        return self._tables.get(table.name, [])

    def _between(
        self, table: Table, since: date | None, until: date | None
    ) -> list[Segment]:
        return [
            segment
            for segment in self._segments(table)
            if segment.low is None
            or not (
                since
                and segment.high < str(since)
                or until
                and segment.low > str(until)
            )
        ]

    def _scan(self, table: Table, segments: list[Segment]) -> DataFrame:
        if not segments:
            return create_literal_df(self.spark, [], table.schema)
        return self.spark.read.schema(table.schema).parquet(
            *(literal_path(s.path) for s in segments)
        )

    def _write(self, table: Table, df: DataFrame) -> list[Segment]:
        path = self._root / f"tables/{table.name}/{uuid4().hex}"
        cast_exprs = [
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in table.types.items()
        ]
        if table.part is None:
            df.selectExpr(*cast_exprs).write.parquet(path)
            return [Segment(path)]
        output_df = df.selectExpr(*cast_exprs, f"{table.part} AS part")
        if table.gather:
            # Rebalancing writes one file per small partition and still splits a large one across tasks.
            output_df = output_df.hint("rebalance", "part")
        output_df.write.partitionBy("part").parquet(path)
        partitions = [
            name.removeprefix("part=")
            for name in Folder(self.spark, path).find("part=*")
        ]
        return [
            Segment(f"{path}/part={partition}", partition, partition)
            for partition in partitions
        ]


def _manifest_name(version: int) -> str:
    return f"{MANIFESTS}/{version:012d}.json"


def _partition_predicate(table: Table, partitions: Collection[str]) -> str:
    in_list = ", ".join(f"'{partition}'" for partition in sorted(partitions))
    return f"(CAST({table.part} AS string) IN ({in_list}) AND {table.part} IS NOT NULL)"
