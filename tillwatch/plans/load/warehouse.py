"""The persisted warehouse and the steps of its daily incremental load.

Each source is first staged, overwriting the previous day's staging table, and then applied. Data
changes and watermark updates become visible only when the day is published.
"""

from collections.abc import Callable, Iterable, Sequence
from datetime import date, datetime, time
from typing import Self

from pyspark.sql import DataFrame, Observation, SparkSession

from tillwatch.functions.columns import CHANGE_TIME, aliased_columns
from tillwatch.functions.literals import create_literal_df, timestamp_literal
from tillwatch.model import (
    BLACKLIST,
    OPEN_PART,
    REPORT,
    TERMINAL_FILES,
    TERMINALS,
    TIMESTAMP_TYPE,
    TRANSACTIONS,
    WAREHOUSE_TABLES,
    Dimension,
    Table,
    with_file_date,
)
from tillwatch.operators import scd2
from tillwatch.operators.keyed import collect_distinct_values
from tillwatch.operators.marks import (
    BLACKLIST_SOURCE,
    SOURCES,
    TRANSACTION_SOURCE,
    get_loaded_time_range,
)
from tillwatch.operators.versions import rename_to_warehouse_columns
from tillwatch.session import run_concurrently
from tillwatch.sources import lines
from tillwatch.sources.inbox import Delivery, FileKey
from tillwatch.sources.operational import filter_changed_after
from tillwatch.sources.readers import validate_lines, transaction_text
from tillwatch.sources.tables import TableSource
from tillwatch.storage.store import Store

LOADED_TRANSACTIONS = with_file_date(TRANSACTIONS)
LOADED_BLACKLIST = with_file_date(BLACKLIST)
STAGED_TRANSACTIONS = Table(
    "stg_transactions", LOADED_TRANSACTIONS.types, TRANSACTIONS.part
)
STAGED_BLACKLIST = Table("stg_blacklist", LOADED_BLACKLIST.types)
STAGED_TERMINALS = Table("stg_terminals", TERMINAL_FILES.types)
WATERMARKS = Table("load_marks", {"source": "string", "mark": TIMESTAMP_TYPE})
FILE_LEDGER = Table(
    "loaded_files", {"feed": "string", "file_date": "date", "file_name": "string"}
)


def staged_changes(dimension: Dimension) -> Table:
    return Table(f"stg_{dimension.entity}", dimension.snapshots.types)


def staged_keys(dimension: Dimension) -> Table:
    key = dimension.snapshots.columns[0]
    return Table(
        f"stg_{dimension.entity}_keys",
        {key: dimension.snapshots.types[key], "extract_date": "date"},
    )


def start_of_day(day: date) -> datetime:
    return datetime.combine(day, time())


def get_recorded_files(
    store: Store, ledger: Table, days: Iterable[date]
) -> set[FileKey]:
    """Return the keys of the files recorded in `ledger` for the given days."""
    days = sorted(set(days))
    if not days or not store.has(ledger):
        return set()
    ledger_df = store.read(ledger).select(FILE_LEDGER.columns)
    return {
        tuple(row) for row in ledger_df.where(ledger_df.file_date.isin(days)).collect()
    }


class Warehouse:
    """A store of fact and history tables, with the watermarks and file ledger that track what is loaded."""

    def __init__(self, store: Store, targets: Sequence[Table] = WAREHOUSE_TABLES):
        """Initialize the warehouse to load the tables in `targets`."""
        self.store = store
        self.spark = store.spark
        self.marks: dict[str, datetime | None] = (
            dict(store.read(WATERMARKS).collect()) if store.has(WATERMARKS) else {}
        )
        self._targets = sorted(table.name for table in targets)

    @classmethod
    def starting_from(
        cls, existing: TableSource, targets: Sequence[Table], root: str | None = None
    ) -> Self:
        """Open the warehouse at `root`. If it is new, register `targets` in place and derive their watermarks."""
        warehouse = cls(Store.at(existing.spark, root), targets)
        if warehouse.store.version:
            return warehouse
        sources = [source for source in SOURCES if source.target in targets]
        ranges = (
            {
                row.source: row
                for row in get_loaded_time_range(existing, sources).collect()
            }
            if sources
            else {}
        )
        warehouse.marks = {
            source.name: ranges[source.name].mark if source.name in ranges else None
            for source in sources
        }
        fact_range = ranges.get(TRANSACTION_SOURCE.name)
        for table in targets:
            days = (
                (fact_range.earliest.date(), fact_range.mark.date())
                if fact_range and table is TRANSACTIONS
                else None
            )
            warehouse.store.adopt(table, existing.paths(table), days)
        warehouse.publish()
        return warehouse

    @classmethod
    def starting_empty(
        cls, spark: SparkSession, targets: Sequence[Table], root: str | None = None
    ) -> Self:
        """Open the warehouse at `root`. If it is new, start empty, with a full initial load of each source."""
        warehouse = cls(Store.at(spark, root), targets)
        if warehouse.store.version:
            return warehouse
        for table in (*targets, REPORT):
            warehouse.store.adopt(table, [])
        warehouse.marks = {source.name: None for source in SOURCES}
        warehouse.store.progress["started_empty"] = True
        warehouse.publish()
        return warehouse

    def is_after_last_day(self, day: date) -> bool:
        return str(day) > self.store.progress.get("last_day", "")

    def batch_time_of(self, day: date) -> datetime | None:
        """Return the batch time used to report on `day`, or None if it is not the last loaded day."""
        recorded_time = self.store.progress.get("batch_time", "")
        return (
            datetime.fromisoformat(recorded_time)
            if recorded_time.startswith(str(day))
            else None
        )

    def note_batch_time(self, batch_time: datetime) -> None:
        self.store.progress["batch_time"] = batch_time.isoformat()

    def new_days(self, df: DataFrame, date_column: str) -> list[date]:
        """Return the days in `df` that have not been applied yet, oldest first."""
        return [
            day
            for day in collect_distinct_values(df, date_column)
            if self.is_after_last_day(day)
        ]

    def ledger(self, days: Iterable[date]) -> set[FileKey]:
        """Return the keys of the files already loaded for the given days."""
        return get_recorded_files(self.store, FILE_LEDGER, days)

    def record(self, deliveries: Iterable[Delivery]) -> None:
        entries = [
            dict(zip(FILE_LEDGER.columns, delivery.identity)) for delivery in deliveries
        ]
        self.store.append(
            FILE_LEDGER, create_literal_df(self.spark, entries, FILE_LEDGER.schema)
        )

    def stage_transactions(self, deliveries: Sequence[Delivery]) -> datetime | None:
        """Stage one day's valid lines and quarantine the invalid ones. Return the batch time, if any."""
        valid_df, rejected_df = validate_lines(transaction_text(self.spark, deliveries))
        (batch_time, max_trans_date), _ = run_concurrently(
            self.spark,
            [
                lambda: self._stage(
                    STAGED_TRANSACTIONS, valid_df, lines.BATCH_TIME, "max(trans_date)"
                ),
                lambda: self.store.append(lines.QUARANTINE, rejected_df),
            ],
        )
        self._advance(TRANSACTION_SOURCE.name, max_trans_date)
        return batch_time and datetime.fromisoformat(batch_time)

    def stage_blacklist(self, entries_df: DataFrame) -> None:
        """Stage the entries of the cumulative blacklist that are dated after the watermark."""
        source = BLACKLIST_SOURCE.name
        is_new = (
            "IS NOT NULL"
            if self._loads_in_full(source)
            else f"> {timestamp_literal(self.marks[source])}"
        )
        self._advance(
            source,
            *self._stage(
                STAGED_BLACKLIST,
                entries_df.where(f"entry_dt {is_new}"),
                "max(entry_dt)",
            ),
        )

    def stage_terminals(self, snapshot_df: DataFrame) -> bool:
        """Stage the full terminal snapshot. Return whether it contains any terminals."""
        return self._stage(
            STAGED_TERMINALS,
            snapshot_df.where("terminal_id IS NOT NULL"),
            "count(*) > 0",
        ) == ["true"]

    def stage_changes(self, dimension: Dimension, snapshot_df: DataFrame) -> bool:
        """Stage a source table's changed rows and all of its keys. Return whether it has any keys."""
        source = dimension.entity
        if self._loads_in_full(source):
            changes_df = snapshot_df.where(f"{CHANGE_TIME} IS NOT NULL")
        else:
            changes_df = filter_changed_after(snapshot_df, self.marks[source])
        (max_change_time,), has_keys = run_concurrently(
            self.spark,
            [
                lambda: self._stage(
                    staged_changes(dimension), changes_df, f"max({CHANGE_TIME})"
                ),
                lambda: self._stage(staged_keys(dimension), snapshot_df, "count(*) > 0")
                == ["true"],
            ],
        )
        self._advance(source, max_change_time)
        return has_keys

    def append_transactions(self) -> None:
        self.store.append_staged(LOADED_TRANSACTIONS, STAGED_TRANSACTIONS)

    def append_blacklist(self) -> None:
        self.store.append_staged(LOADED_BLACKLIST, STAGED_BLACKLIST)

    def open_rows(self, dimension: Dimension) -> DataFrame:
        return self.store.read_parts(dimension.history, [OPEN_PART])

    def replace_open_rows(self, dimension: Dimension, df: DataFrame) -> None:
        """Overwrite a history table's open partition. Newly closed rows are appended to its closed partition."""
        self.store.replace_parts(dimension.history, [OPEN_PART], df)

    def source_keys(self, dimension: Dimension) -> DataFrame:
        """Return the keys in the dimension's staged snapshot."""
        staging_table = (
            STAGED_TERMINALS if dimension is TERMINALS else staged_keys(dimension)
        )
        return rename_to_warehouse_columns(self.store.read(staging_table)).select(
            dimension.key
        )

    def merge(self, dimension: Dimension, batch_time: datetime) -> None:
        """Merge a dimension's staged data into its SCD2 history table."""
        open_df = self.open_rows(dimension)
        if dimension is TERMINALS:
            history_df = self.store.read(dimension.history)
            snapshot_df = self.store.read(STAGED_TERMINALS)
            merged_df = scd2.apply_snapshot_keys(
                open_df, history_df, snapshot_df, dimension, batch_time
            )
        else:
            changes_df = rename_to_warehouse_columns(
                self.store.read(staged_changes(dimension))
            )
            merged_df = scd2.apply_changes(
                open_df, changes_df, self.source_keys(dimension), dimension, batch_time
            )
        self.replace_open_rows(dimension, merged_df)

    def close_all_versions(
        self, dimension: Dimension, keys_df: DataFrame, batch_time: datetime
    ) -> None:
        """Apply the legacy delete logic to keys missing from `keys_df`. This has to rewrite closed rows too."""
        history_df = self.store.read(dimension.history)
        self.store.replace(
            dimension.history,
            scd2.delete_all_versions(history_df, keys_df, dimension, batch_time),
        )

    def publish(
        self, day: date | None = None, after: Sequence[Callable[[], object]] = ()
    ) -> None:
        """Run the final writes in `after`, then publish all tables and watermarks and record `day` as applied."""
        # The tables share one ledger and one last loaded day, so loading a subset would make the rest skip that day.
        recorded_targets = self.store.progress.setdefault(
            "loaded_together", self._targets
        )
        if recorded_targets != self._targets:
            raise ValueError(
                f"{self.store.root} is loaded as {recorded_targets}, not as {self._targets}"
            )
        rows = [
            {"source": source, "mark": watermark}
            for source, watermark in self.marks.items()
        ]
        watermark_writes = [
            lambda: self.store.replace(
                WATERMARKS, create_literal_df(self.spark, rows, WATERMARKS.schema)
            )
        ]
        run_concurrently(self.spark, [*after, *(watermark_writes if rows else [])])
        if day is not None:
            self.store.progress["last_day"] = str(day)
        self.store.publish()

    def _loads_in_full(self, source: str) -> bool:
        return self.marks[source] is None and self.store.progress.get(
            "started_empty", False
        )

    def _stage(self, table: Table, df: DataFrame, *agg_exprs: str) -> list[str | None]:
        """Overwrite a staging table. Return the SQL aggregates observed during the write, as strings."""
        observation = Observation()
        metrics = {
            f"figure_{index}": f"string({agg_expr})"
            for index, agg_expr in enumerate(agg_exprs)
        }
        self.store.replace(
            table,
            df.select(table.columns).observe(observation, *aliased_columns(**metrics)),
        )
        return [observation.get.get(name) for name in metrics]

    def _advance(self, source: str, max_staged_time: str | None) -> None:
        if max_staged_time:
            self.marks[source] = datetime.fromisoformat(max_staged_time)
