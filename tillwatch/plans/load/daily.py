"""Daily load: ingest files and source changes, then update the facts, histories and fraud report."""

import logging
from collections.abc import Generator, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from enum import Enum
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.columns import IS_CURRENT, aliased_columns
from tillwatch.model import (
    BLACKLIST,
    DIMENSIONS,
    OPERATIONAL_DIMENSIONS,
    REPORT,
    TERMINAL_FILES,
    TRANSACTION_FILES,
    TRANSACTIONS,
    WAREHOUSE_TABLES,
    Dimension,
    Table,
    with_file_date,
)
from tillwatch.operators.alerts import batch_report, compare_reports
from tillwatch.operators.keyed import union_all, collect_distinct_values
from tillwatch.operators.legacy_alerts import all_versions_report
from tillwatch.operators.marks import TRANSACTION_SOURCE
from tillwatch.plans.fraud.report import REPORT_TIME
from tillwatch.plans.load.increments import stage_consistent_extract
from tillwatch.plans.load.snapshots import compute_missing_key_ratio
from tillwatch.plans.load.warehouse import Warehouse
from tillwatch.session import run_concurrently
from tillwatch.sources.inbox import (
    BLACKLIST_FEED,
    TERMINAL_FEED,
    TRANSACTION_FEED,
    Delivery,
    Inbox,
    group_by_day,
)
from tillwatch.sources.lines import compute_batch_times, good_lines
from tillwatch.sources.operational import ExtractSource, OperationalSource
from tillwatch.sources.readers import read_reference_files
from tillwatch.sources.redelivery import redeliver
from tillwatch.sources.tables import TableSource, open_tables
from tillwatch.storage.scratch import materialize, new_scratch_path
from tillwatch.storage.store import Store

log = logging.getLogger(__name__)

DAILY_REPORT = replace(with_file_date(REPORT), part="file_date")
# Change log of the rows 'added' to or 'withdrawn' from a day's report by late-arriving files.
REPORT_CHANGES = Table(
    "rep_fraud_changes", {**DAILY_REPORT.types, "status": "string"}, DAILY_REPORT.part
)


class Step(Enum):
    """The stage that a day's load has reached."""

    INCOMPLETE = "incomplete, its files keep waiting"
    FACTS_WRITTEN = "facts written"
    PUBLISHED = "published"
    NEEDS_BACKFILL = "a later day was loaded first, so its late transactions need fraud_report_backfill"
    LIST_TOO_LATE = "a list came too late to be applied, and stays in the inbox"
    ARCHIVED = "files archived"


# Yields the stages of one day's load and returns the files that are still pending.
_Progress = Generator[tuple[date, Step], None, list[Delivery]]


@dataclass(frozen=True)
class DailyLoad:
    """Loads each pending day atomically into the warehouse at `warehouse_dir`, oldest first.

    No state is held in memory between days, so the job can be killed at any point. On restart, it reloads
    an unpublished day and finishes archiving a published one.

    `report_time` is the timestamp on report rows (default: now). With `max_missing_share`, a day stays pending
    if one of its snapshots lacks more than that fraction of the dimension's live keys. With `legacy`,
    deletions close all versions of a key and the report joins all versions, as in the legacy system.

    A late transaction file revises the last loaded day's report, and the diff is written to `REPORT_CHANGES`.
    With `is_follow_up`, the full report of a day newly completed by late files is also written there.
    """

    spark: SparkSession
    warehouse_dir: str
    inbox: Inbox
    source: OperationalSource
    report_time: datetime | None = None
    max_missing_share: float | None = None
    legacy: bool = False
    is_follow_up: bool = False

    def run(self) -> Store:
        """Load all pending days and return the published warehouse."""
        for day, stage in self.steps():
            log.info("%s: %s", day, stage.value)
        return Store(self.spark, self.warehouse_dir)

    def steps(self) -> Iterator[tuple[date, Step]]:
        """Run the load one step at a time, yielding the day and the stage reached."""
        deliveries = self.inbox.deliveries()
        ledger = self._published().ledger(delivery.file_date for delivery in deliveries)
        loaded_days = {day for _, day, _ in ledger}
        for day, files in group_by_day(deliveries).items():
            pending = [file for file in files if file.identity not in ledger]
            if pending:
                warehouse = self._published()
                if warehouse.is_after_last_day(day):
                    pending = yield from self._load_day(warehouse, day, pending)
                else:
                    pending = yield from self._load_late(
                        warehouse, day, pending, day in loaded_days
                    )
            if processed := [file for file in files if file not in pending]:
                for file in processed:
                    self.inbox.archive(file)
                yield day, Step.ARCHIVED

    def _load_day(
        self, warehouse: Warehouse, day: date, files: list[Delivery]
    ) -> _Progress:
        batch_time = self._stage(warehouse, day, files)
        if batch_time is None:
            yield day, Step.INCOMPLETE
            return files
        warehouse.append_transactions()
        warehouse.append_blacklist()
        yield day, Step.FACTS_WRITTEN
        run_concurrently(
            self.spark,
            [partial(self._merge, warehouse, dim, batch_time) for dim in DIMENSIONS],
        )
        write_report = partial(
            self._report, warehouse, day, batch_time, is_revision=self.is_follow_up
        )
        warehouse.publish(day, after=[write_report, partial(warehouse.record, files)])
        yield day, Step.PUBLISHED
        return []

    def _load_late(
        self, warehouse: Warehouse, day: date, files: list[Delivery], was_loaded: bool
    ) -> _Progress:
        """Load late-arriving transactions, skipping the day's reference files as they would overwrite newer data.

        Only the last loaded day's report is recomputed. For earlier days the histories have advanced, and watermarks must not regress.
        """
        transaction_files = [file for file in files if file.feed is TRANSACTION_FEED]
        watermarks = dict(warehouse.marks)
        if was_loaded:
            batch_time = (
                warehouse.stage_transactions(transaction_files)
                if transaction_files
                else None
            )
        elif not (batch_time := self._stage(warehouse, day, files)):
            yield day, Step.INCOMPLETE
            return files

        if transaction_files:
            warehouse.append_transactions()
            final_writes = [partial(warehouse.record, transaction_files)]
            if previous_batch_time := warehouse.batch_time_of(day):
                batch_time = min(previous_batch_time, batch_time or previous_batch_time)
                final_writes.append(
                    partial(self._report, warehouse, day, batch_time, is_revision=True)
                )
                source = TRANSACTION_SOURCE.name
                watermarks[source] = max(watermarks[source], warehouse.marks[source])
            warehouse.marks = watermarks
            warehouse.publish(after=final_writes)
            yield day, Step.PUBLISHED
            if not previous_batch_time:
                yield day, Step.NEEDS_BACKFILL
        if reference_files := [file for file in files if file not in transaction_files]:
            yield day, Step.LIST_TOO_LATE
        return reference_files

    def _published(self) -> Warehouse:
        return Warehouse(Store(self.spark, self.warehouse_dir))

    def _stage(
        self, warehouse: Warehouse, day: date, files: Sequence[Delivery]
    ) -> datetime | None:
        """Stage all six sources. Return the batch time, or None if the day is too incomplete to load."""
        batch_time, _, *has_keys = run_concurrently(
            self.spark,
            [
                lambda: warehouse.stage_transactions(files),
                lambda: warehouse.stage_blacklist(
                    read_reference_files(self.spark, files, BLACKLIST_FEED)
                ),
                lambda: warehouse.stage_terminals(
                    read_reference_files(self.spark, files, TERMINAL_FEED)
                ),
                lambda: stage_consistent_extract(warehouse, self.source, day),
            ],
        )
        return (
            batch_time if all(has_keys) and not self._is_truncated(warehouse) else None
        )

    def _is_truncated(self, warehouse: Warehouse) -> bool:
        return self.max_missing_share is not None and any(
            compute_missing_key_ratio(
                warehouse.open_rows(dim), warehouse.source_keys(dim), dim
            )
            > self.max_missing_share
            for dim in DIMENSIONS
        )

    def _merge(
        self, warehouse: Warehouse, dimension: Dimension, batch_time: datetime
    ) -> None:
        if self.legacy:
            warehouse.close_all_versions(
                dimension, warehouse.source_keys(dimension), batch_time
            )
        warehouse.merge(dimension, batch_time)

    def _report(
        self, warehouse: Warehouse, day: date, batch_time: datetime, is_revision: bool
    ) -> None:
        store = warehouse.store
        build_report = all_versions_report if self.legacy else batch_report
        alerts = build_report(store, batch_time, self.report_time or datetime.now())
        alerts = alerts.selectExpr("*", f"DATE '{day}' AS file_date")
        warehouse.note_batch_time(batch_time)
        if is_revision:
            report_diff = materialize(
                compare_reports(store.read_parts(DAILY_REPORT, [day]), alerts)
            )
            store.replace_parts(
                DAILY_REPORT, [day], report_diff.where("status != 'withdrawn'")
            )
            store.append(REPORT_CHANGES, report_diff.where("status != 'kept'"))
        else:
            store.append(DAILY_REPORT, alerts)


def daily_warehouse_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load all pending days into the existing warehouse and return the resulting fraud report."""
    load = _build_replay_load(
        open_tables(spark, data_dir), store_dir, from_nothing=False
    )
    return load.run().read(DAILY_REPORT).select("file_date", *REPORT.columns)


def legacy_warehouse_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the daily load with the legacy delete step and report, for side-by-side comparison."""
    load = replace(
        _build_replay_load(open_tables(spark, data_dir), store_dir, from_nothing=False),
        legacy=True,
    )
    return load.run().read(DAILY_REPORT).select("file_date", *REPORT.columns)


def initial_warehouse_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build a new warehouse with a full load of the first day, then incremental loads, and return its summary."""
    return summarise_warehouse(
        _build_replay_load(
            open_tables(spark, data_dir), store_dir, from_nothing=True
        ).run()
    )


def restart_interrupted_load(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Simulate crash recovery: interrupt the daily load at two points, resume it and summarise the warehouse.

    The first interruption leaves written facts unpublished. The second leaves published files in the inbox.
    """
    tables = open_tables(spark, data_dir)
    load, days = run_concurrently(
        spark,
        [
            lambda: _build_replay_load(tables, store_dir, from_nothing=False),
            lambda: _find_complete_days(tables),
        ],
    )
    failure_points = (
        [(days[0], Step.FACTS_WRITTEN), (days[-1], Step.PUBLISHED)] if days else []
    )
    for failure_point in failure_points:
        for step in load.steps():
            if step == failure_point:
                break
    return summarise_warehouse(load.run())


def load_late_deliveries(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load each day without its last transaction file, deliver that file late, and show how the report changes.

    Returns every report row with the `status` 'kept', 'added' or 'withdrawn'.
    """
    load = _build_replay_load(
        open_tables(spark, data_dir), store_dir, from_nothing=False
    )
    source_inbox = load.inbox
    inbox = Inbox(spark, new_scratch_path(spark, "inbox"))
    for files in group_by_day(source_inbox.deliveries()).values():
        late_files = sorted(
            (file for file in files if file.feed is TRANSACTION_FEED),
            key=lambda file: file.file_name,
        )[-1:]
        for batch in (
            ([file for file in files if file not in late_files], late_files)
            if late_files
            else ()
        ):
            for file in batch:
                source_inbox.folder.move(file.place, inbox.folder / file.place)
            replace(load, inbox=inbox, is_follow_up=batch is late_files).run()

    store = Store(spark, load.warehouse_dir)
    changes = store.read(REPORT_CHANGES)
    unchanged = store.read(DAILY_REPORT).exceptAll(
        changes.where("status = 'added'").drop("status")
    )
    report_diff = unchanged.selectExpr("*", "'kept' AS status").unionByName(changes)
    return report_diff.select("file_date", *REPORT.columns, "status")


def summarise_warehouse(warehouse: TableSource) -> DataFrame:
    """Return each warehouse table's row count, open live row count (histories only) and latest timestamp."""

    def summarise_table(
        table: Table, time_column: str, open_live_rows: str = "CAST(NULL AS bigint)"
    ) -> DataFrame:
        metrics = aliased_columns(
            row_count="count(*)",
            open_live_rows=open_live_rows,
            latest=f"max({time_column})",
        )
        return warehouse.read(table).select(
            *aliased_columns(table_name=f"'{table.name}'"), *metrics
        )

    facts = [
        summarise_table(TRANSACTIONS, "trans_date"),
        summarise_table(BLACKLIST, "entry_dt"),
    ]
    histories = [
        summarise_table(dim.history, "effective_from", f"count_if({IS_CURRENT})")
        for dim in DIMENSIONS
    ]
    return union_all([*facts, *histories, summarise_table(REPORT, "event_dt")])


def _build_replay_load(
    tables: TableSource, store_dir: str | None, from_nothing: bool
) -> DailyLoad:
    """Build a daily load that replays the raw file tables and extracts in `tables`."""
    if from_nothing:
        init_warehouse = partial(
            Warehouse.starting_empty, tables.spark, WAREHOUSE_TABLES, store_dir
        )
    else:
        init_warehouse = partial(
            Warehouse.starting_from, tables, WAREHOUSE_TABLES, store_dir
        )
    warehouse, inbox = run_concurrently(
        tables.spark, [init_warehouse, partial(redeliver, tables)]
    )
    return DailyLoad(
        tables.spark, warehouse.store.root, inbox, ExtractSource(tables), REPORT_TIME
    )


def _find_complete_days(tables: TableSource) -> list[date]:
    """Return the days that have a batch time, terminal ids and all three extracts."""
    days_per_source = [
        compute_batch_times(good_lines(tables.read(TRANSACTION_FILES))).select(
            "file_date"
        ),
        tables.read(TERMINAL_FILES)
        .where("terminal_id IS NOT NULL")
        .select("file_date"),
        *(
            tables.read(dim.snapshots).selectExpr("extract_date AS file_date")
            for dim in OPERATIONAL_DIMENSIONS
        ),
    ]
    source_counts = (
        union_all(days.distinct() for days in days_per_source)
        .groupBy("file_date")
        .count()
    )
    return collect_distinct_values(
        source_counts.where(f"count = {len(days_per_source)}"), "file_date"
    )
