"""Warehouse lifecycle: migrating an existing warehouse and archiving old rows."""

from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions import rules
from tillwatch.functions.columns import IS_CURRENT, aliased_columns, total
from tillwatch.functions.literals import create_literal_df, timestamp_literal
from tillwatch.model import (
    BLACKLIST,
    CLOSED_PART,
    DIMENSIONS,
    REPORT,
    TIMESTAMP_TYPE,
    TOTAL_TYPE,
    TRANSACTIONS,
    WAREHOUSE_TABLES,
    Dimension,
    Table,
)
from tillwatch.operators.keyed import lookup_join, union_all
from tillwatch.operators.marks import SOURCES, get_loaded_time_range
from tillwatch.plans.load.warehouse import LOADED_TRANSACTIONS, Warehouse
from tillwatch.session import run_concurrently
from tillwatch.sources.tables import TableSource, open_tables
from tillwatch.storage.scratch import materialize
from tillwatch.storage.store import Store

ARCHIVE_CUTOFF = datetime(2025, 5, 15)

_TIME_COLUMN_BY_TABLE = {TRANSACTIONS: "trans_date", BLACKLIST: "entry_dt"}


class ControlTotalsMismatchError(RuntimeError):
    """Raised when a copied table's control totals do not match its source."""


def adopt_existing_warehouse(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Copy six existing tables unchanged into a new warehouse ready for daily loads; return control totals.

    Transactions are partitioned by day and watermarks are derived from the data. Nothing is published
    unless the copy's totals match the source for every table and day. If the target warehouse
    already exists, its totals are returned without copying.
    """
    source_tables = open_tables(spark, data_dir)
    warehouse = Warehouse(Store.at(spark, store_dir))
    store = warehouse.store
    if store.version:
        return _with_watermarks(_compute_control_totals(store), warehouse)

    def copy_table(table: Table) -> None:
        store.replace(
            replace(table, gather=table is TRANSACTIONS), source_tables.read(table)
        )

    run_concurrently(spark, [partial(copy_table, table) for table in WAREHOUSE_TABLES])
    actual_totals, expected_totals, watermarks = run_concurrently(
        spark,
        [
            lambda: materialize(_compute_control_totals(store)),
            lambda: materialize(_compute_control_totals(source_tables)),
            lambda: dict(
                get_loaded_time_range(store, SOURCES).select("source", "mark").collect()
            ),
        ],
    )
    if (
        mismatch := actual_totals.exceptAll(expected_totals)
        .union(expected_totals.exceptAll(actual_totals))
        .first()
    ):
        raise ControlTotalsMismatchError(
            f"the copy of {mismatch.table_name} differs from its source on {mismatch.row_day}"
        )
    store.adopt(REPORT, [])
    warehouse.marks = {source.name: watermarks.get(source.name) for source in SOURCES}
    warehouse.publish()
    return _with_watermarks(actual_totals, warehouse)


def retire_old_warehouse_rows(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    cutoff: datetime = ARCHIVE_CUTOFF,
) -> DataFrame:
    """Archive rows not needed by fraud reports from `cutoff` onward; return daily active and archive counts.

    Archives transactions before the rules' lookback window and closed versions superseded at or before
    the cutoff. Pass an existing warehouse as `store_dir` to archive its rows.
    """
    store = Warehouse.starting_from(
        open_tables(spark, data_dir), WAREHOUSE_TABLES, store_dir
    ).store
    dimension_tasks = [
        partial(_archive_versions, store, dimension, cutoff) for dimension in DIMENSIONS
    ]
    run_concurrently(
        spark,
        [
            partial(
                _archive_transactions, store, cutoff - rules.AMOUNT_GUESSING_WINDOW
            ),
            *dimension_tasks,
        ],
    )
    store.publish()

    return union_all(
        _compute_daily_totals(store.read(tier_table), table).selectExpr(
            "table_name", f"'{tier}' AS tier", "* EXCEPT (table_name)"
        )
        for table in (TRANSACTIONS, *(dimension.history for dimension in DIMENSIONS))
        for tier, tier_table in [
            ("active", table),
            ("archive", get_archive_table(table)),
        ]
    )


def get_archive_table(table: Table) -> Table:
    """Return the archive table for `table`."""
    return replace(table, name=f"archive_{table.name}")


def _archive_transactions(store: Store, before: datetime) -> None:
    """Archive whole daily partitions without reading them, rewriting only the one that contains `before`."""
    fact = replace(LOADED_TRANSACTIONS, gather=True)
    day = before.date()
    if not store.is_by_day(fact, until=day):
        store.replace(fact, store.read(fact))
    store.move_parts(
        fact,
        [partition for partition in store.parts(fact) if partition < str(day)],
        get_archive_table(fact),
    )
    boundary_rows = store.read_parts(fact, [day]).selectExpr(
        "*", f"trans_date < {timestamp_literal(before)} AS is_retired"
    )
    _archive_partition_rows(store, fact, str(day), boundary_rows)


def _archive_versions(store: Store, dimension: Dimension, cutoff: datetime) -> None:
    history, key = dimension.history, dimension.key
    started_by_cutoff = store.read(history).where(
        f"effective_from <= {timestamp_literal(cutoff)}"
    )
    latest_starts = started_by_cutoff.groupBy(key).agg(
        *aliased_columns(in_force_from="max(effective_from)")
    )
    closed_versions = lookup_join(
        store.read_parts(history, [CLOSED_PART]), latest_starts, key
    )
    is_superseded = "coalesce(effective_from < in_force_from, false) AS is_retired"
    _archive_partition_rows(
        store,
        history,
        CLOSED_PART,
        materialize(closed_versions.selectExpr(*history.columns, is_superseded)),
    )


def _archive_partition_rows(
    store: Store, table: Table, partition: str, rows: DataFrame
) -> None:
    rows_to_archive = rows.where("is_retired")
    if not rows_to_archive.isEmpty():
        store.append(get_archive_table(table), rows_to_archive)
        store.replace_parts(table, [partition], rows.where("NOT is_retired"))


def _compute_daily_totals(
    rows: DataFrame, table: Table, **extra_aggs: str
) -> DataFrame:
    agg_exprs = aliased_columns(
        row_count="count(*)",
        distinct_keys=f"count(DISTINCT {table.columns[0]})",
        **extra_aggs,
    )
    by_day = rows.groupBy(
        *aliased_columns(
            row_day=f"to_date({_TIME_COLUMN_BY_TABLE.get(table, 'effective_from')})"
        )
    )
    return by_day.agg(*agg_exprs).selectExpr(f"'{table.name}' AS table_name", "*")


def _compute_control_totals(tables: TableSource) -> DataFrame:
    return union_all(
        _compute_daily_totals(
            tables.read(table),
            table,
            total_amount=(
                total() if table is TRANSACTIONS else f"CAST(NULL AS {TOTAL_TYPE})"
            ),
            open_live_rows=(
                "CAST(NULL AS bigint)"
                if table in _TIME_COLUMN_BY_TABLE
                else f"count_if({IS_CURRENT})"
            ),
        )
        for table in WAREHOUSE_TABLES
    )


def _with_watermarks(totals: DataFrame, warehouse: Warehouse) -> DataFrame:
    watermarks = [
        {"table_name": source.target.name, "mark": warehouse.marks[source.name]}
        for source in SOURCES
    ]
    return totals.join(
        create_literal_df(
            warehouse.spark, watermarks, f"table_name string, mark {TIMESTAMP_TYPE}"
        ),
        "table_name",
        "left",
    )
