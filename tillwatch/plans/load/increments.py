"""Daily incremental extraction and watermark tracking."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.columns import CHANGE_TIME, aliased_columns
from tillwatch.model import OPERATIONAL_DIMENSIONS, Dimension, Table
from tillwatch.operators.keyed import union_all
from tillwatch.operators.marks import (
    OPERATIONAL_SOURCES,
    SOURCES,
    TRANSACTION_SOURCE,
    get_loaded_time_range,
    compute_daily_watermarks,
    filter_after_watermarks,
)
from tillwatch.operators.versions import with_entity_key, rename_to_warehouse_columns
from tillwatch.plans.load.warehouse import (
    WATERMARKS,
    Warehouse,
    staged_changes,
    staged_keys,
)
from tillwatch.session import run_concurrently
from tillwatch.sources.operational import ExtractSource, OperationalSource
from tillwatch.sources.tables import open_tables
from tillwatch.storage.scratch import materialize
from tillwatch.storage.store import Store


class InconsistentSourceError(RuntimeError):
    """Raised when the operational tables change during every attempt to read a consistent snapshot."""


def stage_changed_rows(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Stage each day's changed clients, accounts and cards, and return their keys and change timestamps."""
    tables = open_tables(spark, data_dir)
    store = Store.at(spark, store_dir)
    watermarks = materialize(compute_daily_watermarks(tables, OPERATIONAL_SOURCES))

    def stage_dimension(dimension: Dimension, extracts: DataFrame) -> DataFrame:
        staging_table = Table(
            f"stg_{dimension.entity}_by_day",
            dimension.snapshots.types,
            part="extract_date",
        )
        return _select_entity_keys(
            store.replace(staging_table, filter_after_watermarks(extracts, watermarks)),
            dimension,
            change_ts=CHANGE_TIME,
        )

    inputs = zip(
        OPERATIONAL_DIMENSIONS,
        (source.read_daily(tables) for source in OPERATIONAL_SOURCES),
    )
    staged = run_concurrently(
        spark, [partial(stage_dimension, *args) for args in inputs]
    )
    store.publish()
    return union_all(staged)


def advance_watermarks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return daily staged row counts and watermarks for the five sources, and save the final watermarks."""
    tables = open_tables(spark, data_dir)
    watermarks = materialize(compute_daily_watermarks(tables, SOURCES))
    watermark_history = get_loaded_time_range(tables, SOURCES).selectExpr(
        "source", "mark AS new_mark"
    )
    watermark_history = watermark_history.unionByName(
        watermarks, allowMissingColumns=True
    )
    final_watermarks = watermark_history.groupBy("source").agg(
        *aliased_columns(mark="max(struct(load_date, new_mark)).new_mark")
    )
    Store.at(spark, store_dir).save(WATERMARKS, final_watermarks)

    join_keys = ["source", "load_date"]
    source_rows = union_all(
        source.read_daily(tables).select(*join_keys, "row_time")
        for source in SOURCES
        if source.gated
    )
    new_row_counts = (
        filter_after_watermarks(source_rows, watermarks)
        .groupBy(join_keys)
        .agg(*aliased_columns(passed="count(*)"))
    )
    staged_rows_expr = f"if(source = '{TRANSACTION_SOURCE.name}', input_rows, coalesce(passed, 0)) AS staged_rows"
    return watermarks.join(new_row_counts, join_keys, "left").selectExpr(
        *join_keys, "old_mark", staged_rows_expr, "new_mark"
    )


def extract_source_database(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Extract the three operational tables by day: an initial full load, then changes and full key lists.

    Returns each extract's keys, with `changed` and `change_ts` set where the row was also extracted.
    Stored extracts are the source here; `stage_consistent_extract` also accepts a live `Database`.
    If any table is empty, the whole day is skipped, since an empty key list would mean "all deleted".
    """
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.starting_empty(spark, [], store_dir)
    store = warehouse.store
    staging_tables = [
        make_table(dim)
        for dim in OPERATIONAL_DIMENSIONS
        for make_table in (staged_changes, staged_keys)
    ]
    extract_dates = union_all(
        tables.read(dim.snapshots).select("extract_date")
        for dim in OPERATIONAL_DIMENSIONS
    )
    for day in warehouse.new_days(extract_dates, "extract_date"):
        if stage_consistent_extract(warehouse, ExtractSource(tables), day):
            for staging_table in staging_tables:
                store.append_staged(
                    _make_extract_log_table(staging_table), staging_table
                )
            warehouse.publish(day)

    keys = union_all(
        _select_entity_keys(store.read(_make_extract_log_table(staged_keys(dim))), dim)
        for dim in OPERATIONAL_DIMENSIONS
    )
    changes = union_all(
        _select_entity_keys(
            store.read(_make_extract_log_table(staged_changes(dim))),
            dim,
            change_ts=CHANGE_TIME,
        )
        for dim in OPERATIONAL_DIMENSIONS
    )
    return keys.join(changes, keys.columns, "left").selectExpr(
        "*", "change_ts IS NOT NULL AS changed"
    )


def stage_consistent_extract(
    warehouse: Warehouse, source: OperationalSource, day: date, attempts: int = 3
) -> bool:
    """Stage the changes and keys of all three tables from a consistent snapshot of the source.

    The six reads are separate queries. If the source changes between them, a card could arrive without
    its account, or the new watermark could skip a change, so the extract is retried. Returns
    whether every table has keys. If any table has none, all watermarks are left unchanged.
    """
    previous_watermarks = {
        dim.entity: warehouse.marks[dim.entity] for dim in OPERATIONAL_DIMENSIONS
    }
    for _ in range(attempts):
        initial_state = source.state(day)
        tasks = [
            partial(warehouse.stage_changes, dim, source.snapshot(dim, day))
            for dim in OPERATIONAL_DIMENSIONS
        ]
        has_keys = run_concurrently(warehouse.spark, tasks)
        is_consistent = source.state(day) == initial_state
        if not (is_consistent and all(has_keys)):
            warehouse.marks.update(previous_watermarks)
        if is_consistent:
            return all(has_keys)
    raise InconsistentSourceError(
        f"the operational tables changed during each of {attempts} pulls"
    )


def _make_extract_log_table(staging_table: Table) -> Table:
    return Table(staging_table.name.replace("stg_", "pulled_"), staging_table.types)


def _select_entity_keys(
    source_rows: DataFrame, dimension: Dimension, **extra_columns: str
) -> DataFrame:
    columns = [f"{expr} AS {name}" for name, expr in extra_columns.items()]
    keys = with_entity_key(
        rename_to_warehouse_columns(source_rows),
        dimension,
        "snapshot_date AS extract_date",
        *columns,
    )
    return keys.select("entity", "extract_date", "entity_key", *extra_columns)
