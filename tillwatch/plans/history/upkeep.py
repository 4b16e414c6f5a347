"""Maintenance jobs for SCD2 history tables. Readers see the old table until the new one is complete."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession

from tillwatch.model import ACCOUNTS, CLIENTS, TIMESTAMP_TYPE, Dimension, Table
from tillwatch.operators.intervals import compact_history, rebuild_end_dates
from tillwatch.operators.keyed import collect_distinct_values
from tillwatch.operators.scd2 import apply_corrections
from tillwatch.operators.versions import detect_drift, rename_to_warehouse_columns
from tillwatch.plans.load.histories import apply_extracts
from tillwatch.sources.tables import open_tables
from tillwatch.storage.store import Store


def repair_history_intervals(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    dimension: Dimension = ACCOUNTS,
) -> DataFrame:
    """Rebuild version end dates from start dates to fix gaps, unclosed rows and legacy deletes."""
    history = dimension.history
    repaired = rebuild_end_dates(open_tables(spark, data_dir).read(history), dimension)
    table = Table(
        history.name,
        {**history.types, "old_effective_to": TIMESTAMP_TYPE},
        history.part,
    )
    stored = Store.at(spark, store_dir).save(table, repaired)
    return stored.selectExpr("*", "effective_to != old_effective_to AS repaired")


def correct_history_drift(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    dimension: Dimension = ACCOUNTS,
) -> DataFrame:
    """Load a history, then add a version for each key with a source change that the watermark filter missed.

    The actual change time is unknown, so the new version starts at the time of the latest extract,
    the last instant of that day. The following midnight is reserved for the next day's delete
    markers. Corrections do not advance the watermark.
    """
    tables = open_tables(spark, data_dir)
    warehouse = apply_extracts(tables, dimension, store_dir)
    extracts = rename_to_warehouse_columns(tables.read(dimension.snapshots))
    for day in collect_distinct_values(extracts, "snapshot_date")[-1:]:
        extract = extracts.where(f"snapshot_date = DATE '{day}'")
        extracted_at = datetime.combine(day, time.max)
        drifted = detect_drift(
            extract, warehouse.store.read(dimension.history), dimension
        )
        corrected = apply_corrections(
            warehouse.open_rows(dimension), drifted, extract, dimension, extracted_at
        )
        warehouse.replace_open_rows(dimension, corrected)
        warehouse.store.publish()
    return warehouse.store.read(dimension.history)


def compact_client_history(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    dimension: Dimension = CLIENTS,
) -> DataFrame:
    """Merge consecutive versions with identical attributes, which result from no-op updates in the source."""
    history = dimension.history
    compacted = compact_history(open_tables(spark, data_dir).read(history), dimension)
    table = Table(
        history.name, {**history.types, "merged_rows": "bigint"}, history.part
    )
    return Store.at(spark, store_dir).save(table, compacted)
