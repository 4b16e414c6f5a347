"""Per-dimension SCD2 history loads from daily snapshots, using the start of each day as the batch time."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.model import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    TERMINAL_FILES,
    TERMINALS,
    Dimension,
)
from tillwatch.operators import scd2
from tillwatch.operators.versions import rename_to_warehouse_columns
from tillwatch.plans.load.warehouse import STAGED_TERMINALS, Warehouse, start_of_day
from tillwatch.sources.tables import TableSource, open_tables


def load_client_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the client history: insert new versions, close superseded ones and apply soft deletes."""
    return load_history(open_tables(spark, data_dir), CLIENTS, store_dir)


def load_account_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the account history: insert new versions, close superseded ones and apply soft deletes."""
    return load_history(open_tables(spark, data_dir), ACCOUNTS, store_dir)


def load_card_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the card history: insert new versions, close superseded ones and apply soft deletes."""
    return load_history(open_tables(spark, data_dir), CARDS, store_dir)


def load_history(
    tables: TableSource, dimension: Dimension, store_dir: str | None = None
) -> DataFrame:
    """Run `apply_extracts` for an operational table and return its updated history."""
    return apply_extracts(tables, dimension, store_dir).store.read(dimension.history)


def apply_extracts(
    tables: TableSource, dimension: Dimension, store_dir: str | None = None
) -> Warehouse:
    """Apply and publish each pending extract of an operational table, oldest first."""
    warehouse = Warehouse.starting_from(tables, [dimension.history], store_dir)
    extracts = tables.read(dimension.snapshots)
    for day in warehouse.new_days(extracts, "extract_date"):
        warehouse.stage_changes(
            dimension, extracts.where(f"extract_date = DATE '{day}'")
        )
        warehouse.publish(
            day, after=[partial(warehouse.merge, dimension, start_of_day(day))]
        )
    return warehouse


def load_terminal_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Insert new terminals into the history and soft-delete missing ones, based on the daily full snapshots.

    A snapshot with no IDs is rejected, since it would delete every terminal.
    """
    return _load_terminals(open_tables(spark, data_dir), store_dir, track_changes=False)


def terminal_history_with_changes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load a full SCD2 terminal history, including new versions for relocated and reactivated terminals."""
    return _load_terminals(open_tables(spark, data_dir), store_dir, track_changes=True)


def close_deleted_all_versions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    dimension: Dimension = CARDS,
) -> DataFrame:
    """Apply only deletions, using legacy semantics: all versions of a deleted key get the same end timestamp."""
    tables = open_tables(spark, data_dir)
    warehouse = Warehouse.starting_from(tables, [dimension.history], store_dir)
    snapshots = rename_to_warehouse_columns(tables.read(dimension.snapshots)).where(
        f"{dimension.key} IS NOT NULL"
    )
    for day in warehouse.new_days(snapshots, "snapshot_date"):
        warehouse.close_all_versions(
            dimension,
            snapshots.where(f"snapshot_date = DATE '{day}'"),
            start_of_day(day),
        )
        warehouse.publish(day)
    return warehouse.store.read(dimension.history)


def _load_terminals(
    tables: TableSource, store_dir: str | None, track_changes: bool
) -> DataFrame:
    warehouse = Warehouse.starting_from(tables, [TERMINALS.history], store_dir)
    snapshots = tables.read(TERMINAL_FILES)
    for day in warehouse.new_days(snapshots, "file_date"):
        if not warehouse.stage_terminals(snapshots.where(f"file_date = DATE '{day}'")):
            continue
        if track_changes:
            open_rows = warehouse.open_rows(TERMINALS)
            snapshot = warehouse.store.read(STAGED_TERMINALS)
            merged = scd2.apply_snapshot_with_changes(
                open_rows, snapshot, TERMINALS, start_of_day(day)
            )
            warehouse.replace_open_rows(TERMINALS, merged)
        else:
            warehouse.merge(TERMINALS, start_of_day(day))
        warehouse.publish(day)
    return warehouse.store.read(TERMINALS.history)
