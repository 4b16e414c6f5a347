"""Operators for SCD Type 2 dimensions: current rows, validity periods and snapshot comparison."""

from pyspark.sql import DataFrame

from tillwatch.functions.columns import (
    IS_CURRENT,
    IS_LIVE,
    first_matching_label,
    nulls_last,
)
from tillwatch.model import CARDS, Dimension
from tillwatch.operators.keyed import first_per_key
from tillwatch.operators.periods import PeriodIndex

# Source column name -> warehouse column name, where they differ.
_WAREHOUSE_COLUMN_MAP = {
    "account": "account_num",
    "extract_date": "snapshot_date",
    "file_date": "snapshot_date",
}


def rename_to_warehouse_columns(snapshots: DataFrame) -> DataFrame:
    """Rename source columns to match the history table, with the extract or file date as `snapshot_date`."""
    return snapshots.withColumnsRenamed(_WAREHOUSE_COLUMN_MAP)


def normalize_join_key(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Normalize a history table's key to match referencing tables, keeping the original as `stored_key`.

    Card numbers are space-padded in the history table but not in transactions.
    """
    key, *other_columns = dimension.history.columns
    join_key_sql = f"rtrim({key})" if dimension is CARDS else key
    return history.selectExpr(
        f"{join_key_sql} AS {key}", *other_columns, f"{key} AS stored_key"
    )


def get_current_rows(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest open, non-deleted row per normalized key, breaking ties by the smallest values."""
    candidates = normalize_join_key(history.where(IS_CURRENT), dimension)
    order = ["effective_from DESC", *_tiebreak_order(dimension)]
    return first_per_key(candidates, [dimension.key], order).select(
        dimension.key, *dimension.attributes
    )


def build_validity_periods(
    history: DataFrame, dimension: Dimension, **exprs: str
) -> PeriodIndex:
    """Build a point-in-time index of the named SQL expressions over the output of `normalize_join_key`.

    A version is valid until the next one starts; its stored end is a day early and is ignored. While
    a key is deleted, all values are null.
    """
    value_exprs = [
        f"if({IS_LIVE}, {expr}, NULL) AS {name}" for name, expr in exprs.items()
    ]
    return PeriodIndex.of(
        history, dimension.key, value_exprs, _tiebreak_order(dimension)
    )


def build_deletion_periods(history: DataFrame, dimension: Dimension) -> PeriodIndex:
    """Build a point-in-time index of `deleted_at` (null while active) over the output of `normalize_join_key`."""
    deleted_at_sql = f"if({IS_LIVE}, NULL, effective_from) AS deleted_at"
    return PeriodIndex.of(
        history, dimension.key, [deleted_at_sql], _tiebreak_order(dimension)
    )


def detect_drift(
    extract: DataFrame, history: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the rows of a full extract that do not match the history table, with the reason in `problem`."""
    key = dimension.key
    attributes_sql = f"struct({', '.join(dimension.attributes)})"
    versions = history.selectExpr(
        key,
        "effective_from",
        f"{IS_CURRENT} AS is_current",
        f"{attributes_sql} AS held",
    )
    latest_df = first_per_key(
        versions, [key], ["is_current DESC", "effective_from DESC"]
    )
    checks = {
        "never_loaded": "is_current IS NULL",
        "not_live": "NOT is_current",
        "stale_values": f"NOT held <=> {attributes_sql}",
    }
    compared = extract.join(latest_df, key, "left").selectExpr(
        *extract.columns, f"{first_matching_label(checks)} AS problem"
    )
    return compared.where("problem IS NOT NULL")


def with_entity_key(df: DataFrame, dimension: Dimension, *columns: str) -> DataFrame:
    """Select `entity`, `entity_key` and the given columns, so that rows from all dimensions can be unioned."""
    key_sql = f"CAST({dimension.key} AS string) AS entity_key"
    return df.selectExpr(f"'{dimension.entity}' AS entity", key_sql, *columns)


def _tiebreak_order(dimension: Dimension) -> list[str]:
    return nulls_last(
        ["stored_key", *dimension.attributes, "effective_to", "deleted_flg"]
    )
