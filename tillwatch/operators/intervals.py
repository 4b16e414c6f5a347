"""Validate and transform each key's sequence of versions in an SCD Type 2 history table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwatch.functions.columns import IS_OPEN, day_before, aliased_columns
from tillwatch.model import OPEN_END, TIMESTAMP_TYPE, Dimension
from tillwatch.operators.ordered import KeyOrder

_NEXT_START = {"next_from": ("effective_from", 1)}


def build_version_order(history: DataFrame, *keys: str) -> KeyOrder:
    return KeyOrder.of(history, keys, ["effective_from"])


def count_interval_errors(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the rows, open rows, inverted intervals, gaps and overlaps for each key.

    Versions normally end exactly one day before the next starts, so only a larger difference is a gap.
    """
    order = KeyOrder.of(history, keys, ["effective_from", "effective_to"])
    counts = aliased_columns(
        n_rows="count(*)",
        n_open=f"count_if({IS_OPEN})",
        n_inverted="count_if(effective_to < effective_from)",
        n_gaps=f"count_if({day_before('next_from')} > effective_to)",
        n_overlaps="count_if(next_from <= effective_to)",
    )
    return order.neighbours(history, _NEXT_START).groupBy(*keys).agg(*counts)


def rebuild_end_dates(history: DataFrame, dimension: Dimension) -> DataFrame:
    """End each version a day before the next and leave the last open. `old_effective_to` holds the original end."""
    end_date_sql = f"coalesce({day_before('next_from')}, {OPEN_END}) AS effective_to"
    columns = [
        end_date_sql if column == "effective_to" else column
        for column in history.columns
    ]
    with_next_start = build_version_order(history, dimension.key).neighbours(
        history, _NEXT_START
    )
    return with_next_start.selectExpr(*columns, "effective_to AS old_effective_to")


def find_changed_versions(
    order: KeyOrder, history: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return the versions whose `columns` differ from the previous version. The first is compared with nulls."""
    return (
        _with_previous_values(order, history, columns)
        .where(f"NOT ({_is_unchanged_sql(columns)})")
        .select(history.columns)
    )


def compact_history(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Merge consecutive versions with equal attributes and `deleted_flg`, counting them in `merged_rows`."""
    key = dimension.key
    tracked_columns = [*dimension.attributes, "deleted_flg"]
    order = build_version_order(history, key)
    aggregates = aliased_columns(
        effective_from="min(effective_from)",
        effective_to="max_by(effective_to, effective_from)",
        merged_rows="count(*)",
    )
    return (
        order.runs(
            _with_previous_values(order, history, tracked_columns),
            _is_unchanged_sql(tracked_columns),
        )
        .groupBy(key, "run_no", *tracked_columns)
        .agg(*aggregates)
        .select(*dimension.history.columns, "merged_rows")
    )


def get_attribute_changes(history: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per version and changed column, with the old and new values as strings."""
    key = dimension.key
    tracked_columns = [*dimension.attributes, "deleted_flg"]

    def cast_to_string(expression: str, column: str) -> str:
        is_timestamp = dimension.history.types[column] == TIMESTAMP_TYPE
        return (
            f"substring_index(CAST({expression} AS string), '.', 1)"
            if is_timestamp
            else f"CAST({expression} AS string)"
        )

    change_structs = ", ".join(
        f"struct(NOT ({column} <=> old_{column}) AS differs, '{column}' AS attribute,"
        f" {cast_to_string(f'old_{column}', column)} AS old_value, {cast_to_string(column, column)} AS new_value)"
        for column in tracked_columns
    )
    return (
        _with_previous_values(
            build_version_order(history, key), history, tracked_columns
        )
        .where(
            f"old_deleted_flg IS NOT NULL AND NOT ({_is_unchanged_sql(tracked_columns)})"
        )
        .selectExpr(
            key, "effective_from AS changed_at", f"inline(array({change_structs}))"
        )
        .where("differs")
        .drop("differs")
    )


def _with_previous_values(
    order: KeyOrder, history: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return order.neighbours(
        history, {f"old_{column}": (column, -1) for column in columns}
    )


def _is_unchanged_sql(columns: Sequence[str]) -> str:
    return " AND ".join(f"{column} <=> old_{column}" for column in columns)
