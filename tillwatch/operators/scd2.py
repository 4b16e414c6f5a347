"""Daily SCD Type 2 merges: insert new versions, close superseded ones and apply soft deletes.

Closed rows never change, so a merge takes only a history's open rows and returns their replacements:
each row, closed if it was superseded or deleted, plus new versions and delete markers.
Each row's outcome is computed in a single projection after joining it to the day's snapshot.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tillwatch.functions.columns import CHANGE_TIME, IS_CURRENT, IS_LIVE, day_before
from tillwatch.functions.literals import timestamp_literal
from tillwatch.model import DELETED, LIVE, OPEN_END, Dimension
from tillwatch.operators.keyed import first_per_key, lookup_join


def build_new_versions(
    df: DataFrame, dimension: Dimension, start_expr: str, *extra_columns: str
) -> DataFrame:
    """Convert source rows to open, live versions effective from `start_expr`, keeping `extra_columns`."""
    scd_columns = [
        f"{start_expr} AS effective_from",
        f"{OPEN_END} AS effective_to",
        f"{LIVE} AS deleted_flg",
    ]
    return df.selectExpr(
        dimension.key, *dimension.attributes, *scd_columns, *extra_columns
    )


def apply_changes(
    open_rows: DataFrame,
    changes: DataFrame,
    source_keys: DataFrame,
    dimension: Dimension,
    batch_time: datetime,
) -> DataFrame:
    """Merge an operational table's `changes`, using the full set of `source_keys` to detect deletes.

    Each changed row becomes a version effective from its change time. It closes the key's earlier
    open rows, including delete markers, which is how a deleted key is reactivated.
    """
    versions = build_new_versions(changes, dimension, CHANGE_TIME)
    next_starts = _with_next_start(source_keys, versions, dimension.key)
    return _close(
        open_rows, next_starts, "effective_from < next_from", dimension, batch_time
    ).unionByName(versions)


def apply_snapshot_keys(
    open_rows: DataFrame,
    history: DataFrame,
    snapshot: DataFrame,
    dimension: Dimension,
    batch_time: datetime,
) -> DataFrame:
    """Merge a full snapshot, applying only inserts and deletes.

    Keys that have never appeared in `history` take effect one day after the batch. Attribute changes
    to existing keys are ignored, and deleted keys are not reactivated.
    """
    key = dimension.key
    snapshot = snapshot.where(f"{key} IS NOT NULL")
    inserts = lookup_join(snapshot, history.select(key).distinct(), key, "left_anti")
    versions = build_new_versions(
        inserts, dimension, timestamp_literal(batch_time + timedelta(days=1))
    )
    next_starts = snapshot.selectExpr(
        key, f"{timestamp_literal(None)} AS next_from"
    ).distinct()
    return _close(open_rows, next_starts, "false", dimension, batch_time).unionByName(
        versions
    )


def apply_snapshot_with_changes(
    open_rows: DataFrame,
    snapshot: DataFrame,
    dimension: Dimension,
    batch_time: datetime,
) -> DataFrame:
    """Merge a full snapshot, applying attribute changes as well as inserts and deletes.

    A key gets a new version at the batch time unless an open live row already has the same values, so
    updates and reactivations are tracked. Duplicate keys in the snapshot resolve to the last row.
    """
    key = dimension.key
    values_expr = f"struct({key}, {', '.join(dimension.attributes)}) AS _values"
    latest = first_per_key(snapshot.where(f"{key} IS NOT NULL"), [key], ["row_no DESC"])
    current_values = open_rows.where(IS_LIVE).selectExpr(values_expr).distinct()
    changes = latest.selectExpr("*", values_expr).join(
        current_values, "_values", "left_anti"
    )
    return apply_corrections(open_rows, changes, latest, dimension, batch_time)


def apply_corrections(
    open_rows: DataFrame,
    corrections: DataFrame,
    source_keys: DataFrame,
    dimension: Dimension,
    batch_time: datetime,
) -> DataFrame:
    """Merge rows with no known change time. Each supersedes all open rows of its key at `batch_time`."""
    versions = build_new_versions(corrections, dimension, timestamp_literal(batch_time))
    next_starts = _with_next_start(source_keys, versions, dimension.key)
    return _close(
        open_rows, next_starts, "next_from IS NOT NULL", dimension, batch_time
    ).unionByName(versions)


def delete_all_versions(
    history: DataFrame,
    source_keys: DataFrame,
    dimension: Dimension,
    batch_time: datetime,
) -> DataFrame:
    """Apply legacy deletes to a full history, giving all rows of a deleted key the same `effective_to`.

    This includes already closed versions and the new delete markers, so the key has no open row left.
    It exists for reconciliation with warehouses that were loaded this way.
    """
    key = dimension.key
    batch_ts = timestamp_literal(batch_time)
    deleted_keys = (
        history.where(IS_CURRENT)
        .select(key)
        .distinct()
        .join(source_keys.select(key), key, "left_anti")
    )
    updated_row = _version_struct_sql(
        "effective_from",
        f"if(gone, {day_before(batch_ts)}, effective_to)",
        "deleted_flg",
    )
    delete_marker = _version_struct_sql(batch_ts, day_before(batch_ts), DELETED)
    versions_expr = f"if(gone AND {IS_CURRENT}, array({updated_row}, {delete_marker}), array({updated_row}))"
    flagged = lookup_join(history, deleted_keys.selectExpr(key, "true AS gone"), key)
    return flagged.selectExpr(key, *dimension.attributes, f"inline({versions_expr})")


def _with_next_start(
    source_keys: DataFrame, versions: DataFrame, key: str
) -> DataFrame:
    return source_keys.select(key).join(
        versions.selectExpr(key, "effective_from AS next_from"), key, "left"
    )


def _close(
    open_rows: DataFrame,
    next_starts: DataFrame,
    is_superseded: str,
    dimension: Dimension,
    batch_time: datetime,
) -> DataFrame:
    """Return `open_rows` with superseded and deleted rows closed.

    `next_starts` has one row per source key with the start of its new version, if any. A row matching
    the SQL condition `is_superseded` ends a day before that start. A live row whose key is missing
    from the source ends a day before the batch and gets an open delete marker.
    """
    key = dimension.key
    batch_ts = timestamp_literal(batch_time)
    is_deleted = f"{IS_LIVE} AND {key} IS NOT NULL AND present IS NULL"
    end_expr = f"CASE WHEN {is_deleted} THEN {day_before(batch_ts)} WHEN {is_superseded} THEN {day_before('next_from')} END"
    updated_row = _version_struct_sql(
        "effective_from", f"coalesce({end_expr}, effective_to)", "deleted_flg"
    )
    versions_expr = f"if({is_deleted}, array({updated_row}, {_version_struct_sql(batch_ts, OPEN_END, DELETED)}), array({updated_row}))"
    joined = lookup_join(open_rows, next_starts.selectExpr("*", "true AS present"), key)
    return joined.selectExpr(key, *dimension.attributes, f"inline({versions_expr})")


def _version_struct_sql(start_expr: str, end_expr: str, deleted_flag: str) -> str:
    return f"struct({start_expr} AS effective_from, {end_expr} AS effective_to, {deleted_flag} AS deleted_flg)"
