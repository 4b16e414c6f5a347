"""Maintain an SCD2 history table from a stream of source rows.

No watermark is applied: a late-arriving change is inserted in time order among its key's versions.
"""

from dataclasses import replace
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.functions.columns import CHANGE_TIME
from tillwatch.model import ACCOUNTS, CLOSED_PART, OPEN_PART, Dimension, Table
from tillwatch.operators.intervals import rebuild_end_dates
from tillwatch.operators.keyed import (
    first_per_key,
    lookup_join,
    collect_distinct_values,
)
from tillwatch.operators.scd2 import build_new_versions
from tillwatch.operators.versions import rename_to_warehouse_columns
from tillwatch.sources.tables import open_tables
from tillwatch.storage.scratch import materialize
from tillwatch.storage.store import Store
from tillwatch.streaming.replay import replay_table
from tillwatch.streaming.runner import merge_into

_MAX_BUCKETS = 16_384
# Rebucket the history once the target bucket count reaches this multiple of the current count.
_REBUCKET_GROWTH_FACTOR = 4
_MAX_FOLDERS_PER_PARTITION = 8


def keep_history(
    source_rows: DataFrame,
    store_dir: str,
    dimension: Dimension = ACCOUNTS,
    bucket_rows: int = 20_000,
) -> DataStreamWriter:
    """Return a writer that inserts a version for each new change time of a key and rebuilds its end dates.

    The history is hash-bucketed into about `bucket_rows` rows per bucket, with open and closed rows
    in separate partitions. A batch reads the buckets for its keys, appends new versions, and rewrites
    only the partitions with updated rows: just the open one, unless a change is late. Each streamed
    version records the date of its source snapshot in `snapshot_date`.
    """
    staging_table = Table(
        f"stg_{dimension.entity}", {**dimension.history.types, "snapshot_date": "date"}
    )
    key = dimension.key
    version_key = [dimension.key, "effective_from"]

    def upsert_batch(store: Store, batch: DataFrame) -> None:
        history_table, bucket_expr = _ensure_bucketed_history(
            store,
            replace(dimension.history, types=staging_table.types),
            key,
            bucket_rows,
        )
        changes_df = rename_to_warehouse_columns(batch).where(
            f"{CHANGE_TIME} IS NOT NULL"
        )
        incoming_versions = build_new_versions(
            changes_df, dimension, CHANGE_TIME, "snapshot_date"
        )
        incoming_versions = store.replace(
            staging_table,
            first_per_key(incoming_versions, version_key, ["snapshot_date"]),
        )
        partitions = [
            f"{state}_{bucket_id}"
            for bucket_id in collect_distinct_values(incoming_versions, bucket_expr)
            for state in (OPEN_PART, CLOSED_PART)
        ]
        existing_versions = materialize(
            lookup_join(
                store.read_parts(history_table, partitions),
                incoming_versions.select(key).distinct(),
                key,
                "left_semi",
            )
        )

        new_versions = materialize(
            _find_versions_to_upsert(incoming_versions, existing_versions, version_key)
        )
        upserts_df = materialize(
            _build_history_upserts(new_versions, existing_versions, dimension)
        )
        partitions_to_rewrite = collect_distinct_values(
            existing_versions.join(upserts_df, version_key, "left_semi"),
            history_table.part,
        )
        partitions_to_rewrite += store.scattered_parts(
            history_table, _MAX_FOLDERS_PER_PARTITION
        )
        unchanged_df = store.read_parts(history_table, partitions_to_rewrite).join(
            upserts_df, version_key, "left_anti"
        )
        store.replace_parts(
            history_table, partitions_to_rewrite, unchanged_df.unionByName(upserts_df)
        )
        store.progress["history_rows"] += new_versions.count()

    return merge_into(source_rows, store_dir, upsert_batch)


def stream_account_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the account snapshots as a change stream and return the resulting SCD2 history."""
    tables = open_tables(spark, data_dir)
    store = Store.at(spark, None)
    store.adopt(ACCOUNTS.history, tables.paths(ACCOUNTS.history))
    store.publish()
    return replay_table(tables, ACCOUNTS.snapshots, keep_history, store.root).read(
        ACCOUNTS.history
    )


def _ensure_bucketed_history(
    store: Store, history_table: Table, key: str, bucket_rows: int
) -> tuple[Table, str]:
    """Return the bucketed table definition and its bucket SQL, rebucketing on first use or after enough growth."""
    progress = store.progress
    if "history_rows" not in progress:
        progress.update(history_rows=store.read(history_table).count(), buckets=0)
    target_buckets = min(
        max(ceil(progress["history_rows"] / bucket_rows), 1), _MAX_BUCKETS
    )
    needs_rebucketing = target_buckets >= _REBUCKET_GROWTH_FACTOR * progress["buckets"]
    if needs_rebucketing:
        progress["buckets"] = target_buckets
    bucket_expr = f"pmod(xxhash64({key}), {progress['buckets']})"
    bucketed_table = replace(
        history_table,
        part=f"concat({history_table.part}, '_', {bucket_expr})",
        gather=True,
    )
    if needs_rebucketing:
        store.replace(bucketed_table, store.read(history_table))
    return bucketed_table, bucket_expr


def _find_versions_to_upsert(
    incoming_versions: DataFrame, history_df: DataFrame, version_key: list[str]
) -> DataFrame:
    """Return incoming versions that are missing from the history or present only from a later snapshot.

    Rows from the initial history have no `snapshot_date` and are never replaced.
    """
    existing_versions = history_df.selectExpr(
        *version_key, "true AS held", "snapshot_date AS held_from"
    )
    joined_df = incoming_versions.join(existing_versions, version_key, "left")
    return joined_df.where("held IS NULL OR snapshot_date < held_from").select(
        incoming_versions.columns
    )


def _build_history_upserts(
    new_versions: DataFrame, history_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the new versions plus the existing rows whose end dates they change."""
    key = dimension.key
    affected_versions = lookup_join(
        history_df, new_versions.select(key).distinct(), key, "left_semi"
    )
    retained_versions = affected_versions.join(
        new_versions, [key, "effective_from"], "left_anti"
    )
    combined_versions = retained_versions.selectExpr(
        "*", "false AS is_gained"
    ).unionByName(new_versions.selectExpr("*", "true AS is_gained"))
    return (
        rebuild_end_dates(combined_versions, dimension)
        .where("is_gained OR effective_to != old_effective_to")
        .select(history_df.columns)
    )
