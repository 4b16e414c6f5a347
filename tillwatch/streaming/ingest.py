"""Streaming transaction ingestion, exactly once per file or exactly once per transaction."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.functions.columns import aliased_columns, total
from tillwatch.model import TRANSACTIONS, Table
from tillwatch.operators.keyed import fits_broadcast
from tillwatch.session import run_concurrently
from tillwatch.sources import lines
from tillwatch.sources.inbox import TRANSACTION_FEED, group_by_day
from tillwatch.sources.readers import (
    TEXT_OPTIONS,
    TEXT_SCHEMA,
    validate_lines,
    with_split_metadata,
)
from tillwatch.sources.redelivery import redeliver
from tillwatch.sources.tables import open_tables
from tillwatch.storage.files import Folder, literal_path
from tillwatch.storage.scratch import materialize, new_scratch_path
from tillwatch.storage.store import Store
from tillwatch.streaming.periods import should_repartition_by_period
from tillwatch.streaming.replay import replay_table
from tillwatch.streaming.runner import (
    create_file_stream_reader,
    merge_into,
    run_available,
)

INGESTED_TRANSACTIONS = Table(
    TRANSACTIONS.name,
    {**TRANSACTIONS.types, "file_date": "date", "file_name": "string"},
)
DEDUPLICATED_TRANSACTIONS = Table(
    TRANSACTIONS.name, TRANSACTIONS.types, TRANSACTIONS.part
)
STG_UNSEEN_TRANSACTIONS = Table(
    "stg_unseen_transactions", TRANSACTIONS.types, TRANSACTIONS.part
)


def ingest_files(
    spark: SparkSession, landing_dir: str, store_dir: str
) -> DataStreamWriter:
    """Return a writer that appends the valid lines of each new transaction file and quarantines the rest.

    A file, or a directory of part files, must be renamed into `landing_dir` only once it is complete.
    The directory uses the inbox layout; other feeds and the archive are excluded from file listing.
    """

    def process_batch(store: Store, batch: DataFrame) -> None:
        valid_df, invalid_df = validate_lines(batch)
        run_concurrently(
            spark,
            [
                lambda: store.append(INGESTED_TRANSACTIONS, valid_df),
                lambda: store.append(lines.QUARANTINE, invalid_df),
            ],
        )

    input_glob = f"{literal_path(landing_dir)}/{{{','.join(TRANSACTION_FEED.places)}}}"
    text_stream = (
        create_file_stream_reader(spark, TEXT_SCHEMA)
        .options(**TEXT_OPTIONS)
        .text(input_glob)
    )
    return merge_into(with_split_metadata(text_stream), store_dir, process_batch)


def take_unseen(store: Store, batch: DataFrame) -> DataFrame:
    """Deduplicate the batch against itself and the store, then append and return the new transactions.

    A duplicate has the same ID and timestamp as its original, so the lookup is pruned to the batch's days
    and ID ranges. Duplicates within the batch are combined before the shuffle, however many there are.
    """
    id_bounds_df = batch.groupBy(
        *aliased_columns(day=DEDUPLICATED_TRANSACTIONS.part)
    ).agg(*aliased_columns(low="min(trans_id)", high="max(trans_id)"))
    daily_bounds = sorted(id_bounds_df.collect())
    # Use a separate ID range for late rows so they do not widen the range of the latest day.
    id_predicates = [
        f"trans_id BETWEEN {min(row.low for row in group)} AND {max(row.high for row in group)}"
        for group in (daily_bounds[:-1], daily_bounds[-1:])
        if group
    ]
    existing_df = store.read_parts(
        DEDUPLICATED_TRANSACTIONS, [row.day for row in daily_bounds]
    ).where(" OR ".join(["false", *id_predicates]))
    new_df = store.replace(
        replace(
            STG_UNSEEN_TRANSACTIONS,
            gather=should_repartition_by_period(batch, len(daily_bounds)),
        ),
        _deduplicate_batch(batch, existing_df),
    )
    store.append_staged(DEDUPLICATED_TRANSACTIONS, STG_UNSEEN_TRANSACTIONS)
    return new_df


def _deduplicate_batch(batch: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the batch's distinct rows whose IDs are not in `existing_df`.

    Duplicates are detected from IDs alone. Other rows are shuffled only if there are too many duplicate IDs to broadcast.
    """
    ids = batch.selectExpr("trans_id AS id", "true AS is_new").union(
        existing_df.selectExpr("trans_id", "false")
    )
    id_counts = ids.groupBy("id").agg(
        *aliased_columns(arrivals="count_if(is_new)", is_seen="bool_or(NOT is_new)")
    )
    duplicate_ids = materialize(
        id_counts.where("arrivals + int(is_seen) > 1").select("id", "is_seen")
    )
    join_condition = expr("trans_id <=> id")
    if not fits_broadcast(duplicate_ids):
        return batch.distinct().join(
            duplicate_ids.where("is_seen"), join_condition, "left_anti"
        )
    deduplicated_df = batch.join(
        duplicate_ids.where("NOT is_seen"), join_condition, "left_semi"
    ).distinct()
    return batch.join(duplicate_ids, join_condition, "left_anti").unionByName(
        deduplicated_df
    )


def deduplicate(transactions: DataFrame, store_dir: str) -> DataStreamWriter:
    """Return a writer that appends the first occurrence of each transaction to a stored table."""
    return merge_into(transactions, store_dir, take_unseen)


def stream_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transaction files one day at a time and aggregate the ingested rows by file and day."""
    inbox = redeliver(open_tables(spark, data_dir), [TRANSACTION_FEED])
    landing_dir = Folder(spark, new_scratch_path(spark, "watched"))
    store_dir = new_scratch_path(spark, "store")
    landing_dir.create()
    writer = ingest_files(spark, landing_dir.path, store_dir)
    for files in group_by_day(inbox.deliveries([TRANSACTION_FEED])).values():
        for file in files:
            inbox.folder.move(file.place, landing_dir / file.place)
        run_available(writer)
    return (
        Store(spark, store_dir)
        .read(INGESTED_TRANSACTIONS)
        .groupBy("file_name", *aliased_columns(trans_day="to_date(trans_date)"))
        .agg(
            *aliased_columns(
                row_count="count(*)", total_amount=total(), latest="max(trans_date)"
            )
        )
    )


def stream_deduplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fact table as a stream and deduplicate transactions, however often or late they arrive."""
    return replay_table(open_tables(spark, data_dir), TRANSACTIONS, deduplicate).read(
        DEDUPLICATED_TRANSACTIONS
    )
