"""Helpers to run a stream over available data and merge its micro-batches into stored tables exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from tillwatch.model import Table
from tillwatch.storage.files import literal_path
from tillwatch.storage.store import Store


def create_file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a reader that accepts files of any age. By default, Spark skips files a week older than the newest."""
    return spark.readStream.schema(schema).option("maxFileAge", "365000d")


def watch(spark: SparkSession, landing_dir: str, table: Table) -> DataFrame:
    """Stream Parquet files recursively from `landing_dir` using the table's schema."""
    return create_file_stream_reader(spark, table.schema).parquet(
        literal_path(landing_dir), recursiveFileLookup=True
    )


def run_available(writer: DataStreamWriter) -> None:
    """Start the stream from its checkpoint, process all available data and stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def merge_into(
    stream: DataFrame, store_dir: str, merge_fn: Callable[[Store, DataFrame], object]
) -> DataStreamWriter:
    """Return a writer that calls `merge_fn` to update the store's tables for each micro-batch.

    The batch ID is committed atomically with the changes, which makes writes idempotent: a committed
    batch that Spark replays after a failure is skipped.
    """
    spark = stream.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = Store(spark, store_dir)
        if batch_id > store.progress.get("last_batch", -1):
            merge_fn(store, batch)
            store.progress["last_batch"] = batch_id
            store.publish()

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{store_dir}/_progress"
    )
