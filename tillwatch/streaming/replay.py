"""Replay a stored table as a file stream to backfill or backtest a streaming job."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.model import Table
from tillwatch.sources.tables import TableSource
from tillwatch.storage.files import Folder
from tillwatch.storage.scratch import new_scratch_path
from tillwatch.storage.store import Store
from tillwatch.streaming.runner import run_available, watch

# Takes a streaming DataFrame and a store directory, and returns a writer that is ready to start.
StreamingJob = Callable[[DataFrame, str], DataStreamWriter]


def replay_table(
    tables: TableSource,
    table: Table,
    job: StreamingJob,
    store_dir: str | None = None,
    num_batches: int = 3,
) -> Store:
    """Replay a table's rows, unchanged, through a job in several batches and return the resulting store.

    Batches follow the row order within the table's files, so late and duplicate rows are also late or
    duplicated in the stream. The job stops after each batch and resumes from its checkpoint.
    """
    spark = tables.spark
    staging_dir, landing_dir = (
        Folder(spark, new_scratch_path(spark, prefix))
        for prefix in ("deliveries", "watched")
    )
    if tables.paths(table):
        indexed_df = tables.read(table).selectExpr("*", "_metadata.row_index AS place")
        max_rows_per_file = (indexed_df.selectExpr("max(place)").first()[0] or 0) + 1
        batched_df = indexed_df.selectExpr(
            *table.columns, f"place * {num_batches} DIV {max_rows_per_file} AS delivery"
        )
        batched_df.write.partitionBy("delivery").parquet(staging_dir.path)

    landing_dir.create()
    store_dir = store_dir or new_scratch_path(spark, "store")
    writer = job(watch(spark, landing_dir.path, table), store_dir)
    for batch_index in range(num_batches):
        if staging_dir.has(f"delivery={batch_index}"):
            staging_dir.move(
                f"delivery={batch_index}", landing_dir / f"delivery-{batch_index}"
            )
            run_available(writer)
    return Store(spark, store_dir)
