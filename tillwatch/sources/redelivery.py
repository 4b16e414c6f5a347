"""Recreate delivered files from their raw tables, to replay or test a load.

Executors write the files. A large file is written by multiple tasks and delivered as a folder of
part files. Each delivery is renamed into the inbox only once it is complete.
"""

from collections.abc import Container, Iterable, Iterator
from datetime import date
from functools import partial
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame

from tillwatch.functions.columns import aliased_columns
from tillwatch.session import run_concurrently
from tillwatch.sources.inbox import (
    DAY_PARTITION_PREFIX,
    FEEDS,
    TRANSACTION_FEED,
    Delivery,
    Feed,
    FileKey,
    Inbox,
    parse_business_day,
)
from tillwatch.sources.lines import HEADER
from tillwatch.sources.readers import EXPORT_OPTIONS
from tillwatch.sources.tables import TableSource
from tillwatch.storage.files import Folder
from tillwatch.storage.scratch import new_scratch_path


def redeliver(
    tables: TableSource,
    feeds: Iterable[Feed] = FEEDS,
    inbox_dir: str | None = None,
    taken: Container[FileKey] = (),
) -> Inbox:
    """Write the feeds' files to an inbox (default: a new scratch folder), skipping any already there or in `taken`."""
    inbox = Inbox(tables.spark, inbox_dir or new_scratch_path(tables.spark, "inbox"))
    inbox.folder.create()
    run_concurrently(
        tables.spark,
        [
            partial(_redeliver_feed, tables.read(feed.table), feed, inbox, taken)
            for feed in feeds
        ],
    )
    return inbox


def _redeliver_feed(
    rows: DataFrame, feed: Feed, inbox: Inbox, taken: Container[FileKey]
) -> None:
    temp_dir = Folder(rows.sparkSession, inbox.folder / f"_unfinished/{uuid4().hex}")
    files = (
        _write_transaction_files(rows, temp_dir)
        if feed is TRANSACTION_FEED
        else _write_reference_files(rows, feed, temp_dir)
    )
    for temp_path, relative_path in files:
        delivery = Delivery(
            feed,
            parse_business_day(relative_path),
            relative_path,
            inbox.folder / relative_path,
        )
        if delivery.identity not in taken and not inbox.folder.has(relative_path):
            temp_dir.move(temp_path, delivery.path)


def _write_transaction_files(
    lines_df: DataFrame, temp_dir: Folder
) -> Iterator[tuple[str, str]]:
    """Write the transaction files. Yield each one's relative path in `temp_dir` and its target path in the inbox."""
    file_columns = ["file_date", "file_name"]
    # Readers skip a file's first line, so add the standard header to any file that is missing its header row.
    header_exprs = aliased_columns(
        line_no="1L", line_text=f"'{HEADER}'", has_header="bool_or(line_no = 1)"
    )
    missing_headers_df = (
        lines_df.groupBy(file_columns)
        .agg(*header_exprs)
        .where("NOT has_header")
        .drop("has_header")
    )
    (
        lines_df.unionByName(missing_headers_df)
        .repartitionByRange(*file_columns, "line_no")
        .sortWithinPartitions(*file_columns, "line_no")
        .select(*file_columns, "line_text")
        .write.partitionBy(file_columns)
        .text(temp_dir.path, lineSep="\r\n")
    )
    for partition_path in temp_dir.find(f"{DAY_PARTITION_PREFIX}*/file_name=*"):
        day_partition, _, name = partition_path.partition("/file_name=")
        name = unquote(name)
        dated_path = f"{day_partition}/{name}"
        part_files = Folder(lines_df.sparkSession, temp_dir / partition_path).find(
            "part-*"
        )
        temp_path = (
            f"{partition_path}/{part_files[0]}"
            if len(part_files) == 1
            else partition_path
        )
        yield temp_path, (
            name
            if parse_business_day(name) == parse_business_day(dated_path)
            else dated_path
        )


def _write_reference_files(
    rows: DataFrame, feed: Feed, temp_dir: Folder
) -> Iterator[tuple[str, str]]:
    """Write each day's workbook as a CSV export: a folder of part files delivered under the workbook's name."""
    writer = rows.hint("rebalance", "file_date").write.partitionBy("file_date")
    writer.options(**EXPORT_OPTIONS).csv(temp_dir.path, lineSep="\n")
    for partition_path in temp_dir.find(f"{DAY_PARTITION_PREFIX}*"):
        day = date.fromisoformat(partition_path.removeprefix(DAY_PARTITION_PREFIX))
        yield partition_path, f"{feed.name}_{day:%d%m%Y}.xlsx"
