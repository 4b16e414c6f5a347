"""Reading, validating, reconciling and archiving the daily files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwatch.functions.columns import (
    day_before,
    first_matching_label,
    aliased_columns,
    total,
)
from tillwatch.model import (
    BLACKLIST,
    TERMINAL_FILES,
    TERMINALS,
    TIMESTAMP_TYPE,
    TRANSACTION_FILES,
    TRANSACTIONS,
    Table,
)
from tillwatch.operators.keyed import lookup_join, union_all, collect_distinct_values
from tillwatch.operators.marks import BLACKLIST_SOURCE, compute_daily_watermarks
from tillwatch.plans.load.warehouse import FILE_LEDGER, get_recorded_files
from tillwatch.session import run_concurrently
from tillwatch.sources import lines
from tillwatch.sources.inbox import (
    ARCHIVE_SUFFIX,
    BLACKLIST_FEED,
    FEEDS,
    TERMINAL_FEED,
    TRANSACTION_FEED,
    Feed,
)
from tillwatch.sources.readers import (
    validate_lines,
    read_reference_files,
    transaction_text,
)
from tillwatch.sources.redelivery import redeliver
from tillwatch.sources.tables import TableSource, open_tables
from tillwatch.storage.scratch import materialize
from tillwatch.storage.store import Store

CHECKED_TERMINALS = Table(
    "stg_checked_terminals", {**TERMINAL_FILES.types, "status": "string"}
)
PROCESSED_FILES = Table(
    "processed_files",
    {
        **FILE_LEDGER.types,
        "row_count": "bigint",
        "batch_ts": TIMESTAMP_TYPE,
        "prev_ts": TIMESTAMP_TYPE,
        "archive_name": "string",
    },
)


def read_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the transaction files to an inbox and read their valid lines as typed rows."""
    inbox = redeliver(open_tables(spark, data_dir), [TRANSACTION_FEED])
    validated = validate_lines(
        transaction_text(spark, inbox.deliveries([TRANSACTION_FEED]))
    )
    return validated.good.select("file_name", "file_date", *TRANSACTIONS.columns)


def quarantine_transaction_lines(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed transaction lines with a reason, so one bad line does not fail the daily load."""
    parsed = lines.parse_lines(open_tables(spark, data_dir).read(TRANSACTION_FILES))
    return Store.at(spark, store_dir).save(lines.QUARANTINE, lines.rejected(parsed))


def reconcile_files_with_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals per file: invalid, re-sent, new and late line counts, and the new transaction amount."""
    tables = open_tables(spark, data_dir)
    parsed = lines.parse_lines(tables.read(TRANSACTION_FILES))
    line_counts = parsed.groupBy("file_name").agg(
        *aliased_columns(
            data_lines="count_if(line_no != 1)",
            bad_lines="count_if(line_no != 1 AND reason IS NOT NULL)",
        )
    )
    new_rows = lines.exclude_known_transactions(
        materialize(
            lines.deduplicate_transactions(lines.select_valid_transactions(parsed))
        ),
        tables.read(TRANSACTIONS),
    )
    new_totals = new_rows.groupBy("file_name").agg(
        *aliased_columns(
            new_lines="count(*)",
            late_lines="count_if(to_date(trans_date) < file_date)",
            new_amount=total(),
        )
    )
    return (
        line_counts.join(new_totals, "file_name", "left")
        .fillna(0)
        .selectExpr(
            *line_counts.columns,
            "data_lines - bad_lines - new_lines AS resent_lines",
            "new_lines",
            "late_lines",
            "new_amount",
        )
    )


def read_terminal_files(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Deliver the terminal files to an inbox, read them and stage every row with its validation status."""
    inbox = redeliver(open_tables(spark, data_dir), [TERMINAL_FEED])
    terminals = read_reference_files(
        spark, inbox.deliveries([TERMINAL_FEED]), TERMINAL_FEED
    )
    return Store.at(spark, store_dir).save(
        CHECKED_TERMINALS, check_terminal_rows(terminals)
    )


def check_terminal_rows(terminals: DataFrame) -> DataFrame:
    """Add `status`: 'no_id', 'repeat' (duplicate row), 'conflict' (same ID, different values), 'no_city' or 'ok'.

    First occurrences are found by aggregation rather than a window to avoid skew from heavily duplicated IDs.
    """
    keyed = terminals.selectExpr(
        "*",
        "struct(file_date, terminal_id) AS id",
        f"struct(file_date, terminal_id, {', '.join(TERMINALS.attributes)}) AS content",
    )
    rows_with_id = keyed.where("terminal_id IS NOT NULL")
    for key in ("content", "id"):
        duplicates = (
            rows_with_id.groupBy(key)
            .agg(*aliased_columns(first="min(row_no)", rows="count(*)"))
            .where("rows > 1")
        )
        keyed = lookup_join(
            keyed, duplicates.selectExpr(key, f"first AS first_of_{key}"), key
        )
    status_conditions = {
        "no_id": "terminal_id IS NULL",
        "repeat": "first_of_content < row_no",
        "conflict": "first_of_id < row_no",
        "no_city": "terminal_city IS NULL",
        "ok": "true",
    }
    return keyed.selectExpr(
        *terminals.columns, f"{first_matching_label(status_conditions)} AS status"
    )


def read_blacklist_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every entry in the cumulative blacklist files by load status.

    An entry is already 'loaded', 'new' (pending load) or 'missed' (dated at or before the watermark on the
    day it first appeared, so incremental loads skip it). Incomplete entries get 'no_passport' or 'no_date'.
    """
    tables = open_tables(spark, data_dir)
    inbox, watermarks = run_concurrently(
        spark,
        [
            lambda: redeliver(tables, [BLACKLIST_FEED]),
            lambda: materialize(compute_daily_watermarks(tables, [BLACKLIST_SOURCE])),
        ],
    )
    deliveries = inbox.deliveries([BLACKLIST_FEED])
    latest_file_date = max(
        (delivery.file_date for delivery in deliveries), default=None
    )
    loaded = tables.read(BLACKLIST).selectExpr("*", "true AS loaded")
    all_entries = read_reference_files(spark, deliveries, BLACKLIST_FEED).unionByName(
        loaded, allowMissingColumns=True
    )
    status_conditions = {
        "no_passport": "passport_num IS NULL",
        "no_date": "entry_dt IS NULL",
        "loaded": "loaded",
        "new": "entry_dt > old_mark",
        "missed": "true",
    }
    return (
        all_entries.groupBy(BLACKLIST.columns)
        .agg(
            *aliased_columns(
                first_file="min(file_date)",
                last_file="max(file_date)",
                loaded="bool_or(loaded)",
            )
        )
        .join(
            watermarks.selectExpr("load_date AS first_file", "old_mark"), "first_file"
        )
        .select(
            *BLACKLIST.columns,
            "first_file",
            "last_file",
            (col("last_file") < lit(latest_file_date)).alias("withdrawn"),
            *aliased_columns(status=first_matching_label(status_conditions)),
        )
    )


def archive_processed_files(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    inbox_dir: str | None = None,
) -> DataFrame:
    """Record each delivered file in a ledger with its day's batch timestamp, then archive it.

    Files for a day with no batch timestamp remain pending. The ledger is published before any file is
    moved, and only recorded files are archived. Recorded files are never redelivered or recorded again.
    """
    tables = open_tables(spark, data_dir)
    store = Store.at(spark, store_dir)
    file_metadata = materialize(_describe_files(tables))
    previously_processed = get_recorded_files(
        store, PROCESSED_FILES, collect_distinct_values(file_metadata, "file_date")
    )
    inbox = redeliver(tables, FEEDS, inbox_dir, previously_processed)
    new_files = file_metadata.where("batch_ts IS NOT NULL").join(
        store.read(PROCESSED_FILES), FILE_LEDGER.columns, "left_anti"
    )
    store.append(PROCESSED_FILES, new_files)
    store.publish()

    pending_deliveries = inbox.deliveries()
    processed_files = get_recorded_files(
        store, PROCESSED_FILES, (delivery.file_date for delivery in pending_deliveries)
    )
    for delivery in pending_deliveries:
        if delivery.identity in processed_files:
            inbox.archive(delivery)
    return store.read(PROCESSED_FILES).unionByName(
        file_metadata.where("batch_ts IS NULL")
    )


def _describe_files(tables: TableSource) -> DataFrame:
    def count_rows_per_file(feed: Feed) -> DataFrame:
        rows = tables.read(feed.table)
        if feed is TRANSACTION_FEED:
            files = rows.groupBy("file_date", "file_name").count()
        else:
            file_name_expr = f"concat('{feed.name}_', date_format(file_date, 'ddMMyyyy'), '.xlsx') AS file_name"
            files = rows.groupBy("file_date").count().selectExpr("*", file_name_expr)
        return files.selectExpr(
            f"'{feed.name}' AS feed", "file_date", "file_name", "count AS row_count"
        )

    batch_times = lines.compute_batch_times(
        lines.good_lines(tables.read(TRANSACTION_FILES))
    )
    return (
        union_all(map(count_rows_per_file, FEEDS))
        .join(batch_times, "file_date", "left")
        .selectExpr(
            "*",
            f"{day_before('batch_ts')} AS prev_ts",
            f"if(batch_ts IS NULL, NULL, concat(file_name, '{ARCHIVE_SUFFIX}')) AS archive_name",
        )
    )
