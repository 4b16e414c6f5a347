"""Per-table fact loads, either append-only (as in the daily load) or upserted by ID."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.columns import aliased_columns
from tillwatch.model import (
    BLACKLIST,
    BLACKLIST_FILES,
    TRANSACTION_FILES,
    TRANSACTIONS,
    Table,
)
from tillwatch.operators.keyed import (
    first_per_key,
    filter_latest_snapshot,
    collect_distinct_values,
)
from tillwatch.plans.load.warehouse import (
    LOADED_BLACKLIST,
    LOADED_TRANSACTIONS,
    Warehouse,
)
from tillwatch.session import run_concurrently
from tillwatch.sources.inbox import TRANSACTION_FEED, group_by_day
from tillwatch.sources.lines import DELIVERY_ORDER, good_lines
from tillwatch.sources.redelivery import redeliver
from tillwatch.sources.tables import TableSource, open_tables
from tillwatch.storage.store import Store

# Each merged row stores the delivery order of its source line, so only a later line can overwrite it.
_DELIVERY_ORDER_FIELDS = {
    column: TRANSACTION_FILES.types[column] for column in DELIVERY_ORDER
}
MERGED_TRANSACTIONS = Table(
    TRANSACTIONS.name,
    {**TRANSACTIONS.types, "origin": "string", **_DELIVERY_ORDER_FIELDS},
    TRANSACTIONS.part,
    gather=True,
)
STAGED_LINES = Table("stg_last_lines", MERGED_TRANSACTIONS.types, part="file_date")


def load_transaction_fact(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append the valid lines of each unprocessed transaction file and return the full fact table.

    Late-arriving and re-sent lines are also appended. Malformed lines go to the quarantine table.
    """
    tables = open_tables(spark, data_dir)
    warehouse, inbox = run_concurrently(
        spark,
        [
            lambda: Warehouse.starting_from(tables, [TRANSACTIONS], store_dir),
            lambda: redeliver(tables, [TRANSACTION_FEED]),
        ],
    )
    deliveries = inbox.deliveries([TRANSACTION_FEED])
    processed_files = warehouse.ledger(delivery.file_date for delivery in deliveries)
    for files in group_by_day(
        delivery for delivery in deliveries if delivery.identity not in processed_files
    ).values():
        warehouse.stage_transactions(files)
        warehouse.append_transactions()
        warehouse.publish(after=[partial(warehouse.record, files)])
    return warehouse.store.read(LOADED_TRANSACTIONS)


def load_blacklist_fact(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append entries dated after the watermark from each cumulative blacklist and return the fact table."""
    return _apply_blacklists(open_tables(spark, data_dir), store_dir).read(
        LOADED_BLACKLIST
    )


def recover_missed_blacklist_entries(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the blacklists, backfill backdated entries skipped by the watermark and return the fact table.

    Only complete entries still in the latest snapshot are backfilled, deduplicated and with their original dates.
    """
    tables = open_tables(spark, data_dir)
    store = _apply_blacklists(tables, store_dir)
    latest_entries = (
        filter_latest_snapshot(tables.read(BLACKLIST_FILES), "file_date")
        .drop("row_no")
        .dropna()
        .distinct()
    )
    store.append(
        LOADED_BLACKLIST,
        latest_entries.join(
            store.read(BLACKLIST).distinct(), BLACKLIST.columns, "left_anti"
        ),
    )
    store.publish()
    return store.read(LOADED_BLACKLIST)


def upsert_transaction_fact(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert the transaction files into the fact table, keeping the last delivered row for each ID.

    `origin` records whether the ID came from the 'fact', the 'files' or 'both'. The table is partitioned
    by transaction date, and each upsert rewrites only the partitions that lose or gain a row.
    """
    tables = open_tables(spark, data_dir)
    store = Store.at(spark, store_dir)
    valid_lines = good_lines(tables.read(TRANSACTION_FILES)).selectExpr(
        "*", "'files' AS origin"
    )
    latest_lines = first_per_key(
        valid_lines, ["file_date", "trans_id"], ["file_name DESC", "line_no DESC"]
    )
    setup_tasks = [lambda: store.replace(STAGED_LINES, latest_lines)]
    if not store.has(MERGED_TRANSACTIONS):
        null_delivery_columns = [f"NULL AS {column}" for column in DELIVERY_ORDER]
        existing_rows = (
            tables.read(TRANSACTIONS)
            .distinct()
            .selectExpr("*", "'fact' AS origin", *null_delivery_columns)
        )
        setup_tasks.append(lambda: store.replace(MERGED_TRANSACTIONS, existing_rows))
    run_concurrently(spark, setup_tasks)
    store.publish()

    for file_date in store.parts(STAGED_LINES):
        _upsert_by_id(store, store.read_parts(STAGED_LINES, [file_date]))
        store.publish()
    return store.read(MERGED_TRANSACTIONS).drop(*DELIVERY_ORDER)


def _apply_blacklists(tables: TableSource, store_dir: str | None) -> Store:
    warehouse = Warehouse.starting_from(tables, [BLACKLIST], store_dir)
    entries = tables.read(BLACKLIST_FILES)
    for day in warehouse.new_days(entries, "file_date"):
        warehouse.stage_blacklist(entries.where(f"file_date = DATE '{day}'"))
        warehouse.append_blacklist()
        warehouse.publish(day)
    return warehouse.store


def _upsert_by_id(store: Store, incoming: DataFrame) -> None:
    ids = incoming.select("trans_id")
    min_id, max_id = ids.selectExpr("min(trans_id)", "max(trans_id)").first()
    in_range = f"trans_id BETWEEN {min_id} AND {max_id}"
    candidates = (
        store.read(MERGED_TRANSACTIONS)
        .where(in_range)
        .join(ids, "trans_id", "left_semi")
        .unionByName(incoming)
    )
    affected_days = collect_distinct_values(candidates, MERGED_TRANSACTIONS.part)

    agg_exprs = aliased_columns(
        winner=f"max_by(struct(* EXCEPT (origin)), struct({', '.join(DELIVERY_ORDER)}))",
        origin="if(bool_and(origin = 'files'), 'files', 'both')",
    )
    latest_rows = (
        candidates.groupBy("trans_id").agg(*agg_exprs).select("winner.*", "origin")
    )
    unaffected_rows = store.read_parts(MERGED_TRANSACTIONS, affected_days).join(
        ids, "trans_id", "left_anti"
    )
    store.replace_parts(
        MERGED_TRANSACTIONS, affected_days, unaffected_rows.unionByName(latest_rows)
    )
