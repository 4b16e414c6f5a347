"""Incremental refresh of the daily turnover table from transaction files."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.columns import IS_REJECT, IS_SUCCESS, aliased_columns, total
from tillwatch.model import (
    TOTAL_TYPE,
    TRANSACTION_FILES,
    TRANSACTIONS,
    Table,
    with_file_date,
)
from tillwatch.operators.keyed import first_per_key, collect_distinct_values
from tillwatch.session import run_concurrently
from tillwatch.sources.lines import (
    DELIVERY_ORDER,
    good_lines,
    exclude_known_transactions,
)
from tillwatch.sources.tables import open_tables
from tillwatch.storage.store import Store

_GROUP_FIELDS = {"trans_day": "date", "terminal": "string", "oper_type": "string"}
_MEASURE_FIELDS = {
    "transactions": "bigint",
    "rejects": "bigint",
    "success_amount": TOTAL_TYPE,
}
TURNOVER = Table(
    "daily_turnover", _GROUP_FIELDS | _MEASURE_FIELDS, part="trans_day", gather=True
)
COUNTED_TRANSACTIONS = Table("counted_transactions", TRANSACTIONS.types)
STAGED_LINES = Table(
    "stg_first_lines", with_file_date(TRANSACTIONS).types, part="file_date"
)
STAGED_UNCOUNTED = Table("stg_uncounted", TRANSACTIONS.types)


def refresh_daily_turnover(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Refresh turnover by day, terminal and operation type, using the first occurrence of each transaction.

    The table is initialized once from the fact table. Each day's new transactions, including
    late-arriving ones, are then merged in, and only the affected daily partitions are rewritten.
    """
    tables = open_tables(spark, data_dir)
    store = Store.at(spark, store_dir)
    deduplicated_lines = first_per_key(
        good_lines(tables.read(TRANSACTION_FILES)),
        ["file_date", "trans_id"],
        DELIVERY_ORDER,
    )
    setup_tasks = [lambda: store.replace(STAGED_LINES, deduplicated_lines)]
    if not store.has(TURNOVER):
        store.adopt(COUNTED_TRANSACTIONS, tables.paths(TRANSACTIONS))
        existing_rows = tables.read(TRANSACTIONS).drop("card_num").distinct()
        setup_tasks.append(
            lambda: store.replace(TURNOVER, _aggregate_turnover(existing_rows))
        )
    run_concurrently(spark, setup_tasks)
    store.publish()

    for file_date in store.parts(STAGED_LINES):
        _merge_into_turnover(store, store.read_parts(STAGED_LINES, [file_date]))
        store.publish()
    return store.read(TURNOVER)


def _merge_into_turnover(store: Store, lines: DataFrame) -> None:
    new_rows = store.replace(
        STAGED_UNCOUNTED,
        exclude_known_transactions(lines, store.read(COUNTED_TRANSACTIONS)),
    )
    store.append_staged(COUNTED_TRANSACTIONS, STAGED_UNCOUNTED)
    affected_days = collect_distinct_values(new_rows, TRANSACTIONS.part)
    sums = aliased_columns(
        **{measure: f"sum({measure})" for measure in _MEASURE_FIELDS}
    )
    refreshed = (
        store.read_parts(TURNOVER, affected_days)
        .unionByName(_aggregate_turnover(new_rows))
        .groupBy(*_GROUP_FIELDS)
        .agg(*sums)
    )
    store.replace_parts(TURNOVER, affected_days, refreshed)


def _aggregate_turnover(transactions: DataFrame) -> DataFrame:
    measures = aliased_columns(
        transactions="count(*)",
        rejects=f"count_if({IS_REJECT})",
        success_amount=total(where=IS_SUCCESS),
    )
    return (
        transactions.selectExpr("*", "to_date(trans_date) AS trans_day")
        .groupBy(*_GROUP_FIELDS)
        .agg(*measures)
    )
