"""Card usage and velocity metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.columns import (
    IS_REJECT,
    IS_SUCCESS,
    first_matching_label,
    aliased_columns,
)
from tillwatch.model import CARDS, TOTAL_TYPE, TRANSACTIONS
from tillwatch.operators.trailing import with_trailing_sums
from tillwatch.operators.versions import normalize_join_key
from tillwatch.sources.tables import open_tables


def match_cards_and_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each card in the history or fact table as 'used', 'unused' or 'unknown' (missing from the history)."""
    tables = open_tables(spark, data_dir)
    issued = (
        normalize_join_key(tables.read(CARDS.history), CARDS)
        .groupBy("card_num")
        .agg(*aliased_columns(versions="count(*)"))
    )
    usage_aggs = {
        "transactions": "count(DISTINCT trans_id)",
        "first_use": "min(trans_date)",
        "last_use": "max(trans_date)",
    }
    usage = (
        tables.read(TRANSACTIONS)
        .groupBy("card_num")
        .agg(*aliased_columns(**usage_aggs))
    )
    status = first_matching_label(
        {"unknown": "versions = 0", "unused": "transactions = 0", "used": "true"}
    )
    joined = issued.join(usage, "card_num", "full").fillna(0)
    return joined.selectExpr("card_num", f"{status} AS status", "versions", *usage_aggs)


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each transaction, compute its card's rolling 1h and 24h counts, 1h rejections and 24h successful amount."""
    hour = timedelta(hours=1)
    day = timedelta(hours=24)
    counts = {
        "count_1h": ("1", hour),
        "rejects_1h": (f"if({IS_REJECT}, 1, 0)", hour),
        "count_24h": ("1", day),
    }
    amounts = {"spent": (f"if({IS_SUCCESS}, coalesce(amt, 0), 0)", day)}
    transactions = (
        open_tables(spark, data_dir).read(TRANSACTIONS).drop("oper_type", "terminal")
    )
    return with_trailing_sums(transactions, counts | amounts).selectExpr(
        "trans_id",
        "card_num",
        "trans_date",
        *counts,
        f"CAST(spent AS {TOTAL_TYPE}) AS success_amount_24h",
    )
