"""Enrich transactions with the fraud rule inputs: cardholder, terminal and adjacent transactions."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.model import TRANSACTIONS
from tillwatch.operators.alerts import EVIDENCE_SHIFTS, with_neighbours
from tillwatch.operators.links import (
    PointInTimeJoiner,
    join_current_dimensions,
    with_city,
)
from tillwatch.operators.sequences import build_card_order
from tillwatch.sources.tables import open_tables

ENRICHED_COLUMNS = [
    "trans_id",
    "trans_date",
    "card_num",
    "amt",
    "oper_result",
    "account_num",
    "valid_to",
    "client_id",
    "passport_num",
    "passport_valid_to",
    "phone",
    "terminal_type",
    "terminal_city",
    "listed",
]


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every fact row with its current card, account, client, terminal and blacklist status."""
    tables = open_tables(spark, data_dir)
    return join_current_dimensions(tables.read(TRANSACTIONS), tables).select(
        ENRICHED_COLUMNS
    )


def enrich_transactions_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each distinct transaction with dimension versions and blacklist status as of its timestamp."""
    tables = open_tables(spark, data_dir)
    joiner = PointInTimeJoiner(tables)
    transactions = tables.read(TRANSACTIONS).drop("oper_type").distinct()
    return joiner.with_holder(joiner.with_terminal(transactions)).select(
        ENRICHED_COLUMNS
    )


def transaction_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fact row with lead/lag columns for the card's next and previous two transactions."""
    tables = open_tables(spark, data_dir)
    transactions = tables.read(TRANSACTIONS)
    lead_lag_df = with_neighbours(
        with_city(transactions, tables), build_card_order(transactions), distinct=False
    )
    return lead_lag_df.select(
        "trans_id", "trans_date", "card_num", "terminal_city", *EVIDENCE_SHIFTS
    )
