"""Jobs that report on the current holders of active cards."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.columns import aliased_columns
from tillwatch.functions.literals import timestamp_literal
from tillwatch.model import TIMESTAMP_TYPE, TRANSACTIONS, Table
from tillwatch.operators.links import get_card_clients, get_card_holders
from tillwatch.operators.slicing import sliced_lookup_join
from tillwatch.sources.tables import open_tables
from tillwatch.storage.scratch import materialize
from tillwatch.storage.store import Store

CARD_HOLDERS = Table(
    "current_card_holders",
    {
        "card_num": "string",
        "account_num": "string",
        "valid_to": TIMESTAMP_TYPE,
        "client_id": "bigint",
        "fio": "string",
        "passport_num": "string",
        "passport_valid_to": TIMESTAMP_TYPE,
        "phone": "string",
        "listed_since": TIMESTAMP_TYPE,
    },
)
EXPIRY_CHECK_TIME = datetime(2025, 5, 30)


def current_card_holders(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Save a lookup table mapping each active card to its account, holder and the holder's blacklist status."""
    return Store.at(spark, store_dir).save(
        CARD_HOLDERS, get_card_holders(open_tables(spark, data_dir))
    )


def expiring_documents(
    spark: SparkSession,
    data_dir: str,
    batch_time: datetime = EXPIRY_CHECK_TIME,
    days_ahead: int = 30,
) -> DataFrame:
    """Return cards whose account or holder's passport expires within `days_ahead` days, with usage statistics.

    This allows clients to be notified before the fraud rules start flagging their transactions.
    """
    tables = open_tables(spark, data_dir)
    start = timestamp_literal(batch_time)
    end = timestamp_literal(batch_time + timedelta(days=days_ahead))
    unpivot_sql = "stack(2, 'account', valid_to, 'passport', passport_valid_to) AS (document, expires_at)"
    documents = get_card_clients(tables).selectExpr(
        "card_num", unpivot_sql, "client_id", "phone"
    )
    expiring = materialize(
        documents.where(f"expires_at >= {start} AND expires_at < {end}")
    )
    card_usage = (
        sliced_lookup_join(
            tables.read(TRANSACTIONS),
            expiring.select("card_num").distinct(),
            "card_num",
            "inner",
        )
        .groupBy("card_num")
        .agg(
            *aliased_columns(
                transactions="count(DISTINCT trans_id)", last_use="max(trans_date)"
            )
        )
    )
    return expiring.join(card_usage, "card_num", "left").fillna({"transactions": 0})
