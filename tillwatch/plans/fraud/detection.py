"""Apply the four fraud rules to the full fact table, individually with evidence or combined into one label."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions import rules
from tillwatch.functions.columns import IS_LIVE, TRANS_MIDNIGHT
from tillwatch.model import CARDS, TRANSACTIONS
from tillwatch.operators import sequences
from tillwatch.operators.alerts import classified
from tillwatch.operators.links import get_card_accounts, get_card_holders, with_city
from tillwatch.operators.slicing import sliced_lookup_join
from tillwatch.operators.versions import normalize_join_key, build_deletion_periods
from tillwatch.sources.tables import open_tables


def classify_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each distinct transaction with the first matching fraud rule, or null if none match."""
    return classified(open_tables(spark, data_dir))


def rule_different_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive operations of one card in different cities less than an hour apart."""
    tables = open_tables(spark, data_dir)
    transactions = sequences.drop_null_cards(tables.read(TRANSACTIONS))
    return sequences.find_city_changes(
        with_city(transactions, tables), sequences.build_card_order(transactions)
    )


def rule_invalid_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions by clients whose passport is blacklisted or expired before the transaction day."""
    tables = open_tables(spark, data_dir)
    return (
        sliced_lookup_join(
            tables.read(TRANSACTIONS), get_card_holders(tables), "card_num", "inner"
        )
        .where(rules.passport_invalid(TRANS_MIDNIGHT))
        .select(
            "trans_id",
            "trans_date",
            "client_id",
            "passport_num",
            "passport_valid_to",
            "listed",
        )
        .distinct()
        .selectExpr("*", f"(passport_valid_to < {TRANS_MIDNIGHT}) IS TRUE AS expired")
    )


def rule_invalid_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions on accounts that expired before the transaction day, with the days overdue."""
    tables = open_tables(spark, data_dir)
    return (
        sliced_lookup_join(
            tables.read(TRANSACTIONS), get_card_accounts(tables), "card_num", "inner"
        )
        .where(rules.account_invalid(TRANS_MIDNIGHT))
        .select("trans_id", "trans_date", "card_num", "account_num", "valid_to")
        .distinct()
        .selectExpr(
            "*", "datediff(to_date(trans_date), to_date(valid_to)) AS days_overdue"
        )
    )


def rule_selection_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount guessing: a success right after two rejections with falling amounts, within 20 minutes."""
    return sequences.guessed_amounts(open_tables(spark, data_dir).read(TRANSACTIONS))


def use_of_deleted_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions made while the card was deleted.

    These cards have no holder, so the passport and account rules do not flag them.
    """
    tables = open_tables(spark, data_dir)
    cards = normalize_join_key(tables.read(CARDS.history), CARDS)
    ever_deleted = cards.where(f"NOT {IS_LIVE}").select("card_num").distinct()
    candidates = sliced_lookup_join(
        tables.read(TRANSACTIONS), ever_deleted, "card_num", "inner"
    )
    columns = ["trans_id", "trans_date", "card_num", "terminal", "amt", "oper_result"]
    enriched_df = build_deletion_periods(cards, CARDS).at(
        candidates.select(columns).distinct(), "trans_date"
    )
    return enriched_df.where("deleted_at IS NOT NULL")


def amount_guessing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole runs of rejections with falling amounts, however long, and whether a success ended them."""
    return sequences.find_guessing_runs(open_tables(spark, data_dir).read(TRANSACTIONS))
