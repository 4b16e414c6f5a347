"""Alert-based jobs for the fraud team: dashboards, cases, terminal rankings and blacklist lookbacks."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.columns import IS_SUCCESS, aliased_columns, total
from tillwatch.functions.literals import create_literal_df, interval_literal
from tillwatch.model import BLACKLIST_FILES, CLIENTS, TRANSACTIONS
from tillwatch.operators.alerts import classified
from tillwatch.operators.keyed import lookup_join
from tillwatch.operators.links import (
    get_card_accounts,
    read_current_dimension,
    listings,
)
from tillwatch.operators.ordered import KeyOrder
from tillwatch.operators.sequences import TRANSACTION_ORDER
from tillwatch.operators.slicing import sliced_lookup_join
from tillwatch.sources.tables import open_tables
from tillwatch.storage.scratch import materialize

CASE_GAP = timedelta(hours=24)


def fraud_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alerts, clients and amounts by day, rule and city, with rule, day and grand totals."""
    group_columns = ["event_day", "event_type", "terminal_city"]
    client_totals = (
        _get_alerts(spark, data_dir)
        .selectExpr("*", "to_date(trans_date) AS event_day")
        .groupBy(*group_columns, "client_id")
        .agg(*aliased_columns(alerts="count(*)", amt="sum(amt)"))
    )
    # A rollup of empty input returns no rows, but the dashboard always needs a grand total.
    zero_row_df = create_literal_df(spark, [{"alerts": 0}], "alerts bigint")
    measures = {
        "alerts": "sum(alerts)",
        "distinct_clients": "count(DISTINCT client_id)",
        "total_amount": total(),
    }
    grain = "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'rule' WHEN 3 THEN 'day' ELSE 'total' END"
    return (
        client_totals.unionByName(zero_row_df, allowMissingColumns=True)
        .rollup(group_columns)
        .agg(*aliased_columns(grain=grain, **measures))
        .where("alerts > 0 OR grain = 'total'")
        .select("grain", *group_columns, *measures)
    )


def client_fraud_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's alerts into numbered cases. A gap of 24 hours or more starts a new case."""
    columns = ["client_id", *TRANSACTION_ORDER, "card_num", "amt", "event_type"]
    alerts = materialize(
        _get_alerts(spark, data_dir).where("client_id IS NOT NULL").select(columns)
    )
    order = KeyOrder.of(alerts, ["client_id"], TRANSACTION_ORDER)
    lagged_alerts = order.neighbours(alerts, {"prev_date": ("trans_date", -1)})
    measures = {
        "opened_at": "min(trans_date)",
        "closed_at": "max(trans_date)",
        "alerts": "count(*)",
        "cards": "count(DISTINCT card_num)",
        "total_amount": total(),
        "event_types": "array_join(sort_array(collect_set(event_type)), ',')",
    }
    return (
        order.runs(
            lagged_alerts, f"trans_date < prev_date + {interval_literal(CASE_GAP)}"
        )
        .groupBy("client_id", "run_no")
        .agg(*aliased_columns(**measures))
        .selectExpr("client_id", "CAST(run_no AS int) AS case_no", *measures)
    )


def riskiest_terminals(
    spark: SparkSession, data_dir: str, per_city: int = 10
) -> DataFrame:
    """Return the top terminals in each city, ranked by the number of distinct cards with alerts."""
    counts = {
        "transactions": "count(*)",
        "alerts": "count(event_type)",
        "alert_cards": "count(DISTINCT if(event_type IS NULL, NULL, card_num))",
    }
    rank_sql = "row_number() OVER (PARTITION BY terminal_city ORDER BY alert_cards DESC, alerts DESC, terminal)"
    return (
        classified(open_tables(spark, data_dir))
        .where("terminal_city IS NOT NULL")
        .groupBy("terminal_city", "terminal")
        .agg(*aliased_columns(**counts))
        .where("alerts > 0")
        .selectExpr("terminal_city", f"{rank_sql} AS city_rank", "terminal", *counts)
        .where(f"city_rank <= {per_city}")
        .selectExpr("*", "alerts / transactions AS alert_rate")
    )


def blacklist_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return past and current holders of passports added by pending blacklist files, with their activity."""
    tables = open_tables(spark, data_dir)
    newly_listed = (
        tables.read(BLACKLIST_FILES)
        .groupBy("passport_num")
        .agg(*aliased_columns(first_file="min(file_date)"))
        .join(listings(tables), "passport_num", "left_anti")
    )
    all_holders = (
        tables.read(CLIENTS.history).select("passport_num", "client_id").distinct()
    )
    current_clients = read_current_dimension(tables, CLIENTS).selectExpr(
        "client_id", "passport_num AS passport_now", "true AS is_current"
    )
    holders = materialize(
        lookup_join(
            lookup_join(all_holders, newly_listed, "passport_num", "inner"),
            current_clients,
            "client_id",
        )
    )

    cards = get_card_accounts(tables).selectExpr("card_num", "client AS client_id")
    holder_cards = materialize(
        lookup_join(cards, holders.where("is_current"), "client_id", "left_semi")
    )
    measures = {
        "transactions": "count(*)",
        "success_amount": total(where=IS_SUCCESS),
        "last_use": "max(trans_date)",
    }
    client_activity = (
        sliced_lookup_join(tables.read(TRANSACTIONS), holder_cards, "card_num", "inner")
        .select("client_id", "trans_id", "trans_date", "amt", "oper_result")
        .distinct()
        .groupBy("client_id")
        .agg(*aliased_columns(**measures))
    )
    return (
        lookup_join(holders, client_activity, "client_id")
        .fillna(0, ["transactions", "success_amount"])
        .selectExpr(
            *all_holders.columns,
            "first_file",
            "passport_num <=> passport_now AS still_held",
            *measures,
        )
    )


def _get_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return classified(open_tables(spark, data_dir)).where("event_type IS NOT NULL")
