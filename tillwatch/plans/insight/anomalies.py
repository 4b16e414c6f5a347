"""Anomaly scoring of transaction amounts against per-card baselines."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.columns import IS_SUCCESS, aliased_columns
from tillwatch.functions.literals import timestamp_literal
from tillwatch.model import TRANSACTIONS
from tillwatch.operators.keyed import lookup_join
from tillwatch.plans.insight.rejections import TRAINING_END
from tillwatch.sources.tables import open_tables
from tillwatch.storage.scratch import materialize

MIN_PROFILE_ROWS = 10
MIN_DEVIATION = 0.1


def score_unusual_amounts(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Compute z-scores of ln(amt) from `training_end` onward, against the card's successful transactions before it.

    Cards with too few training rows fall back to the global baseline.
    """
    columns = ["trans_id", "card_num", "amt"]
    transactions = open_tables(spark, data_dir).read(TRANSACTIONS).where("amt > 0")
    training_df = (
        transactions.where(
            f"{IS_SUCCESS} AND trans_date < {timestamp_literal(training_end)}"
        )
        .select(columns)
        .distinct()
    )
    moment_aggs = aliased_columns(
        size="count(*)", mean="avg(ln(amt))", squares="count(*) * var_pop(ln(amt))"
    )
    card_moments = materialize(training_df.groupBy("card_num").agg(*moment_aggs))

    # Derive the global profile from the per-card moments to avoid another scan of the fact table.
    pooled_moments = card_moments.selectExpr(
        "sum(size) AS size",
        "sum(size * mean) / sum(size) AS mean",
        "sum(squares + size * mean * mean) - pow(sum(size * mean), 2) / sum(size) AS squares",
    )
    global_profile = _build_profiles(pooled_moments).first()
    mean = f"coalesce(mean, {global_profile.mean}D)" if global_profile else "mean"
    stddev = (
        f"coalesce(deviation, {global_profile.deviation}D)"
        if global_profile
        else "deviation"
    )
    z_score = f"(ln(amt) - {mean}) / {stddev}"

    scoring_df = (
        transactions.where(f"trans_date >= {timestamp_literal(training_end)}")
        .select(columns)
        .distinct()
    )
    return lookup_join(
        scoring_df, _build_profiles(card_moments), "card_num"
    ).selectExpr(
        *columns,
        "if(mean IS NULL, 'global', 'card') AS baseline",
        f"exp({mean}) AS usual_amount",
        f"if(abs({z_score}) < 1e-6, 0D, {z_score}) AS score",
    )


def _build_profiles(moments: DataFrame) -> DataFrame:
    stddev = f"greatest(sqrt(greatest(squares, 0) / (size - 1)), {MIN_DEVIATION}D) AS deviation"
    return moments.where(f"size >= {MIN_PROFILE_ROWS}").selectExpr("*", stddev)
