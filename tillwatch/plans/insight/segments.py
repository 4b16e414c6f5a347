"""Segment cards by behaviour so that fraud thresholds can be set per segment."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.columns import IS_REJECT, aliased_columns
from tillwatch.model import TRANSACTIONS
from tillwatch.operators.sequences import drop_null_cards
from tillwatch.sources.tables import open_tables
from tillwatch.storage.scratch import materialize

_FEATURES = ["ln(transactions)", "mean_log_amount", "reject_share", "withdraw_share"]
_CARDS_PER_TASK = 250_000
# Decimal sums do not depend on summation order, so results are exactly reproducible.
_EXACT_DECIMAL_TYPE = "decimal(22,16)"


def segment_cards(
    spark: SparkSession, data_dir: str, num_segments: int = 5
) -> DataFrame:
    """Cluster cards with k-means on their activity, typical amount, rejections and cash withdrawals."""
    profiles = materialize(
        build_card_profiles(open_tables(spark, data_dir).read(TRANSACTIONS))
    )
    stat_exprs = [
        f"array({_mean_sql(feature)}, {_mean_sql(f'pow({feature}, 2)')}, max({feature}) - min({feature}))"
        for feature in _FEATURES
    ]
    card_count, *feature_stats = profiles.selectExpr("count(*)", *stat_exprs).first()
    if not any(value_range for *_, value_range in feature_stats):
        return profiles.selectExpr("*", "0 AS segment")

    scaled_features = [
        _standardise_sql(feature, *stats)
        for feature, stats in zip(_FEATURES, feature_stats)
    ]
    features_df = profiles.withColumn(
        "features", array_to_vector(F.expr(f"array({', '.join(scaled_features)})"))
    )
    # Even with a seed, initialisation depends on partitioning and row order, so derive both from the data alone.
    training_df = features_df.repartition(
        card_count // _CARDS_PER_TASK + 2, "card_num"
    ).sortWithinPartitions("card_num")
    model = KMeans(
        k=num_segments, seed=1, tol=0.01, maxIter=50, predictionCol="segment"
    ).fit(training_df)
    return model.transform(features_df).drop("features")


def build_card_profiles(transactions: DataFrame) -> DataFrame:
    """Aggregate deduplicated transactions into one profile row per card."""
    profile_aggs = aliased_columns(
        transactions="count(*)",
        mean_log_amount=_mean_sql("log1p(greatest(CAST(amt AS double), 0))"),
        reject_share=f"count_if({IS_REJECT}) / count(*)",
        withdraw_share="count_if(oper_type = 'WITHDRAW') / count(*)",
    )
    return (
        drop_null_cards(transactions)
        .drop("trans_date", "terminal")
        .distinct()
        .groupBy("card_num")
        .agg(*profile_aggs)
    )


def _mean_sql(expr: str) -> str:
    return f"CAST(sum(CAST({expr} AS {_EXACT_DECIMAL_TYPE})) AS double) / count(*)"


def _standardise_sql(
    feature: str, mean: float, mean_square: float, value_range: float
) -> str:
    variance = mean_square - mean**2
    return (
        f"({feature} - {mean}D) / {variance**0.5}D"
        if value_range > 0 and variance > 0
        else "0D"
    )
