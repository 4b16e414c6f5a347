"""Predict the probability that a transaction is rejected.

The model is a logistic regression on the amount, hour, operation type and historical rejection rates of
the card and terminal. Features have low cardinality, so training rows are first aggregated into a weighted
table of bounded size. Fitting is then deterministic, with a cost independent of the fact table's size.
"""

from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillwatch.functions.columns import IS_REJECT, IS_SUCCESS, aliased_columns
from tillwatch.functions.literals import create_literal_df, timestamp_literal
from tillwatch.model import TRANSACTIONS, Table
from tillwatch.operators.keyed import lookup_join
from tillwatch.session import run_concurrently
from tillwatch.sources.tables import open_tables
from tillwatch.storage.scratch import materialize
from tillwatch.storage.store import Store

TRAINING_END = datetime(2025, 5, 23)

REJECTION_STATS_TABLES = {
    key: Table(
        f"rejections_by_{key}", {key: "string", "seen": "bigint", "refused": "bigint"}
    )
    for key in ("card_num", "terminal")
}
# Prior weight, in transactions, that shrinks small-sample rejection rates towards the global rate.
_PRIOR_OPERATIONS = 25
_FEATURES = {
    "log_amount": "round(4 * least(log1p(greatest(CAST(amt AS double), 0)), 14)) / 4",
    "at_night": "if(hour(trans_date) < 6, 1D, 0D)",
    "withdrawal": "if(oper_type = 'WITHDRAW', 1D, 0D)",
    "deposit": "if(oper_type = 'DEPOSIT', 1D, 0D)",
}
_FEATURE_GROUP_COLUMNS = [
    *_FEATURES,
    *(f"{key}_lift" for key in REJECTION_STATS_TABLES),
]
# Knots of the linear spline on `log_amount`.
_SPLINE_KNOTS = (4, 8, 9.5, 10.5)


def predict_rejections(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    training_end: datetime = TRAINING_END,
) -> DataFrame:
    """Train on the transactions before `training_end`, save the model and score the remaining ones."""
    store = Store.at(spark, store_dir)
    labelled = (
        open_tables(spark, data_dir)
        .read(TRANSACTIONS)
        .where(f"{IS_SUCCESS} OR {IS_REJECT}")
        .distinct()
    )
    labelled = labelled.selectExpr("* EXCEPT (oper_result)", f"{IS_REJECT} AS rejected")
    train(labelled.where(f"trans_date < {timestamp_literal(training_end)}"), store)
    scored = score(
        labelled.where(f"trans_date >= {timestamp_literal(training_end)}"), store
    )
    return scored.select("trans_id", "rejected", "reject_probability")


def train(transactions: DataFrame, store: Store) -> None:
    """Fit the model on deduplicated transactions with a boolean `rejected` label and publish it to `store`."""
    spark = store.spark
    examples = materialize(
        transactions.select(
            *REJECTION_STATS_TABLES,
            *aliased_columns(**_FEATURES, label="CAST(rejected AS int)"),
        )
    )

    def save_rejection_stats(key: str) -> None:
        counts = (
            examples.dropna(subset=key)
            .groupBy(key)
            .agg(*aliased_columns(seen="count(*)", refused="sum(label)"))
        )
        store.replace(REJECTION_STATS_TABLES[key], counts)

    global_rate_df = examples.selectExpr("(count_if(label = 1) + 1) / (count(*) + 2)")
    (global_rate,), *_ = run_concurrently(
        spark,
        [
            global_rate_df.first,
            *(partial(save_rejection_stats, key) for key in REJECTION_STATS_TABLES),
        ],
    )
    store.progress["rejection_rate"] = global_rate

    weighted_df = (
        _with_rejection_lift(examples, store, own_outcome="label")
        .groupBy(*_FEATURE_GROUP_COLUMNS, "label")
        .count()
    )
    # Add one pseudo-example per class so that the model predicts 0.5 when the training set is empty.
    pseudo_examples = create_literal_df(
        spark,
        [{"label": label, "count": 1} for label in (0, 1)],
        "label int, count bigint",
    )
    weighted_df = weighted_df.unionByName(
        pseudo_examples, allowMissingColumns=True
    ).fillna(0)
    # There are under a million possible groups; sorting them in one partition makes the fit deterministic.
    weighted_df = materialize(
        weighted_df.repartition(1).sortWithinPartitions(weighted_df.columns)
    )
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-5).fit(
        _with_features(weighted_df)
    )

    store.progress["rejection_model"] = f"{store.root}/models/{uuid4().hex}"
    model.save(store.progress["rejection_model"])
    store.publish()


def score(transactions: DataFrame, store: Store) -> DataFrame:
    """Add `reject_probability` using the model in `store`. The transactions' actual outcomes are not used."""
    model = LogisticRegressionModel.load(store.progress["rejection_model"])
    features_df = _with_features(
        _with_rejection_lift(
            transactions.select("*", *aliased_columns(**_FEATURES)), store
        )
    )
    probability = vector_to_array(col("probability"))[1].alias("reject_probability")
    return model.transform(features_df).select(*transactions.columns, probability)


def _with_rejection_lift(
    df: DataFrame, store: Store, own_outcome: str | None = None
) -> DataFrame:
    """Add the log lift of each row's card and terminal rejection rates over the global rate.

    For training, pass the label column as `own_outcome` to use leave-one-out counts and avoid target leakage.
    """
    global_rate = store.progress["rejection_rate"]
    reject_count, total_count = (
        (f"refused - {own_outcome}", "seen - 1") if own_outcome else ("refused", "seen")
    )
    lift = f"ln(({reject_count} + {_PRIOR_OPERATIONS * global_rate}D) / ({total_count} + {_PRIOR_OPERATIONS}) / {global_rate}D)"
    for key, stats_table in REJECTION_STATS_TABLES.items():
        binned_lift = (
            f"round(5 * greatest(least(coalesce({lift}, 0), 3), -3)) / 5 AS {key}_lift"
        )
        df = lookup_join(df, store.read(stats_table), key).selectExpr(
            "* EXCEPT (seen, refused)", binned_lift
        )
    return df


def _with_features(df: DataFrame) -> DataFrame:
    terms = [
        *_FEATURE_GROUP_COLUMNS,
        *(f"greatest(log_amount - {knot}D, 0)" for knot in _SPLINE_KNOTS),
    ]
    return df.withColumn(
        "features", array_to_vector(expr(f"array({', '.join(terms)})"))
    )
