"""Novelty detection for fraud that no rule covers, based on deviations from each card's usual behaviour."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from tillwatch.functions.columns import TRANS_MIDNIGHT, aliased_columns
from tillwatch.operators.alerts import build_rule_evidence, with_event_type
from tillwatch.operators.keyed import lookup_join
from tillwatch.operators.ordered import KeyOrder
from tillwatch.operators.slicing import UNSLICED, sliced_lookup_join
from tillwatch.sources.tables import open_tables
from tillwatch.storage.scratch import materialize

# Categorical features compared with the card's other transactions, each encoded as a string.
_TIME_GAP_BUCKET = "floor(log10(1 + CAST(trans_date - prev_date AS bigint)))"
_FEATURES = {
    "place": "terminal_city",
    "time": "string(hour(trans_date) DIV 4)",
    "amount": "string(int(signum(amt) * log1p(abs(amt))))",
    "sequence": f"to_json(array(string({_TIME_GAP_BUCKET}), prev_result, oper_result))",
}
_OUTPUT_COLUMNS = [
    "trans_id",
    "trans_date",
    "card_num",
    "place AS terminal_city",
    "amt",
]
# Prior weight, in transactions, for smoothing per-card frequencies towards the global distribution.
_PRIOR_TRANSACTIONS = 5


def detect_novel_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the transactions that no rule flags by how unusual their place, time, amount and sequence are.

    A feature's surprisal is the negative log frequency of its value in the card's other transactions,
    smoothed towards the global frequency. `novelty` sums the four, `main_reason` names the largest,
    and `novelty_rank` is 1 for the most unusual, with ties sharing a rank.
    """
    unflagged = with_event_type(
        build_rule_evidence(open_tables(spark, data_dir)), TRANS_MIDNIGHT
    ).where("event_type IS NULL")
    features_df = unflagged.select(
        "_slice",
        "trans_id",
        "trans_date",
        "card_num",
        "amt",
        *aliased_columns(**_FEATURES),
    )
    surprisal_df = _compute_surprisal(materialize(_with_slice_counts(features_df)))
    reasons = ", ".join(
        f"struct({feature}_surprise AS surprise, '{feature}' AS trait)"
        for feature in _FEATURES
    )
    novelty = " + ".join(f"{feature}_surprise" for feature in _FEATURES)
    scored = surprisal_df.selectExpr(
        *_OUTPUT_COLUMNS,
        f"{novelty} AS novelty",
        f"greatest({reasons}).trait AS main_reason",
    )
    return _with_novelty_rank(materialize(scored))


def _with_slice_counts(df: DataFrame) -> DataFrame:
    """Add transaction counts per card and slice, both in total and for each of the row's feature values.

    Rule evaluation already put each slice of a card in one partition, so this needs no shuffle.
    """
    count_prefix = "count(*) OVER (PARTITION BY _slice, card_num"
    counts = aliased_columns(
        in_slice=f"{count_prefix})",
        **{
            f"{feature}_in_slice": f"{count_prefix}, {feature})"
            for feature in _FEATURES
        },
    )
    return df.select("*", *counts).selectExpr(
        "* EXCEPT (_slice)", f"_slice < {UNSLICED} AS is_cut"
    )


def _compute_surprisal(df: DataFrame) -> DataFrame:
    """Add each feature's surprisal, using leave-one-out counts of the card's transactions."""
    # Only hot cards span multiple slices, and their number is capped, so they are safe to broadcast.
    sliced_cards = df.where("is_cut").selectExpr("card_num AS cut_card").distinct()
    scored = tagged = df.join(
        broadcast(sliced_cards), expr("card_num = cut_card"), "left"
    )
    feature_counts = _aggregate_feature_counts(tagged)
    for feature in _FEATURES:
        join_key = expr(f"struct(cut_card, {feature} AS value) AS habit")
        totals = feature_counts.where(f"trait = '{feature}'").drop("trait")
        matching_count = f"if(card_num IS NULL, 0, if(cut_card IS NULL, {feature}_in_slice, count) - 1)"
        other_count = (
            "if(card_num IS NULL, 0, if(cut_card IS NULL, in_slice, on_card) - 1)"
        )
        surprisal = f"-ln(({matching_count} + prior) / ({other_count} + {_PRIOR_TRANSACTIONS})) AS {feature}_surprise"
        joined = sliced_lookup_join(
            scored.select("*", join_key),
            totals,
            "habit",
            sample_from=tagged.select("*", join_key),
        )
        scored = joined.selectExpr(*scored.columns, surprisal)
    return scored


def _aggregate_feature_counts(df: DataFrame) -> DataFrame:
    """Count across slices per `habit`: a feature value on one sliced card or on all unsliced cards combined.

    `count` of the `on_card` transactions have the value, and `prior` is its pseudo-count from the global distribution.
    """
    feature_structs = ", ".join(
        f"struct('{feature}' AS trait, {feature} AS value)" for feature in _FEATURES
    )
    unpivoted = df.selectExpr("cut_card", f"inline(array({feature_structs}))")
    card_counts = materialize(unpivoted.groupBy(unpivoted.columns).count())
    transaction_count = card_counts.selectExpr(
        f"sum(count) / {len(_FEATURES)}"
    ).scalar()
    # Wrap the join keys in structs so that joins are null-safe for cards and values.
    card_counts = card_counts.selectExpr(
        "*", "struct(trait, value) AS sighting", "struct(cut_card, value) AS habit"
    )
    global_counts = (
        card_counts.groupBy("sighting")
        .agg(*aliased_columns(seen="sum(count)"))
        .withColumn("transactions", transaction_count)
    )
    card_total = "sum(count) OVER (PARTITION BY cut_card, trait) AS on_card"
    joined = lookup_join(
        card_counts.selectExpr("*", card_total), global_counts, "sighting"
    )
    prior = f"{_PRIOR_TRANSACTIONS} * seen / transactions AS prior"
    return materialize(joined.selectExpr("trait", "habit", "count", "on_card", prior))


def _with_novelty_rank(scored: DataFrame) -> DataFrame:
    """Add a global `novelty_rank`, treating all rows as one hot key so that the sort is split into slices."""
    keyed = scored.selectExpr(
        "* EXCEPT (novelty)", "0 AS ranking", "-novelty AS highest_first"
    )
    ranked = KeyOrder.of(keyed, ["ranking"], ["highest_first"]).ranks(
        keyed, "novelty_rank", row_id="trans_id"
    )
    return ranked.selectExpr("*", "-highest_first AS novelty").select(
        *scored.columns, "novelty_rank"
    )
