"""Tests for the ML jobs: quality on held-out data or injected anomalies, determinism and edge cases."""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.odd_bank import generate_edge_case_tables
from tests.support import OPEN_END_TIME, to_multiset, sql
from tillwatch.definitions import get_definition
from tillwatch.plans.insight.novelty import detect_novel_fraud
from tillwatch.plans.insight.rejections import TRAINING_END, predict_rejections
from tillwatch.plans.insight.segments import segment_cards


def test_rejection_model_meets_auc_and_calibration_targets_on_held_out_days(
    spark, medium_tables
):
    predictions_pdf = predict_rejections(spark, medium_tables).toPandas()
    num_rejected = predictions_pdf.rejected.sum()
    num_accepted = (~predictions_pdf.rejected).sum()
    rank_sum = predictions_pdf.reject_probability.rank()[predictions_pdf.rejected].sum()
    assert (rank_sum - num_rejected * (num_rejected + 1) / 2) / (
        num_rejected * num_accepted
    ) >= 0.70
    assert predictions_pdf.reject_probability.mean() == pytest.approx(
        predictions_pdf.rejected.mean(), abs=0.02
    )


def test_rejection_predictions_have_no_label_leakage(
    spark, session_with, odd_tables, tables_of
):
    opposite_label = {"SUCCESS": "REJECT", "REJECT": "SUCCESS"}
    transactions = generate_edge_case_tables(seed=0)["fact_transactions"]
    flipped_transactions = [
        (
            (*row[:5], opposite_label.get(row[5]), row[6])
            if row[1] >= TRAINING_END
            else row
        )
        for row in reversed(transactions)
    ]
    other_session = session_with({"spark.sql.shuffle.partitions": 3})

    predictions = sorted(predict_rejections(spark, odd_tables).collect())
    flipped_predictions = sorted(
        predict_rejections(
            other_session, tables_of(fact_transactions=flipped_transactions)
        ).collect()
    )
    held_out_labels = {
        (row[0], row[5] == "REJECT")
        for row in transactions
        if row[1] >= TRAINING_END and row[5] in opposite_label
    }
    assert [row[:2] for row in predictions] == sorted(held_out_labels)
    assert [
        (trans_id, not rejected, probability)
        for trans_id, rejected, probability in flipped_predictions
    ] == predictions
    assert all(0 < row.reject_probability < 1 for row in predictions)


def test_rejection_probability_defaults_to_half_without_training_data(spark, tables_of):
    input_dir = tables_of(
        fact_transactions=[
            (1, TRAINING_END, "C", "WITHDRAW", Decimal(900), "REJECT", None)
        ]
    )
    assert predict_rejections(spark, input_dir).collect() == [(1, True, 0.5)]


def test_segments_are_compact_and_independent_of_partitioning(
    spark, session_with, medium_tables
):
    cards = segment_cards(spark, medium_tables).collect()
    features = np.array([(np.log(card.transactions), *card[2:5]) for card in cards])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segments = np.array([card.segment for card in cards])
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)

    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(cards)), segments].sum()
        <= 0.6 * (features**2).sum()
    )
    other_session = session_with(
        {"spark.sql.shuffle.partitions": 3, "spark.sql.adaptive.enabled": False}
    )
    assert sorted(segment_cards(other_session, medium_tables).collect()) == sorted(
        cards
    )


def test_card_profiles_match_reference_sql_on_edge_cases(spark, odd_tables):
    expected = sql(
        odd_tables,
        """SELECT card_num, count(*), avg(ln(1 + greatest(amt, 0))),
               avg(if(oper_result = 'REJECT', 1, 0)), avg(if(oper_type = 'WITHDRAW', 1, 0))
           FROM (SELECT DISTINCT * FROM fact_transactions) WHERE card_num IS NOT NULL GROUP BY ALL""",
    )
    assert to_multiset(segment_cards(spark, odd_tables).drop("segment")) == to_multiset(
        expected.fetchall()
    )


@pytest.mark.parametrize("cards", [0, 3])
def test_segmentation_handles_too_few_distinct_profiles(spark, tables_of, cards):
    transactions = [
        (n, TRAINING_END, f"card {n}", None, Decimal("0.1"), None, None)
        for n in range(cards)
    ]
    assert [
        row.segment
        for row in segment_cards(
            spark, tables_of(fact_transactions=transactions)
        ).collect()
    ] == [0] * cards


def test_injected_anomalies_rank_first_among_unflagged_transactions(spark, tables_of):
    rng, noon = Random(3), datetime(2025, 5, 1, 12)

    def make_purchase(
        trans_id: int,
        card: int,
        day: int,
        hour_offset: int = 0,
        amount_factor: int = 1,
        city_offset: int = 0,
    ) -> tuple:
        timestamp = noon + timedelta(
            days=day, hours=hour_offset, minutes=rng.randrange(200)
        )
        amt = Decimal(rng.randint(160, 390) * amount_factor)
        return (
            trans_id,
            timestamp,
            f"card {card}",
            "PAYMENT",
            amt,
            "SUCCESS",
            f"T{(card + city_offset) % 5}",
        )

    baseline = [
        make_purchase(100 * card + day, card, day)
        for card in range(20)
        for day in range(28)
    ]
    anomalies = [
        make_purchase(-1, 1, 9, -10, 500, 1),
        make_purchase(-2, 2, 28, amount_factor=50_000),
        make_purchase(-3, 3, 28, hour_offset=8),
    ]
    terminals = [
        (f"T{n}", "POS", f"city {n}", None, noon, OPEN_END_TIME, "0") for n in range(5)
    ]
    ranked_df = detect_novel_fraud(
        spark,
        tables_of(fact_transactions=baseline + anomalies, dim_terminals_hist=terminals),
    )

    top_rows = ranked_df.orderBy("novelty_rank").take(3)
    assert (top_rows[0].trans_id, top_rows[0].novelty_rank) == (-1, 1)
    assert {(row.trans_id, row.main_reason) for row in top_rows[1:]} == {
        (-2, "amount"),
        (-3, "time"),
    }


def test_new_cities_score_above_home_city_at_high_cardinality(spark, tables_of):
    cities = range(5000)
    noon = datetime(2025, 5, 1, 12)
    terminals = [
        (f"T{n}", "POS", f"city {n}", None, noon, OPEN_END_TIME, "0") for n in cities
    ]
    visits = [0] * 5000 + list(cities[1:])
    transactions = [
        (n, noon + timedelta(n), "card", None, Decimal(9), "SUCCESS", f"T{city}")
        for n, city in enumerate(visits)
    ]
    ranked_pdf = detect_novel_fraud(
        spark, tables_of(fact_transactions=transactions, dim_terminals_hist=terminals)
    ).toPandas()
    is_home_city = ranked_pdf.terminal_city == "city 0"
    assert (
        ranked_pdf.novelty[~is_home_city].min()
        > ranked_pdf.novelty[is_home_city & (ranked_pdf.trans_id > 0)].max() + 10
    )


def test_all_unflagged_edge_case_transactions_are_ranked_by_novelty(
    strained, odd_tables
):
    ranked_pdf = detect_novel_fraud(strained, odd_tables).toPandas()
    unflagged_query = f"SELECT trans_id FROM ({get_definition('classify_transactions')}) WHERE event_type IS NULL"
    assert sorted(ranked_pdf.trans_id) == sorted(
        trans_id for (trans_id,) in sql(odd_tables, unflagged_query).fetchall()
    )
    assert np.isfinite(ranked_pdf.novelty).all()
    assert (
        ranked_pdf.novelty_rank
        == ranked_pdf.novelty.rank(method="min", ascending=False)
    ).all()


def test_novelty_is_independent_of_hot_key_slicing(spark, strained, odd_tables):
    assert to_multiset(detect_novel_fraud(strained, odd_tables)) == to_multiset(
        detect_novel_fraud(spark, odd_tables)
    )


def test_novelty_does_not_materialize_all_card_profiles_or_scores(
    spark, tables_of, tmp_path, monkeypatch
):
    rng, noon = Random(4), datetime(2025, 5, 1, 12)
    transactions = [
        (
            n,
            noon + timedelta(hours=rng.randrange(600)),
            f"card {n % 400}",
            None,
            Decimal(n),
            "SUCCESS",
            None,
        )
        for n in range(2000)
    ]
    monkeypatch.setattr(
        "tillwatch.storage.scratch._shared_root", lambda _: str(tmp_path)
    )
    assert detect_novel_fraud(
        spark, tables_of(fact_transactions=transactions)
    ).count() == len(transactions)
    rows_written = sum(
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    )
    assert 0 < rows_written < 2.1 * len(transactions)
