"""Tests that the approximate jobs stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

import pytest

from tests.support import OPEN_END_TIME, sql, write_tables
from tillwatch.definitions import get_definition
from tillwatch.plans.insight import sketches

TRANSACTIONS_WITH_TERMINALS = f"fact_transactions LEFT JOIN ({get_definition('current_terminals')}) ON terminal_id = terminal"


@pytest.fixture(scope="module")
def crowded_tables(tmp_path_factory) -> str:
    """Write tables whose cardinality is too high for any sketch to be exact, with a few cards near the heavy-hitter threshold."""
    rng, start = Random(1), datetime(2025, 5, 1)
    cards = [
        f"busy {frequency}" for frequency in range(40, 200, 7) for _ in range(frequency)
    ] + [f"rare {n}" for n in range(118_000)]
    rng.shuffle(cards)
    transactions = [
        (
            n,
            start + timedelta(seconds=n),
            card,
            "PAYMENT",
            Decimal(rng.randrange(10**6)) / 100,
            "SUCCESS",
            None,
        )
        for n, card in enumerate(cards)
    ]
    clients = [
        (
            n,
            None,
            None,
            None,
            None,
            f"0000 {n:06}",
            None,
            None,
            start,
            OPEN_END_TIME,
            "0",
        )
        for n in range(20_000)
    ]
    blacklist = [(f"0000 {n:06}", start) for n in range(0, 60_000, 3)]
    rows = {
        "fact_transactions": transactions,
        "dim_clients_hist": clients,
        "fact_blacklist": blacklist,
    }
    return write_tables(tmp_path_factory.mktemp("crowded"), rows)


@pytest.fixture(
    params=["medium_tables", "odd_tables", "crowded_tables", "empty_tables"]
)
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_active_cards(spark, folder):
    exact = sql(
        folder,
        f"""SELECT ['city_day', 'city', NULL, 'total'][1 + grouping(terminal_city, day)], terminal_city, day,
                count(*), count(DISTINCT card_num)
            FROM (SELECT *, trans_date::DATE AS day FROM {TRANSACTIONS_WITH_TERMINALS} WHERE card_num IS NOT NULL)
            GROUP BY ROLLUP (terminal_city, day)""",
    ).fetchall()
    estimates = {
        row[:3]: row[3:]
        for row in sketches.approx_active_cards(spark, folder).collect()
    }
    assert set(estimates) == {row[:3] for row in exact}
    for *group_key, row_count, card_count in exact:
        assert estimates[tuple(group_key)] == (
            row_count,
            pytest.approx(card_count, rel=0.05, abs=2),
        )


def test_amount_quantiles(spark, folder):
    exact = sql(
        folder,
        f"""SELECT terminal_city, oper_type, list(amt ORDER BY amt) FROM (SELECT DISTINCT * FROM {TRANSACTIONS_WITH_TERMINALS})
            WHERE oper_result = 'SUCCESS' AND amt IS NOT NULL GROUP BY ALL""",
    ).fetchall()
    estimates = {
        row[:2]: row[2:]
        for row in sketches.approx_amount_quantiles(spark, folder).collect()
    }
    assert set(estimates) == {row[:2] for row in exact}
    for *group_key, amounts in exact:
        row_count, *quantiles = estimates[tuple(group_key)]
        assert row_count == len(amounts)
        for probability, estimate in zip([0.5, 0.9, 0.99], quantiles):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = row_count / 1000 + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= probability * row_count <= max_rank + tolerance
            )


def test_busiest_cards_and_terminals(spark, folder):
    (row_count,) = sql(folder, "SELECT count(*) FROM fact_transactions").fetchone()
    unpivot_sql = "UNPIVOT (SELECT card_num AS card, terminal FROM fact_transactions) ON card, terminal"
    exact = {
        row[:2]: row[2]
        for row in sql(
            folder, f"SELECT *, count(*) FROM ({unpivot_sql}) GROUP BY ALL"
        ).fetchall()
    }
    estimates = {
        row[:2]: row[2]
        for row in sketches.approx_busiest_cards_and_terminals(spark, folder).collect()
    }
    assert {key for key in exact if exact[key] >= 0.001 * row_count} <= set(estimates)
    for key, estimate in estimates.items():
        assert exact[key] >= 0.0005 * row_count >= abs(estimate - exact[key])


def test_blacklist_screen(spark, folder):
    exact = sql(
        folder,
        """SELECT passport_num, count(DISTINCT client_id), count(entry_dt) > 0
           FROM dim_clients_hist LEFT JOIN fact_blacklist USING (passport_num)
           WHERE passport_num IS NOT NULL GROUP BY ALL""",
    ).fetchall()
    screened = sketches.approx_blacklist_screen(spark, folder).collect()
    assert sorted(row[:2] for row in screened) == sorted(row[:2] for row in exact)
    blacklisted, flagged = (
        {row[0] for row in rows if row[2]} for rows in (exact, screened)
    )
    assert blacklisted <= flagged
    assert len(flagged - blacklisted) <= 0.01 * (len(exact) - len(blacklisted)) + 3
