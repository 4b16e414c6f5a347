"""Boundary tests for the fraud report rules, using hand-written rows for synthetic clients."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import OPEN_END_TIME, to_multiset, write_tables
from tillwatch.plans.fraud import report
from tillwatch.plans.fraud.report import BATCH_TIME

CITIES = "different cities"
PASSPORT = "invalid passport"
ACCOUNT = "invalid account"
GUESS = "selection amount"
CURRENT = (datetime(2020, 1, 1), OPEN_END_TIME, "0")
SECOND = timedelta(seconds=1)


def make_payment(
    seconds: int, terminal: str = "north", amt: int | None = 1, result: str = "SUCCESS"
) -> tuple:
    return (
        BATCH_TIME + seconds * SECOND,
        None if amt is None else Decimal(amt),
        result,
        terminal,
    )


def refused(seconds: int, amt: int | None) -> tuple:
    return make_payment(seconds, amt=amt, result="REJECT")


# Each case is one client: (transactions, client attribute overrides, expected alerts).
CASES = {
    "just under an hour apart": (
        [make_payment(0), make_payment(3599, "south")],
        {},
        [(0, CITIES)],
    ),
    "exactly an hour apart": ([make_payment(0), make_payment(3600, "south")], {}, []),
    "at the same instant": (
        [make_payment(9), make_payment(9, "south")],
        {},
        [(9, CITIES)],
    ),
    "an unknown terminal between": (
        [make_payment(0), make_payment(1, "nowhere"), make_payment(2, "south")],
        {},
        [],
    ),
    "moving just before the batch": (
        [make_payment(-1), make_payment(5, "south")],
        {},
        [],
    ),
    "falling amounts": (
        [refused(0, 9), refused(1, 8), make_payment(1199, amt=7)],
        {},
        [(1199, GUESS)],
    ),
    "exactly twenty minutes": (
        [refused(0, 9), refused(1, 8), make_payment(1200, amt=7)],
        {},
        [],
    ),
    "guessing into the batch": (
        [refused(-1199, 9), refused(-1, 8), make_payment(0, amt=7)],
        {},
        [(0, GUESS)],
    ),
    "equal amounts": ([refused(0, 9), refused(1, 9), make_payment(2, amt=7)], {}, []),
    "a missing amount": (
        [refused(0, 9), refused(1, None), make_payment(2, amt=7)],
        {},
        [],
    ),
    "listed twice": ([make_payment(0)], {"listings": 2}, [(0, PASSPORT)] * 2),
    "documents end at the batch time": (
        [make_payment(99)],
        {"passport_to": BATCH_TIME, "account_to": BATCH_TIME},
        [],
    ),
    "account ended": (
        [make_payment(0)],
        {"account_to": BATCH_TIME - SECOND},
        [(0, ACCOUNT)],
    ),
    "several rules at once": (
        [make_payment(0), make_payment(1, "south")],
        {"passport_to": BATCH_TIME - SECOND, "account_to": BATCH_TIME - SECOND},
        [(0, CITIES), (1, PASSPORT)],
    ),
}


@pytest.fixture(
    scope="module", params=[report.fraud_report, report.fraud_report_all_versions]
)
def alerts(request, spark, tmp_path_factory) -> list:
    """Collect each report's alerts. With one version per key and no unknown cards, the legacy report must match."""
    rows = {
        name: []
        for name in [
            "fact_transactions",
            "fact_blacklist",
            "dim_cards_hist",
            "dim_accounts_hist",
        ]
    }
    rows["dim_terminals_hist"] = [
        (city, "POS", city, None, *CURRENT) for city in ("north", "south")
    ]
    rows["dim_clients_hist"] = []
    for client_id, (name, (transactions, overrides, _)) in enumerate(CASES.items()):
        for index, (trans_date, amt, result, terminal) in enumerate(transactions):
            rows["fact_transactions"].append(
                (
                    10 * client_id + index,
                    trans_date,
                    name,
                    "PAYMENT",
                    amt,
                    result,
                    terminal,
                )
            )
        rows["dim_cards_hist"].append((f"{name}  ", name, *CURRENT))
        rows["dim_accounts_hist"].append(
            (name, overrides.get("account_to"), client_id, *CURRENT)
        )
        rows["dim_clients_hist"].append(
            (
                client_id,
                "L",
                "F",
                None,
                None,
                name,
                overrides.get("passport_to"),
                "+0",
                *CURRENT,
            )
        )
        rows["fact_blacklist"] += [(name, datetime(2030, 1, 1))] * overrides.get(
            "listings", 0
        )
    return request.param(
        spark, write_tables(tmp_path_factory.mktemp("cases"), rows)
    ).collect()


@pytest.mark.parametrize("case", CASES)
def test_rule_edge_cases(alerts, case):
    actual = [
        ((row.event_dt - BATCH_TIME) // SECOND, row.event_type)
        for row in alerts
        if row.passport == case
    ]
    assert sorted(actual) == CASES[case][2]


def test_full_name_keeps_trailing_space_when_patronymic_is_null(alerts):
    assert {row.fio for row in alerts} == {"L F "}


def test_closed_version_triggers_alert_only_in_legacy_report(spark, tables_of):
    expired_at = datetime(2019, 1, 1)
    data_dir = tables_of(
        fact_transactions=[(1, BATCH_TIME, "C", None, None, None, None)],
        dim_cards_hist=[("C", "A", *CURRENT)],
        dim_accounts_hist=[
            ("A", expired_at, None, expired_at, expired_at, "0"),
            ("A", None, None, *CURRENT),
        ],
    )
    assert report.fraud_report(spark, data_dir).isEmpty()
    assert to_multiset(
        report.fraud_report_all_versions(spark, data_dir).select("fio", "event_type")
    ) == to_multiset([("  ", ACCOUNT)])


def test_backfill_reads_across_midnight_and_overwrites_only_target_day(
    spark, odd_tables, empty_tables, tmp_path
):
    day = date(2025, 5, 15)
    all_rows = report.fraud_report_backfill(spark, odd_tables, str(tmp_path)).collect()
    other_day_rows = [row for row in all_rows if row.report_day != day]
    assert 0 < len(other_day_rows) < len(all_rows)
    assert to_multiset(
        report.fraud_report_backfill(spark, empty_tables, str(tmp_path), day)
    ) == to_multiset(other_day_rows)
    assert to_multiset(
        report.fraud_report_backfill(spark, odd_tables, str(tmp_path), day)
    ) == to_multiset(all_rows)
