"""Test ties, nulls and boundary values in audit, timeline, casework and tuning jobs using hand-written fake data."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import OPEN_END_TIME, to_multiset
from tillwatch.plans.fraud import casework, detection, networks, report, tuning
from tillwatch.plans.history import audits, holders, timelines
from tillwatch.plans.insight import anomalies
from tillwatch.plans.load import facts, files, snapshots

CITIES = "different cities"
ACCOUNT = "invalid account"
GUESS = "selection amount"
CURRENT = (datetime(2020, 1, 1), OPEN_END_TIME, "0")
TERMINALS = [
    (name, "POS", name.rstrip("2"), None, *CURRENT)
    for name in ("north", "north2", "south")
]


def may_datetime(day: int, offset_seconds: int = 0) -> datetime:
    return datetime(2025, 5, day) + timedelta(seconds=offset_seconds)


def may_date(day: int) -> date:
    return may_datetime(day).date()


def client(
    client_id: int, passport=None, version=CURRENT, name=None, passport_to=None
) -> tuple:
    return client_id, name, None, None, None, passport, passport_to, None, *version


def fact(*transactions: tuple) -> list[tuple]:
    """Build transaction rows with IDs starting at 1 from (time, card[, terminal[, amount[, result]]]) tuples."""

    def make_row(
        trans_id: int,
        time: datetime,
        card: str | None,
        terminal="north",
        amt=1,
        result="SUCCESS",
    ) -> tuple:
        return trans_id, time, card, "PAYMENT", amt and Decimal(amt), result, terminal

    return [
        make_row(trans_id, *transaction)
        for trans_id, transaction in enumerate(transactions, 1)
    ]


def line(trans_id: int, time: datetime, card="C", terminal="north", amount="1") -> str:
    return f"{trans_id};{time};{amount};{card};PAYMENT;SUCCESS;{terminal}"


def make_file_rows(day: int, name: str, *lines: str) -> list[tuple]:
    return [
        (name, may_date(day), line_no, text)
        for line_no, text in enumerate(["header", *lines], 1)
    ]


def make_cardholder_tables(valid_to=None, passport_to=None) -> dict[str, list[tuple]]:
    """Build dimension tables for client 1 with passport P, account A and cards C and D."""
    return {
        "dim_terminals_hist": TERMINALS,
        "dim_cards_hist": [(card, "A", *CURRENT) for card in ("C ", "D ")],
        "dim_accounts_hist": [("A", valid_to, 1, *CURRENT)],
        "dim_clients_hist": [client(1, "P", passport_to=passport_to)],
    }


@pytest.fixture
def returns(spark, tables_of):
    def assert_job_output(job, expected: list[tuple], **tables: list[tuple]) -> None:
        assert to_multiset(job(spark, tables_of(**tables))) == to_multiset(expected)

    return assert_job_output


def test_interval_audit_allows_one_day_gap_and_flags_shared_boundary_as_overlap(
    returns,
):
    ends = {
        "sound": may_datetime(9),
        "gap": may_datetime(9, -1),
        "overlap": may_datetime(10),
        "inverted": may_datetime(1, -1),
        "twice open": OPEN_END_TIME,
    }
    history = [
        row
        for card, end in ends.items()
        for row in [
            (card, "A", may_datetime(1), end, "0"),
            (card, "A", may_datetime(10), OPEN_END_TIME, "1"),
        ]
    ]
    violations = {
        "gap": (1, 0, 1, 0),
        "overlap": (1, 0, 0, 1),
        "inverted": (1, 1, 1, 0),
        "twice open": (2, 0, 0, 1),
    }
    returns(
        audits.audit_history_intervals,
        [("cards", card, 2, *counts) for card, counts in violations.items()],
        dim_cards_hist=history,
        dim_terminals_hist=[
            (None, None, None, None, may_datetime(2), may_datetime(1), "0")
        ],
    )


def test_drift_reports_first_issue_and_uses_null_safe_equality(returns):
    history = [
        ("same", None, may_datetime(9), OPEN_END_TIME, "0"),
        ("stale", None, *CURRENT),
        ("dead", "A", may_datetime(1), OPEN_END_TIME, "1"),
    ]
    extract = [
        ("same", None, may_datetime(1)),
        ("stale", "A", may_datetime(9)),
        ("dead", "B", may_datetime(1)),
        ("missed ", "A", None),
    ]
    returns(
        audits.source_history_drift,
        [
            ("cards", "stale", "stale_values", may_datetime(9)),
            ("cards", "dead", "not_live", may_datetime(1)),
            ("cards", "missed ", "never_loaded", None),
        ],
        dim_cards_hist=history,
        bank_cards=[(*row, None, may_date(10)) for row in extract],
    )


def test_orphan_audit_counts_duplicates_and_distinguishes_unknown_from_deleted_keys(
    returns,
):
    returns(
        audits.orphan_references,
        [
            ("transaction_card", None, "null_reference", 2),
            ("transaction_card", "gone", "not_live", 2),
            ("transaction_terminal", "north ", "unknown", 2),
            ("card_account", "A", "unknown", 1),
        ],
        fact_transactions=2
        * fact(
            (may_datetime(1), "C", "north "),
            (may_datetime(1), None),
            (may_datetime(1), "gone"),
        ),
        dim_cards_hist=[
            ("C  ", "A", *CURRENT),
            ("gone", "B", may_datetime(1), OPEN_END_TIME, "1"),
        ],
        dim_terminals_hist=TERMINALS,
    )


def test_attribute_changes_detect_whitespace_and_null_differences(returns):
    returns(
        timelines.client_attribute_changes,
        [
            (1, may_datetime(2), "last_name", "Doe", "Doe "),
            (1, may_datetime(3), "passport_valid_to", None, "2025-05-09 00:00:01"),
            (1, may_datetime(3), "deleted_flg", "0", "1"),
        ],
        dim_clients_hist=[
            client(1, name="Doe"),
            client(1, version=(may_datetime(2), OPEN_END_TIME, "0"), name="Doe "),
            client(
                1,
                version=(may_datetime(3), OPEN_END_TIME, "1"),
                name="Doe ",
                passport_to=may_datetime(9, 1),
            ),
            client(2, name="Roe"),
        ],
    )


def test_ownership_timeline_splits_only_on_owner_change_or_card_deletion(returns):
    returns(
        timelines.card_ownership_timeline,
        [
            ("C ", may_datetime(1), may_datetime(2), "A", None),
            ("C ", may_datetime(2), may_datetime(5), "A", 1),
            ("C ", may_datetime(7), None, "A", 2),
        ],
        dim_cards_hist=[
            ("C ", "A", may_datetime(day), OPEN_END_TIME, flag)
            for day, flag in [(1, "0"), (3, "0"), (5, "1"), (7, "0")]
        ],
        dim_accounts_hist=[
            ("A", None, owner, may_datetime(day), OPEN_END_TIME, "0")
            for day, owner in [(2, 1), (4, 1), (7, 2)]
        ],
    )


def test_live_key_counts_handle_multiple_changes_per_day(returns):
    versions = [
        (may_datetime(1), "1"),
        (may_datetime(2), "0"),
        (may_datetime(2, 1), "0"),
        (may_datetime(2, 2), "1"),
        (may_datetime(2, 3), "1"),
        (may_datetime(4), "0"),
    ]
    returns(
        timelines.daily_live_key_counts,
        [
            ("cards", may_date(1), 0, 0, 0, 0),
            ("cards", may_date(2), 1, 1, 1, 0),
            ("cards", may_date(4), 1, 0, 0, 1),
        ],
        dim_cards_hist=[
            ("C", "A", start, OPEN_END_TIME, flag) for start, flag in versions
        ],
    )


def test_current_card_holders_use_latest_open_version_and_break_ties_by_smallest_value(
    returns,
):
    returns(
        holders.current_card_holders,
        [
            ("C", "A", None, 1, "Doe  ", "P", None, None, may_datetime(1)),
            ("D", None, None, None, "  ", *[None] * 4),
        ],
        dim_cards_hist=[
            ("C", "0", *CURRENT),
            ("C  ", "B", may_datetime(1), OPEN_END_TIME, "0"),
            ("C ", "A", may_datetime(1), OPEN_END_TIME, "0"),
            ("D", None, *CURRENT),
        ],
        dim_accounts_hist=[("A", None, 1, *CURRENT)],
        dim_clients_hist=[client(1, "P", name="Doe")],
        fact_blacklist=[
            ("P", may_datetime(2)),
            ("P", may_datetime(1)),
            (None, may_datetime(1)),
        ],
    )


def test_expiry_window_includes_batch_time_and_excludes_thirty_day_boundary(returns):
    returns(
        holders.expiring_documents,
        [
            ("C", "account", may_datetime(30), 1, None, 1, may_datetime(3)),
            ("D", "account", may_datetime(30), 1, None, 0, None),
        ],
        fact_transactions=2 * fact((may_datetime(3), "C")),
        **make_cardholder_tables(
            valid_to=may_datetime(30), passport_to=may_datetime(30) + timedelta(days=30)
        ),
    )


def test_daily_summary_groups_null_city_separately_and_always_includes_total(returns):
    totals = (2, 1, Decimal(5))
    returns(
        casework.fraud_daily_summary,
        [
            ("city", may_date(2), ACCOUNT, "north", 1, 1, Decimal(5)),
            ("city", may_date(2), ACCOUNT, None, 1, 1, Decimal(0)),
            ("rule", may_date(2), ACCOUNT, None, *totals),
            ("day", may_date(2), None, None, *totals),
            ("total", None, None, None, *totals),
        ],
        fact_transactions=2
        * fact(
            (may_datetime(1, 9), "C"),
            (may_datetime(2), "C", "north", 5),
            (may_datetime(2), "D", "nowhere", None),
        ),
        **make_cardholder_tables(valid_to=may_datetime(1)),
    )
    returns(
        casework.fraud_daily_summary, [("total", None, None, None, 0, 0, Decimal(0))]
    )


def test_new_case_opens_exactly_one_day_after_last_alert(returns):
    returns(
        casework.client_fraud_cases,
        [
            (
                1,
                1,
                may_datetime(2),
                may_datetime(3, -1),
                3,
                2,
                Decimal(3),
                f"{CITIES},{ACCOUNT}",
            ),
            (1, 2, may_datetime(4, -1), may_datetime(4, -1), 1, 1, Decimal(0), ACCOUNT),
        ],
        fact_transactions=fact(
            (may_datetime(2), "C"),
            (may_datetime(2), "C", "south"),
            (may_datetime(3, -1), "D"),
            (may_datetime(4, -1), "D", "north", None),
        ),
        **make_cardholder_tables(valid_to=may_datetime(1)),
    )


def test_tied_terminals_rank_by_name(returns):
    returns(
        casework.riskiest_terminals,
        [("north", 1, "north", 2, 1, 1, 0.5), ("north", 2, "north2", 1, 1, 1, 1.0)],
        fact_transactions=fact(
            (may_datetime(2), "C", "north2"),
            (may_datetime(3), "C"),
            (may_datetime(3), "X"),
            (may_datetime(4), "X", "south"),
            (may_datetime(5), "C", None),
        ),
        **make_cardholder_tables(valid_to=may_datetime(1)),
    )


def test_lookback_finds_former_holders_of_newly_blacklisted_passports(returns):
    clients = [
        client(1, "P"),
        client(2, "P", (may_datetime(1), may_datetime(2), "0")),
        client(2, "old", (may_datetime(3), OPEN_END_TIME, "0")),
    ]
    returns(
        casework.blacklist_lookback,
        [
            ("P", 1, may_date(30), True, 2, Decimal(5), may_datetime(3)),
            ("P", 2, may_date(30), False, 0, Decimal(0), None),
        ],
        fact_transactions=2
        * fact(
            (may_datetime(2), "C", "north", 5),
            (may_datetime(3), "D", "north", 7, "success"),
        ),
        blacklist_files=[
            (may_date(31), 1, None, "P"),
            (may_date(30), 1, None, "P"),
            (may_date(30), 2, may_datetime(9), "old"),
            (may_date(30), 3, may_datetime(9), None),
        ],
        fact_blacklist=[("old", may_datetime(1))],
        **make_cardholder_tables() | {"dim_clients_hist": clients},
    )


def test_rule_overlap_flags_default_to_false_instead_of_null(returns):
    returns(
        tuning.fraud_rule_overlap,
        [
            (True, True, True, False, 1, 1, 1),
            (False, True, True, False, 1, 1, 1),
            (False, False, False, False, 1, 0, 0),
        ],
        fact_transactions=2
        * fact(
            (may_datetime(2), "C"),
            (may_datetime(2), "C", "south"),
            (may_datetime(2), None, None, None),
        ),
        **make_cardholder_tables(valid_to=may_datetime(1), passport_to=may_datetime(1)),
    )


def test_sweep_thresholds_are_exclusive(returns):
    amount_guesses = [
        (may_datetime(3), "D", "north", 9, "REJECT"),
        (may_datetime(3, 1), "D", "north", 8, "REJECT"),
        (may_datetime(3, 3599), "D"),
    ]
    min_threshold = {CITIES: 20, GUESS: 60}
    returns(
        tuning.rule_threshold_sweep,
        [
            (rule, threshold, *[int(threshold >= min_threshold[rule])] * 2)
            for rule in min_threshold
            for threshold in tuning.SWEEP_MINUTES
        ],
        fact_transactions=fact(
            (may_datetime(2), "C"),
            (may_datetime(2, 600), "C", "south"),
            *amount_guesses,
        ),
        dim_terminals_hist=TERMINALS,
    )


def test_alert_corrections_apply_late_transactions_and_ignore_duplicates(returns):
    lines = [
        line(11, may_datetime(2, 5)),
        line(12, may_datetime(30, 1), "D", "south"),
        line(1, may_datetime(9, 1), "E", "south"),
        line(13, may_datetime(9, 3600), "E", "south"),
    ]
    returns(
        tuning.late_alert_corrections,
        [
            (1, CITIES, "C", may_datetime(2), "withdrawn"),
            (3, CITIES, "D", may_datetime(30, -1), "added"),
        ],
        fact_transactions=fact(
            (may_datetime(2), "C"),
            (may_datetime(2, 9), "C", "south"),
            (may_datetime(30, -1), "D"),
            (may_datetime(9), "E"),
        ),
        transaction_files=make_file_rows(30, "late", *lines),
        dim_terminals_hist=TERMINALS,
    )


def test_snapshot_guard_allows_exactly_five_percent_missing_and_rejects_absent_snapshots(
    returns,
):
    absent_snapshots = [
        (entity, may_date(day), 0, 0, 0, 0, 0, 0, False)
        for entity in ("clients", "accounts", "cards")
        for day in (1, 2)
    ]
    ids_by_day = {
        1: [*map(str, range(19)), "0", None, "new"],
        2: list(map(str, range(18))),
    }
    returns(
        snapshots.guard_snapshots,
        [
            ("terminals", may_date(1), 22, 1, 20, 20, 1, 1, True),
            ("terminals", may_date(2), 18, 0, 18, 20, 2, 0, False),
            *absent_snapshots,
        ],
        dim_terminals_hist=[
            (str(number), None, None, None, *CURRENT) for number in range(20)
        ],
        terminal_files=[
            (may_date(day), row_no, terminal_id, None, None, None)
            for day in ids_by_day
            for row_no, terminal_id in enumerate(ids_by_day[day])
        ],
    )


def test_blacklist_entry_exactly_at_watermark_is_reported_as_missed(returns):
    entries = {
        30: [
            ("A", may_datetime(9)),
            ("B", may_datetime(9)),
            ("C", may_datetime(20)),
            (None, None),
        ],
        31: [("A", may_datetime(9)), ("D", may_datetime(20)), ("E", None)],
    }
    returns(
        files.read_blacklist_files,
        [
            ("A", may_datetime(9), may_date(30), may_date(31), False, "loaded"),
            ("B", may_datetime(9), may_date(30), may_date(30), True, "missed"),
            ("C", may_datetime(20), may_date(30), may_date(30), True, "new"),
            (None, None, may_date(30), may_date(30), True, "no_passport"),
            ("D", may_datetime(20), may_date(31), may_date(31), False, "missed"),
            ("E", None, may_date(31), may_date(31), False, "no_date"),
        ],
        blacklist_files=[
            (may_date(day), row_no, *entry[::-1])
            for day in entries
            for row_no, entry in enumerate(entries[day], 1)
        ],
        fact_blacklist=[("A", may_datetime(9))],
    )


def test_recovers_only_complete_entries_from_latest_blacklist_without_duplicates(
    returns,
):
    entries = [
        (30, may_datetime(1), "withdrawn"),
        *[(31, may_datetime(9), "at the mark")] * 2,
        (31, may_datetime(9), "A"),
        (31, None, "undated"),
    ]
    returns(
        facts.recover_missed_blacklist_entries,
        [("A", may_datetime(9), None), ("at the mark", may_datetime(9), may_date(31))],
        blacklist_files=[
            (may_date(day), row_no, *entry)
            for row_no, (day, *entry) in enumerate(entries)
        ],
        fact_blacklist=[("A", may_datetime(9))],
    )


def test_reconciliation_orders_by_date_then_name_and_includes_header_only_files(
    returns,
):
    returns(
        files.reconcile_files_with_fact,
        [
            ("b", 4, 1, 1, 2, 1, Decimal("2.5")),
            ("a", 1, 0, 1, 0, 0, 0),
            ("only a header", 0, 0, 0, 0, 0, 0),
        ],
        transaction_files=[
            *make_file_rows(
                30,
                "b",
                line(1, may_datetime(30)),
                line(2, may_datetime(30), amount="2,5"),
                line(3, may_datetime(30, -1), amount=""),
                "",
            ),
            *make_file_rows(31, "a", line(2, may_datetime(31))),
            *make_file_rows(31, "only a header"),
        ],
        fact_transactions=fact((may_datetime(1), "C")),
    )


def test_card_level_profile_requires_ten_successful_transactions(returns):
    baseline_transactions = [
        *[(may_datetime(1), "ten", "north", 100)] * 10,
        *[(may_datetime(23, -1), "nine", "north", 100)] * 9,
        (may_datetime(1), "nine", "north", 5, "REJECT"),
    ]
    returns(
        anomalies.score_unusual_amounts,
        [
            (1, "ten", 200, "card", 100.0, math.log(2) / 0.1),
            (2, "nine", 100, "global", 100.0, 0.0),
        ],
        fact_transactions=fact(
            (may_datetime(23), "ten", "north", 200, None),
            (may_datetime(23), "nine", "north", 100),
            (may_datetime(24), "ten", "north", -1),
            *baseline_transactions,
        ),
    )


def test_risk_propagates_only_to_terminals_connected_to_suspect_cards(returns):
    amount_guesses = [
        (may_datetime(1), "C", "north", 9, "REJECT"),
        (may_datetime(1, 1), "C", "north", 8, "REJECT"),
        (may_datetime(1, 2), "C", "south"),
    ]
    expected_risk = sum(0.15 * 0.85**steps for steps in (1, 3, 5, 7, 9)) / 2
    returns(
        networks.terminal_risk_propagation,
        [
            ("north", 1, 1, expected_risk),
            ("south", 1, 1, expected_risk),
            ("apart", 1, 0, 0.0),
        ],
        fact_transactions=fact(
            *amount_guesses,
            (may_datetime(2), "D", "apart"),
            (may_datetime(2), None, "north"),
            (may_datetime(3), "C", None),
        ),
    )


def test_card_is_treated_as_deleted_from_tombstone_until_reactivation(returns):
    returns(
        detection.use_of_deleted_cards,
        [(2, may_datetime(5), "C", "north", 1, "SUCCESS", may_datetime(5))],
        fact_transactions=2
        * fact(
            (may_datetime(5, -1), "C"),
            (may_datetime(5), "C"),
            (may_datetime(7), "C"),
            (may_datetime(6), "unknown"),
        ),
        dim_cards_hist=[
            ("C ", "A", may_datetime(day), OPEN_END_TIME, flag)
            for day, flag in [(1, "0"), (5, "1"), (7, "0")]
        ],
    )


def test_historical_versions_raise_and_duplicate_alerts_only_in_legacy_report(returns):
    accounts = [
        ("A", may_datetime(1), 1, may_datetime(1), may_datetime(2), "0"),
        ("A", None, 1, may_datetime(3), OPEN_END_TIME, "0"),
    ]
    returns(
        report.compare_with_legacy_report,
        [(may_date(15), CITIES, 1, 1, 0, 0), (may_date(15), ACCOUNT, 0, 2, 0, 2)],
        fact_transactions=fact(
            (may_datetime(15, -1), "D"),
            (may_datetime(15), "C"),
            (may_datetime(15, 1), "C", "south"),
        ),
        **make_cardholder_tables() | {"dim_accounts_hist": accounts},
    )
