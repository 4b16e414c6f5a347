"""Tests for warehouse adoption, data retention and partition pruning in daily reports. All rows are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import OPEN_END_TIME, to_multiset, sql, corrupt_other_partitions
from tillwatch.definitions import get_definition
from tillwatch.model import CARDS, REPORT, TRANSACTIONS
from tillwatch.operators.alerts import get_batch_transactions
from tillwatch.plans.fraud import report
from tillwatch.plans.load import lifecycle
from tillwatch.plans.load.warehouse import Warehouse
from tillwatch.sources.tables import open_tables, read_transactions_for_days
from tillwatch.storage.store import Store

TERMINALS = [
    (city, "POS", city, None, datetime(2020, 1, 1), OPEN_END_TIME, "0")
    for city in ("north", "south")
]


def may_datetime(day: int, minute: int = 0) -> datetime:
    return datetime(2025, 5, day) + timedelta(minutes=minute)


def make_transaction(
    day: int, minute: int, card="C", terminal="north", amt: int = 1, result="SUCCESS"
) -> tuple:
    return (
        10_000 * day + minute,
        may_datetime(day, minute),
        card,
        "PAYMENT",
        Decimal(amt),
        result,
        terminal,
    )


# Each day, the same card is used in two different cities five minutes apart.
CROSS_CITY_TRANSACTIONS = [
    make_transaction(day, *visit)
    for day in range(10, 20)
    for visit in [(600, "C", "north"), (605, "C", "south")]
]


@pytest.fixture
def bank(tables_of) -> str:
    cards = [
        ("C ", "A", may_datetime(1), OPEN_END_TIME, "0"),
        ("gone", "A", may_datetime(2), OPEN_END_TIME, "1"),
    ]
    return tables_of(
        fact_transactions=CROSS_CITY_TRANSACTIONS,
        dim_terminals_hist=TERMINALS,
        dim_cards_hist=cards,
    )


def test_adoption_sets_watermarks_and_daily_report_reads_only_three_partitions(
    spark, bank, tmp_path
):
    lifecycle.adopt_existing_warehouse(spark, bank, root := str(tmp_path))
    store = Store(spark, root)
    null_watermarks = dict.fromkeys(["passport_blacklist", "clients", "accounts"])
    assert Warehouse(store).marks == {
        "transactions": may_datetime(19, 605),
        "cards": may_datetime(1),
        **null_watermarks,
    }
    assert store.has(REPORT) and store.version == 1

    corrupt_other_partitions(
        store, TRANSACTIONS, [date(2025, 5, day) for day in (11, 12, 13, 18, 19)]
    )
    backfill_df = report.fraud_report_backfill(spark, root, first_day=date(2025, 5, 12))
    assert [row.event_dt for row in backfill_df.collect()] == [may_datetime(12, 600)]
    assert (
        len(
            read_transactions_for_days(
                store, [date(2025, 5, day) for day in (11, 12, 19)]
            ).collect()
        )
        == 6
    )
    assert (
        report.fraud_report_all_versions(
            spark, root, batch_time=may_datetime(19)
        ).count()
        == 1
    )

    start_time = datetime.now()
    assert [
        row[:2] for row in report.report_latest_day(spark, root, root).collect()
    ] == [(may_datetime(19, 600), may_datetime(19, 600))]
    assert (
        start_time
        <= Store(spark, root).read(REPORT).first().report_dt
        <= datetime.now()
    )


def test_adoption_is_not_published_on_control_totals_mismatch(
    spark, bank, tmp_path, monkeypatch
):
    original_replace = Store.replace
    monkeypatch.setattr(
        Store,
        "replace",
        lambda store, table, df: original_replace(store, table, df.limit(19)),
    )
    with pytest.raises(lifecycle.ControlTotalsMismatchError, match="fact_transactions"):
        lifecycle.adopt_existing_warehouse(spark, bank, str(tmp_path))
    assert Store(spark, str(tmp_path)).version == 0


def test_unpartitioned_fact_table_is_scanned_once_per_batch(spark, bank):
    batch_df = get_batch_transactions(open_tables(spark, bank), may_datetime(19))
    assert len(batch_df.collect()) == 2
    assert not any(Path(bank).name in file for file in batch_df.inputFiles())


@pytest.mark.parametrize("card", ["unknown", None])
def test_legacy_report_finds_preceding_row_outside_batch_when_needed(
    spark, tables_of, card
):
    old_rows = [
        make_transaction(1, 0, card, amt=1),
        make_transaction(2, 0, card, amt=8, result="REJECT"),
        make_transaction(3, 0, "other", amt=1),
    ]
    recent_rows = [
        make_transaction(15, 1, "X", amt=9, result="REJECT"),
        make_transaction(15, 2, "X"),
        make_transaction(15, 3, card, amt=7),
    ]
    input_dir = tables_of(
        fact_transactions=old_rows + recent_rows, dim_terminals_hist=TERMINALS
    )
    report_rows = report.fraud_report_all_versions(spark, input_dir).collect()
    assert [(row.event_dt, row.event_type) for row in report_rows] == [
        (may_datetime(15, 3), "selection amount")
    ]
    assert to_multiset(report_rows) == to_multiset(
        sql(input_dir, get_definition("fraud_report_all_versions")).fetchall()
    )


def test_archival_respects_retention_boundaries_and_is_idempotent(
    spark, tables_of, tmp_path
):
    archived_rows = {
        TRANSACTIONS: [
            make_transaction(1, 0),
            make_transaction(1, 0),
            make_transaction(15, -21),
        ],
        CARDS.history: [("C", "old", may_datetime(1), may_datetime(14), "1")],
    }
    retained_rows = {
        TRANSACTIONS: [make_transaction(15, -20), make_transaction(16, 0)],
        CARDS.history: [
            ("C", "left open", may_datetime(2), OPEN_END_TIME, "0"),
            ("C", "in force", may_datetime(15), may_datetime(16), "0"),
            ("C ", "another key", may_datetime(1), may_datetime(14, 1), "0"),
            ("C ", "too late", may_datetime(15, 1), OPEN_END_TIME, "0"),
        ],
    }
    input_dir = tables_of(
        **{
            table.name: archived_rows[table] + retained_rows[table]
            for table in archived_rows
        }
    )
    paths_per_run = []
    for _ in range(2):
        lifecycle.retire_old_warehouse_rows(spark, input_dir, str(tmp_path))
        store = Store(spark, str(tmp_path))
        paths_per_run.append(
            [
                store.paths(target)
                for table in archived_rows
                for target in (table, lifecycle.get_archive_table(table))
            ]
        )
    assert paths_per_run[0] == paths_per_run[1]
    for table in archived_rows:
        assert to_multiset(store.read(table)) == to_multiset(retained_rows[table])
        assert to_multiset(
            store.read(lifecycle.get_archive_table(table))
        ) == to_multiset(archived_rows[table])
