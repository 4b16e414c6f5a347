"""Tests for single-table incremental loads: SCD2 edge cases and idempotent reruns."""

from datetime import date, datetime, time

import pytest

from tests.odd_bank import DAYS, generate_edge_case_tables
from tests.support import OPEN_END_TIME, to_multiset, sql
from tillwatch.definitions import get_definition
from tillwatch.model import ACCOUNTS, CARDS, CLIENTS, WAREHOUSE_TABLES
from tillwatch.operators.keyed import filter_latest_snapshot
from tillwatch.operators.versions import detect_drift, rename_to_warehouse_columns
from tillwatch.plans.history.upkeep import correct_history_drift
from tillwatch.plans.load import facts, histories, increments, turnover
from tillwatch.plans.load.warehouse import Warehouse
from tillwatch.sources.tables import open_tables
from tillwatch.storage.store import Store

OLD = datetime(2020, 1, 1)
MARK = datetime(2025, 5, 1, 12)
FIRST = date(2025, 5, 10)
SECOND = date(2025, 5, 11)


def may_datetime(day: int, hour: int = 0) -> datetime:
    return datetime(2025, 5, day, hour)


def test_history_load_handles_updates_deletes_and_reinserts(spark, tables_of, tmp_path):
    existing_cards = ["changed", "at the mark", "gone", "returns", "returns unchanged"]
    input_dir = tables_of(
        dim_cards_hist=[
            (card, "old", MARK if card == "gone" else OLD, OPEN_END_TIME, "0")
            for card in existing_cards
        ],
        bank_cards=[
            *(
                ("changed", "new", OLD, may_datetime(10, 9), day)
                for day in (FIRST, SECOND)
            ),
            *(("at the mark", "new", OLD, MARK, day) for day in (FIRST, SECOND)),
            ("timeless", "new", None, None, SECOND),
            ("returns", "new", OLD, may_datetime(11, 7), SECOND),
            ("returns unchanged", "old", OLD, None, SECOND),
        ],
    )
    assert to_multiset(
        histories.load_card_history(spark, input_dir, str(tmp_path))
    ) == to_multiset(
        [
            ("changed", "old", OLD, may_datetime(9, 9), "0"),
            ("changed", "new", may_datetime(10, 9), OPEN_END_TIME, "0"),
            ("at the mark", "old", OLD, OPEN_END_TIME, "0"),
            ("gone", "old", MARK, may_datetime(9), "0"),
            ("gone", "old", may_datetime(10), OPEN_END_TIME, "1"),
            ("returns", "old", OLD, may_datetime(9), "0"),
            ("returns", "old", may_datetime(10), may_datetime(10, 7), "1"),
            ("returns", "new", may_datetime(11, 7), OPEN_END_TIME, "0"),
            ("returns unchanged", "old", OLD, may_datetime(9), "0"),
            ("returns unchanged", "old", may_datetime(10), OPEN_END_TIME, "1"),
        ]
    )
    assert Warehouse(Store(spark, str(tmp_path))).marks == {
        "cards": may_datetime(11, 7)
    }


def test_single_table_load_into_full_warehouse_is_rejected(spark, odd_tables, tmp_path):
    Warehouse.starting_empty(spark, WAREHOUSE_TABLES, str(tmp_path))
    with pytest.raises(ValueError, match="is loaded as"):
        histories.load_card_history(spark, odd_tables, str(tmp_path))
    assert Store(spark, str(tmp_path)).version == 1


def test_history_without_watermark_loads_no_rows(spark, tables_of):
    assert histories.load_card_history(
        spark, tables_of(bank_cards=[("card", "a", OLD, None, FIRST)])
    ).isEmpty()


def test_terminal_load_inserts_new_ids_and_ignores_updates_and_empty_snapshots(
    spark, tables_of
):
    existing_row = ("moved", "ATM", "north", None, OLD, OPEN_END_TIME, "0")
    input_dir = tables_of(
        dim_terminals_hist=[existing_row],
        terminal_files=[
            (FIRST, 1, "moved", "ATM", "south", None),
            (FIRST, 2, "new", "POS", "south", None),
            (SECOND, 1, None, "POS", "south", None),
        ],
    )
    inserted_row = ("new", "POS", "south", None, may_datetime(11), OPEN_END_TIME, "0")
    assert to_multiset(
        histories.load_terminal_history(spark, input_dir)
    ) == to_multiset([existing_row, inserted_row])


def test_legacy_delete_sets_same_end_date_on_all_versions_of_key(spark, tables_of):
    input_dir = tables_of(
        dim_accounts_hist=[
            ("gone", None, 1, OLD, may_datetime(1), "0"),
            ("gone", None, 2, may_datetime(2), OPEN_END_TIME, "0"),
        ],
        bank_accounts=[("other", None, 3, OLD, None, FIRST)],
    )
    history_df = histories.close_deleted_all_versions(
        spark, input_dir, dimension=ACCOUNTS
    )
    assert to_multiset(history_df.drop("account_num", "valid_to")) == to_multiset(
        [
            (1, OLD, may_datetime(9), "0"),
            (2, may_datetime(2), may_datetime(9), "0"),
            (2, may_datetime(10), may_datetime(9), "1"),
        ]
    )


@pytest.mark.parametrize(
    "dimension", [CLIENTS, CARDS], ids=lambda dimension: dimension.entity
)
def test_no_drift_remains_after_correction(spark, odd_tables, dimension):
    history_df = correct_history_drift(spark, odd_tables, dimension=dimension)
    snapshots_df = rename_to_warehouse_columns(
        open_tables(spark, odd_tables).read(dimension.snapshots)
    )
    assert detect_drift(
        filter_latest_snapshot(snapshots_df, "snapshot_date"), history_df, dimension
    ).isEmpty()


def test_key_deleted_after_drift_correction_stays_deleted(spark, tables_of, tmp_path):
    history_rows = [
        (account, None, 1, MARK, OPEN_END_TIME, "0")
        for account in ("drifted", "steady")
    ]
    snapshot_rows = [
        ("drifted", None, 2, OLD, None, FIRST),
        *(("steady", None, 1, OLD, None, day) for day in (FIRST, SECOND)),
    ]
    correct_history_drift(
        spark,
        tables_of(dim_accounts_hist=history_rows, bank_accounts=snapshot_rows[:2]),
        str(tmp_path),
    )
    history_df = histories.load_account_history(
        spark, tables_of(bank_accounts=snapshot_rows), str(tmp_path)
    )
    versions = (
        history_df.where("account_num = 'drifted'")
        .select("effective_from", "client", "deleted_flg")
        .collect()
    )
    assert sorted(versions) == [
        (MARK, 1, "0"),
        (datetime.combine(FIRST, time.max), 2, "0"),
        (may_datetime(11), 2, "1"),
    ]


def test_day_with_only_invalid_lines_stages_no_rows_and_keeps_watermark(
    spark, tables_of
):
    # The second day's only line is intentionally malformed.
    line_by_day = {
        FIRST: "1;2025-05-10 09:00:00;1;C;PAYMENT;SUCCESS;T",
        SECOND: "2;2025-05-11 09:00:00;1.5;C;PAYMENT;SUCCESS;T",
    }
    file_rows = [
        (str(day), day, line_no, text)
        for day in line_by_day
        for line_no, text in enumerate(["header", line_by_day[day]], 1)
    ]
    assert to_multiset(
        increments.advance_watermarks(spark, tables_of(transaction_files=file_rows))
    ) == to_multiset(
        [
            ("transactions", FIRST, None, 1, may_datetime(10, 9)),
            ("transactions", SECOND, may_datetime(10, 9), 0, may_datetime(10, 9)),
        ]
    )


def test_day_with_missing_snapshot_does_not_publish_or_advance_watermarks(
    spark, tables_of, tmp_path
):
    input_dir = tables_of(
        bank_cards=[("card", "account", OLD, None, day) for day in (FIRST, SECOND)],
        bank_accounts=[("account", None, 1, OLD, None, SECOND)],
        bank_clients=[(1, *[None] * 7, OLD, None, SECOND)],
    )
    key_by_entity = {"clients": "1", "accounts": "account", "cards": "card"}
    extracted_df = increments.extract_source_database(spark, input_dir, str(tmp_path))
    assert to_multiset(extracted_df) == to_multiset(
        (entity, SECOND, key, OLD, True) for entity, key in key_by_entity.items()
    )
    assert Store(spark, str(tmp_path)).version == 2


def test_final_watermarks_are_stored_for_all_five_sources(spark, odd_tables, tmp_path):
    daily_watermarks = sorted(
        increments.advance_watermarks(spark, odd_tables, str(tmp_path)).collect()
    )
    stored_watermarks = Warehouse(Store(spark, str(tmp_path))).marks
    assert stored_watermarks == {row.source: row.new_mark for row in daily_watermarks}
    assert len(stored_watermarks) == 5


@pytest.mark.parametrize(
    "job",
    [
        facts.load_transaction_fact,
        facts.load_blacklist_fact,
        facts.upsert_transaction_fact,
        histories.load_account_history,
        turnover.refresh_daily_turnover,
    ],
)
def test_rerun_resumes_from_stored_table_without_reloading_days(
    spark, tables_of, odd_tables, tmp_path, job
):
    without_last_day = {
        name: [row for row in rows if DAYS[-1] not in row]
        for name, rows in generate_edge_case_tables(0).items()
    }
    job(spark, tables_of(**without_last_day), str(tmp_path))
    assert to_multiset(job(spark, odd_tables, str(tmp_path))) == to_multiset(
        sql(odd_tables, get_definition(job.__name__)).fetchall()
    )
