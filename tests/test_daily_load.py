"""End-to-end tests for the daily load: output tables, per-day atomicity and recovery."""

from datetime import date, datetime
from pathlib import Path

import pytest

from tests.naive_warehouse import naive_load
from tests.odd_bank import DAYS, generate_edge_case_tables
from tests.support import OPEN_END_TIME, to_multiset, sql, write_workbook
from tillwatch.definitions import get_definition
from tillwatch.model import CARDS, REPORT, TRANSACTIONS, WAREHOUSE_TABLES
from tillwatch.plans.fraud.report import BATCH_TIME, REPORT_TIME
from tillwatch.plans.load import daily
from tillwatch.plans.load.daily import DAILY_REPORT, DailyLoad, Step
from tillwatch.plans.load.warehouse import Warehouse
from tillwatch.sources.inbox import Inbox
from tillwatch.sources.lines import HEADER, QUARANTINE
from tillwatch.sources.operational import ExtractSource
from tillwatch.sources.tables import open_tables
from tillwatch.storage.store import Store

LONG_AGO = datetime(2020, 1, 1)


def read_warehouse_tables(spark, root) -> dict:
    store = Store(spark, str(root))
    report_df = store.read(DAILY_REPORT).select("file_date", *REPORT.columns)
    return {
        table.name: to_multiset(store.read(table)) for table in WAREHOUSE_TABLES
    } | {REPORT.name: to_multiset(report_df)}


def to_multisets(tables: dict) -> dict:
    return {name: to_multiset(rows) for name, rows in tables.items()}


def summarize_tables(tables: dict) -> list[tuple]:
    def summarize_table(name: str, rows: list[tuple]) -> tuple:
        is_history = name.startswith("dim_")
        active_count = (
            sum(row[-2:] == (OPEN_END_TIME, "0") for row in rows)
            if is_history
            else None
        )
        return (
            name,
            len(rows),
            active_count,
            max((row[-3 if is_history else 1] for row in rows), default=None),
        )

    return [summarize_table(*table) for table in tables.items()]


def test_daily_load_matches_naive_load_and_is_idempotent(spark, small_tables, tmp_path):
    expected = naive_load(small_tables, REPORT_TIME)
    for _ in range(2):
        report_df = daily.daily_warehouse_load(spark, small_tables, str(tmp_path))
        assert to_multiset(report_df) == to_multiset(expected[REPORT.name])
    assert {row[0] for row in expected[REPORT.name]} == set(DAYS)
    assert read_warehouse_tables(spark, tmp_path) == to_multisets(expected)


def test_twice_interrupted_load_matches_naive_load_on_edge_case_data(
    strained, odd_tables, tmp_path
):
    expected = naive_load(odd_tables, REPORT_TIME)
    assert to_multiset(
        daily.restart_interrupted_load(strained, odd_tables, str(tmp_path))
    ) == to_multiset(summarize_tables(expected))
    assert read_warehouse_tables(strained, tmp_path) == to_multisets(expected)


def test_initial_load_runs_full_load_on_first_complete_day(spark, tables_of, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    tables["bank_cards"] = [row for row in tables["bank_cards"] if row[-1] != DAYS[0]]
    tables["blacklist_files"] = [
        row for row in tables["blacklist_files"] if row[0] != DAYS[1]
    ]
    data_dir = tables_of(**tables)
    expected = naive_load(data_dir, REPORT_TIME, from_nothing=True)
    assert to_multiset(
        daily.initial_warehouse_load(spark, data_dir, str(tmp_path))
    ) == to_multiset(summarize_tables(expected))
    assert read_warehouse_tables(spark, tmp_path) == to_multisets(expected)


def test_legacy_load_closes_and_reports_all_versions(
    spark, odd_tables, tables_of, tmp_path
):
    report_df = daily.legacy_warehouse_load(spark, odd_tables, str(tmp_path))
    expected = naive_load(odd_tables, REPORT_TIME, legacy_deletes=True)
    actual = read_warehouse_tables(spark, tmp_path)
    del expected[REPORT.name], actual[REPORT.name]
    assert actual == to_multisets(expected)

    last_day_filter = f"file_date = '{DAYS[-1]}'"
    batch_query = f"SELECT batch_ts FROM ({get_definition('archive_processed_files')}) WHERE {last_day_filter}"
    (batch_time,) = sql(odd_tables, batch_query).fetchone()
    report_query = get_definition("fraud_report_all_versions").replace(
        str(BATCH_TIME.date()), str(batch_time)
    )
    assert to_multiset(
        report_df.where(last_day_filter).drop("file_date")
    ) == to_multiset(sql(tables_of(**expected), report_query).fetchall())


def test_late_arriving_files_produce_same_report_as_on_time_load(
    spark, tables_of, tmp_path
):
    tables = generate_edge_case_tables(seed=0)
    # Synthetic transactions. On day one, a late one falls between two in different cities. Day two has a single file.
    first_day, second_day = DAYS[:2]
    injected = [
        (first_day, "000", 0, "north"),
        (first_day, "000", 20, "south"),
        (first_day, "999", 10, "north"),
    ]
    injected += [(second_day, "999", 0, "north"), (second_day, "999", 20, "south")]
    lines = [line for line in tables["transaction_files"] if line[1] == first_day] + [
        (
            f"transactions_{day:%d%m%Y}_{suffix}.csv",
            day,
            number,
            f"{number};{day} 12:{minute:02}:00;1;X;;;{terminal}",
        )
        for number, (day, suffix, minute, terminal) in enumerate(injected, 10**6)
    ]
    cities = list(enumerate(["north", "south"], 10**6))
    tables["terminal_files"] += [
        (day, row_no, city, "POS", city, None)
        for day in DAYS
        for row_no, city in cities
    ]
    on_time_lines = [line for line in lines if "_999" not in line[0]]
    data_dir = tables_of(**tables | {"transaction_files": lines})

    expected_tables = naive_load(data_dir, REPORT_TIME)
    before = to_multiset(
        naive_load(
            tables_of(**tables | {"transaction_files": on_time_lines}), REPORT_TIME
        )[REPORT.name]
    )
    after = to_multiset(expected_tables[REPORT.name])
    expected = {
        "kept": before & after,
        "added": after - before,
        "withdrawn": before - after,
    }
    assert all(expected.values())
    for _ in range(2):
        actual = daily.load_late_deliveries(spark, data_dir, str(tmp_path)).collect()
        assert {
            status: to_multiset(row[:-1] for row in actual if row.status == status)
            for status in expected
        } == expected
    assert read_warehouse_tables(spark, tmp_path) == to_multisets(expected_tables)


class FakeBank:
    """A fake bank with one client and two cards. Tests deliver its files to the inbox explicitly."""

    def __init__(self, spark, tables_of, base_dir: Path):
        self.spark = spark
        self.inbox = base_dir / "inbox"
        self.root = str(base_dir / "warehouse")
        self.inbox.mkdir()
        client = (1, "Last", "First", None, None, "P1", None, "+0", LONG_AGO, None)
        extracts_dir = tables_of(
            bank_clients=[(*client, day) for day in DAYS],
            bank_accounts=[("A", None, 1, LONG_AGO, None, day) for day in DAYS],
            bank_cards=[("C ", "A", LONG_AGO, None, day) for day in DAYS]
            + [("D ", "A", LONG_AGO, None, DAYS[0])],
        )
        self.source = ExtractSource(open_tables(spark, extracts_dir))
        Warehouse.starting_empty(spark, WAREHOUSE_TABLES, self.root)

    def deliver(
        self, day: date, *lines: str, number: int = 0, terminals=("T1",)
    ) -> None:
        (self.inbox / f"transactions_{day:%d%m%Y}_{number}.csv").write_text(
            "\n".join([HEADER, *lines])
        )
        if terminals:
            sheet = [
                ["id", "type", "city", "address"],
                *([terminal, "ATM", "X", "Y"] for terminal in terminals),
            ]
            write_workbook(self.inbox / f"terminals_{day:%d%m%Y}.xlsx", sheet)

    def load(self, **options) -> DailyLoad:
        return DailyLoad(
            self.spark,
            self.root,
            Inbox(self.spark, str(self.inbox)),
            self.source,
            **options,
        )

    def published(self) -> Warehouse:
        return Warehouse(Store(self.spark, self.root))

    def waiting(self) -> set[str]:
        return {path.name for path in self.inbox.glob("*.*")}


@pytest.fixture
def branch(spark, tables_of, tmp_path) -> FakeBank:
    return FakeBank(spark, tables_of, tmp_path)


def test_day_is_published_atomically_before_files_are_archived(branch):
    branch.deliver(
        DAYS[0], "1;2025-05-30 08:00:00;10,5;C;PAYMENT;SUCCESS;T1", "broken on purpose"
    )
    write_workbook(
        branch.inbox / "passport_blacklist_30052025.xlsx",
        [["date", "passport"], [45807, "P1"]],
    )
    delivered_files = branch.waiting()

    assert next(branch.load().steps()) == (DAYS[0], Step.FACTS_WRITTEN)
    assert branch.published().store.read(TRANSACTIONS).isEmpty()
    assert set(branch.published().marks.values()) == {None}

    start_time = datetime.now()
    assert (DAYS[0], Step.PUBLISHED) in branch.load().steps()
    assert branch.waiting() == delivered_files
    assert list(branch.load().steps()) == [(DAYS[0], Step.ARCHIVED)]
    assert {path.name for path in (branch.inbox / "archive").iterdir()} == {
        f"{name}.backup" for name in delivered_files
    }
    assert not branch.waiting()

    warehouse = branch.published()
    assert warehouse.marks == {
        "transactions": datetime(2025, 5, 30, 8),
        "passport_blacklist": datetime(2025, 5, 30),
        **dict.fromkeys(["clients", "accounts", "cards"], LONG_AGO),
    }
    assert warehouse.store.read(TRANSACTIONS).count() == 1
    assert to_multiset(
        warehouse.store.read(QUARANTINE).select("line_no", "reason")
    ) == to_multiset([(3, "field_count")])
    (alert,) = warehouse.store.read(REPORT).collect()
    assert alert[:5] == (
        datetime(2025, 5, 30, 8),
        "P1",
        "Last First ",
        "+0",
        "invalid passport",
    )
    assert start_time <= alert.report_dt <= datetime.now()


def test_incomplete_days_stay_pending_and_commit_nothing(branch):
    branch.deliver(DAYS[0], "1;2025-05-29 08:00:00;1;C;PAYMENT;SUCCESS;T1")
    branch.deliver(
        DAYS[1], "2;2025-05-31 08:00:00;1;C;PAYMENT;SUCCESS;T1", terminals=[None]
    )
    branch.deliver(date(2025, 6, 2), "3;2025-06-02 08:00:00;1;C;PAYMENT;SUCCESS;T1")
    delivered_files = branch.waiting()
    assert [stage for _, stage in branch.load().steps()] == [Step.INCOMPLETE] * 3
    assert branch.waiting() == delivered_files
    assert branch.published().store.version == 1


def test_late_files_preserve_history_and_watermarks_and_partial_snapshot_can_be_deferred(
    branch,
):
    branch.deliver(DAYS[0], "1;2025-05-30 08:00:00;1;C;PAYMENT;SUCCESS;T1")
    branch.load().run()
    watermarks = branch.published().marks

    branch.deliver(
        DAYS[0], "2;2025-05-30 07:00:00;1;C;PAYMENT;SUCCESS;T1", number=1, terminals=[]
    )
    branch.deliver(DAYS[1], "3;2025-05-31 08:00:00;1;C;PAYMENT;SUCCESS;T1")
    assert dict(branch.load(max_missing_share=0.4).steps()) == {
        DAYS[0]: Step.ARCHIVED,
        DAYS[1]: Step.INCOMPLETE,
    }
    warehouse = branch.published()
    assert to_multiset(
        warehouse.store.read(TRANSACTIONS).select("trans_id")
    ) == to_multiset([(1,), (2,)])
    assert to_multiset(
        warehouse.store.read(CARDS.history).select("deleted_flg")
    ) == to_multiset([("0",), ("0",)])
    assert warehouse.marks == watermarks

    branch.load().run()
    branch.deliver(
        DAYS[0], "4;2025-05-30 09:00:00;1;C;PAYMENT;SUCCESS;T1", number=2, terminals=[]
    )
    write_workbook(
        branch.inbox / "passport_blacklist_30052025.xlsx",
        [["date", "passport"], [45807, "P1"]],
    )
    stages = [stage for _, stage in branch.load().steps()]
    assert stages == [
        Step.PUBLISHED,
        Step.NEEDS_BACKFILL,
        Step.LIST_TOO_LATE,
        Step.ARCHIVED,
    ]
    assert branch.waiting() == {"passport_blacklist_30052025.xlsx"}
    assert {feed for feed, *_ in branch.published().ledger(DAYS)} == {
        "transactions",
        "terminals",
    }
    assert branch.published().marks["transactions"] == datetime(2025, 5, 31, 8)
