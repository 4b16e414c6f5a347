"""Streaming tests with hand-written batches: late data, duplicates after a restart, failures and batch replay."""

import os
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import OPEN_END_TIME, to_multiset, make_df, corrupt_other_partitions
from tillwatch.model import ACCOUNTS, BLACKLIST, TRANSACTIONS, WAREHOUSE_TABLES, Table
from tillwatch.plans.load.warehouse import Warehouse
from tillwatch.sources.lines import QUARANTINE
from tillwatch.sources.tables import open_tables
from tillwatch.storage.store import Store
from tillwatch.streaming import aggregates, alerts, ingest, versioning
from tillwatch.streaming.runner import run_available, watch

MIDNIGHT = datetime(2025, 5, 2)


def at(minutes: int) -> datetime:
    return MIDNIGHT + timedelta(minutes=minutes)


def operation(
    minutes: int, result: str = "SUCCESS", amt: int = 1, terminal: str = "north"
) -> tuple:
    """Build a transaction row for the single test card, using the minute offset as its ID."""
    return minutes, at(minutes), "card", "PAYMENT", Decimal(amt), result, terminal


class StreamHarness:
    """Writes rows to a landing directory and runs the stream until all available input is processed."""

    def __init__(self, spark, base_dir: Path, table: Table):
        self.spark = spark
        self.table = table
        self.store_dir = str(base_dir / "store")
        self.landing = base_dir / "landing"
        self.landing.mkdir()
        self.stream = watch(spark, str(self.landing), table)

    def deliver(self, writer, *rows: tuple) -> Store:
        if rows:
            make_df(self.spark, rows, self.table.schema).write.mode("append").parquet(
                str(self.landing)
            )
        run_available(writer)
        return Store(self.spark, self.store_dir)


@pytest.fixture
def feed(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path, TRANSACTIONS)


def test_late_rows_trigger_then_retract_amount_guessing_alert_across_midnight(feed):
    writer = alerts.AMOUNT_GUESSING_RULE.watch(feed.stream, feed.store_dir)
    batches = [
        [operation(-9, "REJECT", 9), operation(5)],
        [operation(-2, "REJECT", 8)],
        [operation(-1, amt=99)],
    ]
    alert_snapshots = [
        feed.deliver(writer, *rows).read(alerts.GUESSING_ALERTS).collect()
        for rows in batches
    ]
    assert [[alert.trans_id for alert in snapshot] for snapshot in alert_snapshots] == [
        [],
        [5],
        [],
    ]


def test_batch_with_distant_event_times_preserves_alerts_in_between(feed):
    writer = alerts.AMOUNT_GUESSING_RULE.watch(feed.stream, feed.store_dir)
    feed.deliver(
        writer, operation(-9, "REJECT", 9), operation(-2, "REJECT", 8), operation(5)
    )
    minutes_per_day = 24 * 60
    store = feed.deliver(
        writer, operation(-9 * minutes_per_day), operation(minutes_per_day + 600)
    )
    assert [
        alert.trans_id for alert in store.read(alerts.GUESSING_ALERTS).collect()
    ] == [5]


def test_late_rejection_completes_burst_in_previous_day_windows(feed):
    writer = aggregates.watch_terminals(feed.stream, feed.store_dir)
    before = feed.deliver(
        writer, operation(-20, "REJECT"), operation(-1, "REJECT"), operation(-40)
    )
    assert before.read(aggregates.REJECT_BURSTS).isEmpty()
    after = feed.deliver(writer, operation(19, "REJECT"), operation(19, "REJECT"))
    expected = [("north", at(-40), at(20), 4, 3), ("north", at(-20), at(40), 3, 3)]
    assert to_multiset(after.read(aggregates.REJECT_BURSTS)) == to_multiset(expected)


def test_late_row_updates_different_cities_alert(spark, feed, tables_of):
    terminals = [
        (city, "POS", city, None, MIDNIGHT, OPEN_END_TIME, "0")
        for city in ("north", "south")
    ]
    rule = alerts.build_different_cities_rule(
        open_tables(spark, tables_of(dim_terminals_hist=terminals))
    )
    writer = rule.watch(feed.stream, feed.store_dir)

    def run_and_get_alert_pairs(*rows):
        return to_multiset(
            feed.deliver(writer, *rows)
            .read(alerts.CITY_ALERTS)
            .select("trans_id", "next_trans_id")
        )

    earlier_rows = [operation(-125, terminal="south"), operation(-70)]
    assert run_and_get_alert_pairs(
        *earlier_rows, operation(-10), operation(30, terminal="south")
    ) == to_multiset([(-125, -70), (-10, 30)])
    assert run_and_get_alert_pairs(operation(10), operation(10)) == to_multiset(
        [(-125, -70), (10, 30)]
    )


def test_late_row_merges_sessions_and_duplicate_is_ignored(feed):
    writer = aggregates.keep_sessions(feed.stream, feed.store_dir)
    before = feed.deliver(
        writer, operation(-30), operation(-15, "REJECT"), operation(15), operation(35)
    )
    assert before.read(aggregates.SESSIONS).count() == 3
    after = feed.deliver(writer, operation(0), operation(-29), operation(35))
    expected = [
        ("card", at(-30), at(15), 5, 1, Decimal(4)),
        ("card", at(35), at(35), 1, 0, Decimal(1)),
    ]
    assert to_multiset(after.read(aggregates.SESSIONS)) == to_multiset(expected)


@pytest.mark.parametrize(
    "after_publishing", [False, True], ids=["before publishing", "after publishing"]
)
def test_failed_batch_is_committed_exactly_once(feed, monkeypatch, after_publishing):
    writer = ingest.deduplicate(feed.stream, feed.store_dir)
    original_publish = Store.publish

    def fail_publish(store: Store) -> None:
        if after_publishing:
            original_publish(store)
        raise OSError("a failure made up for the test")

    with monkeypatch.context() as patched, pytest.raises(StreamingQueryException):
        patched.setattr(Store, "publish", fail_publish)
        feed.deliver(writer, operation(1), operation(1), operation(2))
    stored_df = feed.deliver(writer, operation(2), operation(3)).read(TRANSACTIONS)
    assert to_multiset(stored_df) == to_multiset(
        [operation(1), operation(2), operation(3)]
    )


def test_ingests_each_file_once_across_runs_and_quarantines_malformed_lines(
    spark, feed
):
    writer = ingest.ingest_files(spark, str(feed.landing), feed.store_dir)
    for number in (1, 2):
        # The last line is intentionally malformed.
        text = f"header\n{number};2025-05-30 10:00:00;1;card;PAYMENT;SUCCESS;north\n{number};half a line"
        (feed.landing / f"transactions_30052025_{number}.csv").write_text(text)
        store = feed.deliver(writer)
    assert to_multiset(
        store.read(ingest.INGESTED_TRANSACTIONS).select("trans_id")
    ) == to_multiset([(1,), (2,)])
    assert to_multiset(
        store.read(QUARANTINE).select("line_no", "reason")
    ) == to_multiset([(3, "field_count")] * 2)


def backdate_file(file: Path) -> None:
    a_month_ago = (datetime.now() - timedelta(days=30)).timestamp()
    os.utime(file, (a_month_ago, a_month_ago))


def test_ingests_late_file_and_skips_archived_and_unrelated_files(spark, feed):
    def write_landing_file(relative_path: str, trans_id: int) -> Path:
        (feed.landing / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (feed.landing / relative_path).write_text(
            f"header\n{trans_id};2025-05-30 10:00:00;1;card;PAYMENT;SUCCESS;north"
        )
        return feed.landing / relative_path

    writer = ingest.ingest_files(spark, str(feed.landing), feed.store_dir)
    write_landing_file("transactions_30052025_1.csv", 1)
    feed.deliver(writer)
    backdate_file(write_landing_file("transactions_30052025_2.csv", 2))
    write_landing_file("file_date=2025-05-30/transactions_large.csv/part-00000", 3)
    write_landing_file("archive/transactions_30052025_1.csv.backup", 1)
    write_landing_file("terminals_30052025.csv", 4)
    assert to_multiset(
        feed.deliver(writer).read(ingest.INGESTED_TRANSACTIONS).select("trans_id")
    ) == to_multiset([(1,), (2,), (3,)])


def test_file_stream_reads_late_file(spark, feed):
    writer = ingest.deduplicate(feed.stream, feed.store_dir)
    feed.deliver(writer, operation(1))
    make_df(spark, [operation(2)], TRANSACTIONS.schema).write.parquet(
        str(feed.landing / "held")
    )
    backdate_file(*feed.landing.glob("held/*.parquet"))
    assert to_multiset(
        feed.deliver(writer, operation(3)).read(TRANSACTIONS)
    ) == to_multiset(map(operation, (1, 2, 3)))


def test_history_orders_late_changes_and_uses_values_from_earliest_extract(
    spark, tmp_path
):
    feed = StreamHarness(spark, tmp_path, ACCOUNTS.snapshots)
    writer = versioning.keep_history(feed.stream, feed.store_dir)
    created_at = datetime(2025, 5, 10)
    updated_at = datetime(2025, 5, 20)
    one_day = timedelta(days=1)
    feed.deliver(writer, ("A", None, 3, created_at, updated_at, date(2025, 5, 22)))
    store = feed.deliver(
        writer,
        ("A", None, 2, created_at, updated_at, updated_at.date()),
        ("A", None, 1, created_at, None, created_at.date()),
    )
    assert to_multiset(store.read(ACCOUNTS.history)) == to_multiset(
        [
            ("A", None, 1, created_at, updated_at - one_day, "0"),
            ("A", None, 2, updated_at, OPEN_END_TIME, "0"),
        ]
    )


def test_small_batch_reads_and_rewrites_only_affected_history_partitions(
    spark, tmp_path
):
    feed = StreamHarness(spark, tmp_path, ACCOUNTS.snapshots)
    one_day = timedelta(days=1)
    start_times = [at(0), at(10 * 24 * 60)]
    writer = versioning.keep_history(feed.stream, feed.store_dir, bucket_rows=100)
    changes = [
        (f"A{number}", None, 1, start, None, start.date())
        for number in range(1000)
        for start in start_times
    ]
    feed.deliver(writer, *changes)
    before = feed.deliver(writer, changes[0])
    assert before.progress["buckets"] == 20, "the history has outgrown its first layout"

    late_time = start_times[0] + 5 * one_day
    new_time = start_times[1] + 5 * one_day
    buckets = spark.sql(
        "SELECT pmod(xxhash64('A1'), 20), pmod(xxhash64('A2'), 20)"
    ).first()
    partitions = [
        f"{state}_{bucket}" for state in ("open", "closed") for bucket in buckets
    ]
    corrupt_other_partitions(before, ACCOUNTS.history, partitions)
    after = feed.deliver(
        writer,
        ("A1", None, 2, late_time, None, new_time.date()),
        ("A2", None, 2, new_time, None, new_time.date()),
    )
    rewritten_partitions = {
        path.rpartition("=")[2]
        for path in set(before.paths(ACCOUNTS.history))
        - set(after.paths(ACCOUNTS.history))
    }
    assert rewritten_partitions == {f"closed_{buckets[0]}", f"open_{buckets[1]}"}
    history_df = after.read_parts(ACCOUNTS.history, partitions).where(
        "account_num IN ('A1', 'A2')"
    )
    assert sorted(
        history_df.select("account_num", "effective_from", "effective_to").collect()
    ) == [
        *zip(
            ["A1"] * 3,
            [start_times[0], late_time, start_times[1]],
            [late_time - one_day, start_times[1] - one_day, OPEN_END_TIME],
        ),
        *zip(
            ["A2"] * 3,
            [*start_times, new_time],
            [start_times[1] - one_day, new_time - one_day, OPEN_END_TIME],
        ),
    ]


@pytest.mark.parametrize(
    "job, state, result, gained",
    [
        (
            alerts.AMOUNT_GUESSING_RULE.watch,
            alerts.CARD_OPERATIONS,
            alerts.GUESSING_ALERTS,
            1,
        ),
        (aggregates.keep_sessions, aggregates.SESSIONS, aggregates.SESSIONS, 0),
        (
            aggregates.watch_terminals,
            aggregates.TERMINAL_SLOTS,
            aggregates.REJECT_BURSTS,
            3,
        ),
    ],
    ids=["alerts", "sessions", "bursts"],
)
def test_late_batch_reads_only_nearby_hourly_partitions(
    feed, job, state, result, gained
):
    writer = job(feed.stream, feed.store_dir)
    before = feed.deliver(
        writer, *(operation(60 * hour, "REJECT", 9) for hour in range(-12, 12))
    )
    late_hour = (at(300) - datetime.min) // timedelta(hours=1)
    nearby_partitions = [
        f"{hour}{suffix}"
        for hour in range(late_hour - 2, late_hour + 3)
        for suffix in ("", "_1")
    ]
    initial_count = before.read_parts(result, nearby_partitions).count()
    corrupt_other_partitions(before, state, nearby_partitions)
    corrupt_other_partitions(
        before, ingest.DEDUPLICATED_TRANSACTIONS, [MIDNIGHT.date()]
    )
    after = feed.deliver(
        writer, operation(301, "REJECT", 8), operation(302, "REJECT", 7), operation(303)
    )
    assert after.read_parts(result, nearby_partitions).count() == initial_count + gained
    assert len(set(before.paths(result)) - set(after.paths(result))) <= 1


def test_late_row_extends_start_of_multi_hour_session(feed):
    writer = aggregates.keep_sessions(feed.stream, feed.store_dir)
    feed.deliver(writer, *map(operation, range(0, 601, 15)))
    sessions_df = feed.deliver(writer, operation(-19)).read(aggregates.SESSIONS)
    assert sessions_df.collect() == [("card", at(-19), at(600), 42, 0, 42)]


def test_document_alerts_detect_passport_blacklisted_between_batches(
    spark, feed, tables_of
):
    current_version = (at(-9999), OPEN_END_TIME, "0")
    data_dir = tables_of(
        dim_cards_hist=[("card  ", "A", *current_version)],
        dim_accounts_hist=[("A", at(-1), 1, *current_version)],
        dim_clients_hist=[
            (1, None, None, None, None, "P1", MIDNIGHT, "+0", *current_version)
        ],
    )
    warehouse_store = Warehouse.starting_from(
        open_tables(spark, data_dir), WAREHOUSE_TABLES
    ).store
    writer = alerts.check_documents(feed.stream, feed.store_dir, warehouse_store.root)
    feed.deliver(writer, operation(-1), operation(0), operation(0))
    warehouse_store.save(
        BLACKLIST, make_df(spark, [("P1", at(99))] * 2, BLACKLIST.schema)
    )
    alerts_df = feed.deliver(writer, operation(0), operation(-5)).read(
        alerts.DOCUMENT_ALERTS
    )
    assert to_multiset(alerts_df) == to_multiset(
        [
            (0, at(0), "card", "A", "P1", "+0", "invalid account"),
            (-5, at(-5), "card", "A", "P1", "+0", "invalid passport"),
        ]
    )
