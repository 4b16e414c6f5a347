"""Tests shuffle and write counts for large micro-batches, and that results do not depend on the broadcast threshold."""

import re
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from decimal import Decimal
from io import StringIO
from random import Random

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import to_multiset, sql, write_tables
from tillwatch.definitions import get_definition
from tillwatch.operators.slicing import MIN_SLICE_ROWS_SETTING
from tillwatch.streaming import aggregates, alerts

BATCHES = 3
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


class WriteRecorder:
    """Records the columns of each write and of every shuffle in its query plan."""

    def __init__(self):
        self.written, self.shuffled = [], []

    def of(self, column: str) -> tuple[int, int]:
        """Return the (write count, shuffle count) for a column."""
        return sum(column in columns for columns in self.written), sum(
            f"{column}#" in shuffle_input for shuffle_input in self.shuffled
        )


@pytest.fixture
def traffic(monkeypatch) -> WriteRecorder:
    recorder = WriteRecorder()
    original_write = DataFrameWriter.parquet

    def record_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        with redirect_stdout(StringIO()) as explain_output:
            writer._df.explain("formatted")
        recorder.written.append(writer._df.columns)
        recorder.shuffled += re.findall(
            r"\) Exchange\nInput (.*)", explain_output.getvalue()
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorder


@pytest.fixture(scope="module")
def busy_tables(tmp_path_factory) -> str:
    """Write two days of synthetic transactions for twenty cards, out of order and with some duplicates."""
    rng, start = Random(8), datetime(2025, 5, 1)
    transactions = [
        (
            n,
            start + timedelta(seconds=30 * n),
            f"card {rng.randrange(20)}",
            None,
            Decimal(amt),
            result,
            None,
        )
        for n in range(6000)
        for amt, result in [(rng.randrange(999), rng.choice(["SUCCESS", "REJECT"]))]
    ]
    transactions += transactions[::200]
    rng.shuffle(transactions)
    return write_tables(
        tmp_path_factory.mktemp("busy"), {"fact_transactions": transactions}
    )


@pytest.mark.parametrize(
    "threshold, shuffles_for_repeats",
    [("16k", 1), (-1, 2)],
    ids=["few cards and repeats", "nothing broadcast"],
)
def test_large_batch_shuffles_and_writes_sessions_once(
    session_with, busy_tables, traffic, threshold, shuffles_for_repeats
):
    sessions_df = aggregates.stream_card_sessions(
        session_with({BROADCAST_THRESHOLD_KEY: threshold}), busy_tables
    )
    assert to_multiset(sessions_df) == to_multiset(
        sql(busy_tables, get_definition("stream_card_sessions")).fetchall()
    )
    assert traffic.of("success_amount") == (BATCHES, BATCHES)
    assert traffic.of("oper_type") == (1 + BATCHES, shuffles_for_repeats * BATCHES)


def test_sessions_for_skewed_cards_are_correct_with_broadcast_disabled(
    session_with, odd_tables
):
    sessions_df = aggregates.stream_card_sessions(
        session_with({BROADCAST_THRESHOLD_KEY: -1, MIN_SLICE_ROWS_SETTING: 4}),
        odd_tables,
    )
    assert to_multiset(sessions_df) == to_multiset(
        sql(odd_tables, get_definition("stream_card_sessions")).fetchall()
    )


@pytest.mark.parametrize(
    "threshold", ["16k", -1], ids=["few cards", "nothing broadcast"]
)
def test_large_batch_shuffles_and_writes_transactions_once_per_rule(
    session_with, busy_tables, traffic, threshold
):
    alerts_df = alerts.stream_selection_amount(
        session_with({BROADCAST_THRESHOLD_KEY: threshold}), busy_tables
    )
    assert (
        to_multiset(alerts_df)
        == to_multiset(
            sql(busy_tables, get_definition("rule_selection_amount")).fetchall()
        )
        != to_multiset([])
    )
    assert traffic.of("oper_result") == (1 + BATCHES, BATCHES)


def test_small_batch_is_still_repartitioned_into_few_files(spark, busy_tables, traffic):
    alerts.stream_selection_amount(spark, busy_tables)
    assert traffic.of("oper_type") == (1 + BATCHES, BATCHES)
