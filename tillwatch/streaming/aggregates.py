"""Session and sliding-window aggregations over a transaction stream, exact for arbitrarily late data.

Spark's built-in session and window aggregations either drop late rows at a watermark or keep every
window in memory indefinitely. Here state lives in stored tables, and a batch recomputes only the hours
it affects. Terminals and hot cards are pre-aggregated into 20-minute slots before the shuffle, which
leaves at most 72 rows per day for even the busiest card or terminal.
"""

from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.functions.columns import (
    IS_REJECT,
    IS_SUCCESS,
    TRANS_MIDNIGHT,
    aliased_columns,
    total,
)
from tillwatch.model import TIMESTAMP_TYPE, TOTAL_TYPE, TRANSACTIONS, Table
from tillwatch.operators.keyed import fits_broadcast, collect_distinct_values
from tillwatch.operators.sequences import (
    build_card_order,
    get_card_spans,
    drop_null_cards,
)
from tillwatch.sources.tables import open_tables
from tillwatch.storage.scratch import materialize
from tillwatch.storage.store import Store
from tillwatch.streaming.ingest import take_unseen
from tillwatch.streaming.periods import (
    DAILY,
    HOURLY,
    PeriodCalendar,
    should_repartition_by_period,
)
from tillwatch.streaming.replay import replay_table
from tillwatch.streaming.runner import merge_into

# The slot length is both the session gap duration and the window slide duration.
SLOT_MINUTES = 20
SLOTS_PER_WINDOW = 3
MIN_BURST_REJECTS = 3

_SLOT_INTERVAL = f"INTERVAL {SLOT_MINUTES} MINUTE"
_SLOT_START = f"{TRANS_MIDNIGHT} + (60 * hour(trans_date) + minute(trans_date)) DIV {SLOT_MINUTES} * {_SLOT_INTERVAL}"
_COUNT_EXPRS = {"transactions": "count(*)", "rejects": f"count_if({IS_REJECT})"}
_COUNT_TYPES = dict.fromkeys(_COUNT_EXPRS, "bigint")

SESSIONS = Table(
    "card_sessions",
    {
        "card_num": "string",
        "session_start": TIMESTAMP_TYPE,
        "session_end": TIMESTAMP_TYPE,
        **_COUNT_TYPES,
        "success_amount": TOTAL_TYPE,
    },
)
REJECT_BURSTS = Table(
    "terminal_reject_bursts",
    {
        "terminal": "string",
        "window_start": TIMESTAMP_TYPE,
        "window_end": TIMESTAMP_TYPE,
        **_COUNT_TYPES,
    },
)
TERMINAL_SLOTS = Table(
    "terminal_slots", {"terminal": "string", "slot": TIMESTAMP_TYPE, **_COUNT_TYPES}
)
STG_TERMINAL_SLOTS = Table("stg_terminal_slots", TERMINAL_SLOTS.types)


def keep_sessions(
    transactions: DataFrame, store_dir: str, period: timedelta = HOURLY
) -> DataStreamWriter:
    """Return a writer that sessionizes transactions by card. A gap of 20 minutes or more ends a session."""
    return merge_into(
        drop_null_cards(transactions), store_dir, partial(_update_sessions, period)
    )


def watch_terminals(
    transactions: DataFrame, store_dir: str, period: timedelta = HOURLY
) -> DataStreamWriter:
    """Return a writer that tracks each terminal's one-hour windows (20-minute slide) with three or more rejects."""
    return merge_into(
        transactions.where("terminal IS NOT NULL"),
        store_dir,
        partial(_update_bursts, period),
    )


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fact table as a stream and return all card sessions, including open ones."""
    return replay_table(
        open_tables(spark, data_dir), TRANSACTIONS, partial(keep_sessions, period=DAILY)
    ).read(SESSIONS)


def stream_terminal_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fact table as a stream and return the bursts of rejected transactions per terminal."""
    tables = open_tables(spark, data_dir)
    return replay_table(
        tables, TRANSACTIONS, partial(watch_terminals, period=DAILY)
    ).read(REJECT_BURSTS)


def _update_sessions(period: timedelta, store: Store, batch: DataFrame) -> None:
    """Merge a micro-batch into the stored sessions.

    Sessions are partitioned by end period and by the number of periods they span, rounded up to a power
    of two. The partition value therefore bounds the time range of its sessions, however long they are.
    """
    calendar = PeriodCalendar.of(store, period)
    start_period = calendar.period("session_start")
    end_period = calendar.period("session_end")
    span_expr = f"bigint(pow(2, ceil(log2({end_period} - {start_period} + 1))))"

    new_transactions = take_unseen(store, batch)
    first_period = calendar.period(f"trans_date - {_SLOT_INTERVAL}")
    last_period = calendar.period(f"trans_date + {_SLOT_INTERVAL}")
    affected_periods = collect_distinct_values(
        new_transactions, f"explode(sequence({first_period}, {last_period}))"
    )
    sessions_table = replace(
        SESSIONS,
        part=f"concat({end_period}, '_', {span_expr})",
        gather=should_repartition_by_period(new_transactions, len(affected_periods)),
    )

    def is_affected(partition: str) -> bool:
        partition_end, num_periods = map(int, partition.split("_"))
        return any(
            partition_end - num_periods < period_id <= partition_end
            for period_id in affected_periods
        )

    partitions = list(filter(is_affected, store.parts(sessions_table)))
    affected_df = store.read_parts(sessions_table, partitions)
    unchanged_df = store.read_parts(sessions_table, [])
    # With too many cards to broadcast, filtering to their sessions would shuffle more than recomputing all of them.
    if partitions and fits_broadcast(
        card_spans := materialize(get_card_spans(new_transactions))
    ):
        broadcast_spans = broadcast(card_spans.withColumnRenamed("card_num", "card"))
        join_condition = expr(
            f"card_num = card AND session_end > span_start - {_SLOT_INTERVAL} AND session_start < span_end + {_SLOT_INTERVAL}"
        )
        partitions = collect_distinct_values(
            affected_df.join(broadcast_spans, join_condition, "left_semi"),
            sessions_table.part,
        )
        stored_df = store.read_parts(sessions_table, partitions)
        affected_df = stored_df.join(broadcast_spans, join_condition, "left_semi")
        unchanged_df = stored_df.join(broadcast_spans, join_condition, "left_anti")
    store.replace_parts(
        sessions_table,
        partitions,
        unchanged_df.unionByName(
            _merge_sessions(
                affected_df.unionByName(_build_partial_sessions(new_transactions))
            )
        ),
    )


def _build_partial_sessions(transactions: DataFrame) -> DataFrame:
    """Build partial sessions to be merged: one per slot for hot cards, one per transaction for the rest."""
    is_hot = build_card_order(transactions).slicing.is_hot
    slot_aggs = aliased_columns(
        session_start="min(trans_date)",
        session_end="max(trans_date)",
        success_amount=total(where=IS_SUCCESS),
        **_COUNT_EXPRS,
    )
    per_transaction_columns = aliased_columns(
        session_start="trans_date",
        session_end="trans_date",
        success_amount=f"CAST(if({IS_SUCCESS}, coalesce(amt, 0), 0) AS {TOTAL_TYPE})",
        transactions="1L",
        rejects=f"if({IS_REJECT}, 1L, 0L)",
    )
    hot_card_sessions = (
        transactions.where(is_hot)
        .groupBy("card_num", *aliased_columns(slot=_SLOT_START))
        .agg(*slot_aggs)
    )
    return (
        transactions.where(f"NOT {is_hot}")
        .select("card_num", *per_transaction_columns)
        .unionByName(hot_card_sessions.drop("slot"))
    )


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each card's sessions that overlap or are less than one slot apart."""
    window_prefix = "PARTITION BY card_num ORDER BY session_start ROWS BETWEEN UNBOUNDED PRECEDING AND"
    sum_exprs = {
        measure: f"sum({measure})" for measure in [*_COUNT_EXPRS, "success_amount"]
    }
    return (
        sessions.selectExpr(
            "*",
            f"session_start < max(session_end) OVER ({window_prefix} 1 PRECEDING) + {_SLOT_INTERVAL} AS joins",
        )
        .selectExpr(
            "*",
            f"sum(if(joins, 0, 1)) OVER ({window_prefix} CURRENT ROW) AS session_no",
        )
        .groupBy("card_num", "session_no")
        .agg(
            *aliased_columns(
                session_start="min(session_start)",
                session_end="max(session_end)",
                **sum_exprs,
            )
        )
        .drop("session_no")
    )


def _update_bursts(period: timedelta, store: Store, batch: DataFrame) -> None:
    calendar = PeriodCalendar.of(store, period)
    staging_table = calendar.keeping(STG_TERMINAL_SLOTS, "slot")
    bursts_table = calendar.keeping(REJECT_BURSTS, "window_start")
    grouped_by_slot = take_unseen(store, batch).groupBy(
        "terminal", *aliased_columns(slot=_SLOT_START)
    )
    affected_terminals = (
        store.replace(
            staging_table, grouped_by_slot.agg(*aliased_columns(**_COUNT_EXPRS))
        )
        .select("terminal")
        .distinct()
    )
    store.append_staged(TERMINAL_SLOTS, staging_table)

    last_slot_offset = timedelta(minutes=SLOT_MINUTES * (SLOTS_PER_WINDOW - 1))
    affected_periods = calendar.near(
        store.parts(staging_table), back=last_slot_offset, ahead=timedelta()
    )
    slots = store.read_parts(
        TERMINAL_SLOTS,
        calendar.near(affected_periods, back=timedelta(), ahead=last_slot_offset),
    )
    recomputed_df = _detect_bursts(
        slots.join(affected_terminals, "terminal", "left_semi")
    ).where(expr(bursts_table.part).isin(affected_periods))
    unchanged_df = store.read_parts(bursts_table, affected_periods).join(
        affected_terminals, "terminal", "left_anti"
    )
    store.replace_parts(
        bursts_table,
        affected_periods,
        unchanged_df.unionByName(recomputed_df.select(bursts_table.columns)),
    )


def _detect_bursts(slots: DataFrame) -> DataFrame:
    """Find burst windows from the few slots with rejects, then count all transactions for those windows only."""
    step_expr = f"explode(sequence(0, {SLOTS_PER_WINDOW - 1})) AS step"
    burst_windows = (
        slots.where("rejects > 0")
        .selectExpr("*", step_expr)
        .groupBy(
            "terminal", *aliased_columns(window_start=f"slot - step * {_SLOT_INTERVAL}")
        )
        .agg(*aliased_columns(rejects="sum(rejects)"))
        .where(f"rejects >= {MIN_BURST_REJECTS}")
        .selectExpr("*", step_expr)
        .selectExpr("*", f"window_start + step * {_SLOT_INTERVAL} AS slot")
    )
    return (
        slots.drop("rejects")
        .join(materialize(burst_windows), ["terminal", "slot"])
        .groupBy("terminal", "window_start", "rejects")
        .agg(*aliased_columns(transactions="sum(transactions)"))
        .selectExpr(
            "*", f"window_start + {SLOTS_PER_WINDOW} * {_SLOT_INTERVAL} AS window_end"
        )
    )
