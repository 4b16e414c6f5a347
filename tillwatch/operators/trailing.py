"""Trailing time-window sums per card, computed in linear time.

Spark re-evaluates a sliding frame for every row, which is quadratic for a high-volume card. Here a
trailing sum is the running total at the end of the window minus the running total at its start.
"""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame

from tillwatch.functions.columns import aliased_columns
from tillwatch.functions.literals import interval_literal
from tillwatch.operators.ordered import KeyOrder
from tillwatch.operators.sequences import TRANSACTION_ORDER, drop_null_cards
from tillwatch.operators.slicing import Slicing

# Output column -> (non-null SQL expression to sum, window duration).
SumSpecs = Mapping[str, tuple[str, timedelta]]


def with_trailing_sums(transactions: DataFrame, specs: SumSpecs) -> DataFrame:
    """Add sums over each card's distinct transactions in the window `(trans_date - duration, trans_date]`.

    The window includes the current transaction and all others with the same timestamp.
    """
    transactions = drop_null_cards(transactions)
    order = KeyOrder.of(transactions, ["card_num"], ["trans_date"])
    if not order.slicing.cuts:
        return _sum_within_task(transactions, specs)
    is_hot = order.slicing.is_hot
    non_hot_df = _sum_within_task(transactions.where(f"NOT {is_hot}"), specs)
    return non_hot_df.unionByName(
        _sum_across_slices(transactions.where(is_hot).distinct(), specs, order)
    )


def _sum_within_task(transactions: DataFrame, specs: SumSpecs) -> DataFrame:
    def running_sum(expr: str, frame_end: str) -> str:
        frame = f"RANGE BETWEEN UNBOUNDED PRECEDING AND {frame_end}"
        return f"sum({expr}) OVER (PARTITION BY _slice, card_num ORDER BY trans_date {frame})"

    sum_exprs = {
        name: f"{running_sum(expr, 'CURRENT ROW')} - coalesce({running_sum(expr, f'{interval_literal(duration)} PRECEDING')}, 0)"
        for name, (expr, duration) in specs.items()
    }
    order = KeyOrder(Slicing(["card_num"], TRANSACTION_ORDER))
    return order.neighbours(transactions, {}, distinct=True).select(
        *transactions.columns, *aliased_columns(**sum_exprs)
    )


def _sum_across_slices(
    transactions: DataFrame, specs: SumSpecs, order: KeyOrder
) -> DataFrame:
    """Compute trailing sums for hot cards, whose windows span many slices.

    Each value emits a positive delta on entering the window and a negative delta on leaving it. The
    running total of the deltas is the trailing sum, and needs only the totals of earlier slices.
    """

    def build_delta_sql(timestamp_sql: str, amounts: Mapping[str, str]) -> str:
        fields = ", ".join(f"{amounts.get(name, '0')} AS {name}" for name in specs)
        return f"struct({timestamp_sql} AS trans_date, {fields})"

    keys = ["card_num", "trans_date"]
    deltas = [build_delta_sql("trans_date", {name: name for name in specs})]
    for window_duration in sorted({duration for _, duration in specs.values()}):
        expiring = {
            name: f"-{name}"
            for name, (_, duration) in specs.items()
            if duration == window_duration
        }
        deltas.append(
            build_delta_sql(
                f"trans_date + {interval_literal(window_duration)}", expiring
            )
        )
    net_deltas = (
        transactions.groupBy(keys)
        .agg(
            *aliased_columns(
                **{name: f"sum({expr})" for name, (expr, _) in specs.items()}
            )
        )
        .selectExpr("card_num", f"inline(array({', '.join(deltas)}))")
        .groupBy(keys)
        .agg(*aliased_columns(**{f"net_{name}": f"sum({name})" for name in specs}))
    )
    totals = order.running_sums(net_deltas, **{name: f"net_{name}" for name in specs})
    return transactions.join(totals.select(*keys, *specs), keys, "left")
