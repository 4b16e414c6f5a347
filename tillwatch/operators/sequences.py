"""Detect fraud patterns in each card's transaction sequence."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tillwatch.functions import rules
from tillwatch.functions.columns import IS_REJECT, IS_SUCCESS, aliased_columns
from tillwatch.functions.literals import interval_literal
from tillwatch.operators.ordered import KeyOrder, Shifts
from tillwatch.operators.slicing import sliced_lookup_join
from tillwatch.storage.scratch import materialize

# `trans_id` breaks timestamp ties so that the order within a card is deterministic.
TRANSACTION_ORDER = ["trans_date", "trans_id"]


def build_card_order(transactions: DataFrame) -> KeyOrder:
    return KeyOrder.of(transactions, ["card_num"], TRANSACTION_ORDER)


def drop_null_cards(transactions: DataFrame) -> DataFrame:
    """Drop transactions with a null card number, since they belong to no sequence."""
    return transactions.where("card_num IS NOT NULL")


def with_evidence(
    transactions: DataFrame, shifts: Shifts, order: KeyOrder | None = None
) -> DataFrame:
    """Deduplicate each card's transactions and add the lag/lead columns defined by `shifts`.

    Pass an `order` planned on the unjoined fact table if `transactions` is expensive to compute.
    """
    transactions = drop_null_cards(transactions)
    return (order or build_card_order(transactions)).neighbours(
        transactions, shifts, distinct=True
    )


def find_city_changes(
    transactions_with_city: DataFrame, order: KeyOrder | None = None
) -> DataFrame:
    """Consecutive operations of a card in different cities, less than an hour apart."""
    return (
        with_evidence(
            transactions_with_city,
            {**rules.NEXT, "next_trans_id": ("trans_id", 1)},
            order,
        )
        .where(rules.changes_city())
        .selectExpr(
            "trans_id",
            "card_num",
            "trans_date",
            "terminal_city AS city",
            "next_trans_id",
            *rules.NEXT,
        )
    )


def guessed_amounts(
    transactions: DataFrame, order: KeyOrder | None = None
) -> DataFrame:
    """Successes that directly follow two rejections with falling amounts, within 20 minutes."""
    return (
        with_evidence(transactions, rules.PREVIOUS | rules.SECOND_PREVIOUS, order)
        .where(rules.guesses_amount())
        .select(
            "trans_id",
            "card_num",
            "trans_date",
            "amt",
            *aliased_columns(
                first_date="prev2_date", first_amt="prev2_amt", second_amt="prev_amt"
            ),
        )
    )


def find_guessing_runs(
    transactions: DataFrame, max_gap: timedelta = rules.AMOUNT_GUESSING_WINDOW
) -> DataFrame:
    """Chains of two or more rejections with falling amounts, with the success that ends them, if any."""
    order = build_card_order(drop_null_cards(transactions))
    continues_run = (
        f"prev_result = 'REJECT' AND ({IS_REJECT} OR {IS_SUCCESS})"
        f" AND amt < prev_amt AND trans_date < prev_date + {interval_literal(max_gap)}"
    )
    candidates = with_evidence(transactions, rules.PREVIOUS, order).where(
        f"{IS_REJECT} OR ({continues_run})"
    )
    if order.slicing.cuts:
        # Numbering runs across slices reads the input twice, and it is small but expensive to recompute.
        candidates = materialize(candidates)
    # Amounts strictly decrease within a run, so the maximum is the first and the minimum is the last.
    aggregations = {
        "first_trans_id": "max_by(trans_id, amt)",
        "start_date": "min(trans_date)",
        "end_date": "max(trans_date)",
        "first_amt": "max(amt)",
        "last_amt": "min(amt)",
        "rejects": f"count_if({IS_REJECT})",
        "succeeded": f"bool_or({IS_SUCCESS})",
    }
    id_column, *other_columns = aggregations
    return (
        order.runs(candidates, continues_run)
        .groupBy("card_num", "run_no")
        .agg(*aliased_columns(**aggregations))
        .where("rejects >= 2")
        .select(id_column, "card_num", *other_columns)
    )


def get_card_spans(transactions: DataFrame) -> DataFrame:
    """Return each card's earliest and latest timestamp in a batch of new transactions."""
    bounds = aliased_columns(span_start="min(trans_date)", span_end="max(trans_date)")
    return drop_null_cards(transactions).groupBy("card_num").agg(*bounds)


def near_span_sql(margin: timedelta) -> str:
    """Build a SQL predicate that checks whether a transaction is within `margin` of its card's time span."""
    return f"(trans_date BETWEEN span_start - {interval_literal(margin)} AND span_end + {interval_literal(margin)})"


def filter_near_spans(
    transactions: DataFrame, spans: DataFrame, margin: timedelta
) -> DataFrame:
    """Keep transactions within `margin` of their card's time span, adding the span columns."""
    return sliced_lookup_join(transactions, spans, "card_num", "inner").where(
        near_span_sql(margin)
    )
