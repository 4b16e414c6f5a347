"""Apply the four fraud rules to the transaction fact table."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwatch.functions import rules
from tillwatch.functions.columns import (
    TRANS_MIDNIGHT,
    first_matching_label,
    aliased_columns,
)
from tillwatch.functions.literals import timestamp_literal
from tillwatch.model import TRANSACTIONS
from tillwatch.operators.keyed import repeat_rows
from tillwatch.operators.links import (
    BLANK_NAME,
    PointInTimeJoiner,
    get_card_holders,
    with_city,
)
from tillwatch.operators.ordered import KeyOrder
from tillwatch.operators.sequences import TRANSACTION_ORDER, build_card_order
from tillwatch.operators.slicing import sliced_lookup_join
from tillwatch.session import run_concurrently
from tillwatch.sources.tables import TableSource, read_transactions_between

EVIDENCE_SHIFTS = rules.NEXT | rules.PREVIOUS | rules.SECOND_PREVIOUS
DOCUMENT_COLUMNS = ["valid_to", "passport_valid_to", "listed"]
CONTACT_COLUMNS = ["passport_num", "fio", "phone"]
REPORT_FIELDS = [
    "trans_date AS event_dt",
    "passport_num AS passport",
    f"coalesce(fio, {BLANK_NAME}) AS fio",
    "phone",
    "event_type",
]


def with_neighbours(
    transactions: DataFrame, order: KeyOrder, distinct: bool
) -> DataFrame:
    """Add the lag and lead columns used by both sequence rules. Transactions without a card get nulls."""
    evidence = {
        name: expr(f"if(card_num IS NOT NULL, {name}, NULL)")
        for name in EVIDENCE_SHIFTS
    }
    return order.neighbours(transactions, EVIDENCE_SHIFTS, distinct).withColumns(
        evidence
    )


def with_event_type(evidence: DataFrame, as_of_sql: str) -> DataFrame:
    """Add `event_type`, the first matching rule, checking document validity as of the given SQL timestamp."""
    return evidence.selectExpr(
        "*", f"{first_matching_label(rules.all_rules(as_of_sql))} AS event_type"
    )


def build_rule_evidence(tables: TableSource) -> DataFrame:
    """Return each distinct transaction with the inputs of all four rules, using current dimension rows."""
    return _with_evidence(
        tables.read(TRANSACTIONS), tables, ["client_id"], distinct=True
    )


def classified(tables: TableSource) -> DataFrame:
    """Return each distinct transaction with its `event_type`, checking documents as of the start of its day."""
    return with_event_type(build_rule_evidence(tables), TRANS_MIDNIGHT).select(
        "trans_id",
        "trans_date",
        "card_num",
        "terminal",
        "amt",
        "client_id",
        "terminal_city",
        "event_type",
    )


def get_batch_transactions(tables: TableSource, batch_time: datetime) -> DataFrame:
    """Return the transactions from `batch_time` on, plus the lookback window that the rules need.

    No rule looks back further than the amount-guessing window, so only that much history is read,
    regardless of the size of the fact table.
    """
    return read_transactions_between(tables, batch_time - rules.AMOUNT_GUESSING_WINDOW)


def batch_report(
    tables: TableSource, batch_time: datetime, report_time: datetime
) -> DataFrame:
    """Build the fraud report for the transactions from `batch_time` on, using current dimension rows.

    A transaction is reported once per loaded copy, multiplied by its passport's blacklist entries, if any.
    """
    recent = get_batch_transactions(tables, batch_time)
    evidence = _with_evidence(
        recent, tables, ["listings", *CONTACT_COLUMNS], distinct=False
    )
    batch_evidence = evidence.where(f"trans_date >= {timestamp_literal(batch_time)}")
    alerts = with_event_type(batch_evidence, timestamp_literal(batch_time)).where(
        "event_type IS NOT NULL"
    )
    report_exprs = [
        *REPORT_FIELDS,
        f"{timestamp_literal(report_time)} AS report_dt",
        "coalesce(listings, 1) AS copies",
    ]
    return repeat_rows(alerts.selectExpr(*report_exprs), "copies")


def compare_reports(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Diff two reports as multisets, setting each row's `status` to 'kept', 'added' or 'withdrawn'.

    `report_dt` is excluded from the comparison, and kept rows retain its earlier value.
    """
    keys = [column for column in later.columns if column != "report_dt"]
    aggregates = aliased_columns(
        before="count_if(NOT is_later)",
        after="count_if(is_later)",
        first_dt="min(report_dt) FILTER (WHERE NOT is_later)",
        later_dt="min(report_dt) FILTER (WHERE is_later)",
    )
    status_sql = (
        "stack(3, 'kept', first_dt, least(before, after), 'added', later_dt, after - before,"
        " 'withdrawn', first_dt, before - after) AS (status, report_dt, copies)"
    )
    combined = earlier.selectExpr("*", "false AS is_later").unionByName(
        later.selectExpr("*", "true AS is_later")
    )
    return repeat_rows(
        combined.groupBy(keys)
        .agg(*aggregates)
        .selectExpr(*keys, status_sql)
        .where("copies > 0"),
        "copies",
    )


def build_historical_report(
    tables: TableSource, date_range: tuple[date, date] | None = None
) -> DataFrame:
    """Return the alerts for an inclusive date range (default: all), using dimensions as of each transaction."""
    if date_range is None:
        transactions, date_filter = tables.read(TRANSACTIONS), "true"
    else:
        start = datetime.combine(date_range[0], time())
        end = datetime.combine(date_range[1], time()) + timedelta(days=1)
        transactions = read_transactions_between(
            tables, start - rules.AMOUNT_GUESSING_WINDOW, end + rules.TRAVEL_WINDOW
        )
        date_filter = f"trans_date >= {timestamp_literal(start)} AND trans_date < {timestamp_literal(end)}"

    joiner, order = run_concurrently(
        tables.spark,
        [lambda: PointInTimeJoiner(tables), lambda: build_card_order(transactions)],
    )
    if order.slicing.has_hot_ties:
        transactions = transactions.distinct()
    sequenced = with_neighbours(
        joiner.with_terminal(transactions), order, distinct=True
    ).where(date_filter)
    # Evaluate the sequence rules first, so that the remaining joins carry two flags instead of the rule inputs.
    flagged = sequenced.selectExpr(
        "trans_id",
        "trans_date",
        "card_num",
        f"{rules.changes_city()} AS changes_city",
        f"{rules.guesses_amount()} AS guesses_amount",
    )
    conditions = rules.all_rules(TRANS_MIDNIGHT)
    conditions |= {
        rules.DIFFERENT_CITIES: "changes_city",
        rules.SELECTION_AMOUNT: "guesses_amount",
    }
    return (
        joiner.with_holder(flagged)
        .selectExpr("*", f"{first_matching_label(conditions)} AS event_type")
        .where("event_type IS NOT NULL")
        .selectExpr("trans_id", "to_date(trans_date) AS report_day", *REPORT_FIELDS)
    )


def _with_evidence(
    transactions: DataFrame,
    tables: TableSource,
    holder_columns: list[str],
    distinct: bool,
) -> DataFrame:
    """Add the lag and lead columns, document columns and `holder_columns` in a single shuffle by card."""
    # A redelivered record may have the same id and timestamp as the original but different values.
    tiebreakers = ["amt", "oper_result", "terminal_city"]
    order, transactions_with_city, holders = run_concurrently(
        tables.spark,
        [
            lambda: KeyOrder.of(
                transactions, ["card_num"], TRANSACTION_ORDER, tiebreakers
            ),
            lambda: with_city(transactions, tables),
            lambda: get_card_holders(tables).select(
                "card_num", *DOCUMENT_COLUMNS, *holder_columns
            ),
        ],
    )
    if order.slicing.has_hot_ties and not distinct:
        # Join first: the window keeps all duplicates, and a later join would shuffle them back into one partition.
        joined = sliced_lookup_join(
            transactions_with_city, holders, "card_num", sample_from=transactions
        )
        return with_neighbours(joined, order, distinct)
    return order.attach(
        with_neighbours(transactions_with_city, order, distinct), holders
    )
