"""Legacy fraud report that joins every version of every dimension before applying lag/lead windows.

The joins fan each transaction out to one row per combination of versions and blacklist entries.
These duplicates are adjacent in the windows, and expired versions still trigger rules. The report
is kept so that a migration can be reconciled row by row with the old system's output.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from tillwatch.functions import rules
from tillwatch.functions.columns import (
    FULL_NAME,
    IS_SUCCESS,
    aliased_columns,
    nulls_last,
)
from tillwatch.functions.literals import interval_literal, timestamp_literal
from tillwatch.model import ACCOUNTS, BLACKLIST, CARDS, CLIENTS, TERMINALS, TRANSACTIONS
from tillwatch.operators.alerts import (
    CONTACT_COLUMNS,
    DOCUMENT_COLUMNS,
    EVIDENCE_SHIFTS,
    REPORT_FIELDS,
    with_event_type,
    get_batch_transactions,
)
from tillwatch.operators.keyed import first_per_key, lookup_join
from tillwatch.operators.ordered import KeyOrder
from tillwatch.operators.sequences import TRANSACTION_ORDER
from tillwatch.operators.slicing import Slicing, sliced_lookup_join
from tillwatch.operators.versions import normalize_join_key
from tillwatch.session import run_concurrently
from tillwatch.sources.tables import TableSource
from tillwatch.storage.scratch import materialize

# Fanned-out rows are ordered by version start time. The other columns are tiebreakers for determinism.
_HOLDER_ORDER = nulls_last(["card_from", "account_from", "client_from"])
_TERMINAL_ORDER = [
    *nulls_last(["terminal_from", "terminal_city"]),
    "amt",
    "oper_result",
    "card_num",
]
_LATEST_FIRST_ORDER = [
    "trans_date DESC, trans_id DESC",
    "terminal_from DESC NULLS FIRST, terminal_city DESC NULLS FIRST",
    "amt DESC, oper_result DESC",
]


def all_versions_report(
    tables: TableSource, batch_time: datetime, report_time: datetime
) -> DataFrame:
    """Report every fanned-out transaction row at or after `batch_time` that matches a fraud rule."""
    recent, holders = run_concurrently(
        tables.spark,
        [
            lambda: get_batch_transactions(tables, batch_time),
            lambda: materialize(_join_holder_versions(tables)),
        ],
    )
    matched, unmatched = run_concurrently(
        tables.spark,
        [
            lambda: _fan_out_known_cards(recent, holders, tables),
            lambda: _with_previous_from_older_facts(
                _fan_out_unknown_cards(recent, tables), tables, batch_time
            ),
        ],
    )
    return (
        with_event_type(
            matched.unionByName(unmatched, allowMissingColumns=True),
            timestamp_literal(batch_time),
        )
        .where(
            f"event_type IS NOT NULL AND trans_date >= {timestamp_literal(batch_time)}"
        )
        .selectExpr(*REPORT_FIELDS, f"{timestamp_literal(report_time)} AS report_dt")
    )


def _fan_out_known_cards(
    transactions: DataFrame, holders: DataFrame, tables: TableSource
) -> DataFrame:
    """Fan out transactions whose card is in the card history, and add lag/lead columns per card.

    Slices are planned before the join, weighted by the number of rows it will produce for each card.
    """
    version_counts = holders.groupBy("card_num").agg(
        *aliased_columns(versions="count(*)")
    )
    weighted = lookup_join(transactions, version_counts, "card_num", "inner")
    slicing = Slicing.sampled(
        weighted, ["card_num"], TRANSACTION_ORDER, weight="versions"
    )
    with_terminals = _with_terminal_versions(transactions, tables)
    if slicing.cuts:
        fanned_out = slicing.join(slicing.slice(with_terminals), holders, "inner")
    else:
        fanned_out = with_terminals.join(holders, "card_num")
    return KeyOrder(
        slicing, [*_HOLDER_ORDER, *_TERMINAL_ORDER, *DOCUMENT_COLUMNS, *CONTACT_COLUMNS]
    ).neighbours(fanned_out, EVIDENCE_SHIFTS)


def _fan_out_unknown_cards(transactions: DataFrame, tables: TableSource) -> DataFrame:
    """Fan out transactions with no matching card, which the legacy report treats as one global sequence.

    Only the previous row is still looked up per card number. The second-previous values are the
    `prev_*` values of the preceding row in the global sequence.
    """
    cards = (
        normalize_join_key(tables.read(CARDS.history), CARDS)
        .select("card_num")
        .distinct()
    )
    unmatched = sliced_lookup_join(
        transactions.drop("oper_type"), cards, "card_num", "left_anti"
    )
    fanned_out = materialize(
        _with_terminal_versions(unmatched, tables).selectExpr("*", "0 AS sequence")
    )
    card_order, global_order = run_concurrently(
        tables.spark,
        [
            lambda: KeyOrder.of(
                fanned_out, ["card_num"], TRANSACTION_ORDER, _TERMINAL_ORDER
            ),
            lambda: KeyOrder.of(
                fanned_out,
                ["sequence"],
                TRANSACTION_ORDER,
                [*_TERMINAL_ORDER, "follows_itself"],
            ),
        ],
    )
    # Exact duplicates get different values from the first window and must keep that order in the second.
    with_position = fanned_out.selectExpr(
        "*", "struct(trans_date, trans_id, terminal_from, terminal_city) AS place"
    )
    with_previous = (
        card_order.neighbours(
            with_position, {**rules.PREVIOUS, "prev_place": ("place", -1)}
        )
        .selectExpr("*", "place <=> prev_place AS follows_itself")
        .drop("place", "prev_place")
    )
    second_previous = {
        prev2_col: (prev_col, -1)
        for prev_col, prev2_col in zip(rules.PREVIOUS, rules.SECOND_PREVIOUS)
    }
    return global_order.neighbours(with_previous, rules.NEXT | second_previous)


def _with_previous_from_older_facts(
    candidates: DataFrame, tables: TableSource, batch_time: datetime
) -> DataFrame:
    """Keep unknown-card rows that may match a rule, backfilling previous values from older facts if needed.

    The amount-guessing time limit applies to the second-previous row, which may belong to another card,
    so the previous row can be arbitrarily old. Older facts are read only if a card's first recent row
    matches the rest of the rule, and the scan returns only the latest row for each such card.
    """
    needs_backfill = (
        f"(prev_date IS NULL AND {IS_SUCCESS} AND prev2_result = 'REJECT' AND prev2_amt > amt"
        f" AND trans_date < prev2_date + {interval_literal(rules.AMOUNT_GUESSING_WINDOW)} AND trans_date >= {timestamp_literal(batch_time)})"
    )
    candidates = materialize(
        candidates.where(
            f"{rules.changes_city()} OR {rules.guesses_amount()} OR {needs_backfill}"
        )
    )
    if candidates.where(needs_backfill).isEmpty():
        return candidates

    cutoff = batch_time - rules.AMOUNT_GUESSING_WINDOW
    card_key = "struct(card_num) AS card"
    older = tables.read(TRANSACTIONS, until=cutoff.date()).where(
        f"trans_date <= {timestamp_literal(cutoff)}"
    )
    backfill_cards = candidates.where(needs_backfill).selectExpr(card_key).distinct()
    older = _with_terminal_versions(
        sliced_lookup_join(
            older.selectExpr("*", card_key), backfill_cards, "card", "left_semi"
        ),
        tables,
    )
    latest = first_per_key(older, ["card"], _LATEST_FIRST_ORDER).selectExpr(
        "card", "struct(amt, oper_result) AS older"
    )
    return lookup_join(candidates.selectExpr("*", card_key), latest, "card").selectExpr(
        "* EXCEPT (card, older, prev_amt, prev_result)",
        "if(prev_date IS NULL, older.amt, prev_amt) AS prev_amt",
        "if(prev_date IS NULL, older.oper_result, prev_result) AS prev_result",
    )


def _with_terminal_versions(transactions: DataFrame, tables: TableSource) -> DataFrame:
    version_columns = [
        "terminal_id AS terminal",
        "effective_from AS terminal_from",
        "terminal_city",
    ]
    return transactions.join(
        tables.read(TERMINALS.history).selectExpr(*version_columns), "terminal", "left"
    )


def _join_holder_versions(tables: TableSource) -> DataFrame:
    """Join every card version to all of its account versions, client versions and blacklist entries."""
    cards = normalize_join_key(tables.read(CARDS.history), CARDS)
    accounts = tables.read(ACCOUNTS.history).selectExpr(
        "account_num",
        "effective_from AS account_from",
        "valid_to",
        "client AS client_id",
    )
    clients = tables.read(CLIENTS.history).selectExpr(
        "*", "effective_from AS client_from", f"{FULL_NAME} AS fio"
    )
    return (
        cards.selectExpr("card_num", "effective_from AS card_from", "account_num")
        .join(accounts, "account_num", "left")
        .join(clients, "client_id", "left")
        .join(
            tables.read(BLACKLIST).selectExpr("passport_num", "true AS listed"),
            "passport_num",
            "left",
        )
        .select(
            "card_num",
            "card_from",
            "account_from",
            "client_from",
            *DOCUMENT_COLUMNS,
            *CONTACT_COLUMNS,
        )
    )
