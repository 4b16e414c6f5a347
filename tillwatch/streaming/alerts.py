"""Fraud rules applied to a transaction stream.

Document alerts are final once emitted. Sequence alerts are not: a late transaction can fall between two
others, completing one pattern and invalidating another. Keeping each card's history in the state store
would skew a hot card onto one task, so transactions are stored in a table partitioned by hour instead,
and each batch re-evaluates the affected time ranges of its cards.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.functions import rules
from tillwatch.functions.columns import TRANS_MIDNIGHT, first_matching_label
from tillwatch.model import (
    AMOUNT_TYPE,
    BLACKLIST,
    OPERATIONAL_DIMENSIONS,
    TIMESTAMP_TYPE,
    TRANSACTIONS,
    Table,
)
from tillwatch.operators import sequences
from tillwatch.operators.alerts import DOCUMENT_COLUMNS
from tillwatch.operators.keyed import (
    fits_broadcast,
    lookup_join,
    collect_distinct_values,
)
from tillwatch.operators.links import get_card_holders, with_city
from tillwatch.operators.ordered import KeyOrder
from tillwatch.operators.slicing import sliced_lookup_join
from tillwatch.sources.lines import exclude_known_transactions
from tillwatch.sources.tables import TableSource, open_tables
from tillwatch.storage.scratch import materialize
from tillwatch.storage.store import Store
from tillwatch.streaming.periods import (
    DAILY,
    HOURLY,
    PeriodCalendar,
    should_repartition_by_period,
)
from tillwatch.streaming.replay import replay_table
from tillwatch.streaming.runner import merge_into

_ALERT_COLUMN_TYPES = {
    "trans_id": "bigint",
    "card_num": "string",
    "trans_date": TIMESTAMP_TYPE,
}
CITY_ALERTS = Table(
    "different_cities_alerts",
    {
        **_ALERT_COLUMN_TYPES,
        "city": "string",
        "next_trans_id": "bigint",
        "next_date": TIMESTAMP_TYPE,
        "next_city": "string",
    },
)
GUESSING_ALERTS = Table(
    "selection_amount_alerts",
    {
        **_ALERT_COLUMN_TYPES,
        "amt": AMOUNT_TYPE,
        "first_date": TIMESTAMP_TYPE,
        "first_amt": AMOUNT_TYPE,
        "second_amt": AMOUNT_TYPE,
    },
)
DOCUMENT_ALERTS = Table(
    "document_alerts",
    {
        "trans_id": "bigint",
        "event_dt": TIMESTAMP_TYPE,
        "card_num": "string",
        "account_num": "string",
        "passport": "string",
        "phone": "string",
        "event_type": "string",
    },
    part="to_date(event_dt)",
    gather=True,
)
STG_DOCUMENT_ALERTS = Table("stg_document_alerts", DOCUMENT_ALERTS.types)
CARD_OPERATIONS = Table("card_operations", TRANSACTIONS.types)
STG_CARD_OPERATIONS = Table("stg_card_operations", TRANSACTIONS.types)


@dataclass(frozen=True)
class SequenceRule:
    """A rule that evaluates a transaction against the same card's other transactions within `reach`.

    `find` maps transactions to rows of the `alerts` table.
    """

    alerts: Table
    reach: timedelta
    find: Callable[[DataFrame, KeyOrder], DataFrame]

    def watch(
        self, transactions: DataFrame, store_dir: str, period: timedelta = HOURLY
    ) -> DataStreamWriter:
        """Return a writer that updates the alert table on each batch to reflect all data received so far."""
        return merge_into(
            sequences.drop_null_cards(transactions),
            store_dir,
            partial(self._judge_again, period),
        )

    def _judge_again(self, period: timedelta, store: Store, batch: DataFrame) -> None:
        calendar = PeriodCalendar.of(store, period)
        alerts_table = calendar.keeping(self.alerts, "trans_date")
        staging_table = calendar.keeping(STG_CARD_OPERATIONS, "trans_date")
        num_periods = batch.selectExpr(staging_table.part).distinct().count()
        staging_table = replace(
            staging_table, gather=should_repartition_by_period(batch, num_periods)
        )
        card_spans = materialize(
            sequences.get_card_spans(store.replace(staging_table, batch))
        )
        store.append_staged(CARD_OPERATIONS, staging_table)
        affected_periods = calendar.near(
            store.parts(staging_table), self.reach, self.reach
        )

        transactions = store.read_parts(
            CARD_OPERATIONS, calendar.near(affected_periods, self.reach, self.reach)
        )
        # With too many cards to broadcast, filtering to their transactions would shuffle more than evaluating all of them.
        if fits_broadcast(card_spans):
            transactions = sequences.filter_near_spans(
                transactions, card_spans, 2 * self.reach
            ).select(CARD_OPERATIONS.columns)
        recomputed_alerts = self.find(
            transactions, sequences.build_card_order(transactions)
        ).where(expr(alerts_table.part).isin(affected_periods))
        existing_alerts = store.read_parts(alerts_table, affected_periods)
        combined_alerts = recomputed_alerts.selectExpr(
            "*", "true AS is_new"
        ).unionByName(existing_alerts.selectExpr("*", "false AS is_new"))
        # The rule's input is complete only within `reach` of the batch's card spans. Keep existing alerts elsewhere.
        is_affected = f"coalesce({sequences.near_span_sql(self.reach)}, false)"
        store.replace_parts(
            alerts_table,
            affected_periods,
            lookup_join(combined_alerts, card_spans, "card_num").where(
                f"is_new = {is_affected}"
            ),
        )


AMOUNT_GUESSING_RULE = SequenceRule(
    GUESSING_ALERTS, rules.AMOUNT_GUESSING_WINDOW, sequences.guessed_amounts
)


def build_different_cities_rule(tables: TableSource) -> SequenceRule:
    """Build the different-cities rule, looking up terminal cities in `tables`."""

    def find_alerts(transactions: DataFrame, order: KeyOrder) -> DataFrame:
        return sequences.find_city_changes(with_city(transactions, tables), order)

    return SequenceRule(CITY_ALERTS, rules.TRAVEL_WINDOW, find_alerts)


def check_documents(
    transactions: DataFrame, store_dir: str, data_dir: str
) -> DataStreamWriter:
    """A writer that appends one alert for each transaction with an invalid passport or account.

    Holders and the blacklist come from `data_dir`, and are read again whenever a load has changed them.
    The join runs inside the batch, where a hot card can be cut into slices; in a stream-static join it cannot.
    """
    event_type_expr = first_matching_label(rules.document_rules(TRANS_MIDNIGHT))
    cached_holders, cached_paths = None, None

    def process_batch(store: Store, batch: DataFrame) -> None:
        nonlocal cached_holders, cached_paths
        tables = open_tables(store.spark, data_dir)
        source_paths = [
            tables.paths(table)
            for table in (
                BLACKLIST,
                *(dimension.history for dimension in OPERATIONAL_DIMENSIONS),
            )
        ]
        if source_paths != cached_paths:
            current_holders = get_card_holders(tables).select(
                "card_num", "account_num", "passport_num", "phone", *DOCUMENT_COLUMNS
            )
            cached_holders, cached_paths = materialize(current_holders), source_paths

        alerts = (
            sliced_lookup_join(batch, cached_holders, "card_num", "inner")
            .selectExpr(
                "*",
                "trans_date AS event_dt",
                "passport_num AS passport",
                f"{event_type_expr} AS event_type",
            )
            .where("event_type IS NOT NULL")
        )
        staged_alerts = store.replace(
            STG_DOCUMENT_ALERTS, alerts.select(STG_DOCUMENT_ALERTS.columns).distinct()
        )
        existing_alerts = store.read_parts(
            DOCUMENT_ALERTS,
            collect_distinct_values(staged_alerts, DOCUMENT_ALERTS.part),
        )
        store.append(
            DOCUMENT_ALERTS, exclude_known_transactions(staged_alerts, existing_alerts)
        )

    return merge_into(transactions, store_dir, process_batch)


def stream_different_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fact table as a stream and return the final different-cities alerts."""
    tables = open_tables(spark, data_dir)
    return replay_table(
        tables,
        TRANSACTIONS,
        partial(build_different_cities_rule(tables).watch, period=DAILY),
    ).read(CITY_ALERTS)


def stream_selection_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fact table as a stream and return the final amount-guessing alerts."""
    tables = open_tables(spark, data_dir)
    return replay_table(
        tables, TRANSACTIONS, partial(AMOUNT_GUESSING_RULE.watch, period=DAILY)
    ).read(GUESSING_ALERTS)


def stream_document_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the fact as a stream and return the alerts on invalid passports and accounts."""
    tables = open_tables(spark, data_dir)
    return replay_table(
        tables, TRANSACTIONS, partial(check_documents, data_dir=data_dir)
    ).read(DOCUMENT_ALERTS)
