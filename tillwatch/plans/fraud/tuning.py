"""Fraud rule analysis: overlap, threshold sensitivity and the impact of late-arriving data."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions import rules
from tillwatch.functions.columns import TRANS_MIDNIGHT, aliased_columns, total
from tillwatch.functions.literals import interval_literal
from tillwatch.model import TRANSACTION_FILES, TRANSACTIONS
from tillwatch.operators import sequences
from tillwatch.operators.alerts import EVIDENCE_SHIFTS, build_rule_evidence
from tillwatch.operators.keyed import collect_distinct_values
from tillwatch.operators.links import with_city
from tillwatch.operators.ordered import KeyOrder
from tillwatch.sources import lines
from tillwatch.sources.tables import open_tables, read_transactions_for_days
from tillwatch.storage.scratch import materialize

SEQUENCE_RULES = {
    rules.DIFFERENT_CITIES: rules.changes_city,
    rules.SELECTION_AMOUNT: rules.guesses_amount,
}
SWEEP_MINUTES = (5, 10, 20, 30, 60, 120, 1440)


def fraud_rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions, cards and amounts by combination of matched rules, which a single label hides."""
    rule_flags = {
        event_type.replace(" ", "_"): f"{condition} IS TRUE"
        for event_type, condition in rules.all_rules(TRANS_MIDNIGHT).items()
    }
    return (
        build_rule_evidence(open_tables(spark, data_dir))
        .groupBy(aliased_columns(**rule_flags))
        .agg(
            *aliased_columns(
                transactions="count(*)",
                cards="count(DISTINCT card_num)",
                total_amount=total(),
            )
        )
    )


def rule_threshold_sweep(
    spark: SparkSession, data_dir: str, minutes: Sequence[int] = SWEEP_MINUTES
) -> DataFrame:
    """Count the alerts and flagged cards for each sequence rule at each time threshold.

    All thresholds use the same lead/lag columns, so the fact table is sorted only once.
    """
    tables = open_tables(spark, data_dir)
    transactions = sequences.drop_null_cards(tables.read(TRANSACTIONS))
    order = sequences.build_card_order(transactions)
    count_exprs, result_structs = {}, []
    for event_type, rule in SEQUENCE_RULES.items():
        for threshold in minutes:
            name = f"hits_{len(count_exprs)}"
            count_exprs[name] = f"count_if({rule(timedelta(minutes=threshold))})"
            result_structs.append(
                f"struct('{event_type}' AS event_type, {threshold} AS limit_minutes,"
                f" coalesce(sum({name}), 0) AS alerts, count_if({name} > 0) AS cards)"
            )
    return (
        sequences.with_evidence(with_city(transactions, tables), EVIDENCE_SHIFTS, order)
        .groupBy("card_num")
        .agg(*aliased_columns(**count_exprs))
        .selectExpr(f"inline(array({', '.join(result_structs)}))")
    )


def late_alert_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sequence alerts on already loaded transactions that pending files would add or withdraw.

    A new record only affects transactions on the same card within a rule's time window, so only those
    ranges of the fact table are evaluated, once without and once with the new records.
    """
    tables = open_tables(spark, data_dir)
    fact_df = tables.read(TRANSACTIONS)
    incoming_df = materialize(
        lines.deduplicate_transactions(lines.good_lines(tables.read(TRANSACTION_FILES)))
    )
    new_df = materialize(
        sequences.drop_null_cards(
            lines.exclude_known_transactions(incoming_df, fact_df)
        )
    )

    margin = 2 * max(rules.TRAVEL_WINDOW, rules.AMOUNT_GUESSING_WINDOW)
    days_sql = f"explode(array(to_date(trans_date - {interval_literal(margin)}), to_date(trans_date + {interval_literal(margin)})))"
    candidates = read_transactions_for_days(
        tables, collect_distinct_values(new_df, days_sql)
    )
    existing_df = materialize(
        sequences.filter_near_spans(
            candidates, sequences.get_card_spans(new_df), margin
        ).select(fact_df.columns)
    )
    scenarios = existing_df.selectExpr(
        "*", "true AS loaded", "explode(array(false, true)) AS after"
    ).unionByName(
        new_df.selectExpr(*TRANSACTIONS.columns, "false AS loaded", "true AS after")
    )
    order = KeyOrder.of(scenarios, ["card_num", "after"], sequences.TRANSACTION_ORDER)
    labels_sql = ", ".join(
        f"if({rule()}, '{event_type}', NULL)"
        for event_type, rule in SEQUENCE_RULES.items()
    )
    return (
        order.neighbours(with_city(scenarios, tables), EVIDENCE_SHIFTS, distinct=True)
        .where("loaded")
        .selectExpr("*", f"explode(array({labels_sql})) AS event_type")
        .where("event_type IS NOT NULL")
        .groupBy("trans_id", "event_type", "card_num", "trans_date")
        .agg(
            *aliased_columns(
                correction="CASE WHEN count(*) = 1 THEN if(bool_or(after), 'added', 'withdrawn') END"
            )
        )
        .where("correction IS NOT NULL")
    )
