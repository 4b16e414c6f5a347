"""Jobs for the persisted fraud report: batch appends, the legacy report and backfills."""

from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.columns import aliased_columns
from tillwatch.functions.literals import create_literal_df, timestamp_literal
from tillwatch.model import REPORT, TRANSACTIONS, Table
from tillwatch.operators.alerts import batch_report, build_historical_report
from tillwatch.operators.legacy_alerts import all_versions_report
from tillwatch.session import run_concurrently
from tillwatch.sources.tables import open_tables
from tillwatch.storage.store import Store

# Fixed default timestamps keep runs without arguments reproducible.
BATCH_TIME = datetime(2025, 5, 15)
REPORT_TIME = datetime(2025, 6, 2, 6)

_EVENT_FIELDS = {
    column: dtype for column, dtype in REPORT.types.items() if column != "report_dt"
}
STAGED_REPORT = Table("stg_rep_fraud", REPORT.types)
REPORT_BY_DAY = Table(
    "rep_fraud_by_day",
    {"trans_id": "bigint", "report_day": "date", **_EVENT_FIELDS},
    part="report_day",
    gather=True,
)


def fraud_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batch_time: datetime = BATCH_TIME,
    report_time: datetime = REPORT_TIME,
) -> DataFrame:
    """Append transactions since `batch_time` that match a fraud rule, with client contact details."""
    alerts = batch_report(open_tables(spark, data_dir), batch_time, report_time)
    return _append_to_report(Store.at(spark, store_dir), alerts)


def report_latest_day(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append the latest loaded day's report, starting at its first transaction and stamped with the current time.

    Returns this run's rows with their batch time, or no rows if the fact table is empty.
    """
    tables = open_tables(spark, data_dir)
    store = Store.at(spark, store_dir)
    latest_partition = max(
        map(date.fromisoformat, tables.parts(TRANSACTIONS)), default=None
    )
    by_day = tables.read(TRANSACTIONS, since=latest_partition).groupBy(
        *aliased_columns(day=TRANSACTIONS.part)
    )
    batch_time = (
        by_day.agg(*aliased_columns(first="min(trans_date)"))
        .selectExpr("max(first)")
        .first()[0]
    )
    alerts = (
        batch_report(tables, batch_time, datetime.now())
        if batch_time
        else create_literal_df(spark, [], REPORT.schema)
    )
    staged_df = store.replace(STAGED_REPORT, alerts)
    store.append_staged(REPORT, STAGED_REPORT)
    store.publish()
    return staged_df.selectExpr(
        f"{timestamp_literal(batch_time)} AS batch_ts", *_EVENT_FIELDS
    )


def fraud_report_all_versions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    batch_time: datetime = BATCH_TIME,
    report_time: datetime = REPORT_TIME,
) -> DataFrame:
    """Append the legacy report, in which each transaction fans out across all versions of every dimension."""
    alerts = all_versions_report(open_tables(spark, data_dir), batch_time, report_time)
    return _append_to_report(Store.at(spark, store_dir), alerts)


def compare_with_legacy_report(
    spark: SparkSession, data_dir: str, batch_time: datetime = BATCH_TIME
) -> DataFrame:
    """Reconcile the current and legacy reports by day and rule, to explain differences after a migration.

    Returns both row counts and the number of distinct rows found only in each report.
    """
    tables = open_tables(spark, data_dir)
    tasks = [
        partial(builder, tables, batch_time, REPORT_TIME)
        for builder in (batch_report, all_versions_report)
    ]
    current, legacy = run_concurrently(spark, tasks)
    measures = aliased_columns(
        current_rows="sum(in_current)",
        legacy_rows="sum(in_legacy)",
        only_current="count_if(in_legacy = 0)",
        only_legacy="count_if(in_current = 0)",
    )
    return (
        current.selectExpr("*", "false AS legacy")
        .unionByName(legacy.selectExpr("*", "true AS legacy"))
        .groupBy(REPORT.columns)
        .agg(
            *aliased_columns(
                in_current="count_if(NOT legacy)", in_legacy="count_if(legacy)"
            )
        )
        .groupBy(*aliased_columns(event_day="to_date(event_dt)"), "event_type")
        .agg(*measures)
    )


def fraud_report_backfill(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill the report, evaluating each transaction against point-in-time data.

    Only the partitions from `first_day` through `last_day` are overwritten. If just one is given,
    only that day is rebuilt. If neither is given, all days are rebuilt.
    """
    tables = open_tables(spark, data_dir)
    store = Store.at(spark, store_dir)
    if first_day is None and last_day is None:
        return store.save(REPORT_BY_DAY, build_historical_report(tables))
    start = first_day or last_day
    end = last_day or first_day
    days = [start + timedelta(days=offset) for offset in range((end - start).days + 1)]
    store.replace_parts(
        REPORT_BY_DAY, days, build_historical_report(tables, (start, end))
    )
    store.publish()
    return store.read(REPORT_BY_DAY)


def _append_to_report(store: Store, alerts: DataFrame) -> DataFrame:
    store.append(REPORT, alerts)
    store.publish()
    return store.read(REPORT)
