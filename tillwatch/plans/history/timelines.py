"""Change history and timelines for clients, accounts and cards."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.columns import IS_LIVE, aliased_columns
from tillwatch.model import ACCOUNTS, CARDS, CLIENTS, OPERATIONAL_DIMENSIONS
from tillwatch.operators.intervals import (
    get_attribute_changes,
    find_changed_versions,
    build_version_order,
)
from tillwatch.operators.keyed import union_all
from tillwatch.operators.periods import MIN_TIMESTAMP, MAX_TIMESTAMP, PeriodIndex
from tillwatch.operators.versions import with_entity_key
from tillwatch.session import run_concurrently
from tillwatch.sources.tables import TableSource, open_tables


def client_attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an audit log of client attribute changes, with the change time and the old and new values."""
    return get_attribute_changes(
        open_tables(spark, data_dir).read(CLIENTS.history), CLIENTS
    )


def card_ownership_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximal contiguous periods in which each card belonged to one account and one client.

    Both histories are first reduced to the versions that change ownership. Each overlap of a card
    period with an account period is then already maximal, so no interval merging is needed.
    """
    tables = open_tables(spark, data_dir)
    cards, owners = run_concurrently(
        spark,
        [
            lambda: _build_card_periods(tables),
            lambda: _build_account_owner_periods(tables),
        ],
    )
    return owners.overlapping(cards, "effective_from", "card_until").selectExpr(
        "card_num",
        "greatest(effective_from, since) AS period_start",
        f"nullif(least(card_until, until), {MAX_TIMESTAMP}) AS period_end",
        "account_num",
        "client",
    )


def daily_live_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opened, updated, deleted and end-of-day live keys per entity and change date."""
    tables = open_tables(spark, data_dir)
    versions = union_all(
        with_entity_key(
            tables.read(dim.history), dim, "effective_from", f"{IS_LIVE} AS live"
        )
        for dim in OPERATIONAL_DIMENSIONS
    )
    change_counts = aliased_columns(
        opened="count_if(live AND was_live IS NOT TRUE)",
        updated="count_if(live AND was_live)",
        deleted="count_if(NOT live AND was_live)",
    )
    return (
        build_version_order(versions, "entity", "entity_key")
        .neighbours(versions, {"was_live": ("live", -1)})
        .groupBy("entity", *aliased_columns(change_date="to_date(effective_from)"))
        .agg(*change_counts)
        .selectExpr(
            "*",
            "sum(opened - deleted) OVER (PARTITION BY entity ORDER BY change_date) AS live_keys",
        )
    )


def _build_card_periods(tables: TableSource) -> DataFrame:
    """Return the periods in which a card is live on one account, from `effective_from` to `card_until`."""
    versions = tables.read(CARDS.history).selectExpr(
        "card_num", "effective_from", "account_num", f"{IS_LIVE} AS live"
    )
    order = build_version_order(versions, "card_num")
    changes = find_changed_versions(order, versions, ["account_num", "live"])
    return (
        order.neighbours(changes, {"next_from": ("effective_from", 1)})
        .where("live")
        .selectExpr(
            "card_num",
            "account_num",
            "effective_from",
            f"coalesce(next_from, {MAX_TIMESTAMP}) AS card_until",
        )
    )


def _build_account_owner_periods(tables: TableSource) -> PeriodIndex:
    """Index each account's client by period. The client is null before the account exists and while it is deleted."""
    versions = tables.read(ACCOUNTS.history).selectExpr(
        "account_num", "effective_from", f"if({IS_LIVE}, client, NULL) AS client"
    )
    changes = find_changed_versions(
        build_version_order(versions, "account_num"), versions, ["client"]
    )
    sentinel_rows = versions.selectExpr(
        "account_num", f"{MIN_TIMESTAMP} AS effective_from"
    ).distinct()
    owners = changes.unionByName(sentinel_rows, allowMissingColumns=True)
    return PeriodIndex.of(owners, "account_num", ["client"], ties=["client NULLS LAST"])
