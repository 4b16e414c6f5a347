"""Tests for JDBC extraction from a live database. No server is started: the generated SQL runs against DuckDB."""

from datetime import date, datetime

import duckdb
import pytest
from pyspark.sql import DataFrameReader

from tests.support import to_multiset
from tillwatch.model import CARDS, OPERATIONAL_DIMENSIONS
from tillwatch.plans.load.increments import (
    InconsistentSourceError,
    stage_consistent_extract,
)
from tillwatch.plans.load.warehouse import Warehouse, staged_changes, staged_keys
from tillwatch.sources.operational import Database

DAY = date(2025, 5, 30)


@pytest.fixture
def bank(spark, monkeypatch):
    connection = duckdb.connect()
    connection.execute("CREATE SCHEMA core")
    for dimension in OPERATIONAL_DIMENSIONS:
        columns = dimension.snapshots.schema.replace("timestamp_ntz", "timestamp")
        key = dimension.snapshots.columns[0]
        connection.execute(f"CREATE TABLE core.{dimension.entity} ({columns})")
        connection.execute(
            f"INSERT INTO core.{dimension.entity} ({key}, create_dt) SELECT *, '2025-05-01' FROM range(5)"
        )

    def fake_jdbc(_, url, table, predicates=None, properties=None):
        query = " UNION ALL ".join(
            f"SELECT * FROM {table} WHERE {predicate}"
            for predicate in predicates or ["true"]
        )
        return spark.createDataFrame(connection.cursor().sql(query).to_arrow_table())

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    return connection


def update_card(connection, card_num: str, day: int) -> None:
    connection.execute(
        f"UPDATE core.cards SET update_dt = '2025-05-{day}' WHERE card_num = '{card_num}'"
    )


def update_after_each_read(monkeypatch, connection, update_days: list[int]) -> None:
    original_snapshot = Database.snapshot

    def read_then_update(source, dimension, day):
        snapshot_df = original_snapshot(source, dimension, day)
        if dimension is CARDS and update_days:
            update_card(connection, "2", update_days.pop(0))
        return snapshot_df

    monkeypatch.setattr(Database, "snapshot", read_then_update)


def test_extract_retries_from_previous_watermarks_after_concurrent_update(
    spark, bank, monkeypatch
):
    warehouse = Warehouse.starting_empty(spark, [])
    warehouse.marks["cards"] = datetime(2025, 5, 1)
    update_card(bank, "1", 20)
    update_after_each_read(monkeypatch, bank, [21])

    assert stage_consistent_extract(
        warehouse,
        Database(spark, "jdbc:unused", "core", bucket="hash({key}) % {buckets}"),
        DAY,
    )
    assert to_multiset(
        warehouse.store.read(staged_changes(CARDS)).select("card_num")
    ) == to_multiset(["1", "2"])
    assert to_multiset(warehouse.store.read(staged_keys(CARDS))) == to_multiset(
        (card, DAY) for card in "01234"
    )
    assert warehouse.marks["cards"] == datetime(2025, 5, 21)


def test_extract_fails_when_source_changes_on_every_attempt(spark, bank, monkeypatch):
    update_after_each_read(monkeypatch, bank, [21, 22])
    with pytest.raises(InconsistentSourceError):
        stage_consistent_extract(
            Warehouse.starting_empty(spark, []),
            Database(spark, "jdbc:unused", "core"),
            DAY,
            attempts=2,
        )


def test_repr_does_not_expose_credentials(spark):
    # The password is a dummy value.
    assert "sesame" not in repr(
        Database(spark, "jdbc:unused?password=sesame", "core", {"password": "sesame"})
    )
