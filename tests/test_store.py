"""Tests for the store's atomic multi-table commits and for scratch storage."""

from datetime import date
from pathlib import Path

import pytest

from tests.support import to_multiset, make_df
from tillwatch.model import Table
from tillwatch.sources.tables import open_tables
from tillwatch.storage.scratch import materialize
from tillwatch.storage.store import Store

SALES = Table("sales", {"day": "date", "amount": "bigint"}, part="day")
NOTES = Table("notes", {"note": "string"})
MONDAY, TUESDAY, WEDNESDAY = (date(2025, 6, day) for day in (2, 3, 4))


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "odd [name] 100%")


def sales(spark, *rows):
    return make_df(spark, rows, SALES.schema)


def test_changes_become_visible_atomically_on_publish(spark, root):
    writer = Store(spark, root)
    writer.append(SALES, sales(spark, (MONDAY, 1)))
    writer.replace(NOTES, make_df(spark, [("first",)], NOTES.schema))
    writer.progress["last_day"] = str(MONDAY)
    before = Store(spark, root)
    writer.publish()
    after = Store(spark, root)

    assert (
        before.read(SALES).count(),
        before.read(NOTES).count(),
        before.progress,
    ) == (0, 0, {})
    assert (after.read(SALES).count(), after.read(NOTES).count(), after.progress) == (
        1,
        1,
        writer.progress,
    )
    assert before.read(SALES).dtypes == after.read(SALES).dtypes


def test_second_concurrent_writer_fails_to_publish(spark, root):
    first = Store(spark, root)
    second = Store(spark, root)
    first.progress["writer"], second.progress["writer"] = 1, 2
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()
    assert Store(spark, root).progress == {"writer": 1}


def test_partition_overwrite_preserves_other_partition_files(spark, root):
    store = Store(spark, root)
    store.append(SALES, sales(spark, (MONDAY, 1), (TUESDAY, 2), (WEDNESDAY, 3)))
    monday_path, tuesday_path, wednesday_path = store.paths(SALES)
    store.replace_parts(SALES, [TUESDAY, WEDNESDAY], sales(spark, (TUESDAY, 20)))

    assert to_multiset(store.read(SALES)) == to_multiset([(MONDAY, 1), (TUESDAY, 20)])
    assert monday_path in store.paths(SALES)
    assert store.superseded() == [tuesday_path, wednesday_path]
    assert len(store.read(SALES, since=TUESDAY).inputFiles()) == 1


def test_external_data_is_read_in_place_and_never_modified(spark, root, tmp_path):
    external_dir = tmp_path / "original"
    sales(spark, (MONDAY, 1), (TUESDAY, 2)).write.parquet(str(external_dir))
    original_contents = {file: file.read_bytes() for file in external_dir.iterdir()}
    store = Store(spark, root)
    store.adopt(SALES, [str(external_dir)], (MONDAY, TUESDAY))

    assert not store.read(SALES, since=WEDNESDAY).inputFiles()
    assert to_multiset(store.read_parts(SALES, [TUESDAY])) == to_multiset(
        [(TUESDAY, 2)]
    )
    store.replace_parts(SALES, [TUESDAY], sales(spark, (WEDNESDAY, 3)))
    assert to_multiset(store.read(SALES)) == to_multiset([(MONDAY, 1), (WEDNESDAY, 3)])
    assert {
        file: file.read_bytes() for file in external_dir.iterdir()
    } == original_contents
    assert not store.superseded()


def test_open_tables_reads_warehouse_and_raises_on_missing_table(spark, root):
    Store(spark, root).save(SALES, sales(spark, (MONDAY, 1)))
    assert open_tables(spark, root).read(SALES).count() == 1
    with pytest.raises(FileNotFoundError, match="notes"):
        open_tables(spark, root).read(NOTES)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file,) = materialize(sales(spark, (MONDAY, 1))).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(file.removeprefix("file:")).is_relative_to(
        checkpoint_dir.removeprefix("file:")
    )
