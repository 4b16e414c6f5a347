"""Tests that sliced windows match unsliced windows for any slice boundaries, and that slicing balances hot keys."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import Row

from tests.support import to_multiset, make_df
from tillwatch.operators.keyed import repeat_rows
from tillwatch.operators.ordered import KeyOrder
from tillwatch.operators.slicing import UNSLICED, Slicing

SCHEMA = "key string, at bigint, value bigint"
KEYS = ["hot", None, "lone", "cold"]


def make_rows_by_key(seed: int, repeats: bool) -> dict:
    rng = Random(seed)
    positions = {
        key: sorted(rng.sample(range(60), 1 if key == "lone" else 20)) for key in KEYS
    }
    get_repeat_count = (
        (lambda: rng.choice([1, 1, 2, 3, 4, 5, 9])) if repeats else (lambda: 1)
    )
    return {
        key: [
            (key, position, position * 7 % 11)
            for position in positions[key]
            for _ in range(get_repeat_count())
        ]
        for key in KEYS
    }


def make_randomly_sliced_order(
    spark, seed: int, has_hot_ties: bool = False
) -> KeyOrder:
    """Build a KeyOrder with random, data-independent boundaries to cover empty, short, first and last slices."""
    key_hashes = (
        make_df(spark, [(key,) for key in KEYS[:3]], "key string")
        .selectExpr("xxhash64(key)")
        .collect()
    )
    boundaries = [
        Row(key_hash=key_hash, at=position)
        for (key_hash,) in key_hashes
        for position in Random(seed).sample(range(-3, 64), 22)
    ]
    return KeyOrder(
        Slicing(
            ["key"],
            ["at"],
            sorted(boundaries),
            "key_hash bigint, at bigint",
            has_hot_ties,
        )
    )


@pytest.mark.parametrize("has_hot_ties", [False, True])
@pytest.mark.parametrize("distinct", [False, True])
@pytest.mark.parametrize("distances", [(-1,), (1,), (-2, -1, 1), (-1, 3)])
def test_lag_and_lead_across_slice_boundaries(spark, distances, distinct, has_hot_ties):
    seed = sum(distances)
    rows_by_key = make_rows_by_key(seed, repeats=True)
    expected = []
    for rows in rows_by_key.values():
        rows = list(dict.fromkeys(rows)) if distinct else rows
        for index, row in enumerate(rows):
            expected.append(
                (
                    *row,
                    *(
                        (
                            rows[index + offset][1]
                            if 0 <= index + offset < len(rows)
                            else None
                        )
                        for offset in distances
                    ),
                )
            )

    shifts = {f"shifted_{i}": ("at", offset) for i, offset in enumerate(distances)}
    rows = make_df(
        spark, [row for rows in rows_by_key.values() for row in rows], SCHEMA
    )
    shifted_df = make_randomly_sliced_order(spark, seed, has_hot_ties).neighbours(
        rows, shifts, distinct
    )
    assert to_multiset(shifted_df.select(*rows.columns, *shifts)) == to_multiset(
        expected
    )


def test_running_sums_across_slice_boundaries(spark):
    rows_by_key = make_rows_by_key(seed=5, repeats=False)
    expected = [
        (*row, running_sum)
        for rows in rows_by_key.values()
        for row, running_sum in zip(rows, accumulate(value for *_, value in rows))
    ]
    df = make_df(spark, [row for rows in rows_by_key.values() for row in rows], SCHEMA)
    result_df = make_randomly_sliced_order(spark, seed=5).running_sums(
        df, so_far="value"
    )
    assert to_multiset(result_df.select(*df.columns, "so_far")) == to_multiset(expected)


def test_ties_share_rank_across_slice_boundaries(spark):
    rows_by_key = make_rows_by_key(seed=7, repeats=True)
    expected = [
        (*row, rows.index(row) + 1) for rows in rows_by_key.values() for row in rows
    ]
    df = make_df(
        spark,
        [(*row[:-1], row_id) for row_id, row in enumerate(expected)],
        f"{SCHEMA}, id bigint",
    )
    ranked_df = make_randomly_sliced_order(spark, seed=7).ranks(
        df, "place", row_id="id"
    )
    assert to_multiset(ranked_df.drop("id")) == to_multiset(expected)


def test_large_tie_group_is_distributed_across_partitions(session_with):
    spark = session_with(
        {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 32}
    )
    df = spark.range(900_000).selectExpr(
        "0 AS key", "if(id % 3 = 0, 3000, id) AS at", "id"
    )
    ranked_df = KeyOrder.of(df, ["key"], ["at"]).ranks(df, "place", row_id="id")
    tie_counts_df = (
        ranked_df.selectExpr("*", "spark_partition_id() AS task")
        .where("place = 2001")
        .groupBy("task")
        .count()
    )
    ties_per_partition = [row["count"] for row in tie_counts_df.collect()]
    assert sum(ties_per_partition) == 300_000
    assert max(ties_per_partition) < 20_000


def test_attach_joins_lookup_table_to_each_slice_exactly_once(spark):
    input_rows = [
        row for rows in make_rows_by_key(seed=6, repeats=True).values() for row in rows
    ]
    key_order = make_randomly_sliced_order(spark, seed=6)
    shifted_df = key_order.neighbours(
        make_df(spark, input_rows, SCHEMA), {"following": ("at", 1)}
    )
    labels = {"hot": "H", "lone": "L", "cold": "C"}
    joined_df = key_order.attach(
        shifted_df,
        make_df(spark, [*labels.items(), (None, "N")], "key string, label string"),
    )
    assert to_multiset(joined_df.select("key", "at", "label")) == to_multiset(
        (key, position, labels.get(key)) for key, position, _ in input_rows
    )


@pytest.mark.parametrize(
    "time", ["id", "0L"], ids=["spread over time", "all at one instant"]
)
def test_hot_key_is_sliced_evenly(spark, time):
    df = spark.range(1_500_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", f"{time} AS time", "id"
    )
    slicing = Slicing.sampled(df, ["key"], ["time", "id"])
    slice_counts = slicing.slice(df).groupBy("key", "_slice").count().collect()
    assert max(row["count"] for row in slice_counts) < 60_000
    assert {row.key for row in slice_counts if row["_slice"] < UNSLICED} == {-1}
    assert not slicing.has_hot_ties


def test_heavily_duplicated_row_is_detected_as_hot_tie(spark):
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "if(id % 3 = 0, 0, id) AS time"
    )
    assert Slicing.sampled(df, ["key"], ["time"]).has_hot_ties


def test_uniformly_distributed_keys_are_not_sliced(spark):
    assert not Slicing.sampled(
        spark.range(600_000).selectExpr("id % 500 AS key", "id"), ["key"], ["id"]
    ).cuts


def test_repeat_rows_produces_exact_counts_and_balanced_partitions(spark):
    repeat_counts = {"once": 1, "a share": 4096, "just over": 4097, "many": 200_000}
    repeated_df = repeat_rows(
        make_df(spark, repeat_counts.items(), "name string, times bigint"), "times"
    )
    assert dict(repeated_df.groupBy("name").count().collect()) == repeat_counts
    partition_counts = (
        repeated_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 50_000
