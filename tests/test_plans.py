"""Tests for physical plan properties that matter at scale: few shuffles, pruned scans and skew handling."""

import re

import pytest

from tests.support import to_multiset, get_final_plan, sql
from tillwatch.definitions import get_definition
from tillwatch.operators.keyed import first_per_key, lookup_join
from tillwatch.operators.slicing import MIN_SLICE_ROWS_SETTING, sliced_lookup_join
from tillwatch.plans.fraud import detection, evidence, report

NO_BROADCAST = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"]
        for row in df.selectExpr("spark_partition_id() AS at")
        .groupBy("at")
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_sequence_rule_shuffles_once_and_prunes_columns(spark, small_tables):
    plan = get_final_plan(detection.rule_selection_amount(spark, small_tables))
    assert (plan.count("Exchange "), plan.count("Sort ")) == (1, 1)
    assert "oper_type" not in plan
    assert "IsNotNull(card_num)" in plan


def test_hot_card_rescan_uses_predicate_pushdown(session_with, small_tables):
    spark = session_with(
        {MIN_SLICE_ROWS_SETTING: 20, "spark.sql.maxMetadataStringLength": 1000}
    )
    assert re.search(
        r"(In|EqualTo)\(card_num,",
        get_final_plan(detection.rule_selection_amount(spark, small_tables)),
    )


@pytest.mark.parametrize(
    "min_slice_rows", [10**6, 20], ids=["no hot card", "hot cards"]
)
@pytest.mark.parametrize(
    "join, hash_table_size", [("SortMergeJoin", "0"), ("ShuffledHashJoin", "64m")]
)
def test_cardholder_join_reuses_window_partitioning(
    session_with, small_tables, min_slice_rows, join, hash_table_size
):
    spark = session_with({**NO_BROADCAST, MIN_SLICE_ROWS_SETTING: min_slice_rows})
    spark.conf.set(
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold", hash_table_size
    )
    plan = get_final_plan(detection.classify_transactions(spark, small_tables))
    plan_above_window = plan[: plan.index("Window ")]
    assert join in plan_above_window
    assert "Exchange" not in plan_above_window


@pytest.mark.parametrize(
    "job", [detection.classify_transactions, evidence.enrich_transactions_as_of]
)
def test_rules_avoid_python_udfs_nested_loop_joins_and_single_partitions(
    strained, odd_tables, job
):
    assert not re.search(
        "Python|Arrow|NestedLoop|Cartesian|SinglePartition",
        get_final_plan(job(strained, odd_tables)),
    )


@pytest.mark.parametrize(
    "job",
    [
        evidence.enrich_transactions,
        evidence.enrich_transactions_as_of,
        report.fraud_report,
    ],
)
def test_results_match_reference_sql_with_auto_broadcast_disabled(
    session_with, odd_tables, job
):
    spark = session_with(
        {"spark.sql.autoBroadcastJoinThreshold": -1, MIN_SLICE_ROWS_SETTING: 4}
    )
    assert to_multiset(job(spark, odd_tables)) == to_multiset(
        sql(odd_tables, get_definition(job.__name__)).fetchall()
    )


def test_aqe_skew_join_applies_to_lookup_on_aggregated_table(session_with):
    skew_config = {
        "skewJoin.skewedPartitionThresholdInBytes": "10k",
        "advisoryPartitionSizeInBytes": "10k",
    }
    spark = session_with(
        NO_BROADCAST
        | {f"spark.sql.adaptive.{name}": size for name, size in skew_config.items()}
    )
    spark.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    skewed_df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, id % 1000, 0) AS key", "id"
    )
    lookup_df = first_per_key(
        spark.range(3000).selectExpr("id % 1000 AS key", "id AS value"),
        ["key"],
        ["value"],
    )
    assert "skew=true" in get_final_plan(
        lookup_join(skewed_df, lookup_df, "key").selectExpr("sum(id + value)")
    )


@pytest.mark.parametrize(
    "trans_id",
    ["id", "if(id % 3 = 0, 0, id)"],
    ids=["a hot key", "a hot group of copies"],
)
def test_sliced_lookup_join_is_correct_and_balanced_without_aqe(session_with, trans_id):
    spark = session_with(
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": 32,
        }
    )
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 > 0 THEN id % 1999 END AS key"
    skewed_df = spark.range(900_000, numPartitions=8).selectExpr(
        key_expr, f"{trans_id} AS trans_id"
    )
    joined_df = sliced_lookup_join(
        skewed_df, spark.range(1500).selectExpr("id AS key", "-id AS value"), "key"
    )
    correct_count_expr = "count_if(value <=> if(key < 1500, -key, NULL))"
    assert joined_df.selectExpr("count(*)", correct_count_expr).first() == (
        900_000,
        900_000,
    )
    assert largest_task_share(joined_df) < 0.15
