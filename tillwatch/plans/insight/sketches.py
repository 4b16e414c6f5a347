"""Approximate queries using sketches that are built per partition and then merged."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.columns import IS_SUCCESS, aliased_columns
from tillwatch.model import AMOUNT_TYPE, BLACKLIST, CLIENTS, TRANSACTIONS, Table
from tillwatch.operators import bloom
from tillwatch.operators.links import with_city
from tillwatch.sources.tables import open_tables
from tillwatch.storage.store import Store

CARD_SKETCHES = Table(
    "active_card_sketches",
    {
        "terminal_city": "string",
        "trans_day": "date",
        "row_count": "bigint",
        "cards": "binary",
    },
)
BLACKLIST_BLOOM_FILTER = Table(
    "blacklist_digest", {"word": "bigint", "bits": "bigint", "words": "bigint"}
)

# 2^14 HyperLogLog registers: a standard error of about 0.8 percent.
_HLL_BITS = 14
# A KLL sketch of this size has a rank error of about 0.02 percent.
_KLL_SIZE = 16_384
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Partial sketches are merged into this many groups first, so that no single task has to merge them all.
_MERGE_GROUPS = 256


def approx_active_cards(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct cards used per city and day, per city and overall.

    One HyperLogLog sketch per city and day is stored. The rollups merge these sketches without
    rescanning the fact table.
    """
    tables = open_tables(spark, data_dir)
    daily = (
        with_city(tables.read(TRANSACTIONS).where("card_num IS NOT NULL"), tables)
        .groupBy("terminal_city", *aliased_columns(trans_day="to_date(trans_date)"))
        .agg(
            *aliased_columns(
                row_count="count(*)",
                cards=f"hll_sketch_agg(xxhash64(card_num), {_HLL_BITS})",
            )
        )
    )
    daily = Store.at(spark, store_dir).save(CARD_SKETCHES, daily)
    rollup_aggs = {
        "row_count": "coalesce(sum(row_count), 0)",
        "cards": "hll_union_agg(cards)",
    }
    by_city = daily.groupBy("terminal_city").agg(
        *aliased_columns(grain="'city'", **rollup_aggs)
    )
    overall = by_city.agg(*aliased_columns(grain="'total'", **rollup_aggs))
    return (
        daily.selectExpr("'city_day' AS grain", "*")
        .unionByName(by_city, allowMissingColumns=True)
        .unionByName(overall, allowMissingColumns=True)
        .selectExpr("* EXCEPT (cards)", "hll_sketch_estimate(cards) AS approx_cards")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of successful amounts per city and operation type.

    The sketch stores integer cents rather than floats, so every estimate is an amount present in the data.
    """
    tables = open_tables(spark, data_dir)
    successful = tables.read(TRANSACTIONS).where(f"{IS_SUCCESS} AND amt IS NOT NULL")
    sketch = f"kll_sketch_agg_bigint(CAST(amt * 100 AS bigint), {_KLL_SIZE})"
    estimates = {
        name: f"CAST(kll_sketch_get_quantile_bigint(cents, {rank}D) * 0.01 AS {AMOUNT_TYPE})"
        for name, rank in _QUANTILES.items()
    }
    return (
        with_city(
            successful.select("trans_id", "terminal", "oper_type", "amt").distinct(),
            tables,
        )
        .groupBy("terminal_city", "oper_type")
        .agg(*aliased_columns(transactions="count(*)", cents=sketch))
        .select(
            "terminal_city", "oper_type", "transactions", *aliased_columns(**estimates)
        )
    )


def approx_busiest_cards_and_terminals(
    spark: SparkSession, data_dir: str, share: float = 0.001
) -> DataFrame:
    """Find heavy hitters: all cards and terminals with at least `share` of the fact rows, and none below `share` / 2.

    A single pass builds frequent-items sketches with a count error of at most a fifth of that
    share. A threshold of 0.75 * `share` therefore meets both bounds.
    """
    max_items_tracked = round(20 / share)
    unpivot_expr = (
        "stack(2, 'card', card_num, 'terminal', terminal) AS (kind, key_value)"
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {round(2 / share)})"
    return (
        open_tables(spark, data_dir)
        .read(TRANSACTIONS)
        .selectExpr(
            unpivot_expr, f"spark_partition_id() % {_MERGE_GROUPS} AS merge_group"
        )
        .groupBy("kind", "merge_group")
        .agg(
            *aliased_columns(
                rows="count(*)",
                sketch=f"approx_top_k_accumulate(key_value, {max_items_tracked})",
            )
        )
        .groupBy("kind")
        .agg(*aliased_columns(rows="sum(rows)", top=top_k_expr))
        .selectExpr("kind", "rows", "inline(top) AS (key_value, approx_rows)")
        .where(f"key_value IS NOT NULL AND approx_rows >= {0.75 * share}D * rows")
        .drop("rows")
    )


def approx_blacklist_screen(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Screen every passport in the client history against a stored Bloom filter of the blacklist.

    The filter exposes no passport numbers and has no false negatives; matches need an exact check.
    """
    tables = open_tables(spark, data_dir)
    bloom_filter = bloom.build_filter(tables.read(BLACKLIST), "passport_num")
    bloom_filter = Store.at(spark, store_dir).save(BLACKLIST_BLOOM_FILTER, bloom_filter)
    client_history = tables.read(CLIENTS.history).where("passport_num IS NOT NULL")
    passports = client_history.groupBy("passport_num").agg(
        *aliased_columns(holders="count(DISTINCT client_id)")
    )
    return bloom.probe(passports, "passport_num", bloom_filter, "maybe_listed")
