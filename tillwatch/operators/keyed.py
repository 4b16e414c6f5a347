"""Per-key operations that keep partitions balanced when keys are skewed."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_MAX_COPIES_PER_ROW = 4096


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether Spark's size estimate is within the broadcast threshold, without triggering a job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def collect_distinct_values(df: DataFrame, expression: str) -> list:
    """Collect the sorted distinct values of a low-cardinality SQL expression, such as a day or a bucket."""
    return sorted(row[0] for row in df.selectExpr(expression).distinct().collect())


def filter_latest_snapshot(snapshots: DataFrame, date_column: str) -> DataFrame:
    """Return the rows with the latest `date_column` value, using a filter that is pushed down to the scan."""
    return snapshots.where(
        snapshots[date_column] == snapshots.selectExpr(f"max({date_column})").first()[0]
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by the SQL sort expressions in `order_by`.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles only one row per task.
    """
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)})"
    return (
        df.selectExpr("*", f"{row_number_sql} AS _place")
        .where("_place = 1")
        .drop("_place")
    )


def prepare_skew_join(lookup_df: DataFrame, key: str) -> DataFrame:
    """Prepare the smaller side of a join so that Spark can split the other side's hot keys.

    Adaptive execution splits a skewed join only if both sides come directly from a shuffle. A table
    that was just grouped by `key` would skip its shuffle and so pin each hot key to one task.
    Wrapping the key in a no-op expression hides that partitioning from the planner.
    """
    return lookup_df.withColumn(
        key, expr(f"CASE WHEN {key} IS NOT NULL THEN {key} END")
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join a DataFrame that may have hot keys to a lookup table with few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise it shuffles and splits skewed partitions.
    """
    return df.join(prepare_skew_join(lookup_df, key), key, how)


def repeat_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row by its value in `count_column`, which must be positive, and drop that column.

    Each count is first split into bounded chunks that are repartitioned across the cluster, so that
    a very large count neither builds a huge array nor overloads one task.
    """
    chunks = df.selectExpr(
        "*", f"explode(sequence(0, {count_column} - 1, {_MAX_COPIES_PER_ROW})) AS _done"
    )
    return (
        chunks.repartition(get_shuffle_partitions(df))
        .selectExpr(
            "*",
            f"explode(sequence(1, least({count_column} - _done, {_MAX_COPIES_PER_ROW}))) AS _copy",
        )
        .drop(count_column, "_done", "_copy")
    )
