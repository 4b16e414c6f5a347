"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillwatch.llm.tasks import unique_column_name, sanitize_text
from tillwatch.operators.keyed import fits_broadcast, get_shuffle_partitions

# Any key outside the 1,024 most frequent accounts for less than 0.1% of the rows.
_MAX_SALTED_KEYS = 1024
_MIN_ROWS_PER_SALT = 64
_SALTS_PER_PARTITION = 4


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "left",
) -> DataFrame:
    """Join a DataFrame with hot keys to an unskewed lookup table. `how` is "left" or "inner".

    Unless Spark will broadcast the lookup table, rows with the most frequent keys are salted by a hash
    of the `spread_by` column, and the lookup rows for those keys are replicated for every salt value.
    Null keys never match, but are salted too.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, keys, how)
    max_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df)
    hot_keys_df = broadcast(
        df.groupBy(keys)
        .count()
        .where(f"count > {_MIN_ROWS_PER_SALT}")
        .orderBy(desc("count"), *keys)
        .limit(_MAX_SALTED_KEYS)
        .selectExpr(
            *keys, f"least(ceil(count / {_MIN_ROWS_PER_SALT}), {max_salts}) AS _salt"
        )
    )
    salt_count = coalesce("_salt", lit(1))
    left_salt_count = when(
        expr(" OR ".join(f"{key} IS NULL" for key in keys)), max_salts
    ).otherwise(salt_count)
    salted_df = df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", pmod(xxhash64(spread_by), left_salt_count)
    )
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def row_key(id_column: str = "doc_id", text_column: str = "text") -> Column:
    """Build an (id, text hash) key that only duplicate rows share, even when ids are null or not unique."""
    doc_id = col(id_column).cast("bigint")
    return struct(
        doc_id.alias("id"), xxhash64(sanitize_text(text_column)).alias("text_hash")
    )


def filter_by_row_key(
    df: DataFrame, key: Column, lookup_df: DataFrame, how: str
) -> DataFrame:
    """Return rows whose key is ("semi") or is not ("anti") in the `row_key` column of a materialized table.

    Spark broadcasts the keys if they are small enough. Otherwise a shuffle hash join avoids sorting the text.
    """
    key_column = unique_column_name(df, "listed_key")
    keys_df = lookup_df.select(col("row_key").alias(key_column))
    return df.join(
        keys_df if fits_broadcast(keys_df) else keys_df.hint("shuffle_hash"),
        key == col(key_column),
        how,
    )
