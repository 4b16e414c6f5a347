"""A distributed Bloom filter, stored as a table so that building and probing scale to any size.

All bits of one value lie in a single 64-bit word. Building is then a grouped `bit_or` and probing a
single equi-join, and the filter never has to fit on one machine.
"""

from pyspark.sql import DataFrame

from tillwatch.functions.columns import aliased_columns
from tillwatch.operators.keyed import lookup_join

# Six bits per value and four values per word give a false positive rate of about 0.4%.
_BITS_PER_VALUE = 6
_VALUES_PER_WORD = 4


def build_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a Bloom filter of a column's non-null values, as rows of `word` (index), `bits` and `words` (count)."""
    df = df.where(f"{column} IS NOT NULL")
    num_words = (
        df.selectExpr(f"approx_count_distinct({column})").first()[0] // _VALUES_PER_WORD
        + 1
    )
    by_word = df.groupBy(aliased_columns(word=_word(column, num_words)))
    return by_word.agg(
        *aliased_columns(bits=f"bit_or({_bit_mask_sql(column)})", words=f"{num_words}L")
    )


def probe(
    df: DataFrame, column: str, bloom_filter: DataFrame, output_column: str
) -> DataFrame:
    """Add `output_column`, which is true for every value in the filter and for a few false positives."""
    num_words = bloom_filter.selectExpr("max(words)").first()[0] or 1
    hashed = df.select(
        "*", *aliased_columns(word=_word(column, num_words), mask=_bit_mask_sql(column))
    )
    joined = lookup_join(hashed, bloom_filter.select("word", "bits"), "word")
    return joined.selectExpr(
        *df.columns, f"coalesce(bits & mask = mask, false) AS {output_column}"
    )


def _word(column: str, num_words: int) -> str:
    return f"pmod(xxhash64({column}), {num_words})"


def _bit_mask_sql(column: str) -> str:
    positions = (
        f"CAST(xxhash64({column}, {seed}) & 63 AS int)"
        for seed in range(_BITS_PER_VALUE)
    )
    return " | ".join(f"shiftleft(1L, {position})" for position in positions)
