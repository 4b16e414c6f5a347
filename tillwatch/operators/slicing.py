"""Range-partition hot keys into ordered slices of roughly equal size to mitigate skew.

A window partitioned by card sends all of a card's rows to one task, so a pooled corporate card can
bottleneck the whole job. Fixed time buckets would only move the skew to a busy hour. Instead, slice
boundaries are sampled, as in range partitioning, but only within hot keys. The sample affects how
balanced the slices are, never a job's results.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    broadcast,
    explode,
    expr,
    floor,
    get,
    lit,
    reverse,
    sequence,
    when,
)

from tillwatch.functions.columns import aliased_columns
from tillwatch.functions.literals import struct_array
from tillwatch.operators.keyed import (
    fits_broadcast,
    lookup_join,
    get_shuffle_partitions,
)

# Hot key slice IDs start at 0. Any other key is a single slice with an ID at or above this offset.
UNSLICED = 2**62

MIN_SLICE_ROWS_SETTING = "spark.tillwatch.minSliceRows"
_DEFAULT_MIN_SLICE_ROWS = 25_000
_SLICES_PER_PARTITION = 8
_MAX_SLICES = 65_536
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class Slicing:
    """Range boundaries that split the ordered rows of each hot key into slices.

    `cuts` holds the sorted boundaries: a key hash followed by the order columns. Keys are identified
    by hash alone, which handles null and composite keys uniformly; a collision only splits a small key too.
    `has_hot_ties` is true if rows with the same sort key, which cannot be split, fill a whole slice.
    `hot_values` holds the hot keys as SQL literals, if the key is a single string or bigint column.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[Row] = ()
    cut_schema: str = ""
    has_hot_ties: bool = False
    hot_values: Sequence[str] = ()

    @classmethod
    def sampled(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        weight: str | None = None,
    ) -> Self:
        """Compute slice boundaries in one pass over the key and order columns. Order columns must be non-null.

        `weight` is a SQL expression for each row's fan-out in a downstream join.
        """
        min_rows = int(
            df.sparkSession.conf.get(
                MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS)
            )
        )
        num_slices = min(
            _SLICES_PER_PARTITION * get_shuffle_partitions(df), _MAX_SLICES
        )
        rate = min(_SAMPLES_PER_SLICE / min_rows, 1.0)
        position_sql = (
            f"struct({_key_hash_sql(keys)} AS key_hash, {', '.join(order)}) AS position"
        )
        sampled_df = _sample_by_rate(df, rate, weight).selectExpr(
            position_sql, f"{_key_literal_sql(df, keys)} AS value"
        )
        sample_rows, sampled_count = _collect_bounded_sample(
            sampled_df, _SAMPLES_PER_SLICE * num_slices
        )
        positions = sorted(row.position for row in sample_rows)
        estimated_rows = sampled_count / rate
        if estimated_rows < 2 * min_rows:
            return cls(keys, order)

        step = max(
            2, round(len(positions) * max(min_rows / estimated_rows, 1 / num_slices))
        )
        by_key = [
            list(group)
            for _, group in groupby(positions, key=lambda position: position.key_hash)
        ]
        boundaries = {
            boundary
            for group in by_key
            if len(group) >= 2 * step
            for boundary in group[step::step]
        }
        schema = ", ".join(
            f"{column} {dtype}"
            for column, dtype in sampled_df.select("position.*").dtypes
        )
        hot_values = {row.value for row in sample_rows if row.position in boundaries}
        has_hot_ties = max(Counter(positions).values()) >= step
        return cls(
            keys,
            order,
            sorted(boundaries),
            schema,
            has_hot_ties,
            () if None in hot_values else sorted(hot_values),
        )

    @property
    def is_hot(self) -> str:
        """SQL predicate matching hot keys. Prefers the key itself over its hash to allow predicate pushdown."""
        if self.hot_values:
            return f"({self.keys[0]} IN ({', '.join(self.hot_values)}) AND {self.keys[0]} IS NOT NULL)"
        hashes = ", ".join(
            f"{key_hash}L"
            for key_hash in sorted({boundary.key_hash for boundary in self.cuts})
        )
        return f"{_key_hash_sql(self.keys)} IN ({hashes})" if hashes else "false"

    @property
    def is_on_cut(self) -> Column:
        """Whether a sliced row lies exactly on the lower boundary of its slice."""
        if not self.cuts:
            return lit(False)
        boundaries = struct_array(
            (boundary.asDict() for boundary in self.cuts), self.cut_schema
        )
        lower_bound = get(
            boundaries, expr(f"CAST(if(_slice < {UNSLICED}, _slice - 1, NULL) AS int)")
        )
        return lower_bound.eqNullSafe(
            expr(
                f"struct({_key_hash_sql(self.keys)} AS key_hash, {', '.join(self.order)})"
            )
        )

    @property
    def uncut_slice(self) -> str:
        """SQL expression for the slice ID of an unsplit key.

        The ID is derived from the key hash. Spark sorts fastest when the eight-byte sort key prefixes
        differ. Card numbers share a prefix, so sorting by slice first helps even when no key is split.
        """
        return f"(shiftrightunsigned({_key_hash_sql(self.keys)}, 2) | {UNSLICED})"

    def slice(self, df: DataFrame) -> DataFrame:
        """Add the `_slice` column: for hot keys, the number of boundaries at or before the row.

        Uses a binary search, unrolled into one projection per level so that it benefits from codegen.
        """
        if not self.cuts:
            return df.selectExpr("*", f"{self.uncut_slice} AS _slice")
        position_sql = (
            f"struct({_key_hash_sql(self.keys)} AS key_hash, {', '.join(self.order)})"
        )
        projections = [expr(f"if({self.is_hot}, {position_sql}, NULL) AS _position")]
        index_sql = "0L"
        for level in reversed(range(len(self.cuts).bit_length())):
            probes = self.cuts[(1 << level) - 1 :: 2 << level]
            projections.append(
                struct_array(
                    (probe.asDict() for probe in probes), self.cut_schema
                ).alias(f"_probes_{level}")
            )
            at_or_after_probe = (
                f"get(_probes_{level}, CAST({index_sql} AS int)) <= _position"
            )
            projections.append(
                expr(
                    f"2 * {index_sql} + if({at_or_after_probe}, 1, 0) AS _passed_{level}"
                )
            )
            index_sql = f"_passed_{level}"
        indexed_df = df.select("*", *projections)
        return indexed_df.selectExpr(
            *df.columns,
            f"if(_position IS NULL, {self.uncut_slice}, {index_sql}) AS _slice",
        )

    def join(
        self, sliced_df: DataFrame, lookup_df: DataFrame, how: str = "left"
    ) -> DataFrame:
        """Join sliced rows to a lookup table on the keys, replicating a hot key's lookup rows to each slice.

        Rows already partitioned by slice, for example by a window, are not shuffled again.
        """
        slice_id = expr(self.uncut_slice)
        if self.cuts:
            hashes = struct_array(
                ({"key_hash": boundary.key_hash} for boundary in self.cuts),
                "key_hash bigint",
            )["key_hash"]
            key_hash = expr(_key_hash_sql(self.keys))
            first_slice = array_position(hashes, key_hash) - 1
            last_slice = len(self.cuts) + 1 - array_position(reverse(hashes), key_hash)
            slice_ids = when(
                expr(self.is_hot),
                array_append(sequence(first_slice, last_slice), slice_id),
            )
            slice_id = explode(slice_ids.otherwise(array(slice_id)))
        return sliced_df.join(
            lookup_df.withColumn("_slice", slice_id), ["_slice", *self.keys], how
        )


def sliced_lookup_join(
    transactions: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join transactions to a lookup table with unique keys, splitting hot keys unless the table is broadcast.

    Pass `sample_from` to sample a cheaper source of the same transactions, such as one upstream of other joins.
    """
    if fits_broadcast(lookup_df):
        return transactions.join(lookup_df, key, how)
    slicing = Slicing.sampled(
        transactions if sample_from is None else sample_from, [key], ["trans_id"]
    )
    if not (slicing.cuts and slicing.has_hot_ties):
        return slicing.join(slicing.slice(transactions), lookup_df, how).drop("_slice")
    # Duplicates of a transaction always share a slice, so use a broadcast join for hot keys to avoid the
    # shuffle. The broadcast side has one row per hot key, which is fewer than `_MAX_SLICES` rows.
    hot_df = transactions.where(slicing.is_hot).join(
        broadcast(lookup_df.where(slicing.is_hot)), key, how
    )
    return lookup_join(
        transactions.where(f"NOT {slicing.is_hot}"), lookup_df, key, how
    ).unionByName(hot_df)


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _key_literal_sql(df: DataFrame, keys: Sequence[str]) -> str:
    """Return SQL that formats a row's key as a SQL literal, or null unless it is a single string or bigint."""
    sql_by_type = {
        "string": f"concat('CAST(X', char(39), hex({keys[0]}), char(39), ' AS string)')",
        "bigint": f"concat({keys[0]}, 'L')",
    }
    return sql_by_type.get(
        dict(df.dtypes)[keys[0]] if len(keys) == 1 else "", "CAST(NULL AS string)"
    )


def _sample_by_rate(df: DataFrame, rate: float, weight: str | None) -> DataFrame:
    """Sample each row `rate` times on average, scaled by `weight` if given."""
    if weight is None:
        return df.sample(rate, seed=1)
    weighted_df = df.selectExpr("*", f"int({weight} * {rate}D + rand(1)) AS _times")
    return weighted_df.selectExpr("*", "explode(array_repeat(0, _times)) AS _copy")


def _collect_bounded_sample(df: DataFrame, max_rows: int) -> tuple[list[Row], int]:
    """Return up to `max_rows` random rows and the total row count.

    Rows are randomly assigned to `max_rows` buckets and one is kept per bucket, which bounds the
    sample without counting the input first.
    """
    buckets = (
        df.selectExpr("struct(*) AS row", f"rand(1000003) * {max_rows} AS throw")
        .groupBy(floor("throw"))
        .agg(*aliased_columns(drawn="min_by(row, throw)", hits="count(*)"))
        .collect()
    )
    return [bucket.drawn for bucket in buckets], sum(bucket.hits for bucket in buckets)
