"""As-of joins and overlap joins against per-key validity periods.

An equi-join on the key with a range condition is the cheapest plan, but it compares each row with
all periods of its key, which is quadratic for a hot key with a long history. Long histories are
therefore split into a multi-level page index that is traversed with one join per level, so each
join compares a row with at most one page of candidates. Upper levels contain only the long
histories and usually do not exist at all.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillwatch.functions.columns import aliased_columns
from tillwatch.operators.keyed import lookup_join, prepare_skew_join
from tillwatch.operators.ordered import KeyOrder
from tillwatch.operators.slicing import Slicing
from tillwatch.storage.scratch import materialize

PAGE_SIZE_SETTING = "spark.tillwatch.periodsPerPage"
_DEFAULT_PAGE_SIZE = 64
_MAX_GROWTH = 8

# Sentinel bounds for periods with no start or no end.
MIN_TIMESTAMP = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
MAX_TIMESTAMP = "TIMESTAMP_NTZ '+99999-01-01 00:00:00'"


@dataclass(frozen=True)
class PeriodIndex:
    """An index of each key's validity periods, from `since` (inclusive) to `until` (exclusive).

    `levels` is ordered from the coarsest pages down to the individual periods.
    """

    key: str
    levels: Sequence[DataFrame]

    @classmethod
    def of(
        cls,
        versions: DataFrame,
        key: str,
        value_exprs: Sequence[str],
        ties: Sequence[str] = (),
    ) -> Self:
        """Build periods that hold the SQL expressions `value_exprs` and end at the next `effective_from`.

        Versions with the same start time are deduplicated, keeping the first when sorted by `ties`.
        """
        page_size = int(
            versions.sparkSession.conf.get(PAGE_SIZE_SETTING, str(_DEFAULT_PAGE_SIZE))
        )
        versions = versions.where(f"{key} IS NOT NULL")
        max_versions = versions.groupBy(key).count().agg(F.max("count")).first()[0] or 0
        if max_versions <= page_size:
            order = KeyOrder(Slicing([key], ["effective_from"]), ties)
        else:
            order = KeyOrder.of(versions, [key], ["effective_from"], ties)

        periods = order.neighbours(
            versions, {"until": ("effective_from", 1)}, distinct=True
        )
        columns = [
            key,
            "effective_from AS since",
            f"coalesce(until, {MAX_TIMESTAMP}) AS until",
            *value_exprs,
        ]
        if max_versions <= page_size:
            return cls(key, [materialize(periods.selectExpr(*columns))])

        numbered = order.running_sums(periods, _number="1")
        levels = [
            materialize(
                numbered.selectExpr(
                    *columns, f"(_number - 1) DIV {page_size} AS _parent"
                )
            )
        ]
        last_page = levels[0].selectExpr("max(_parent)").first()[0]
        while last_page:
            levels.insert(0, _build_page_level(levels[0], key, page_size))
            last_page //= page_size
        return cls(key, levels)

    def at(self, df: DataFrame, time_col: str) -> DataFrame:
        """Add the values of the period containing each row's `time_col`, or nulls if there is none."""
        return self._descend(df, f"since <= {time_col} AND {time_col} < until").drop(
            "since", "until"
        )

    def overlapping(self, df: DataFrame, start: str, end: str) -> DataFrame:
        """Left-join each row to every period that overlaps its interval [`start`, `end`)."""
        return self._descend(df, f"since < {end} AND {start} < until")

    def followed_into(self, other: Self) -> Self | None:
        """Pre-join with `other`, adding its values and splitting periods where the referenced version changes.

        One join with the result replaces two. Returns None if the fan-out could be too large, such as
        when many keys reference the same key with a long history.
        """
        periods = (
            self.levels[-1]
            .drop("_parent")
            .withColumnsRenamed({"since": "effective_from", "until": "_until"})
        )
        period_counts = other.levels[-1].groupBy(other.key).count()
        growth_factor = (
            lookup_join(periods, period_counts, other.key)
            .selectExpr("avg(coalesce(count, 1))")
            .first()[0]
        )
        if growth_factor is None or growth_factor > _MAX_GROWTH:
            return None
        at_start = other.at(periods, "effective_from")
        mid_period = other.overlapping(periods, "effective_from", "_until").where(
            "since > effective_from"
        )
        changes = at_start.unionByName(
            mid_period.withColumn("effective_from", col("since")).select(
                at_start.columns
            )
        )
        return self.of(
            changes,
            self.key,
            changes.drop(self.key, "effective_from", "_until").columns,
        )

    def _descend(self, df: DataFrame, range_condition: str) -> DataFrame:
        join_condition = f"{self.key} = _key AND {range_condition}"
        for depth, level in enumerate(self.levels):
            # Keys that fit on one page have no entry in the parent level, so they default to page 0.
            page_condition = " AND coalesce(_found, 0) = _parent" if depth else ""
            candidates = prepare_skew_join(
                level.withColumnRenamed(self.key, "_key"), "_key"
            )
            df = df.drop("since", "until").join(
                candidates, expr(join_condition + page_condition), "left"
            )
            df = df.drop("_key", "_parent", "_found").withColumnRenamed(
                "_page", "_found"
            )
        return df


def _build_page_level(child_level: DataFrame, key: str, page_size: int) -> DataFrame:
    """Build a parent level with one entry per page of `child_level`, omitting keys with a single page."""
    return (
        child_level.groupBy(key, col("_parent").alias("_page"))
        .agg(*aliased_columns(since="min(since)", until="max(until)"))
        .where(f"_page > 0 OR until < {MAX_TIMESTAMP}")
        .selectExpr("*", f"_page DIV {page_size} AS _parent")
    )
