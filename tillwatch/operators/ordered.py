"""Per-key window operations that stay exact when hot keys are split into slices.

Without hot keys, each method is a single ordinary window. With hot keys, the same window runs per
slice, and each slice receives the small amount of state it needs from earlier slices: their last
rows or their totals.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode

from tillwatch.functions.columns import aliased_columns
from tillwatch.operators.keyed import first_per_key, repeat_rows
from tillwatch.operators.slicing import UNSLICED, Slicing

# Output column -> (source column, row offset). Negative offsets lag and positive offsets lead.
Shifts = Mapping[str, tuple[str, int]]


@dataclass(frozen=True)
class KeyOrder:
    """A skew-aware window specification that partitions rows by key and orders them within each key.

    `ties` are SQL sort expressions that break ties in the slicing's order columns. Rows that are
    still tied must be interchangeable.

    A KeyOrder works on any DataFrame that has its columns, so plan it on the cheapest one, before
    joins and filters. Results include a `_slice` helper column so later steps can reuse the partitioning.
    """

    slicing: Slicing
    ties: Sequence[str] = ()

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        ties: Sequence[str] = (),
    ) -> Self:
        """Plan the order for `rows`. This runs one small sampling job."""
        return cls(Slicing.sampled(rows, keys, order_by), ties)

    def neighbours(
        self, rows: DataFrame, shifts: Shifts, distinct: bool = False
    ) -> DataFrame:
        """Add values from preceding and following rows of the same key, like `lag` and `lead`.

        With `distinct`, each key's rows are deduplicated on the order columns, keeping the first.
        Duplicates are adjacent after sorting, so this needs no extra shuffle.
        """
        rows = rows.drop("_slice")
        if not self.slicing.has_hot_ties:
            return self._shift(rows, shifts, distinct)
        if distinct:
            dedup_columns = [*self.slicing.keys, *self.slicing.order]
            return self._shift(
                first_per_key(rows, dedup_columns, self._sort_terms),
                shifts,
                distinct=False,
            )
        return self._shift_counted(rows, shifts)

    def running_sums(self, rows: DataFrame, **exprs: str) -> DataFrame:
        """Add the running sums of non-null SQL expressions, up to and including each row."""
        rows = self._sliced(rows)
        slice_sums = {
            name: f"sum({expr}) {self._over('ROWS UNBOUNDED PRECEDING')}"
            for name, expr in exprs.items()
        }
        if not self.slicing.cuts:
            return rows.select("*", *aliased_columns(**slice_sums))

        keys = ", ".join(self.slicing.keys)
        preceding_window = f"PARTITION BY {keys} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        offsets = (
            rows.where(self.slicing.is_hot)
            .groupBy("_slice", *self.slicing.keys)
            .agg(
                *aliased_columns(
                    **{name: f"sum({expr})" for name, expr in exprs.items()}
                )
            )
            .selectExpr(
                f"struct({keys}, _slice) AS _carried_to",
                *(
                    f"sum({name}) OVER ({preceding_window}) AS _carried_{name}"
                    for name in exprs
                ),
            )
        )
        # Safe to broadcast: there is one row per slice, and the number of slices is capped.
        joined = rows.join(
            broadcast(offsets), F.expr(f"struct({keys}, _slice) = _carried_to"), "left"
        )
        totals = {
            name: f"{slice_sum} + coalesce(_carried_{name}, 0)"
            for name, slice_sum in slice_sums.items()
        }
        return joined.select(*rows.columns, *aliased_columns(**totals))

    def runs(self, rows: DataFrame, continues_run: str) -> DataFrame:
        """Add a `run_no` column that numbers each key's runs of consecutive rows, starting at 1.

        A row belongs to the previous row's run if the SQL condition `continues_run` is true. The
        condition usually references lag columns added by `neighbours`.
        """
        return self.running_sums(rows, run_no=f"if({continues_run}, 0, 1)")

    def ranks(self, rows: DataFrame, output_col: str, row_id: str) -> DataFrame:
        """Add each row's rank within its key. Rows tied on the order columns share a rank, as with `rank`.

        Tie groups too large for one task fall on a slice boundary. Rows on a boundary form their own band,
        whose rank depends only on the sizes of earlier bands, so they are spread across tasks by `row_id`.
        """
        keys = ", ".join(self.slicing.keys)
        order_by = ", ".join(self.slicing.order)
        flagged = self._sliced(rows).withColumn("_on_cut", self.slicing.is_on_cut)
        banded = flagged.selectExpr(
            "* EXCEPT (_slice, _on_cut)",
            f"if(_slice < {UNSLICED}, 2 * _slice - int(_on_cut), _slice) AS _band",
            f"if(_on_cut, {row_id}, NULL) AS _dealt",
        )
        band_sizes = (
            banded.where(self.slicing.is_hot)
            .groupBy("_band", *self.slicing.keys)
            .count()
        )
        cumulative_sizes = KeyOrder(Slicing(self.slicing.keys, ["_band"])).running_sums(
            band_sizes, _so_far="count"
        )
        offsets = cumulative_sizes.selectExpr(
            f"struct({keys}, _band) AS _carried_to", "_so_far - count AS _carried"
        )
        ranked = banded.selectExpr(
            "*",
            f"rank() OVER (PARTITION BY _band, _dealt, {keys} ORDER BY {order_by}) AS _rank",
        )
        # Safe to broadcast: there are two rows per slice, and the number of slices is capped.
        joined = ranked.join(
            broadcast(offsets), F.expr(f"struct({keys}, _band) = _carried_to"), "left"
        )
        return joined.selectExpr(
            *rows.drop("_slice").columns,
            f"_rank + coalesce(_carried, 0) AS {output_col}",
        )

    def attach(self, rows: DataFrame, lookup: DataFrame) -> DataFrame:
        """Left-join `lookup`, which has one row per key, to a result of this order. Only `lookup` is shuffled."""
        return self.slicing.join(self._sliced(rows), lookup)

    @property
    def _sort_terms(self) -> list[str]:
        return [*self.slicing.order, *self.ties]

    def _over(self, frame: str = "", sort_terms: Sequence[str] | None = None) -> str:
        order_by = ", ".join(sort_terms or self._sort_terms)
        return f"OVER (PARTITION BY _slice, {', '.join(self.slicing.keys)} ORDER BY {order_by} {frame})"

    def _sliced(self, rows: DataFrame) -> DataFrame:
        return rows if "_slice" in rows.columns else self.slicing.slice(rows)

    def _first_at_each_position(self, rows: DataFrame) -> DataFrame:
        is_duplicate = " AND ".join(
            f"{column} <=> lag({column}) {self._over()}"
            for column in self.slicing.order
        )
        return (
            rows.selectExpr("*", f"{is_duplicate} AS _tied")
            .where("NOT _tied")
            .drop("_tied")
        )

    def _shift(self, rows: DataFrame, shifts: Shifts, distinct: bool) -> DataFrame:
        """Apply lag/lead per slice, padding each slice with overlap rows from the end of earlier slices.

        A row's values are complete only in the slice that owns its furthest lead row, so that slice
        emits it. A hot key's final rows have no such row and are emitted as overlap in its uncut slice.
        """
        shift_exprs = [
            f"{'lead' if offset > 0 else 'lag'}({column}, {abs(offset)}) {self._over()} AS {name}"
            for name, (column, offset) in shifts.items()
        ]
        max_lag, max_lead = _get_shift_bounds(shifts)
        sliced = self._sliced(rows)
        if self.slicing.cuts:
            overlap_rows = self._guests(rows, max_lag + max_lead, distinct)
            sliced = sliced.selectExpr("*", "true AS _own").unionByName(
                overlap_rows.selectExpr("*", "false AS _own")
            )
        if distinct:
            sliced = self._first_at_each_position(sliced)
        if not self.slicing.cuts:
            return sliced.selectExpr("*", *shift_exprs)
        is_complete = f"coalesce(lead(_own, {max_lead}) {self._over()}, _slice >= {UNSLICED}) AS _complete"
        return (
            sliced.selectExpr("*", *shift_exprs, is_complete)
            .where("_complete")
            .drop("_own", "_complete")
        )

    def _guests(self, rows: DataFrame, overlap_size: int, distinct: bool) -> DataFrame:
        """Return copies of the `overlap_size` rows preceding each slice, assigned to that slice.

        Each task shuffles only its last sort positions per slice. Those few rows are then ordered per
        key and propagated forward, across any short or empty slices.
        """
        descending_window = self._over(
            sort_terms=[f"{column} DESC" for column in self.slicing.order]
        )
        tail_rows = (
            self._sliced(rows.where(self.slicing.is_hot))
            .selectExpr("*", f"dense_rank() {descending_window} AS _from_end")
            .where(f"_from_end <= {overlap_size}")
            .drop("_from_end")
        )
        if distinct:
            tail_rows = self._first_at_each_position(tail_rows)
        key_window = f"PARTITION BY {', '.join(self.slicing.keys)} ORDER BY {', '.join(self._sort_terms)}"
        target_slices = ", ".join(
            f"coalesce(lead(_slice, {offset}) OVER ({key_window}), {self.slicing.uncut_slice})"
            for offset in range(1, overlap_size + 1)
        )
        return (
            tail_rows.selectExpr(
                "*", f"lead(_slice, {overlap_size}) {self._over()} IS NULL AS _at_end"
            )
            .where("_at_end")
            .selectExpr(
                "*", f"array_except(array({target_slices}), array(_slice)) AS _hosts"
            )
            .withColumn("_slice", explode("_hosts"))
            .drop("_at_end", "_hosts")
        )

    def _shift_counted(self, rows: DataFrame, shifts: Shifts) -> DataFrame:
        """Apply lag/lead when a row has too many duplicates for a single task.

        Duplicates in the middle of a group all get the same lag/lead values, so they are collapsed
        into one counted row for the window and expanded again afterwards.
        """
        max_lag, max_lead = _get_shift_bounds(shifts)
        collapsed = (
            rows.groupBy(rows.columns)
            .agg(*aliased_columns(_count="count(*)"))
            .selectExpr(
                "*",
                f"explode(sequence(0, least(_count - 1, {max_lag + max_lead}))) AS _nth",
            )
            .withColumn(
                "_count",
                F.expr(
                    f"if(_nth = {max_lag}, greatest(_count - {max_lag + max_lead}, 1), 1)"
                ),
            )
        )
        order = replace(self, ties=[*self.ties, *rows.columns, "_nth"])
        return repeat_rows(
            order._shift(collapsed, shifts, distinct=False).drop("_nth", "_slice"),
            "_count",
        )


def _get_shift_bounds(shifts: Shifts) -> tuple[int, int]:
    """Return the maximum lag and maximum lead in `shifts`, in rows."""
    offsets = [0, *(offset for _, offset in shifts.values())]
    return -min(offsets), max(offsets)
