"""Handle skewed vector index cells that are too large for one task, e.g. when a vector has many near duplicates.

A cell's core is the set of members within half the threshold angle of its centroid. By the triangle inequality,
any two core members are linked, so their links are counted without comparing them. All other pairs in the
cell are compared in tiles, each made of two blocks of bounded size. No results are capped or dropped.
"""

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from tillwatch.functions.columns import aliased_columns
from tillwatch.llm.joins import salted_join
from tillwatch.storage.scratch import materialize

CELL_KEY = ["space", "cell"]

# Member kinds and the kinds each is compared with. Two visitors (`is_home` false) are compared in another cell, if at all.
_RESIDENT, _VISITOR, _CORE_RESIDENT, _CORE_VISITOR = _KINDS = range(4)
_KINDS_TO_COMPARE = {
    _RESIDENT: [*_KINDS],
    _VISITOR: [_RESIDENT, _CORE_RESIDENT],
    _CORE_RESIDENT: [_RESIDENT, _VISITOR],
    _CORE_VISITOR: [_RESIDENT],
}
# Safety margin on the core similarity threshold, well above any floating-point rounding error.
_MARGIN = 1e-9


class DenseCells:
    """Classifies the members (`node`, `copies`, `embedding`, `is_home`) of dense cells by home cell and core membership."""

    def __init__(self, members: DataFrame, threshold: float, block_size: int):
        members = materialize(members)
        centroids = materialize(
            members.selectExpr(*CELL_KEY, "posexplode(embedding) AS (axis, value)")
            .groupBy(*CELL_KEY, "axis")
            .agg(*aliased_columns(value="avg(value)"))
            .groupBy(CELL_KEY)
            .agg(
                *aliased_columns(
                    mean="sort_array(collect_list(struct(axis, value))).value"
                )
            )
        )
        is_core = (
            "least(own, shared) > 1e-100D AND greatest(own, shared) < 1e100D"
            f" AND {_dot('embedding', 'mean')} >= {sqrt((1 + threshold) / 2) + _MARGIN}D * sqrt(own * shared)"
        )
        kind = f"if({is_core}, if(is_home, {_CORE_RESIDENT}, {_CORE_VISITOR}), if(is_home, {_RESIDENT}, {_VISITOR}))"
        members = materialize(
            salted_join(members, centroids, CELL_KEY, "node", "inner")
            .select(
                "*",
                *aliased_columns(
                    own=_dot("embedding", "embedding"), shared=_dot("mean", "mean")
                ),
            )
            .selectExpr(*CELL_KEY, "node", "copies", "embedding", f"{kind} AS kind")
        )
        block_counts = ", ".join(
            f"ceil(count_if(kind = {kind}) / {block_size})" for kind in _KINDS
        )
        cell_aggs = aliased_columns(
            blocks=f"array({block_counts})",
            core_residents=f"sum(if(kind = {_CORE_RESIDENT}, copies, 0))",
            core_visitors=f"sum(if(kind = {_CORE_VISITOR}, copies, 0))",
            anchor=f"min(node) FILTER (WHERE kind = {_CORE_RESIDENT})",
        )
        self._members = salted_join(
            members,
            materialize(members.groupBy(CELL_KEY).agg(*cell_aggs)),
            CELL_KEY,
            "node",
            "inner",
        )

    def core_links(self) -> DataFrame:
        """Return each core member's count of linked rows in the core (`links`) and a representative core node (`other`)."""
        links_expr = f"core_residents + if(kind = {_CORE_RESIDENT}, core_visitors - copies, 0) AS links"
        core = self._members.where(f"kind IN ({_CORE_RESIDENT}, {_CORE_VISITOR})")
        return core.selectExpr("node", "anchor AS other", links_expr).where("links > 0")

    def tiles(self) -> DataFrame:
        """Replicate each member to every tile (`low`, `high`) that includes its block. The lower block is the left side."""
        return (
            self._members.withColumn(
                "met",
                explode(lit([_KINDS_TO_COMPARE[kind] for kind in _KINDS])[col("kind")]),
            )
            .where("blocks[met] > 0")
            .selectExpr(
                "*",
                f"pmod(xxhash64(node), blocks[kind]) * {len(_KINDS)} + kind AS block",
            )
            .selectExpr(
                "*",
                f"explode(sequence(met, blocks[met] * {len(_KINDS)} - 1, {len(_KINDS)})) AS partner",
            )
            .select(
                "*",
                *aliased_columns(
                    low="least(block, partner)", high="greatest(block, partner)"
                ),
            )
            .selectExpr(
                *CELL_KEY,
                "low",
                "high",
                "block = low AS is_left",
                "node",
                "copies",
                "embedding",
            )
        )


def _dot(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (x, y) -> double(x) * y), 0D, (total, term) -> total + term)"
