"""Detect benchmark items in documents, even when their passages are reordered or split up.

1. Every n-gram of `min_match` words in an item is a seed. A single corpus scan uses a bounded-size Bloom
   filter to keep only the words covered by a possible seed. Tiles cannot occur anywhere else.
2. Documents and items are joined on their seeds. Prefix filtering drops as many of each item's most frequent
   seeds as cannot reach the threshold together, so boilerplate produces no candidates and no match is lost.
3. Greedy string tiling covers each candidate item with the document's words, and coverage determines a match.

Words are lowercased runs of letters and digits, so matching ignores case, punctuation and whitespace.
"""

from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.functions.arrays import concat_ranges
from tillwatch.functions.columns import aliased_columns
from tillwatch.llm.joins import filter_by_row_key, row_key, salted_join
from tillwatch.llm.tasks import Batches, chunk_batches, map_batches, with_text_fields
from tillwatch.llm.tiling import Tile, greedy_tiles
from tillwatch.llm.words import (
    RollingHash,
    from_bytes,
    extract_lowercase_words,
    find_window_starts,
)
from tillwatch.storage.scratch import materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# The Bloom filter has between 1 and 32 MB of 64-bit cells. A seed sets four bits in one cell.
_CELL_BITS = range(17, 23)
_BIT_SHIFTS = (12, 18, 24, 30)

_MATCH_SCHEMA = pa.schema(
    {
        "row_no": pa.int64(),
        "row_key": pa.struct({"id": pa.int64(), "text_hash": pa.int64()}),
        "item_id": pa.int64(),
        "coverage": pa.float64(),
        "tiles": pa.list_(pa.struct(dict.fromkeys(Tile._fields, pa.int64()))),
    }
)


class BenchmarkOverlap:
    """Finds benchmark items (`item_id`, `text`) in documents (`doc_id`, `text`). The search runs eagerly on construction.

    A document contains an item if tiles of at least `min_match` words cover at least `min_coverage` of
    the item's words. Neither table needs to be small, and no text is shuffled.

    Null or empty texts and items shorter than `min_match` words never match. Each row of `documents`
    is evaluated independently, even if its id is null or duplicated or the whole row is a duplicate.
    Benchmark items are deduplicated. Texts are never truncated, and ties between equal-length runs go
    to the first. An empty benchmark leaves every document clean, an empty corpus returns no rows, and
    extra columns do not affect matching.
    """

    def __init__(
        self,
        documents: DataFrame,
        benchmark: DataFrame,
        min_match: int = MIN_MATCH,
        min_coverage: float = MIN_COVERAGE,
    ):
        if min_match < 1 or not 0 < min_coverage <= 1:
            raise ValueError(
                "tiles need at least one word, and the coverage must be above 0 and at most 1"
            )
        items = benchmark.select(col("item_id").cast("bigint"), "text").distinct()
        items = _materialize_seeds(items, min_match, None, "item_no")
        bloom = documents.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(items)
        )
        self._documents = documents
        self._excerpts = _materialize_seeds(
            documents.select(row_key().alias("row_key"), "text"),
            min_match,
            bloom,
            "row_no",
        )

        hits = self._excerpts.selectExpr(
            "row_no", "explode(array_distinct(seeds)) AS seed"
        )
        prefix_seeds = _select_prefix_filter_seeds(items, hits, min_match, min_coverage)
        pairs = (
            salted_join(hits, prefix_seeds, ["seed"], "row_no", "inner")
            .select("row_no", "item_no")
            .distinct()
        )
        candidates = salted_join(
            pairs,
            items.select("item_no", "item_id", "words"),
            ["item_no"],
            "row_no",
            "inner",
        )

        # Send each document's excerpt only once, sorted before its candidates, regardless of how many there are.
        excerpts = self._excerpts.where("size(seeds) > 0").drop("seeds")
        combined = excerpts.unionByName(
            candidates, allowMissingColumns=True
        ).repartition("row_no")
        tile_fn = partial(_tile_candidates, min_match, min_coverage)
        self._matches = materialize(
            map_batches(
                combined.sortWithinPartitions("row_no", "item_no"),
                tile_fn,
                from_arrow_schema(_MATCH_SCHEMA),
            )
        )

    def matches(self) -> DataFrame:
        """Return one row per document-item match: `doc_id`, `item_id`, `coverage` and `tiles` (longest first)."""
        return self._matches.selectExpr(
            "row_key.id AS doc_id", "item_id", "coverage", "tiles"
        )

    def verdicts(self) -> DataFrame:
        """Return one row per document: `doc_id`, a `contaminated` flag and the number of matched items (`n_items`).

        `item_id`, `coverage` and `n_tiles` describe the item with the highest coverage, with ties broken by
        smallest id. Clean documents have a null `item_id` and zero `coverage` and `n_tiles`.
        """
        best_match_expr = (
            "min(struct(-coverage AS order, item_id, coverage, size(tiles) AS n_tiles))"
        )
        match_stats = self._matches.groupBy("row_no").agg(
            *aliased_columns(n_items="count(*)", best=best_match_expr)
        )
        return self._excerpts.join(match_stats, "row_no", "left").select(
            aliased_columns(
                doc_id="row_key.id",
                contaminated="n_items IS NOT NULL",
                n_items="coalesce(n_items, 0)",
                item_id="best.item_id",
                coverage="coalesce(best.coverage, 0)",
                n_tiles="coalesce(best.n_tiles, 0)",
            )
        )

    def clean_documents(self) -> DataFrame:
        """Return the documents that contain no benchmark item, preserving all columns."""
        return filter_by_row_key(
            self._documents,
            row_key(),
            self._matches.select("row_key").distinct(),
            "anti",
        )


def _materialize_seeds(
    texts: DataFrame, min_match: int, bloom: Broadcast | None, id_col: str
) -> DataFrame:
    """Materialize each row's `seeds`, the `words` they cover and their `positions`, with a unique id in `id_col`."""
    schema = "seeds array<bigint>, words binary, positions binary"
    with_seeds = with_text_fields(
        texts, "text", partial(_find_seeds, min_match, bloom), schema
    )
    return materialize(
        with_seeds.drop("text").withColumn(id_col, monotonically_increasing_id())
    )


def _find_seeds(
    min_match: int, bloom: Broadcast | None, texts: pa.Array
) -> dict[str, pa.Array]:
    words = extract_lowercase_words(texts)
    hashes = words.hashes()
    text_indices = words.owners
    starts = find_window_starts(text_indices, min_match)
    seeds = RollingHash(hashes).windows(min_match)[starts]
    if bloom:
        hits = _probe_bloom_filter(bloom.value, seeds)
        starts, seeds = starts[hits], seeds[hits]
    covered = _covered_positions(starts, min_match)
    boundaries = np.searchsorted(covered, words.offsets)
    return {
        "seeds": pa.ListArray.from_arrays(
            np.searchsorted(starts, words.offsets), seeds.view(np.int64)
        ),
        "words": from_bytes(hashes[covered], boundaries),
        "positions": from_bytes(
            (covered - words.offsets[text_indices[covered]]).astype(np.int32),
            boundaries,
        ),
    }


def _covered_positions(starts: np.ndarray, width: int) -> np.ndarray:
    """Return the sorted positions covered by the windows at `starts`, which must be sorted."""
    return concat_ranges(
        starts, np.minimum(np.diff(starts, append=starts[-1:] + width), width)
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter over all seeds. Exceeding its capacity only adds false positives, which lengthen the excerpts."""
    seeds = items.selectExpr("explode(seeds) AS seed")
    bits = min(max((4 * seeds.count()).bit_length(), _CELL_BITS[0]), _CELL_BITS[-1])
    mask = " | ".join(
        f"shiftleft(1L, int(seed >>> {shift} & 63))" for shift in _BIT_SHIFTS
    )
    cell_masks = (
        seeds.groupBy(*aliased_columns(cell=f"seed >>> {64 - bits}"))
        .agg(*aliased_columns(mask=f"bit_or({mask})"))
        .toArrow()
    )
    cells = np.zeros(1 << bits, np.int64)
    cells[cell_masks["cell"].to_numpy()] = cell_masks["mask"].to_numpy()
    return cells.view(np.uint64)


def _probe_bloom_filter(cells: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    cell_masks = cells[(seeds >> 65 - len(cells).bit_length()).view(np.int64)]
    hits = np.flatnonzero(cell_masks)
    for shift in _BIT_SHIFTS:
        hits = hits[cell_masks[hits] >> (seeds[hits] >> shift & 63) & 1 == 1]
    return hits


def _select_prefix_filter_seeds(
    items: DataFrame, hits: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Select each item's prefix filter seeds. A document must contain at least one to reach `min_coverage`.

    Rank an item's words in descending order of the highest document frequency among the seeds covering them,
    and use the last word needed for the coverage as the cutoff. Seeds above the cutoff cover too few words,
    even when combined.
    """
    min_words_expr = (
        f"greatest(int(length(words) DIV 8 * {min_coverage}D), 1) AS needed"
    )
    doc_frequencies = hits.groupBy("seed").agg(*aliased_columns(documents="count(*)"))
    seeds = items.selectExpr(
        "item_no", min_words_expr, "posexplode(seeds) AS (at, seed)"
    )
    return materialize(
        salted_join(seeds, doc_frequencies, ["seed"], "item_no", "inner")
        .selectExpr("*", f"explode(sequence(at, at + {min_match - 1})) AS word")
        .repartition("item_no")
        .groupBy("item_no", "needed", "word")
        .agg(
            *aliased_columns(
                widest="max(documents)",
                first="max(struct(seed, documents)) FILTER (WHERE at = word)",
            )
        )
        .groupBy("item_no", "needed")
        .agg(
            *aliased_columns(
                ranked="sort_array(collect_list(widest), false)",
                seeds="collect_set(first)",
            )
        )
        .selectExpr("item_no", "get(ranked, needed - 1) AS cutoff", "inline(seeds)")
        .where("documents <= cutoff")
        .select("item_no", "seed")
    )


class _Excerpt:
    """A document's retained words, indexed by seed so each item is compared only with the words in shared seeds."""

    def __init__(self, row: dict, min_match: int):
        self.identity = {"row_no": row["row_no"], "row_key": row["row_key"]}
        self._words = np.frombuffer(row["words"], np.uint64)
        self._positions = np.frombuffer(row["positions"], np.int32)
        self._min_match = min_match

    @cached_property
    def _index(self) -> tuple[np.ndarray, np.ndarray]:
        seeds = RollingHash(self._words).windows(self._min_match)
        return np.sort(seeds), np.argsort(seeds)

    def tiles(self, item: np.ndarray) -> list[Tile]:
        (seeds, starts), item_seeds = self._index, np.unique(
            RollingHash(item).windows(self._min_match)
        )
        left = np.searchsorted(seeds, item_seeds)
        right = np.searchsorted(seeds, item_seeds, side="right")
        shared = _covered_positions(
            np.sort(starts[concat_ranges(left, right - left)]), self._min_match
        )
        return greedy_tiles(
            item, self._words[shared], self._positions[shared], self._min_match
        )


def _tile_candidates(min_match: int, min_coverage: float, batches: Batches) -> Batches:
    excerpt = None
    for chunk in chunk_batches(batches, "words"):
        matches = []
        for row in chunk.to_pylist():
            if row["item_no"] is None:
                excerpt = _Excerpt(row, min_match)
                continue
            item = np.frombuffer(row["words"], np.uint64)
            tiles = excerpt.tiles(item)
            if (
                coverage := sum(tile.length for tile in tiles) / len(item)
            ) >= min_coverage:
                matches.append(
                    excerpt.identity
                    | {"item_id": row["item_id"], "coverage": coverage, "tiles": tiles}
                )
        yield pa.RecordBatch.from_pylist(matches, _MATCH_SCHEMA)
