"""Near-duplicate embedding detection using an inverted multi-index and exact cosine verification.

Exact duplicates are collapsed first. Each distinct vector is then assigned to its nearest (home) cell
and probes as many next-nearest cells as the target recall requires. It only probes cells with a higher
id than its home cell, so each pair is compared at most once and links can be counted locally. Tasks
never emit the full set of pairs, only a link count and one edge per vector. See `crowds` for dense cells.
"""

from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwatch.functions.arrays import (
    find_component_roots,
    lengths_to_offsets,
    concat_ranges,
)
from tillwatch.functions.columns import aliased_columns
from tillwatch.llm.classes import find_component_representatives
from tillwatch.llm.crowds import CELL_KEY, DenseCells
from tillwatch.llm.joins import salted_join
from tillwatch.llm.multi_index import MultiIndex
from tillwatch.llm.tasks import Batches, map_batches
from tillwatch.storage.scratch import materialize

_IS_VALID_EMBEDDING = """
    label IS NOT NULL AND size(embedding) > 0 AND size(array_compact(embedding)) = size(embedding)
    AND greatest(array_max(embedding), -array_min(embedding)) > 0
    AND greatest(array_max(embedding), -array_min(embedding)) < double('infinity')
"""
# 128-bit hash of a valid embedding and its label, so duplicates can be joined without shuffling their vectors.
_CONTENT_HASH = "struct(xxhash64(label, embedding) AS low, xxhash64(size(embedding), label, embedding) AS high)"
# Only vectors with the same label and length are compared.
_SPACE_KEY = "struct(label, size(embedding) AS length)"
_TILE_KEY = [*CELL_KEY, "low", "high"]
_EDGE_SCHEMA = "node bigint, other bigint, links bigint"

_CODEBOOK_SIZES = range(4, 4097)
_SAMPLES_PER_CODEWORD = 128
_RECALL_QUERIES = 512
_SLACK_STEPS = 4096
_VECTORS_PER_STEP = 1024


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the near-duplicate search.

    Codebooks are sized for about `cell_size` vectors per cell and fitted on at most `max_sample` vectors.
    A task compares up to roughly `tile_size` by `tile_size` vectors at a time.
    """

    threshold: float = 0.98
    target_recall: float = 0.995
    cell_size: int = 256
    tile_size: int = 1024
    max_sample: int = 65_536


@dataclass(frozen=True)
class FittedIndex:
    """A fitted index, its probing slack, and its recall measured against a brute-force search."""

    index: MultiIndex
    slack: float
    measured_recall: float
    measured_pairs: int


def cluster_embeddings(
    df: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Link (`vec_id`, `embedding`, `label`) rows that share a label and meet the cosine similarity threshold.

    Returns one row per input row: `vec_id`, `n_links` (the number of other rows linked to it),
    `component_id` (the smallest id in its connected component) and `kept` (whether that id is its own).
    Similarities use double precision. Pairs below the threshold are never linked; exact duplicates always are.

    A row has no links if its label is null, or its vector is null, empty, zero or contains a null or
    non-finite value. Vectors of different lengths are never linked. Repeated rows count as exact
    duplicates. A row with a null id is linked normally but is kept only if every id in its component is
    null. Empty input returns no rows, and other columns are ignored.
    """
    vectors_df = df.selectExpr("CAST(vec_id AS bigint) AS vec_id", "embedding", "label")
    distinct_df = (
        vectors_df.where(_IS_VALID_EMBEDDING)
        .groupBy("label", "embedding")
        .agg(*aliased_columns(first="min(vec_id)", copies="count(*)"))
    )
    nodes_df = materialize(
        distinct_df.select(
            "*",
            *aliased_columns(
                node="monotonically_increasing_id()", content=_CONTENT_HASH
            ),
        )
    )

    edges_df = materialize(_find_verified_edges(nodes_df, config))
    link_counts_df = edges_df.groupBy("node").agg(*aliased_columns(links="sum(links)"))
    components_df = find_component_representatives(
        nodes_df, edges_df.where("node != other")
    ).join(link_counts_df, "node")
    duplicates_df = nodes_df.join(components_df, "node", "left").where(
        "copies > 1 OR links IS NOT NULL"
    )
    cluster_columns = aliased_columns(
        n_links="copies - 1 + coalesce(links, 0)", leader="coalesce(leader, first)"
    )
    hashed_df = vectors_df.selectExpr(
        "vec_id",
        f"if({_IS_VALID_EMBEDDING}, {_CONTENT_HASH}, struct(0L AS low, 0L AS high)) AS content",
    )
    return (
        salted_join(
            hashed_df,
            materialize(duplicates_df.select("content", *cluster_columns)),
            ["content"],
            spread_by="vec_id",
        )
        .select(
            "vec_id",
            *aliased_columns(
                n_links="coalesce(n_links, 0)", component_id="coalesce(leader, vec_id)"
            ),
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def fit_index(
    vectors_df: DataFrame, config: SearchConfig = SearchConfig()
) -> FittedIndex:
    """Fit codebooks on a sample of distinct valid vectors (`label`, `embedding`) and calibrate the slack.

    The slack must achieve the target recall on two sets of pairs: those found by a brute-force search of
    sampled queries against all rows, and synthetic pairs exactly at the threshold. The synthetic pairs are
    the hardest case and cover near duplicates that are too rare to appear in the sample.
    """
    row_count = vectors_df.count()
    if not row_count:
        return FittedIndex(MultiIndex.fit(np.zeros((1, 2)), 1), 0, 1, 0)
    codebook_size = min(
        max(ceil(sqrt(row_count / config.cell_size)), _CODEBOOK_SIZES[0]),
        _CODEBOOK_SIZES[-1],
    )
    sample_size = min(
        max(_SAMPLES_PER_CODEWORD * codebook_size, 4 * _RECALL_QUERIES),
        config.max_sample,
    )
    hashed_df = vectors_df.select(
        "embedding",
        *aliased_columns(
            lot="xxhash64(label, embedding)", space=f"xxhash64({_SPACE_KEY})"
        ),
    )
    sample = (
        hashed_df.where(f"lot / pow(2, 64) + 0.5 <= {2 * sample_size / row_count}")
        .orderBy("lot")
        .limit(sample_size)
        .toArrow()
    )
    dimensions = max(
        pc.mode(pc.list_value_length(sample["embedding"]))[0]["mode"].as_py(), 2
    )
    index = MultiIndex.fit(
        unit_vectors := _unit_vectors(sample["embedding"].combine_chunks(), dimensions),
        codebook_size,
    )

    queries = sample[:_RECALL_QUERIES].combine_chunks().to_batches()[0]
    compute_histogram = partial(
        _slack_histogram,
        vectors_df.sparkSession.sparkContext.broadcast((index, queries)),
        config.threshold,
    )
    histogram_df = (
        map_batches(hashed_df, compute_histogram, "step bigint, pairs bigint")
        .groupBy("step")
        .sum("pairs")
    )
    slack_bins, pair_counts = np.array(sorted([(0, 0), *histogram_df.collect()])).T
    empirical_slack = (
        slack_bins[
            np.argmax(
                np.cumsum(pair_counts) >= config.target_recall * pair_counts.sum()
            )
        ]
        / _SLACK_STEPS
    )
    synthetic_slack = np.quantile(
        _slacks_at_threshold(index, unit_vectors, config.threshold),
        config.target_recall,
    )
    slack = float(max(empirical_slack, synthetic_slack))
    missed_pairs = pair_counts[slack_bins / _SLACK_STEPS > slack].sum()
    return FittedIndex(
        index,
        slack,
        float(1 - missed_pairs / max(pair_counts.sum(), 1)),
        int(pair_counts.sum()),
    )


def _find_verified_edges(nodes_df: DataFrame, config: SearchConfig) -> DataFrame:
    """Return, per tile and linked `node`, its number of matching rows (`links`) and a node in its component (`other`)."""
    fitted = nodes_df.sparkSession.sparkContext.broadcast(fit_index(nodes_df, config))
    vectors_df = nodes_df.selectExpr(
        "node", "copies", "embedding", f"{_SPACE_KEY} AS space"
    )
    schema = f"{vectors_df.schema.toNullable().toDDL()}, cell bigint, is_home boolean"
    probes_df = map_batches(vectors_df, partial(_probe_cells, fitted), schema)
    dense_counts_df = materialize(
        probes_df.groupBy(CELL_KEY).count().where(f"count > {config.tile_size}")
    )

    def verify_tiles(tiles_df: DataFrame) -> DataFrame:
        grouped = tiles_df.select(
            *_TILE_KEY, "is_left", "node", "copies", "embedding"
        ).groupBy(_TILE_KEY)
        return grouped.applyInArrow(
            lambda tile: _verify_tile(tile, config.threshold), _EDGE_SCHEMA
        )

    # A non-dense cell is a single tile, with its home vectors on the left and probing vectors on the right.
    single_tile_columns = aliased_columns(low="0L", high="0L", is_left="is_home")
    if dense_counts_df.isEmpty():
        return verify_tiles(probes_df.select("*", *single_tile_columns))
    probes_df = salted_join(probes_df, dense_counts_df, CELL_KEY, spread_by="node")
    dense_cells = DenseCells(
        probes_df.where("count IS NOT NULL").drop("count"),
        config.threshold,
        config.tile_size,
    )
    tiles_df = probes_df.where("count IS NULL").select("*", *single_tile_columns)
    return verify_tiles(
        tiles_df.unionByName(dense_cells.tiles(), allowMissingColumns=True)
    ).unionByName(dense_cells.core_links())


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare a tile's left vectors with its right vectors and, in a diagonal tile, with each other."""
    is_left = tile["is_left"].to_numpy()
    order = np.argsort(~is_left, kind="stable")
    left_count = np.count_nonzero(is_left)
    embeddings = tile["embedding"].combine_chunks()
    unit_vectors = _unit_vectors(embeddings, len(embeddings[0]))[order]
    nodes = tile["node"].to_numpy()[order]
    copies = tile["copies"].to_numpy()[order]

    start = 0 if tile["low"][0] == tile["high"][0] else left_count
    left, right = np.nonzero(
        np.triu(
            unit_vectors[:left_count] @ unit_vectors[start:].T >= threshold, 1 - start
        )
    )
    right += start
    link_counts = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    roots = find_component_roots(np.arange(len(nodes)), left, right)
    is_linked = link_counts > 0
    return pa.table(
        {
            "node": nodes[is_linked],
            "other": nodes[roots[is_linked]],
            "links": link_counts[is_linked].astype(np.int64),
        }
    )


def _probe_cells(fitted: Broadcast, batches: Batches) -> Batches:
    index = fitted.value.index
    for batch in _slice_batches(batches):
        steps = list(
            index.traverse(
                _unit_vectors(batch["embedding"], index.dimensions), fitted.value.slack
            )
        )
        row_indices, cells = np.hstack(steps)
        home_cells = steps[0][1][row_indices]
        should_probe = cells >= home_cells
        probes = batch.take(row_indices[should_probe]).append_column(
            "cell", pa.array(cells[should_probe])
        )
        yield probes.append_column(
            "is_home", pa.array((cells == home_cells)[should_probe])
        )


def _slack_histogram(shared: Broadcast, threshold: float, batches: Batches) -> Batches:
    """Match the queries by brute force and count the pairs by the slack the index needs to find them."""
    index, queries = shared.value
    query_vectors = _unit_vectors(queries["embedding"], index.dimensions)
    for batch in _slice_batches(batches):
        unit_vectors = _unit_vectors(batch["embedding"], index.dimensions)
        query_indices, row_indices = np.nonzero(
            query_vectors @ unit_vectors.T >= threshold
        )
        is_equal = {
            name: queries[name].to_numpy()[query_indices]
            == batch[name].to_numpy()[row_indices]
            for name in ("space", "lot")
        }
        if (is_match := is_equal["space"] & ~is_equal["lot"]).any():
            slacks = index.slack_to_meet(
                np.vstack([query_vectors, unit_vectors]),
                query_indices[is_match],
                len(query_vectors) + row_indices[is_match],
            )
            slack_bins, pair_counts = np.unique(
                np.ceil(slacks * _SLACK_STEPS).astype(np.int64), return_counts=True
            )
            yield pa.record_batch({"step": slack_bins, "pairs": pair_counts})


def _slacks_at_threshold(
    index: MultiIndex, unit_vectors: np.ndarray, threshold: float
) -> np.ndarray:
    """Return the slack needed to match each vector to a copy rotated towards another until its cosine is `threshold`."""
    slacks = []
    for chunk in np.array_split(
        unit_vectors, ceil(len(unit_vectors) / _VECTORS_PER_STEP)
    ):
        targets = np.roll(chunk, 1, axis=0)
        orthogonal = _normalize_rows(
            targets - (targets * chunk).sum(axis=1, keepdims=True) * chunk
        )
        pairs = np.vstack(
            [chunk, threshold * chunk + sqrt(1 - threshold**2) * orthogonal]
        )
        slacks.append(index.slack_to_meet(pairs, *np.arange(len(pairs)).reshape(2, -1)))
    return np.concatenate(slacks)


def _slice_batches(batches: Batches) -> Batches:
    return (
        batch.slice(offset, _VECTORS_PER_STEP)
        for batch in batches
        for offset in range(0, len(batch), _VECTORS_PER_STEP)
    )


def _unit_vectors(embeddings: pa.ListArray, dimensions: int) -> np.ndarray:
    """Zero-pad or truncate embeddings to `dimensions`, then L2-normalize them in double precision."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    values = embeddings.flatten().to_numpy()
    clipped_lengths = np.minimum(lengths, dimensions)
    if (lengths == dimensions).all():
        return _normalize_rows(values.astype(np.float64).reshape(-1, dimensions))
    matrix = np.zeros((len(lengths), dimensions))
    matrix[np.arange(dimensions) < clipped_lengths[:, None]] = values[
        concat_ranges(lengths_to_offsets(lengths)[:-1], clipped_lengths)
    ]
    return _normalize_rows(matrix)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Prescaling by a power of two is lossless and avoids overflow or underflow when squaring."""
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 0.5)
