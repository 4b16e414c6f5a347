"""Near-duplicate detection using SimHash fingerprints (Charikar 2002) and vantage-point trees.

Texts are read once and only fingerprints are passed downstream. Identical fingerprints are deduplicated
before any shuffle, so any number of copies becomes a single point. The top levels of each tree are fitted
to a sample and partition the points into overlapping shards. Each task builds the rest of the tree and
returns fewer edges than it has points. The sample affects shard balance, but never which pairs are found.
"""

from functools import partial
from itertools import repeat
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, struct
from xxhash import xxh64_intdigest

from tillwatch.functions.columns import aliased_columns
from tillwatch.llm.classes import find_component_representatives
from tillwatch.llm.joins import filter_by_row_key, row_key, salted_join
from tillwatch.llm.tasks import (
    Batches,
    unique_column_name,
    map_batches,
    with_text_fields,
)
from tillwatch.llm.vantage import ShardTree, find_spanning_edges, build_bit_bands
from tillwatch.llm.words import runs, to_bytes, find_window_starts
from tillwatch.operators.keyed import get_shuffle_partitions
from tillwatch.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SHARD_SIZE = 50_000

_HASH_SEED = 42
_SHINGLES_PER_STEP = 1 << 17
_SAMPLES_PER_SHARD = 128
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def with_fingerprints(
    documents: DataFrame, text_column: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add or replace a `fingerprint` column containing the 64-bit SimHash of the full text.

    Text is split on ASCII whitespace, with A to Z lowercased. Each shingle of `shingle_words` words
    (or all words if there are fewer) is joined with spaces and hashed using XXH64 with seed 42. A bit is
    set if it is set in more than half of the hashes, so ties yield 0. Text that is null or has no words
    gets a fingerprint of 0.
    """
    return with_text_fields(
        documents,
        text_column,
        partial(_compute_fingerprints, shingle_words),
        "fingerprint bigint",
    )


def cluster_by_simhash(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Cluster documents by the SimHash of `text`, returning `doc_id`, `fingerprint` and `component_id` per row.

    `component_id` is the smallest id in the row's connected component. Fingerprints are connected if
    their Hamming distance is at most `max_distance`, and the search is exact. Texts without words are
    clustered normally. Duplicate rows are preserved. Rows with null ids still connect other rows, and
    `component_id` is null only if all ids in the cluster are null. Empty input yields no rows, and
    other columns are ignored.
    """
    members = documents.select(col("doc_id").cast("bigint").alias("member"), "text")
    clusters = _with_representatives(members, shingle_words, max_distance, shard_size)
    return clusters.selectExpr(
        "member AS doc_id", "node AS fingerprint", "leader AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Keep exactly one row per `cluster_by_simhash` cluster, preserving all columns.

    The row with the smallest id is kept, with nulls last and ties broken by a hash of the text.
    Among rows with identical id and text, an arbitrary one is kept.
    """
    member = struct(isnull("doc_id").alias("last"), row_key().alias("key"))
    clusters = _with_representatives(
        documents.select(member.alias("member"), "text"),
        shingle_words,
        max_distance,
        shard_size,
    )
    key_stats = clusters.groupBy(*aliased_columns(row_key="member.key")).agg(
        *aliased_columns(stays="any(member = leader)", rows="count(*)")
    )
    duplicate_keys = materialize(key_stats.where("NOT stays OR rows > 1"))
    unique_df = filter_by_row_key(documents, row_key(), duplicate_keys, "anti")
    keys_to_dedup = duplicate_keys.where("stays")
    if keys_to_dedup.isEmpty():
        return unique_df
    key_column = unique_column_name(documents, "key")
    duplicates_df = filter_by_row_key(
        documents, row_key(), keys_to_dedup, "semi"
    ).withColumn(key_column, row_key())
    return unique_df.union(duplicates_df.dropDuplicates([key_column]).drop(key_column))


def find_fingerprint_edges(
    points: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
    max_sample: int = 1 << 21,
) -> DataFrame:
    """Return spanning edges (`node`, `other`) over the distinct fingerprints in `node`.

    The edges form the same connected components as the set of all pairs within `max_distance` bits.
    Only a sample of at most `max_sample` fingerprints is collected to the driver, to fit the top levels
    of the trees. Shards hold about `shard_size` points, or 1/16,000 of all points once the sample is capped.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    count = max(points.count(), 1)
    n_samples = min(ceil(count * _SAMPLES_PER_SHARD / shard_size), count, max_sample)
    sample = (
        points.select("node")
        .sample(n_samples / count, seed=1)
        .limit(max_sample)
        .toArrow()["node"]
        .to_numpy()
    )
    leaf_samples = min(_SAMPLES_PER_SHARD, shard_size)
    bands = build_bit_bands(max_distance)
    trees = [
        ShardTree.fit(sample.view(np.uint64), band, max_distance, leaf_samples)
        for band in bands
    ]

    def find_shard_edges(shard: pa.Table) -> pa.Table:
        band = bands[shard["tree"][0].as_py()]
        src, dst = find_spanning_edges(
            np.sort(shard["node"].to_numpy()).view(np.uint64), band, max_distance
        )
        return pa.table({"node": src.view(np.int64), "other": dst.view(np.int64)})

    route_fn = partial(
        _route_to_shards, points.sparkSession.sparkContext.broadcast(trees)
    )
    routed_df = map_batches(
        points.select("node"), route_fn, "tree bigint, shard bigint, node bigint"
    )
    # Shards are small but compute-heavy, so the partition count must not be based on their size in bytes.
    n_partitions = min(
        sum(tree.shard_count for tree in trees), get_shuffle_partitions(points)
    )
    shards = routed_df.repartition(n_partitions, "tree", "shard").groupBy(
        "tree", "shard"
    )
    return shards.applyInArrow(find_shard_edges, "node bigint, other bigint")


def _with_representatives(
    members: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each `member` with the fingerprint of its `text` as `node` and its cluster's minimum member as `leader`."""
    fingerprints = with_fingerprints(members, shingle_words=shingle_words)
    fingerprints = materialize(fingerprints.selectExpr("member", "fingerprint AS node"))
    points = materialize(
        fingerprints.groupBy("node").agg(
            *aliased_columns(first="min(member)", copies="count(*)")
        )
    )
    representatives = find_component_representatives(
        points, find_fingerprint_edges(points, max_distance, shard_size)
    )
    exact_matches = points.where("copies > 1").selectExpr("node", "first AS leader")
    lookup_df = materialize(
        representatives.union(exact_matches)
        .groupBy("node")
        .agg(*aliased_columns(leader="min(leader)"))
    )
    joined_df = salted_join(fingerprints, lookup_df, ["node"], spread_by="member")
    return joined_df.withColumn("leader", coalesce("leader", "member"))


def _route_to_shards(trees: Broadcast, batches: Batches) -> Batches:
    for batch in batches:
        for tree_idx, tree in enumerate(trees.value):
            for shard_ids, points in tree.route(
                batch["node"].to_numpy().view(np.uint64)
            ):
                if len(shard_ids):
                    yield pa.record_batch(
                        {
                            "tree": np.full(len(shard_ids), tree_idx),
                            "shard": shard_ids,
                            "node": points.view(np.int64),
                        }
                    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = to_bytes(pc.ascii_lower(texts))
    word_spans = runs(data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))
    words = word_spans.strings().cast(pa.binary())
    doc_idx = word_spans.owners
    word_counts = np.diff(word_spans.offsets)
    votes = np.zeros((len(texts), 64))

    short_docs = np.flatnonzero((word_counts > 0) & (word_counts < shingle_words))
    _accumulate_bit_votes(
        votes,
        short_docs,
        pc.binary_join(
            pa.ListArray.from_arrays(word_spans.offsets, words).take(short_docs), b" "
        ),
    )
    for chunk_start in range(0, len(words) - shingle_words + 1, _SHINGLES_PER_STEP):
        size = min(_SHINGLES_PER_STEP, len(words) - shingle_words + 1 - chunk_start)
        shingles = pc.binary_join_element_wise(
            *(words.slice(chunk_start + i, size) for i in range(shingle_words)), b" "
        )
        starts = find_window_starts(
            doc_idx[chunk_start : chunk_start + size + shingle_words - 1], shingle_words
        )
        _accumulate_bit_votes(
            votes, doc_idx[chunk_start + starts], shingles.take(starts)
        )
    return {
        "fingerprint": np.packbits(votes > 0, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }


def _accumulate_bit_votes(
    votes: np.ndarray, doc_idx: np.ndarray, shingles: pa.Array
) -> None:
    """Update `votes` in place, one hash byte at a time: +1 for each set bit of a shingle's hash, -1 otherwise."""
    hashes = map(
        xxh64_intdigest, shingles.to_numpy(zero_copy_only=False), repeat(_HASH_SEED)
    )
    hash_bytes = np.fromiter(hashes, "<u8", len(shingles)).view(np.uint8).reshape(-1, 8)
    bin_offsets = doc_idx * 256
    for byte in range(8):
        counts = np.bincount(
            bin_offsets + hash_bytes[:, byte], minlength=256 * len(votes)
        ).reshape(-1, 256)
        votes[:, 8 * byte : 8 * byte + 8] += counts @ (2 * _BITS_OF_BYTE - 1)
