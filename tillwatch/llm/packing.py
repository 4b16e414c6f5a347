"""Pack documents into training sequences using best-fit vector bin packing.

A sequence has three capacity limits: token count, piece count, and attention cost, which is the sum
of squared piece lengths when attention is masked at document boundaries. Pieces are randomly assigned
to bounded-size shards so that every shard has the same length distribution. Within a shard, pieces
are processed in descending length order, and each is assigned to the best-fitting sequence that
satisfies all three limits (Panigrahy, Talwar, Uyeda and Wieder 2011).
"""

from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc
from pyspark.sql.types import LongType, StructType

from tillwatch.functions.arrays import concat_ranges
from tillwatch.functions.columns import aliased_columns
from tillwatch.llm.tasks import Batches, chunk_batches, map_batches, sanitize_text
from tillwatch.llm.tokenizing import TOKENIZING_BYTES, broadcast_encoder
from tillwatch.llm.words import from_bytes
from tillwatch.operators.keyed import get_shuffle_partitions
from tillwatch.storage.scratch import materialize


@dataclass(frozen=True)
class Capacity:
    """Per-sequence capacity limits and the best-fit heuristic.

    `attention` defaults to the cost of a single full-length piece. `weights` apply to tokens, pieces
    and attention, each normalized by its limit. With `rule="norm"`, the sequence with the smallest
    weighted norm of residual capacity is selected. With `rule="dot"`, the weighted dot product of
    residual capacity and the piece's demand is minimized, which favours the dimensions it needs most.
    """

    tokens: int = 4096
    pieces: int = 512
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)
    rule: Literal["norm", "dot"] = "norm"

    def __post_init__(self):
        if min(self.limits) < 1 or self.rule not in ("norm", "dot"):
            raise ValueError(
                "capacities must be positive, and the rule 'norm' or 'dot'"
            )

    @property
    def limits(self) -> tuple[int, int, int]:
        return (
            self.tokens,
            self.pieces,
            self.tokens**2 if self.attention is None else self.attention,
        )

    @property
    def longest_piece(self) -> int:
        """Maximum piece length, in tokens, that fits in an empty sequence."""
        return min(self.tokens, int(self.limits[2] ** 0.5))


class SequencePacker:
    """Best-fit packer that tracks the remaining capacity of each sequence in a shard."""

    def __init__(self, capacity: Capacity):
        self._capacity = capacity
        self._limits = np.array(capacity.limits, float)[:, None]
        self._scale = np.array(capacity.weights) / self._limits[:, 0] ** 2
        self._left = self._limits.copy()
        self._count = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fitting sequence, or a new one, and return (sequence index, token offset)."""
        if not 0 <= length <= self._capacity.longest_piece:
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        demand = np.array([length, 1, length**2], float)
        tokens, pieces, attention = self._left[:, : self._count]
        candidates = np.flatnonzero(
            (tokens >= length) & (pieces >= 1) & (attention >= length**2)
        )
        if len(candidates):
            residual = self._left.take(candidates, axis=1) - demand[:, None]
            slack = (
                self._scale @ residual**2
                if self._capacity.rule == "norm"
                else (self._scale * demand) @ residual
            )
            sequence_idx = int(candidates[slack.argmin()])
        else:
            sequence_idx = self._open()
        offset = self._capacity.tokens - int(self._left[0, sequence_idx])
        self._left[:, sequence_idx] -= demand
        return sequence_idx, offset

    def _open(self) -> int:
        if self._count == self._left.shape[1]:
            self._left = np.hstack([self._left, np.tile(self._limits, self._count)])
        self._count += 1
        return self._count - 1


def split_into_pieces(
    documents: DataFrame,
    tokenizer: str,
    end_id: int,
    capacity: Capacity = Capacity(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document in full, append `end_id`, and split only documents too long for one sequence.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and `ids`
    as little-endian unsigned 32-bit integers. Every piece except a document's last has the maximum
    length allowed by `capacity`. Null or empty text yields one piece containing only `end_id`. Rows
    with null or duplicate ids are processed normally, empty input yields no pieces, and other columns
    are ignored.
    """
    texts = documents.select(
        col(id_column).cast("bigint").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    split_fn = partial(
        _split,
        broadcast_encoder(documents.sparkSession, tokenizer, end_id),
        capacity.longest_piece,
    )
    return map_batches(
        texts,
        split_fn,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: Capacity = Capacity(), shard_pieces: int = 16_384
) -> DataFrame:
    """Pack rows contiguously into sequences by `length`, adding `sequence_id` and `offset` columns.

    A task only keeps the open sequences of one shard (about `shard_pieces` pieces) in memory. Rows are
    streamed with all their columns; existing `sequence_id` and `offset` columns are replaced. Sharding
    overhead is less than one sequence per shard. Ties go to the earlier sequence. Duplicate rows are
    packed individually, a null length is treated as 0, and a piece too long for an empty sequence
    fails the job.
    """
    indexed_columns = aliased_columns(
        row="struct(*)", row_no="monotonically_increasing_id()"
    )
    df = materialize(
        pieces.drop("sequence_id", "offset").select(indexed_columns), compression="zstd"
    )
    n_shards = max(1, ceil(df.count() / shard_pieces))
    sorted_df = (
        df.select(
            "*",
            *aliased_columns(
                shard=f"pmod(xxhash64(row_no), {n_shards})",
                length="coalesce(row.length, 0)",
            ),
        )
        .repartition(min(n_shards, get_shuffle_partitions(df)), "shard")
        .sortWithinPartitions("shard", desc("length"), "row_no")
    )
    schema = (
        StructType([df.schema["row"]])
        .add("sequence_id", LongType())
        .add("offset", LongType())
    )
    return map_batches(sorted_df, partial(_pack_shards, capacity), schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces by `sequence_id` into concatenated `ids` and arrays of `doc_ids` and `lengths`."""
    sorted_pieces = aliased_columns(
        pieces="array_sort(collect_list(struct(offset, doc_id, length, ids)))"
    )
    concat_expr = (
        "aggregate(pieces.ids, X'', (sequence, ids) -> concat(sequence, ids)) AS ids"
    )
    sequences = packed_df.groupBy("sequence_id").agg(*sorted_pieces)
    return sequences.selectExpr(
        "sequence_id",
        concat_expr,
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )


def _split(encoder: Broadcast, longest: int, batches: Batches) -> Batches:
    for chunk in chunk_batches(batches, "text", TOKENIZING_BYTES):
        ids, doc_offsets = encoder.value.encode(chunk["text"])
        counts = -(-np.diff(doc_offsets) // longest)
        doc_idx = np.repeat(np.arange(len(chunk)), counts)
        piece_idx = concat_ranges(np.zeros_like(counts), counts)
        offsets = np.append(doc_offsets[doc_idx] + piece_idx * longest, len(ids))
        metadata = {
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * longest,
            "length": np.diff(offsets),
        }
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"].take(doc_idx)}
            | metadata
            | {"ids": from_bytes(ids, offsets)}
        )


def _pack_shards(capacity: Capacity, batches: Batches) -> Batches:
    current_shard, packer = None, None
    for batch in batches:
        assignments = np.empty((2, len(batch)), np.int64)
        for row_idx, (shard, length) in enumerate(
            zip(batch["shard"].to_pylist(), batch["length"].to_pylist())
        ):
            if shard != current_shard:
                current_shard = shard
                packer = SequencePacker(capacity)
            sequence_idx, offset = packer.place(length)
            assignments[:, row_idx] = shard << 32 | sequence_idx, offset
        yield pa.record_batch(
            {
                "row": batch["row"],
                "sequence_id": assignments[0],
                "offset": assignments[1],
            }
        )
