"""Tests for vector best-fit packing: reference comparison, the three capacity limits, and token round trips."""

import zlib
from collections import defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset
from tillwatch.llm.packing import (
    Capacity,
    SequencePacker,
    assemble_sequences,
    pack_pieces,
    split_into_pieces,
)
from tillwatch.llm.queries import packed_documents
from tillwatch.llm.tables import PACKING_TOKENIZER
from tillwatch.llm.tokenizing import get_tokenizer_path


def reference_pieces(rows: list[tuple], max_length: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    tokenizer.encode_special_tokens = True
    documents = [
        (doc_id, np.array([*tokenizer.encode(text or "").ids, 1], "<u4"))
        for doc_id, text in rows
    ]
    return [
        (
            doc_id,
            start // max_length,
            start,
            len(ids[start:][:max_length]),
            ids[start:][:max_length].tobytes(),
        )
        for doc_id, ids in documents
        for start in range(0, len(ids), max_length)
    ]


def validate_sequences(packed_pieces: list, capacity: Capacity) -> dict[int, list]:
    sequences = defaultdict(list)
    for piece in sorted(
        packed_pieces, key=lambda piece: (piece.offset, piece.length or 0)
    ):
        sequences[piece.sequence_id].append(piece)
    for pieces in sequences.values():
        lengths = [piece.length or 0 for piece in pieces]
        assert [piece.offset for piece in pieces] == list(
            accumulate(lengths[:-1], initial=0)
        )
        usage = sum(lengths), len(lengths), sum(length**2 for length in lengths)
        assert all(amount <= limit for amount, limit in zip(usage, capacity.limits))
    return sequences


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_places_each_piece_in_best_fit_sequence_within_limits(rule):
    capacity = Capacity(
        tokens=128, pieces=4, attention=8192, weights=(1, 0.5, 2), rule=rule
    )
    rng, packer, sequences = Random(0), SequencePacker(capacity), []

    def compute_slack(lengths: list[int]) -> float:
        residual = (
            1
            - np.array([sum(lengths), len(lengths), np.square(lengths).sum()])
            / capacity.limits
        )
        multiplier = (
            residual
            if rule == "norm"
            else np.array([lengths[-1], 1, lengths[-1] ** 2]) / capacity.limits
        )
        return (
            (capacity.weights * residual * multiplier).sum()
            if residual.min() >= 0
            else np.inf
        )

    for length in (
        rng.choice([rng.randint(1, 12), rng.randint(1, 90)]) for _ in range(300)
    ):
        slacks = [compute_slack([*sequence, length]) for sequence in sequences]
        best_index = (
            int(np.argmin(slacks))
            if min(slacks, default=np.inf) < np.inf
            else len(sequences)
        )
        sequences += [[]] * (best_index == len(sequences))
        assert packer.place(length) == (best_index, sum(sequences[best_index]))
        sequences[best_index].append(length)
    with pytest.raises(ValueError, match="fits no sequence"):
        packer.place(91)


def test_sample_documents_pack_into_near_minimal_sequence_count(spark, medium_tables):
    packed_pieces = packed_documents(spark, medium_tables).collect()
    expected = reference_pieces(
        [
            (row["doc_id"], row["text"])
            for row in read_parquet_rows(medium_tables, "documents")
        ],
        4096,
    )
    assert to_multiset(piece[:5] for piece in packed_pieces) == to_multiset(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert (
        len(validate_sequences(packed_pieces, Capacity()))
        <= 1.005 * sum(piece.length for piece in packed_pieces) / 4096 + 1
    )


def test_edge_case_rows_round_trip_through_sharded_packing(spark):
    boundary_texts = ["a " * count for count in (14, 15, 16, 31, 32)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *boundary_texts, "very long " * 10_000]),
        (None, "no id"),
        *[(0, "again")] * 20,
    ]
    capacity = Capacity(tokens=16, pieces=3)
    pieces_df = split_into_pieces(
        with_conflicting_columns(table(spark, rows), "piece", "ids"),
        get_tokenizer_path(PACKING_TOKENIZER),
        1,
        capacity,
    )
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df, "shard", "row_no", "OFFSET"),
        capacity,
        shard_pieces=400,
    )
    packed_pieces = packed_df.collect()
    assert to_multiset(piece[:5] for piece in packed_pieces) == to_multiset(
        reference_pieces(rows, 16)
    )
    assert {piece.shard for piece in packed_pieces} == {"clash"}
    sequences = validate_sequences(packed_pieces, capacity)
    expected_ids = {
        sequence_id: b"".join(piece.ids for piece in pieces)
        for sequence_id, pieces in sequences.items()
    }
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == expected_ids
    )


def test_handles_null_lengths_and_empty_input(spark):
    packed_pieces = pack_pieces(
        table(spark, [(None,), (4096,)], "length int")
    ).collect()
    assert len(validate_sequences(packed_pieces, Capacity())) == 1
    assert (
        pack_pieces(
            split_into_pieces(
                table(spark, []), get_tokenizer_path(PACKING_TOKENIZER), 1
            )
        ).collect()
        == []
    )
