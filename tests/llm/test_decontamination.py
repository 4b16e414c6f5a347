"""Tests for greedy string tiling against a reference implementation, and overlap search against all-pairs tiling."""

import re
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    NO_BROADCAST,
    EDGE_CASE_TEXTS,
    random_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset
from tillwatch.llm.decontamination import BenchmarkOverlap
from tillwatch.llm.queries import benchmark_contamination
from tillwatch.llm.tables import SCHEMAS
from tillwatch.llm.tiling import greedy_tiles
from tillwatch.llm.words import mix64


def reference_tiles(
    item: list, document: list, min_match: int
) -> list[tuple[int, int, int]]:
    item, document, tiles = list(item), list(document), []

    def match_length(item_pos: int, doc_pos: int) -> int:
        pairs = enumerate(zip([*item[item_pos:], None], [*document[doc_pos:], None]))
        return next(
            length for length, (left, right) in pairs if left is None or left != right
        )

    while True:
        starts = [
            (i, j)
            for i, left in enumerate(item)
            for j, right in enumerate(document)
            if left == right
        ]
        item_pos, doc_pos = max(
            starts, key=lambda start: match_length(*start), default=(0, 0)
        )
        if (length := match_length(item_pos, doc_pos)) < min_match:
            return tiles
        tiles.append((item_pos, doc_pos, length))
        item[item_pos : item_pos + length] = document[doc_pos : doc_pos + length] = [
            None
        ] * length


@pytest.mark.parametrize("seed", range(60))
def test_tiling_picks_longest_matches_first_without_overlapping_or_crossing_gaps(seed):
    rng = Random(seed)
    vocab = range(1, rng.randint(2, 5))
    min_match = rng.randint(1, 4)
    item = rng.choices(vocab, k=rng.randint(0, 25))
    document = [
        word if rng.random() < 0.9 else None
        for word in rng.choices(vocab, k=rng.randint(0, 40))
    ]
    doc_hashes = mix64(np.array([word for word in document if word], np.uint64))
    actual = greedy_tiles(
        mix64(np.array(item, np.uint64)),
        doc_hashes,
        np.flatnonzero(document),
        min_match,
    )
    assert actual == reference_tiles(item, document, min_match)


def test_overlap_search_matches_all_pairs_tiling(session_with):
    spark, rng = session_with(NO_BROADCAST), Random(0)
    # Synthetic questions share a prefix and use a tiny vocabulary, so chance matches are common.
    items = [
        ["which", "of", "these", "is", *rng.choices("abcd", k=rng.randint(0, 12))]
        for _ in range(12)
    ]
    documents = [
        ["which", "of", "these", "is", *rng.choices("abcdxy", k=rng.randint(0, 40))]
        for _ in range(150)
    ]
    tilings = {
        (doc, item): reference_tiles(items[item], documents[doc], 3)
        for doc in range(150)
        for item in range(12)
    }
    coverages = {
        pair: sum(tile[2] for tile in tiles) / len(items[pair[1]])
        for pair, tiles in tilings.items()
    }

    benchmark_df = table(spark, enumerate(map(" ".join, items)), SCHEMAS["benchmark"])
    overlap = BenchmarkOverlap(
        table(spark, enumerate(map(" ".join, documents))),
        benchmark_df,
        3,
        min_coverage=0.7,
    )
    actual = {row[:2]: (row.coverage, row.tiles) for row in overlap.matches().collect()}
    assert actual == {
        pair: (coverage, tilings[pair])
        for pair, coverage in coverages.items()
        if coverage >= 0.7
    }
    assert 50 < len(actual) < 1000


def test_detects_reordered_and_reformatted_items_among_edge_case_rows(spark):
    rng = Random(1)
    words = [f"word{i}" for i in range(20)]
    item = " ".join(words)
    noise = random_text(rng, 30)
    reordered = f" {noise} ".join(
        " ".join(words[start : start + 5]) for start in (15, 5, 0, 10)
    )
    contaminated = [
        (100, item, 1, 1),
        (100, item, 1, 1),
        (None, ",\n".join(words).upper(), 1, 1),
        (101, reordered, 1, 4),
        (102, " ".join(words[:10]), 0.5, 1),
        (103, f"{random_text(rng, 200_000)} {item}", 1, 1),
    ]
    clean = [
        *enumerate(EDGE_CASE_TEXTS),
        (100, noise),
        (None, noise),
        (104, " ".join(words[:9] * 5)),
        (105, "far too short"),
    ]
    documents_df = with_conflicting_columns(
        table(spark, [*(row[:2] for row in contaminated), *clean]),
        "row_key",
        "listed_key",
        "seeds",
    )
    items = [
        (8, item),
        (7, item),
        (7, item),
        (None, None),
        (9, ""),
        (10, "far too short"),
    ]
    overlap = BenchmarkOverlap(
        documents_df,
        with_conflicting_columns(
            table(spark, items, SCHEMAS["benchmark"]), "words", "doc_id"
        ),
    )

    flagged = [
        (doc_id, True, 2, 7, float(coverage), num_tiles)
        for doc_id, _, coverage, num_tiles in contaminated
    ]
    assert to_multiset(overlap.verdicts()) == to_multiset(
        [*flagged, *((doc_id, False, 0, None, 0.0, 0) for doc_id, _ in clean)]
    )
    assert to_multiset(overlap.clean_documents()) == to_multiset(
        (*row, *["clash"] * 4) for row in clean
    )


def test_flags_sample_documents_containing_a_benchmark_item(spark, medium_tables):
    def normalize_text(row: dict) -> str:
        return re.sub(r"[\W_]+", " ", f" {row['text']} ".lower())

    items = [
        normalize_text(row) for row in read_parquet_rows(medium_tables, "benchmark")
    ]
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_parquet_rows(medium_tables, "documents")
    }
    expected = [
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    ]
    assert to_multiset(
        benchmark_contamination(spark, medium_tables).select("doc_id", "contaminated")
    ) == to_multiset(expected)
    assert any(is_contaminated for _, is_contaminated in expected)


def test_handles_empty_tables(spark):
    rows = [(1, "one two three four five")]
    empty_benchmark_overlap = BenchmarkOverlap(
        table(spark, rows), table(spark, [], SCHEMAS["benchmark"])
    )
    assert empty_benchmark_overlap.clean_documents().collect() == rows
    assert (
        BenchmarkOverlap(table(spark, []), table(spark, rows, SCHEMAS["benchmark"]))
        .verdicts()
        .collect()
        == []
    )
