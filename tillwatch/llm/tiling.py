"""Greedy string tiling with running Karp-Rabin matching (Wise 1993)."""

from typing import NamedTuple

import numpy as np

from tillwatch.llm.words import RollingHash


class Tile(NamedTuple):
    """A contiguous match between an item and a document. Offsets and length are measured in words."""

    item_start: int
    doc_start: int
    length: int


class _MarkedWords:
    """A word sequence that tracks which words are marked as part of a tile.

    `room[i]` is the number of consecutive unmarked words starting at index `i`.
    """

    def __init__(self, words: np.ndarray, positions: np.ndarray):
        self.words = words
        self._hashes = RollingHash(words)
        indices = np.arange(len(words))
        self.room = (
            np.searchsorted(positions - indices, positions - indices, side="right")
            - indices
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start indices and hashes of all unmarked windows of `length` words."""
        starts = np.flatnonzero(self.room >= length)
        return starts, self._hashes.windows(length)[starts]

    def mark(self, start: int, length: int) -> None:
        """Mark a tile's words as used. Later tiles are never longer, so `room` is updated only `length` words back."""
        span = slice(max(start - length, 0), start + length)
        self.room[span] = np.minimum(
            self.room[span], np.maximum(start - np.arange(span.start, span.stop), 0)
        )


def greedy_tiles(
    item: np.ndarray, words: np.ndarray, positions: np.ndarray, min_match: int
) -> list[Tile]:
    """Greedily find the longest matches between an item and a document, with no overlap in either.

    `item` and `words` are arrays of word hashes. The document may have gaps; `positions` holds the original
    position of each of its words. Ties in length are broken by earliest start in the item, then in the document.
    """
    pattern = _MarkedWords(item, np.arange(len(item)))
    text = _MarkedWords(words, positions)
    tiles, length = [], len(item) + 1
    while length := _longest_match_length(pattern, text, min_match, length - 1):
        (item_starts, item_hashes), (doc_starts, doc_hashes) = pattern.windows(
            length
        ), text.windows(length)
        has_match = np.isin(item_hashes, doc_hashes)
        for item_start, item_hash in zip(
            item_starts[has_match].tolist(), item_hashes[has_match]
        ):
            if pattern.room[item_start] < length:
                continue
            for start in doc_starts[
                (doc_hashes == item_hash) & (text.room[doc_starts] >= length)
            ]:
                if np.array_equal(item[item_start:][:length], words[start:][:length]):
                    pattern.mark(item_start, length)
                    text.mark(start, length)
                    tiles.append(Tile(item_start, int(positions[start]), length))
                    break
    return tiles


def _longest_match_length(
    pattern: _MarkedWords, text: _MarkedWords, min_length: int, max_length: int
) -> int:
    """Return the largest length in the range at which unmarked `pattern` and `text` windows share a hash, or 0.

    Binary search works because every match contains shorter matches. The maximum length is tried first
    as a fast path for complete copies.
    """
    best_length = 0
    max_length = int(
        min(max_length, pattern.room.max(initial=0), text.room.max(initial=0))
    )
    length = max_length
    while min_length <= max_length:
        if set(pattern.windows(length)[1].tolist()).isdisjoint(
            text.windows(length)[1].tolist()
        ):
            max_length = length - 1
        else:
            best_length, min_length = length, length + 1
        length = (min_length + max_length) // 2
    return best_length
