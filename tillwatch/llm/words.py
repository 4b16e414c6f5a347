"""Vectorized word tokenization and hashing, operating directly on Arrow buffers."""

import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from tillwatch.functions.arrays import lengths_to_offsets

# Character classes as bit flags. BLANK covers separators, control characters and invisible characters.
BLANK = 1
LETTER = 2
MARK = 4
DIGIT = 8
SYMBOL = 16
_CHAR_CLASS_BY_CATEGORY = {
    "Z": BLANK,
    "C": BLANK,
    "L": LETTER,
    "M": MARK,
    "N": DIGIT,
    "P": SYMBOL,
    "S": SYMBOL,
}

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORIZED_LENGTH = 64


@dataclass(frozen=True)
class Words:
    """Words stored as byte ranges in `data`. Text `i` has the words from `offsets[i]` up to `offsets[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def where(self, mask: np.ndarray) -> "Words":
        return Words(
            self.data,
            self.starts[mask],
            self.ends[mask],
            lengths_to_offsets(mask)[self.offsets],
        )

    def strings(self) -> pa.Array:
        word_and_gap_offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return from_bytes(self.data, word_and_gap_offsets, pa.string()).take(
            np.arange(0, 2 * len(self), 2)
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_bytes` bytes, processing eight bytes per step."""
        lengths = np.minimum(self.ends - self.starts, max_bytes or len(self.data))
        lanes = read_unaligned_ints(self.data, np.uint64)
        hashes = mix64(
            mix64(lanes[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.view(np.uint64)
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _MAX_VECTORIZED_LENGTH, 8):
            remaining = lengths[pending] - offset
            hashes[pending] = mix64(
                hashes[pending]
                ^ lanes[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxh64_intdigest(
                self.data[self.starts[index] :][: lengths[index]]
            )
        return hashes


def extract_lowercase_words(
    texts: pa.Array, char_classes: int = LETTER | MARK | DIGIT
) -> Words:
    """Tokenize texts into lowercase runs of the given character classes, dropping runs that contain only marks."""
    data, offsets = to_bytes(pc.utf8_lower(texts))
    matched_classes = classify_bytes(data) & char_classes
    words = runs(data, offsets, matched_classes != 0)
    if (matched_classes[words.starts] == MARK).any():
        return words.where(
            np.bitwise_or.reduceat(matched_classes, words.starts) != MARK
        )
    return words


def runs(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> Words:
    """Find the maximal runs of bytes where `in_word` is true, split at the text boundaries in `offsets`."""
    continues_run = np.zeros(len(data) + 1, bool)
    continues_run[1:-1] = in_word[1:] & in_word[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(in_word > continues_run[:-1])
    return Words(
        data,
        starts,
        np.flatnonzero(in_word > continues_run[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte of UTF-8 text, the class of the character it belongs to."""
    byte_classes = np.frombuffer(
        bytearray(data).translate(_build_ascii_class_table()), np.uint8
    )
    non_ascii = np.flatnonzero(data >= 0x80)
    points = to_code_points(data[non_ascii].tobytes().decode())
    codes, unique_points = pd.factorize(points)
    point_classes = np.fromiter(
        map(_classify_code_point, unique_points.tolist()), np.uint8
    )[codes]
    byte_classes[non_ascii] = np.repeat(
        point_classes, 2 + (points > 0x7FF) + (points > 0xFFFF)
    )
    return byte_classes


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the offsets that delimit its values."""
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64 if is_large else np.int32)[
        values.offset :
    ][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets.astype(np.int64) - offsets[0],
    )


def from_bytes(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.binary()
) -> pa.Array:
    """Split `data` into an Arrow string or binary array at `offsets`, measured in elements of `data`."""
    offsets_buffer = pa.array(offsets * data.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        dtype,
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(np.ascontiguousarray(data))],
    )


def read_unaligned_ints(
    data: np.ndarray, dtype: type[np.unsignedinteger]
) -> np.ndarray:
    """Return the little-endian integer that starts at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(
        len(data) + 1, np.dtype(dtype).newbyteorder("<"), padded, strides=(1,)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


class RollingHash:
    """Karp-Rabin hashes of all windows over well-mixed 64-bit values, at a cost that does not depend on the width."""

    _BASE = 0x9E3779B97F4A7C15

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(
            values * np.cumprod(np.full(len(values), self._BASE, np.uint64)),
            out=self._sums[1:],
        )
        self._rewind = np.cumprod(
            np.full(len(values), pow(self._BASE, -1, 2**64), np.uint64)
        )

    def windows(self, width: int) -> np.ndarray:
        """Return the hash of every full sliding window of `width` values."""
        differences = self._sums[width:] - self._sums[:-width]
        return differences * self._rewind[: len(differences)]


def find_window_starts(group_ids: np.ndarray, width: int) -> np.ndarray:
    """Return the start of every window of `width` items that lies within one group. `group_ids` must be sorted."""
    end_group_ids = group_ids[width - 1 :]
    return np.flatnonzero(group_ids[: len(end_group_ids)] == end_group_ids)


@cache
def _classify_code_point(point: int) -> int:
    return _CHAR_CLASS_BY_CATEGORY[unicodedata.category(chr(point))[0]]


@cache
def _build_ascii_class_table() -> bytes:
    return bytes(map(_classify_code_point, range(128))).ljust(256, b"\0")
