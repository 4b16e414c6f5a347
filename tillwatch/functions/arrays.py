"""NumPy and Arrow steps for code that runs inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive stretches of the given lengths start, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of many ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_component_roots(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union-find over edges between positions: each position's lowest connected one.

    `roots` is an earlier result to continue from, or `arange` to start with.
    """
    roots = roots.copy()
    while (apart := roots[left] != roots[right]).any():
        left = roots[left[apart]]
        right = roots[right[apart]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, rows: int
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by an integer `key` into ones of about `rows` rows that part no key."""
    waiting: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group = int(np.searchsorted(keys, keys[-1]))
        has_border = last_group > 0 or (
            waiting and waiting[-1][key][-1].as_py() != keys[0]
        )
        if has_border and sum(map(len, waiting)) + last_group >= rows:
            yield pa.concat_batches([*waiting, batch[:last_group]])
            waiting, batch = [], batch[last_group:]
        waiting.append(batch)
    if waiting:
        yield pa.concat_batches(waiting)
