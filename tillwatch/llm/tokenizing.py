"""Encode texts as token ids, caching results per word to avoid tokenizing the same word repeatedly."""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillwatch.functions.arrays import lengths_to_offsets
from tillwatch.llm.words import (
    BLANK,
    DIGIT,
    LETTER,
    SYMBOL,
    classify_bytes,
    from_bytes,
    to_bytes,
)

# Binary columns store token ids as packed little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

# Larger chunks contain more duplicate words, which reduces the total number of lookups.
TOKENIZING_BYTES = 4 << 20

_REMEMBERED_WORDS = 650_000
_MAX_CACHED_WORD_LENGTH = 32
_WORDS_PER_CALL = 256

# Normalizer and pre-tokenizer configs, as stored in tokenizer files, for the two BPE families that never merge a word
# with the following whitespace or punctuation: byte-level BPE, and lowercasing BPE with end-of-word suffixes.
_BYTE_LEVEL = {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "trim_offsets": True,
    "use_regex": True,
}
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_COLLAPSE_WHITESPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WORD_CACHEABLE_PIPELINES = [
    (None, _BYTE_LEVEL),
    (
        {
            "type": "Sequence",
            "normalizers": [
                {"type": "NFC"},
                _COLLAPSE_WHITESPACE,
                {"type": "Lowercase"},
            ],
        },
        {
            "type": "Sequence",
            "pretokenizers": [_WORD_SPLIT, _BYTE_LEVEL | {"use_regex": False}],
        },
    ),
]


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(spark: SparkSession, path: str, end_id: int) -> Broadcast:
    """Read a tokenizer file on the driver and broadcast an `Encoder` to the executors.

    Python workers reuse broadcast values across tasks, so the word cache is reused as well.
    """
    return spark.sparkContext.broadcast(
        Encoder(Path(path).read_text(encoding="utf-8"), end_id)
    )


class Encoder:
    """Caching encoder that produces the same ids as the `tokenizers` library for each text, followed by `end_id`.

    Special tokens are not added, and any that appear in the input are treated as plain text. Truncation and
    padding are disabled. Texts are only split into words if the tokenizer is known to encode words independently.
    """

    def __init__(self, tokenizer_json: str, end_id: int):
        config = json.loads(tokenizer_json)
        self._definition = tokenizer_json
        self._end_id = end_id
        self._is_wordwise = (
            (config["normalizer"], config["pre_tokenizer"]) in _WORD_CACHEABLE_PIPELINES
            and all(token["special"] for token in config["added_tokens"])
            and not config["model"].get("dropout")
        )
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, byte_offsets = to_bytes(texts)
        is_boundary = (
            _find_word_boundaries(data)
            if self._is_wordwise
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[byte_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_bytes(data, boundaries, pa.string()).dictionary_encode()
        encoded = pa.array(
            self._look_up(words.dictionary.to_numpy(zero_copy_only=False)),
            pa.large_binary(),
        )
        id_bytes, word_offsets = to_bytes(encoded.take(words.indices))
        text_offsets = (
            word_offsets[np.searchsorted(boundaries, byte_offsets)] // ID_TYPE.itemsize
        )
        return np.insert(
            id_bytes.view(ID_TYPE), text_offsets[1:], self._end_id
        ), lengths_to_offsets(np.diff(text_offsets) + 1)

    def _look_up(self, words: np.ndarray) -> np.ndarray:
        encoded = np.fromiter(map(self._known.get, words), object, len(words))
        cache_misses = np.flatnonzero(np.equal(encoded, None))
        if len(self._known) + len(cache_misses) > _REMEMBERED_WORDS:
            # Evict the newest entries down to half capacity, since frequent words tend to be cached first.
            while len(self._known) > _REMEMBERED_WORDS // 2:
                self._known.popitem()
        for start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[start : start + _WORDS_PER_CALL]
            encoded[indices] = self._tokenize(words[indices])
            new_entries = zip(words[indices], encoded[indices])
            self._known.update(
                entry
                for entry in new_entries
                if len(entry[0]) <= _MAX_CACHED_WORD_LENGTH
            )
        return encoded

    def _tokenize(self, words: np.ndarray) -> np.ndarray:
        can_concat = np.array(
            [
                self._is_wordwise and word[0] in " \n" and word[1:].isalpha()
                for word in words
            ]
        )
        encoded = np.empty(len(words), object)
        encoded[can_concat] = self._tokenize_as_one(words[can_concat].tolist())
        encoded[~can_concat] = self._tokenize_each(words[~can_concat].tolist())
        return encoded

    def _tokenize_as_one(self, words: list[str]) -> np.ndarray:
        """Tokenize alphabetic words as one digit-delimited string, since per-text overhead would double the cost."""
        (encoding,) = self._tokenizer.encode_batch_fast(
            ["0".join(["", *words])], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        delimiter_indices = np.flatnonzero(ids == ids[:1])
        if len(delimiter_indices) != len(words):
            return self._tokenize_each(words)
        offsets = np.append(delimiter_indices, len(ids)) - np.arange(len(words) + 1)
        return from_bytes(np.delete(ids, delimiter_indices), offsets).to_numpy(
            zero_copy_only=False
        )

    def _tokenize_each(self, words: list[str]) -> np.ndarray:
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ids = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        return from_bytes(ids.values.to_numpy(), ids.offsets.to_numpy()).to_numpy(
            zero_copy_only=False
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark where a space or newline follows non-whitespace, or ASCII punctuation follows an ASCII letter or digit."""
    classes = classify_bytes(data)
    before_whitespace = (classes[:-1] != BLANK) & (
        (data[1:] == ord(" ")) | (data[1:] == ord("\n"))
    )
    before_symbol = (
        (classes[:-1] & (LETTER | DIGIT) != 0)
        & (classes[1:] == SYMBOL)
        & (data[:-1] | data[1:] < 0x80)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = before_whitespace | before_symbol
    return is_boundary
