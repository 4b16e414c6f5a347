"""Language identification using word frequencies with character n-gram backoff.

The cost of an in-vocabulary word is its negative log frequency in each language. Any other word uses
the mean cost of its known character 5-grams, backing off to 4-grams if there are none, and so on down
to single letters. Features unseen in a language incur a fixed penalty. The language with the lowest
total cost is predicted (Jauhiainen, Lindén and Jauhiainen 2016).
"""

from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, floor, log2

from tillwatch.functions.arrays import lengths_to_offsets, concat_ranges
from tillwatch.functions.columns import aliased_columns
from tillwatch.functions.literals import create_literal_df
from tillwatch.llm.tasks import (
    Batches,
    chunk_batches,
    map_batches,
    sanitize_text,
    with_text_fields,
)
from tillwatch.llm.words import (
    LETTER,
    MARK,
    RollingHash,
    Words,
    to_code_points,
    extract_lowercase_words,
    mix64,
    to_bytes,
    find_window_starts,
)
from tillwatch.storage.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 2000

# A feature's order is its character n-gram length, or this sentinel for whole words.
_WORD_NGRAM_ORDER = 0
_COUNT_CHUNK_BYTES = 8 << 20
_BINS_PER_DOUBLING = 4


@dataclass(frozen=True)
class FeatureScoreTable:
    """A sparse feature-by-language table. Each score (`savings`) is the unseen-feature penalty minus the cost."""

    features: pd.Index
    offsets: np.ndarray
    languages: np.ndarray
    savings: np.ndarray

    def add_to(
        self,
        totals: np.ndarray,
        text_indices: np.ndarray,
        feature_indices: np.ndarray,
        weights: np.ndarray,
    ) -> None:
        """Add the weighted scores of the given features to their texts' rows in `totals`, in place."""
        counts = self.offsets[feature_indices + 1] - self.offsets[feature_indices]
        entry_indices = concat_ranges(self.offsets[feature_indices], counts)
        flat_indices = (
            np.repeat(text_indices * totals.shape[1], counts)
            + self.languages[entry_indices]
        )
        scores = np.bincount(
            flat_indices,
            self.savings[entry_indices] * np.repeat(weights, counts),
            totals.size,
        )
        totals += scores.reshape(totals.shape)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier, with languages sorted alphabetically and one score table per n-gram order."""

    languages: list[str]
    tables: dict[int, FeatureScoreTable]

    def predict(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        if not self.languages:
            return {
                "lang_pred": pa.repeat(UNDETERMINED, len(texts)),
                "score": np.zeros(len(texts)),
            }
        words = extract_lowercase_words(texts, LETTER | MARK)
        scores, unknown_words = self._savings(words)
        word_counts = np.diff(words.offsets)
        known_counts = word_counts - np.diff(unknown_words.offsets)

        # Words in a text are strongly correlated, so divide scores by the square root of the known word count.
        odds = np.exp(
            (scores - scores.max(axis=1, keepdims=True))
            / np.sqrt(np.maximum(known_counts, 1))[:, None]
        )
        best_indices = np.where(
            word_counts > 0, scores.argmax(axis=1), len(self.languages)
        )
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best_indices),
            "score": known_counts / np.maximum(word_counts, 1) / odds.sum(axis=1),
        }

    def _savings(self, words: Words) -> tuple[np.ndarray, Words]:
        """Return the scores per text and language, and the words that matched no feature of any order."""
        scores = np.zeros((len(words.offsets) - 1, len(self.languages)))
        for order in sorted(
            self.tables, key=lambda order: (order != _WORD_NGRAM_ORDER, -order)
        ):
            if order == _WORD_NGRAM_ORDER:
                features = words.hashes()
                word_indices = np.arange(len(words))
            else:
                features, word_indices = _PaddedWords(words.strings()).ngrams(order)
            feature_indices = self.tables[order].features.get_indexer(features)
            feature_indices, word_indices = (
                feature_indices[feature_indices >= 0],
                word_indices[feature_indices >= 0],
            )
            match_counts = np.bincount(word_indices, minlength=len(words))
            self.tables[order].add_to(
                scores,
                words.owners[word_indices],
                feature_indices,
                1 / match_counts[word_indices],
            )
            words = words.where(match_counts == 0)
        return scores, words


def fit_languages(
    training_df: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    max_ngram: int = 5,
    max_features: int = 500_000,
) -> LanguageModel:
    """Fit a language model from the word and character n-gram counts of all labelled rows.

    Words are lowercased runs of letters. The model keeps at most `max_features` words, and as many
    n-grams of each length. Each language gets an equal quota, filled with its most frequent features.
    This bounds the data collected and broadcast; rarer words are scored by their n-grams.

    Null and empty texts are ignored, and duplicate rows count once per occurrence. With no labelled
    words, the model has no languages. Raises ValueError for more than `MAX_LANGUAGES` languages.
    """
    texts_df = training_df.select(
        col(lang_column).cast("string").alias("lang"),
        sanitize_text(text_column).alias("text"),
    )
    vocabulary_df = (
        map_batches(
            texts_df.where("lang IS NOT NULL"),
            _count_words,
            "lang string, word string, count bigint",
        )
        .groupBy("lang", "word")
        .agg(*aliased_columns(count="sum(count)"))
    )
    partial_counts_df = map_batches(
        vocabulary_df,
        partial(_count_features, max_ngram),
        "lang string, order int, feature bigint, count bigint",
    )
    features_df = materialize(
        partial_counts_df.groupBy("lang", "order", "feature").agg(
            *aliased_columns(count="sum(count)")
        )
    )
    features_df = features_df.withColumn(
        "step", floor(log2("count") * _BINS_PER_DOUBLING)
    )
    languages, cutoffs = _compute_frequency_cutoffs(features_df, max_features)

    # There is one cutoff per language and n-gram order.
    cutoffs_df = create_literal_df(
        training_df.sparkSession,
        cutoffs,
        "lang string, order int, code int, floor bigint, total bigint",
    )
    frequent_df = features_df.join(broadcast(cutoffs_df), ["lang", "order"]).where(
        "step >= floor"
    )
    entries = (
        frequent_df.selectExpr(
            "order", "feature", "code", "float(ln(total / count)) AS cost"
        )
        .toArrow()
        .to_pandas()
    )
    tables = {
        int(order): _build_score_table(
            group,
            1 + np.log(max(row["total"] for row in cutoffs if row["order"] == order)),
        )
        for order, group in entries.groupby("order")
    }
    return LanguageModel(languages, tables)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add the predicted language `lang_pred` and a `score` from 0 to 1 for each untruncated text, without a shuffle.

    The score is the predicted language's probability, scaled by the fraction of words with a known feature.
    Ties go to the language that sorts first. The result is "und" with score 0 if the text is null or has no
    letters, or if the model has no languages. All rows are preserved, including duplicates. Existing `lang_pred`
    and `score` columns are replaced and all other columns are preserved. Empty input returns no rows.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return with_text_fields(
        documents,
        text_column,
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )


class _PaddedWords:
    """Words padded with a space on each side for character n-gram extraction."""

    def __init__(self, words: pa.Array):
        self._points = to_code_points("".join(map(" {} ".format, words.to_pylist())))
        self._word = (np.cumsum(self._points == ord(" ")) - 1) // 2
        self._rolling = RollingHash(mix64(self._points.astype(np.uint64)))

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and word index of every n-gram, excluding the space unigram."""
        starts = (
            find_window_starts(self._word, length)
            if length > 1
            else np.flatnonzero(self._points != ord(" "))
        )
        return self._rolling.windows(length)[starts], self._word[starts]


def _count_words(batches: Batches) -> Batches:
    for chunk in chunk_batches(batches, "text", _COUNT_CHUNK_BYTES):
        for lang, texts in _group_by_language(chunk):
            words = [
                extract_lowercase_words(part["text"], LETTER | MARK).strings()
                for part in chunk_batches([texts], "text")
            ]
            distinct_words, counts = pa.chunked_array(words).value_counts().flatten()
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(distinct_words)),
                    "word": distinct_words,
                    "count": counts,
                }
            )


def _count_features(max_ngram: int, batches: Batches) -> Batches:
    def aggregate_counts(
        lang: str, order: int, features: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        codes, distinct = pd.factorize(features.view(np.int64))
        columns = {
            "lang": pa.repeat(lang, len(distinct)),
            "order": np.full(len(distinct), order, np.int32),
        }
        return pa.record_batch(
            columns
            | {
                "feature": distinct,
                "count": np.bincount(codes, counts).astype(np.int64),
            }
        )

    for batch in batches:
        for lang, rows in _group_by_language(batch):
            (data, offsets), counts = to_bytes(rows["word"]), rows["count"].to_numpy()
            yield aggregate_counts(
                lang,
                _WORD_NGRAM_ORDER,
                Words(data, offsets[:-1], offsets[1:], offsets).hashes(),
                counts,
            )
            padded_words = _PaddedWords(rows["word"])
            for order in range(1, max_ngram + 1):
                features, word_indices = padded_words.ngrams(order)
                yield aggregate_counts(lang, order, features, counts[word_indices])


def _group_by_language(batch: pa.RecordBatch) -> list[tuple[str, pa.RecordBatch]]:
    encoded = batch["lang"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    return [
        (lang, batch.filter(codes == code))
        for code, lang in enumerate(encoded.dictionary.to_pylist())
    ]


def _compute_frequency_cutoffs(
    features_df: DataFrame, max_features: int
) -> tuple[list[str], list[dict]]:
    """Return the languages and, per language and order, the lowest frequency bin that fits the feature quota.

    Using a histogram of the counts avoids sorting a language's entire vocabulary in one task.
    """
    languages = sorted(
        row.lang
        for row in features_df.select("lang")
        .distinct()
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    histogram = (
        features_df.groupBy("lang", "order", "step")
        .agg(*aliased_columns(size="count(*)", total="sum(count)"))
        .collect()
    )
    sizes, totals, cutoffs = Counter(), Counter(), {}
    for lang, order, frequency_bin, size, total in sorted(histogram, reverse=True):
        sizes[lang, order] += size
        totals[lang, order] += total
        if sizes[lang, order] <= max_features // len(languages):
            cutoffs[lang, order] = frequency_bin
    return languages, [
        {
            "lang": lang,
            "order": order,
            "code": languages.index(lang),
            "floor": cutoff,
            "total": totals[lang, order],
        }
        for (lang, order), cutoff in cutoffs.items()
    ]


def _build_score_table(entries: pd.DataFrame, penalty: float) -> FeatureScoreTable:
    entries = entries.sort_values(["feature", "code"])
    features, counts = np.unique(entries["feature"].to_numpy(), return_counts=True)
    scores = (penalty - entries["cost"].to_numpy()).astype(np.float32)
    return FeatureScoreTable(
        pd.Index(features.view(np.uint64)),
        lengths_to_offsets(counts),
        entries["code"].to_numpy(),
        scores,
    )
