"""Score texts for toxicity with a convolutional classifier and calibrate per-language decision thresholds."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    lit,
    map_from_entries,
    try_element_at,
    xxhash64,
)

from tillwatch.functions.columns import aliased_columns
from tillwatch.functions.literals import struct_array
from tillwatch.llm.convnet import (
    BUCKETS_PER_WORD,
    ConvNet,
    TrainingConfig,
    train,
    word_buckets,
)
from tillwatch.llm.tasks import with_text_fields
from tillwatch.llm.words import (
    RollingHash,
    from_bytes,
    extract_lowercase_words,
    mix64,
    find_window_starts,
)
from tillwatch.operators.keyed import union_all
from tillwatch.storage.scratch import materialize

DEFAULT_THRESHOLD = 0.3

# Fraction of the training sample's document and word limits allocated to each label.
_SAMPLE_SHARE_BY_LABEL = {0: 0.75, 1: 0.25}
_SHINGLE_WORDS = 5
_SCORE_STEPS = 100


@dataclass(frozen=True)
class Thresholds:
    """Minimum score to classify a text as toxic, per language. `pooled` is the fallback for other or null languages."""

    by_language: Mapping[str, float]
    pooled: float

    def of(self, lang_column: str = "lang") -> Column:
        entries = (
            {"lang": lang, "threshold": threshold}
            for lang, threshold in self.by_language.items()
        )
        threshold_map = map_from_entries(
            struct_array(entries, "lang string, threshold double")
        )
        return coalesce(
            try_element_at(threshold_map, col(lang_column).cast("string")),
            lit(self.pooled),
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 12_000,
    max_words: int = 3_000_000,
    config: TrainingConfig = TrainingConfig(),
) -> ConvNet:
    """Train the classifier on `documents` (`doc_id`, `text`) that have `labels` (`doc_id`, `toxic` 0 or 1).

    Training uses a stratified random sample of whole texts, limited by `max_documents` and `max_words`. A
    quarter of each limit is reserved for toxic texts, however rare they are. Near-duplicates are removed so
    that the model does not learn to associate benign words in a heavily duplicated toxic text with toxicity.

    Null ids, null labels, labels with no matching document and texts with no words are dropped. A document
    with multiple labels is toxic if any label is 1. With no toxic examples, all scores are close to 0.
    """
    unique_labels = _deduplicate_labels(labels)
    sampled_labels = union_all(
        unique_labels.where(f"toxic = {label}")
        .orderBy(xxhash64("doc_id"))
        .limit(int(fraction * max_documents))
        for label, fraction in _SAMPLE_SHARE_BY_LABEL.items()
    )
    texts = documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    hashed = with_text_fields(
        texts, "text", _hash_texts, "buckets binary, n_words bigint, likeness bigint"
    )
    hashed = materialize(
        hashed.where("n_words > 0").selectExpr(
            "* EXCEPT (text)", "xxhash64(doc_id, text) AS lot"
        )
    )

    # The window function processes at most `max_documents` narrow rows.
    deduped = hashed.groupBy("toxic", "likeness").agg(
        *aliased_columns(lot="min(lot)", n_words="min_by(n_words, lot)")
    )
    word_budget = f"if(toxic = 1, {_SAMPLE_SHARE_BY_LABEL[1]}, {_SAMPLE_SHARE_BY_LABEL[0]}) * {max_words}"
    sample_keys = (
        deduped.where(f"n_words <= {word_budget}")
        .orderBy("lot")
        .limit(max_documents)
        .selectExpr(
            "lot",
            f"sum(n_words) OVER (PARTITION BY toxic ORDER BY lot) <= {word_budget} AS fits",
        )
        .where("fits")
    )
    sample = (
        hashed.join(broadcast(sample_keys), "lot")
        .select("lot", "toxic", "buckets")
        .distinct()
        .toArrow()
    )
    order = np.argsort(sample["lot"].to_numpy())
    bucket_ids = [
        np.frombuffer(sample["buckets"][row].as_buffer(), np.uint32) for row in order
    ]
    return train(
        [ids.reshape(-1, BUCKETS_PER_WORD) for ids in bucket_ids],
        sample["toxic"].to_numpy()[order],
        config,
    )


def score_toxicity(
    documents: DataFrame, model: ConvNet, text_column: str = "text"
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, computed solely from each row's full text, without a shuffle.

    Null texts and texts with no words score 0, and identical texts get identical scores. Very long texts
    are convolved in chunks, without truncation. All rows (including duplicates) and columns are preserved,
    except that an existing `score` column is replaced. Empty input returns no rows.
    """
    model_bc = documents.sparkSession.sparkContext.broadcast(model)
    return with_text_fields(
        documents,
        text_column,
        lambda texts: {"score": model_bc.value.score(texts)},
        "score double",
    )


def calibrate_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    default: float = DEFAULT_THRESHOLD,
    min_examples: int = 20,
    max_languages: int = 2000,
) -> Thresholds:
    """Find the threshold with the best F1 per language, using all labelled rows of `doc_id`, `lang` and `score`.

    Thresholds are multiples of 0.01. Among those with an F1 within one standard error of the best, the one
    closest to `default` is chosen, for robustness to label noise. A language needs `min_examples` of each
    label to get its own threshold. Other and null languages use the pooled threshold over all rows, or
    `default` if there are too few examples overall. Raises ValueError if `max_languages` is exceeded.
    """
    bin_expr = f"least(int(score * {_SCORE_STEPS}), {_SCORE_STEPS - 1}) AS step"
    binned_scores = scored.where("score IS NOT NULL").selectExpr(
        "doc_id", "CAST(lang AS string) AS lang", bin_expr
    )
    histograms = (
        binned_scores.join(_deduplicate_labels(labels), "doc_id")
        .withColumn("lang", explode(array_distinct(array("lang", lit(None)))))
        .groupBy("lang", "step")
        .agg(*aliased_columns(clean="count_if(toxic = 0)", toxic="count_if(toxic = 1)"))
        .groupBy("lang")
        .agg(
            *aliased_columns(
                steps="collect_list(array(step, clean, toxic))",
                examples="least(sum(clean), sum(toxic))",
            )
        )
        .where(f"examples >= {max(min_examples, 1)}")
        .limit(max_languages + 2)
        .collect()
    )
    thresholds = {
        row.lang: _find_best_threshold(np.array(row.steps), default)
        for row in histograms
    }
    pooled = thresholds.pop(None, default)
    if len(thresholds) > max_languages:
        raise ValueError(f"the labelled rows have more than {max_languages} languages")
    return Thresholds(thresholds, pooled)


def _deduplicate_labels(labels: DataFrame) -> DataFrame:
    valid = labels.selectExpr("doc_id", "CAST(toxic AS int) AS toxic").where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    return valid.groupBy("doc_id").agg(*aliased_columns(toxic="max(toxic)"))


def _hash_texts(texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
    """Compute each text's hash buckets, word count and shingle MinHash. Near-duplicates usually share a MinHash."""
    words = extract_lowercase_words(texts)
    buckets, codes = word_buckets(words)
    hashes = mix64(buckets[:, 0].astype(np.uint64))[codes]
    text_ids = words.owners
    minhashes = np.zeros(len(texts), np.uint64)
    np.add.at(
        minhashes,
        text_ids,
        mix64(
            hashes + (np.arange(len(words)) - words.offsets[text_ids]).view(np.uint64)
        ),
    )
    starts = find_window_starts(text_ids, _SHINGLE_WORDS)
    np.minimum.at(
        minhashes, text_ids[starts], RollingHash(hashes).windows(_SHINGLE_WORDS)[starts]
    )
    return {
        "buckets": from_bytes(buckets[codes].ravel(), words.offsets * BUCKETS_PER_WORD),
        "n_words": np.diff(words.offsets),
        "likeness": minhashes.view(np.int64),
    }


def _find_best_threshold(histogram: np.ndarray, default: float) -> float:
    counts = np.zeros((_SCORE_STEPS, 2))
    counts[histogram[:, 0]] = histogram[:, 1:]
    false_positives, true_positives = np.cumsum(counts[::-1], axis=0)[::-1].T
    f1 = (2 * true_positives / (true_positives + false_positives + true_positives[0]))[
        1:
    ]
    standard_error = np.sqrt(f1.max() * (1 - f1.max()) / true_positives[0])
    candidates = (np.flatnonzero(f1 >= f1.max() - standard_error) + 1) / _SCORE_STEPS
    return float(candidates[np.abs(candidates - default).argmin()])
