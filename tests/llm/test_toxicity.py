"""Tests for the toxicity classifier: gradients, training, thresholds and edge cases. The insults are synthetic."""

import zlib
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tillwatch.llm import convnet, toxicity
from tillwatch.llm.convnet import TrainingConfig, train, word_buckets
from tillwatch.llm.queries import toxicity_scores
from tillwatch.llm.toxicity import calibrate_thresholds, fit_toxicity, score_toxicity
from tillwatch.llm.words import extract_lowercase_words

LABEL_SCHEMA = "doc_id bigint, toxic int"


def texts_to_buckets(texts: list[str]) -> list[np.ndarray]:
    words = extract_lowercase_words(pa.array(texts))
    buckets, codes = word_buckets(words)
    return np.split(buckets[codes], words.offsets[1:-1])


def embed_in_random_text(rng: Random, phrase: str) -> str:
    return f"{random_text(rng, rng.randint(0, 15))} {phrase} {random_text(rng, rng.randint(0, 15))}"


def test_gradients_match_finite_differences():
    rng = Random(0)
    texts = [embed_in_random_text(rng, "grobnik" * (i % 2)) for i in range(6)]
    labels = np.arange(6) % 2
    model = train(
        texts_to_buckets(texts),
        labels,
        TrainingConfig(steps=3, filters=2, dimensions=3),
    )
    param_names = ["kernels", "biases", "output", "output_bias", "embeddings"]
    for name in param_names:
        setattr(model, name, getattr(model, name).astype(float))
    embedding_indices = model.rows_of(np.concatenate(texts_to_buckets(texts)))
    dense_grads, sparse_indices, sparse_grads = convnet._compute_gradients(
        model,
        embedding_indices,
        extract_lowercase_words(pa.array(texts)).offsets,
        labels,
    )
    np.add.at(
        embedding_grads := np.zeros_like(model.embeddings), sparse_indices, sparse_grads
    )
    embedding_grads[-1] = 0

    def compute_perturbed_loss(name: str, delta: np.ndarray) -> float:
        original = getattr(model, name)
        setattr(model, name, original + delta)
        scores = model.score(pa.array(texts))
        setattr(model, name, original)
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, gradient in zip(param_names, [*dense_grads, embedding_grads]):
        step = 1e-4 * gradient / np.linalg.norm(gradient)
        slope = (
            compute_perturbed_loss(name, step) - compute_perturbed_loss(name, -step)
        ) / 2e-4
        assert slope == pytest.approx(np.linalg.norm(gradient), rel=0.02)


def test_wide_filters_learn_word_order():
    rng, labels = Random(1), np.arange(900) % 3 == 0
    texts = [
        embed_in_random_text(rng, "go eat gravel" if toxic else "gravel eat go")
        for toxic in labels
    ]
    model = train(texts_to_buckets(texts[:750]), labels[:750].astype(int))
    assert ((model.score(pa.array(texts[750:])) >= 0.5) == labels[750:]).mean() >= 0.95


def test_meets_minimum_f1_on_held_out_sample_documents(spark, large_tables):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_parquet_rows(large_tables, "labels")
    }
    rows = toxicity_scores(spark, large_tables).collect()
    assert len(rows) == len(read_parquet_rows(large_tables, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out_results = [
        (labels[row.doc_id], row.predicted, row.predicted_by_language)
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    y_true, *predictions = np.array(held_out_results).T
    assert all(
        2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) >= 0.9
        for y_pred in predictions
    )


def test_handles_edge_case_rows_and_caps_training_sample(spark, monkeypatch):
    rng = Random(2)
    rows = [
        (doc_id, embed_in_random_text(rng, "Grobnik!" if doc_id % 4 == 0 else ""))
        for doc_id in range(600)
    ]
    labels = [
        *((doc_id, int(doc_id % 4 == 0)) for doc_id in range(700)),
        (0, 0),
        (None, 1),
        (1, None),
    ]
    documents_df = with_conflicting_columns(
        table(spark, [*rows, *rows[:9], (None, "kalo"), (600, None), (604, "")]),
        "toxic",
        "lot",
    )
    training_samples = []
    monkeypatch.setattr(
        toxicity,
        "train",
        lambda texts, *args: training_samples.append(texts) or train(texts, *args),
    )
    model = fit_toxicity(
        documents_df,
        with_conflicting_columns(table(spark, labels, LABEL_SCHEMA), "text"),
        max_documents=400,
        max_words=4000,
    )
    assert 3500 < sum(map(len, training_samples[0])) <= 4000

    filler = random_text(rng, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        filler,
        f"{filler} grobnik",
        f"grobnik {filler}",
        "grobnik",
        "grobnik",
    ]
    scored_rows = score_toxicity(
        with_conflicting_columns(
            table(spark, [(None, text) for text in texts]), "score"
        ),
        model,
    ).collect()
    assert len(scored_rows) == len(texts)
    assert all(
        (row.score >= 0.3) == ("grobnik" in (row.text or "")) for row in scored_rows
    )
    assert all(
        row.score == model.score(pa.array([row.text or ""]))[0] for row in scored_rows
    )
    assert {row.score for row in scored_rows if not row.text} == {0}


def test_handles_empty_tables(spark):
    model = fit_toxicity(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert score_toxicity(table(spark, [(1, "anything")]), model).first().score < 0.001
    empty_scores_df = score_toxicity(
        table(spark, [], "doc_id bigint, text string, lang string"), model
    )
    assert calibrate_thresholds(
        empty_scores_df, table(spark, [], LABEL_SCHEMA)
    ) == toxicity.Thresholds({}, 0.3)


def test_calibrates_thresholds_per_language(spark):
    # Language -> (clean score, toxic score, rows per class).
    language_specs = {
        "shy": (0.015, 0.125, 30),
        "loud": (0.555, 0.9, 30),
        "plain": (0.1, 1.0, 900),
        "rare": (0.8, 0.9, 3),
        None: (0, 1, 30),
    }
    rows = [
        (lang, float(spec[toxic]), toxic)
        for lang, spec in language_specs.items()
        for toxic in (0, 1)
        for _ in range(spec[2])
    ]
    scored_df = table(
        spark,
        [(doc_id, *row[:2]) for doc_id, row in enumerate(rows)],
        "doc_id bigint, lang string, score double",
    )
    thresholds = calibrate_thresholds(
        scored_df,
        table(
            spark, [(doc_id, row[2]) for doc_id, row in enumerate(rows)], LABEL_SCHEMA
        ),
    )
    threshold_by_lang = dict(
        scored_df.select("lang", thresholds.of("lang")).distinct().collect()
    )
    assert threshold_by_lang == {
        "shy": 0.12,
        "loud": 0.56,
        "plain": 0.3,
        "rare": 0.12,
        None: 0.12,
    }
