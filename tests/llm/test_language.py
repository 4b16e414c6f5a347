"""Tests for language identification against a dict-based reference, on held-out documents and on edge cases."""

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tillwatch.llm.language import fit_languages, identify_languages
from tillwatch.llm.queries import document_languages

LABELLED_SCHEMA = "text string, lang string"
# Three synthetic languages that share some syllables.
SYLLABLES = {
    "aa": "ka lo mi nu ré".split(),
    "bb": "ka sch ung ei mi".split(),
    "cc": "ño lo que ei жи".split(),
}


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    rng = Random(0)
    rows = [
        (random_text(rng, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(4)
    ]
    return [*rows, rows[0], (None, "aa"), ("", "never seen"), ("zzz zzz", None)]


@pytest.fixture(scope="module")
def model(spark, examples):
    return fit_languages(
        with_conflicting_columns(
            table(spark, examples, LABELLED_SCHEMA), "word", "count"
        )
    )


def features(word: str, order: int) -> list[str]:
    padded = f" {word} "
    ngrams = [padded[start : start + order] for start in range(len(padded) - order + 1)]
    return [ngram for ngram in ngrams if ngram != " "] if order else [word]


def reference_prediction(examples: list[tuple], text: str) -> tuple[str, float]:
    counts = defaultdict(Counter)
    for example, lang in examples:
        for order in range(6) if example and lang else ():
            counts[lang, order].update(
                feature for word in example.split() for feature in features(word, order)
            )

    def cost(lang: str, order: int, feature: str) -> float:
        penalty = 1 + math.log(
            max(counts[language, order].total() for language in SYLLABLES)
        )
        return (
            math.log(counts[lang, order].total() / count)
            if (count := counts[lang, order][feature])
            else penalty
        )

    costs, num_scored_words = Counter(), 0
    for word in text.split():
        for order in (0, 5, 4, 3, 2, 1):
            vocab = {feature for lang in SYLLABLES for feature in counts[lang, order]}
            if known := [
                feature for feature in features(word, order) if feature in vocab
            ]:
                costs.update(
                    {
                        lang: sum(cost(lang, order, feature) for feature in known)
                        / len(known)
                        for lang in SYLLABLES
                    }
                )
                num_scored_words += 1
                break
    best_lang = min(SYLLABLES, key=costs.__getitem__)
    normalizer = sum(
        math.exp((costs[best_lang] - costs[lang]) / math.sqrt(num_scored_words))
        for lang in SYLLABLES
    )
    return best_lang, num_scored_words / len(text.split()) / normalizer


def test_prefers_known_words_and_backs_off_to_shorter_ngrams(model, examples):
    rng = Random(1)
    mixed_texts = [
        random_text(
            rng, rng.randint(1, 6), [*sum(SYLLABLES.values(), []), "xñx", "zsc"]
        )
        for _ in range(80)
    ]
    texts = [*mixed_texts, "ka zzz", "xжx"]
    predictions = model.predict(pa.array(texts))
    expected_langs, expected_scores = zip(
        *(reference_prediction(examples, text) for text in texts)
    )
    assert predictions["lang_pred"].to_pylist() == list(expected_langs)
    assert predictions["score"] == pytest.approx(expected_scores, abs=1e-5)


def test_predicts_language_of_held_out_documents(spark, medium_tables):
    expected_langs = {
        row["doc_id"]: row["lang"]
        for row in read_parquet_rows(medium_tables, "documents")
    }
    rows = document_languages(spark, medium_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(expected_langs)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and 0 <= row.score <= 1
        for row in rows
    )
    is_correct = [
        row.lang_pred == expected_langs[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_handles_edge_case_rows(spark, model):
    long_text = f"{'schung ' * 1000}{'Ñoque, ЖИ! ' * 200_000}"
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, long_text, "ωωω"]),
        (None, "schungei"),
        (None, "schungei"),
    ]
    actual = identify_languages(
        with_conflicting_columns(table(spark, rows), "score", "lang_pred", "lang"),
        model,
    ).collect()
    assert len(actual) == len(rows)
    assert model.languages == list(SYLLABLES)
    for row in actual:
        assert (row.lang_pred == "und") == (not any(map(str.isalpha, row.text or "")))
        assert row.lang == "clash" and 0 <= row.score <= (row.lang_pred != "und")
    predictions = {row.text: (row.lang_pred, round(row.score, 1)) for row in actual}
    assert (predictions[long_text], predictions["ωωω"], predictions["schungei"][0]) == (
        ("cc", 1),
        ("aa", 0),
        "bb",
    )


def test_model_with_max_features_still_scores_pruned_words(spark, examples):
    pruned_model = fit_languages(
        table(spark, examples, LABELLED_SCHEMA), max_features=45
    )
    assert all(
        len(feature_table.savings) <= 45
        for feature_table in pruned_model.tables.values()
    )
    texts, expected_langs = zip(*examples[:12])
    assert pruned_model.predict(pa.array(texts))["lang_pred"].to_pylist() == list(
        expected_langs
    )


def test_handles_empty_tables(spark, model):
    empty_model = fit_languages(table(spark, [], LABELLED_SCHEMA))
    assert identify_languages(table(spark, [(1, "kalo")]), empty_model).collect() == [
        (1, "kalo", "und", 0)
    ]
    assert identify_languages(table(spark, []), model).collect() == []
