"""Tests for the pipeline on a synthetic corpus that exercises each stage, plus edge-case and empty inputs."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.support import arrow_table, random_text, table, with_conflicting_columns
from tests.support import to_multiset
from tillwatch.llm.tables import SCHEMAS

SYLLABLES = {"aa": "ka lo mi nu ré pe".split(), "bb": "sch ung ei zt ach ör".split()}
QUESTION = " ".join(f"kalomi{i}" for i in range(20))


def document(doc_id: int | None, text: str | None, lang: str | None = None) -> tuple:
    return doc_id, text, lang, None, None


def write_corpus(corpus_dir: Path, **rows_by_table: list[tuple]) -> str:
    for name in ("documents", "labels", "benchmark"):
        pq.write_table(
            arrow_table(rows_by_table.get(name, []), SCHEMAS[name]),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    """Write a corpus with a synthetic insult in every fifth document, plus unreadable, duplicate and contaminated rows."""
    rng, langs = Random(0), list(SYLLABLES) * 150
    texts = [
        random_text(rng, 30, SYLLABLES[lang]) + " grobnik" * (doc_id % 5 == 0)
        for doc_id, lang in enumerate(langs)
    ]
    bad_documents = [
        document(900, "12 34"),
        document(901, texts[1].replace(" ", "\n")),
        document(902, f"{texts[2]} {QUESTION}"),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[*map(document, range(300), texts, langs), *bad_documents],
        labels=[(doc_id, None, int(doc_id % 5 == 0)) for doc_id in range(250)],
        benchmark=[(1, QUESTION)],
    )


def test_resumes_interrupted_run_and_packs_only_clean_documents(
    spark, corpus, tmp_path, monkeypatch
):
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2])
    corpus_pipeline.run(spark, corpus, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, None) for name, _ in stages[:2]), *stages[2:]],
    )
    packed_pieces = corpus_pipeline.run(spark, corpus, str(tmp_path)).collect()
    assert sorted(piece.doc_id for piece in packed_pieces) == [
        doc_id for doc_id in range(300) if doc_id % 5
    ]
    assert all(
        len(piece.ids) == 4 * piece.length and piece.offset + piece.length <= 4096
        for piece in packed_pieces
    )


def test_rejects_resume_with_different_corpus(spark, corpus, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, sf_dir: docs)]
    )
    work_dir = str(tmp_path / "work")
    corpus_pipeline.run(spark, corpus, work_dir)
    assert corpus_pipeline.run(spark, f"{corpus}/", work_dir).count() == 303
    with pytest.raises(ValueError, match="holds the results for"):
        corpus_pipeline.run(spark, write_corpus(tmp_path), work_dir)


def test_each_stage_handles_edge_case_rows_individually_and_preserves_columns(
    spark, corpus
):
    rng = Random(1)
    clean_text = random_text(rng, 30, SYLLABLES["aa"])
    long_text = random_text(rng, 100_000, SYLLABLES["bb"])
    rows = {
        "null": document(1001, None),
        "empty": document(1002, "", "aa"),
        "foreign": document(1003, "ωμέγα άλφα", "aa"),
        "clean": document(1004, clean_text, "no such language"),
        "repeat": document(1004, clean_text, "no such language"),
        "toxic": document(1004, "kalo grobnik minu réka"),
        "long": document(None, long_text),
        "quoting": document(None, QUESTION),
    }
    conflicting_columns = [
        "score",
        "row",
        "lang_pred",
        "fingerprint",
        "row_key",
        "length",
        "computed",
    ]
    documents_df = with_conflicting_columns(
        table(spark, rows.values(), SCHEMAS["documents"]), *conflicting_columns
    )
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    dropped_by_stage = [
        {"null", "empty", "foreign"},
        {"toxic"},
        {"empty", "repeat"},
        {"quoting"},
    ]
    for (_, stage), dropped in zip(filter_stages, dropped_by_stage, strict=True):
        filtered_df = stage(spark, documents_df, corpus)
        assert filtered_df.dtypes == documents_df.dtypes
        assert to_multiset(filtered_df) == to_multiset(
            (*row, *["clash"] * 8) for name, row in rows.items() if name not in dropped
        )
    assert to_multiset(
        pack_stage(spark, documents_df, corpus).where("piece = 0").select("doc_id")
    ) == to_multiset(row[:1] for row in rows.values())


def test_handles_empty_tables(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path)
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []
    documents_df = table(
        spark,
        [document(1, "words"), document(2, "1 2"), document(3, None)],
        SCHEMAS["documents"],
    )
    assert corpus_pipeline.keep_known_languages(
        spark, documents_df, corpus_dir
    ).collect() == [document(1, "words")]
