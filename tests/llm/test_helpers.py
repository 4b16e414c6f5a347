"""Tests for the word kernels, word-by-word tokenization and the salted join against reference implementations."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from tests.llm.support import NO_BROADCAST, EDGE_CASE_TEXTS, table
from tillwatch.llm import tokenizing
from tillwatch.llm.joins import salted_join
from tillwatch.llm.tables import PACKING_TOKENIZER, STORAGE_TOKENIZER
from tillwatch.llm.tasks import map_batches, with_text_fields
from tillwatch.llm.tokenizing import Encoder, get_tokenizer_path
from tillwatch.llm.words import RollingHash, extract_lowercase_words

CHARACTERS = " \n\t\r\x00\x1c\u0085  \u180e\u0301.,'<|>-_aAstlé1٣ßΣİ語😀"
TEXT_LISTS = st.lists(st.text(CHARACTERS, max_size=40), min_size=1, max_size=8)
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=150
)


@deterministic_settings
@given(TEXT_LISTS)
def test_extracts_words_as_runs_of_letters_marks_and_digits(texts):
    array = pa.array(["skipped", *texts])[1:]
    words = extract_lowercase_words(array)
    actual = [
        list(part)
        for part in np.split(
            words.strings().to_numpy(zero_copy_only=False), words.offsets[1:-1]
        )
    ]
    runs_by_text = [
        regex.findall(r"[\p{L}\p{M}\p{N}]+", text)
        for text in pc.utf8_lower(array).to_pylist()
    ]
    assert actual == [
        [run for run in runs if regex.search(r"\P{M}", run)] for runs in runs_by_text
    ]


def test_hashes_match_only_for_equal_words_of_any_length():
    words = [
        f"{'a' * before}{middle}{'a' * after}"
        for before in range(70)
        for after in (0, 9)
        for middle in "bc"
    ]
    lower_hashes, upper_hashes = np.split(
        extract_lowercase_words(
            pa.array([" ".join(words), "-".join(words).upper()])
        ).hashes(),
        2,
    )
    assert len(set(lower_hashes)) == len(words)
    assert (lower_hashes == upper_hashes).all()


def test_rolling_hash_is_position_independent():
    rolling_hash = RollingHash(
        extract_lowercase_words(pa.array(["a b c a b c b a c"])).hashes()
    )
    window_hashes = rolling_hash.windows(3).tolist()
    assert [window_hashes.index(window_hash) for window_hash in window_hashes] == [
        0,
        1,
        2,
        0,
        4,
        5,
        6,
    ]
    assert len(rolling_hash.windows(10)) == len(rolling_hash.windows(50)) == 0


@pytest.fixture(
    scope="module",
    params=[STORAGE_TOKENIZER, PACKING_TOKENIZER, "one that joins words"],
)
def encoders(request) -> tuple[Encoder, Tokenizer]:
    tokenizer = Tokenizer.from_file(
        get_tokenizer_path(request.param if "." in request.param else STORAGE_TOKENIZER)
    )
    if "." not in request.param:
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=True, use_regex=False
        )
    tokenizer.encode_special_tokens = True
    return Encoder(tokenizer.to_str(), end_id=7), tokenizer


def assert_same_ids(encoder: Encoder, tokenizer: Tokenizer, texts: list[str]) -> None:
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        [*encoding.ids, 7]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@deterministic_settings
@given(texts=TEXT_LISTS)
def test_word_by_word_tokenization_matches_full_text_tokenization(encoders, texts):
    assert_same_ids(*encoders, texts)


def test_token_ids_are_correct_after_word_cache_overflow(encoders, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 10)
    for _ in range(2):
        assert_same_ids(*encoders, [text or "" for text in EDGE_CASE_TEXTS])


def test_invalid_utf8_is_passed_to_operators_as_replacement_characters(spark):
    # The second byte is intentionally invalid UTF-8.
    invalid_df = table(spark, [(b"a\xffb",)], "raw binary").selectExpr(
        "CAST(raw AS string) AS text"
    )
    actual_df = with_text_fields(
        invalid_df, "text", lambda texts: {"seen": texts}, "seen string"
    )
    assert actual_df.select("seen").first() == ("a\ufffdb",)


def test_batch_size_is_bounded_for_long_texts(spark):
    texts_df = spark.range(3000, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 10000) AS text"
    )
    sizes_df = map_batches(
        texts_df,
        lambda batches: (pa.record_batch({"n": [batch.nbytes]}) for batch in batches),
        "n bigint",
    )
    assert max(size for (size,) in sizes_df.collect()) < 9 << 20


def test_salted_join_is_correct_and_spreads_hot_key_across_partitions(session_with):
    spark = session_with(
        {
            **NO_BROADCAST,
            "spark.sql.adaptive.enabled": False,
            "spark.sql.shuffle.partitions": 32,
        }
    )
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 > 0 THEN id % 1999 END AS key"
    skewed_df = spark.range(90_000).selectExpr("id", key_expr)
    joined_df = salted_join(
        skewed_df,
        spark.range(1500).selectExpr("id AS key", "-id AS value"),
        ["key"],
        spread_by="id",
    )
    is_correct_expr = "int(value <=> if(key < 1500, -key, NULL)) AS is_right"
    checked_df = joined_df.selectExpr(
        "spark_partition_id() AS task", "1 AS rows", is_correct_expr
    )
    _, partition_sizes, correct_counts = zip(
        *checked_df.groupBy("task").sum("rows", "is_right").collect()
    )
    assert sum(partition_sizes) == sum(correct_counts) == 90_000
    assert max(partition_sizes) < 0.08 * 90_000
