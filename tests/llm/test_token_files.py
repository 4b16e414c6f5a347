"""Tests for token files: byte-level encoding and lossless round trips."""

import zlib
from collections import Counter
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset
from tillwatch.llm.queries import stored_token_ids
from tillwatch.llm.tables import STORAGE_TOKENIZER
from tillwatch.llm.token_files import (
    decode_values,
    encode_values,
    read_token_files,
    write_token_files,
)
from tillwatch.llm.tokenizing import get_tokenizer_path


def reference_token_ids(texts: list[str | None]) -> list[tuple[int, ...]]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(STORAGE_TOKENIZER))
    tokenizer.encode_special_tokens = True
    return [
        (*encoding.ids, 2)
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_encodes_each_value_with_minimal_bytes_and_two_control_bits():
    control, data = encode_values(
        np.uint32([0, 256, 0xFFFFFF, 0x1000000, 255, 0xFFFF, 0x10000, 1])
    )
    assert control.tolist() == [0b11_10_01_00, 0b00_10_01_00]
    assert data.tobytes() == bytes.fromhex("00 0001 ffffff 00000001 ff ffff 000001 01")


@pytest.mark.parametrize("count", [0, 4, 4000])
def test_values_of_all_byte_widths_round_trip(count):
    rng = np.random.default_rng(count)
    values = (rng.integers(2**32, size=count) >> rng.integers(33, size=count)).astype(
        np.uint32
    )
    assert decode_values(*encode_values(values)).tolist() == values.tolist()


def test_sample_documents_are_stored_in_doc_id_order(spark, small_tables):
    doc_ids, texts = zip(
        *sorted(
            (row["doc_id"], row["text"])
            for row in read_parquet_rows(small_tables, "documents")
        )
    )
    token_ids = reference_token_ids(texts)
    checksums = (zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in token_ids)
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert to_multiset(stored_token_ids(spark, small_tables)) == to_multiset(expected)


def test_edge_case_rows_round_trip_across_shards_and_truncation_is_detected(
    spark, tmp_path
):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 150_000),
        *(random_text(rng, 50) for _ in range(40)),
    ]
    rows = [(rng.randint(-(2**63), 2**63 - 1), text) for text in texts]
    rows += [(None, "no id"), (0, "shares its id"), *[(0, "repeated")] * 30]
    documents_df = with_conflicting_columns(
        table(spark, rows), "ids", "row_no", "start"
    )
    shards_df = write_token_files(
        documents_df,
        str(tmp_path),
        get_tokenizer_path(STORAGE_TOKENIZER),
        2,
        shard_tokens=50_000,
    )
    assert max(shard.n_documents for shard in shards_df.collect()) < 30

    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    token_ids = reference_token_ids([text for _, text in rows])
    expected = zip([doc_id for doc_id, _ in rows], token_ids)
    assert to_multiset(
        (row.doc_id, tuple(np.frombuffer(row.ids, "<u4"))) for row in actual
    ) == to_multiset(expected)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in actual] == list(
        accumulate((row.n_tokens for row in actual[:-1]), initial=0)
    )

    token_counts = Counter(token for doc_tokens in token_ids for token in doc_tokens)
    assert np.fromfile(tmp_path / "ranks.bin", "<u4").tolist() == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("*.tokens"))
        < 1.5 * token_counts.total()
    )

    (tmp_path / shards_df.first().file).write_bytes(b"")
    with pytest.raises(PythonException, match="as many tokens"):
        read_token_files(spark, str(tmp_path)).collect()


def test_incomplete_output_raises_and_empty_table_round_trips(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))
    write_token_files(
        table(spark, []), str(tmp_path), get_tokenizer_path(STORAGE_TOKENIZER), end_id=2
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_bit_flip_in_shard_or_ranks_file_fails_checksum(spark, tmp_path):
    documents_df = table(spark, [(1, "one two three two one and so")])
    shard_file = (
        write_token_files(
            documents_df, str(tmp_path), get_tokenizer_path(STORAGE_TOKENIZER), 2
        )
        .first()
        .file
    )
    # The corruption is synthetic. In both cases the data would still decode, but to the wrong tokens.
    for file in (tmp_path / shard_file, tmp_path / "ranks.bin"):
        original_bytes = file.read_bytes()
        file.write_bytes(original_bytes[:-1] + bytes([original_bytes[-1] ^ 1]))
        with pytest.raises(PythonException, match="does not match its checksum"):
            read_token_files(spark, str(tmp_path)).collect()
        file.write_bytes(original_bytes)
