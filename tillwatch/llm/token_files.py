"""Read and write a corpus as binary token files, with ids ranked by frequency and encoded in one to four bytes each.

The encoding is Stream VByte (Lemire, Kurz and Rupp 2018): each value has a two-bit length code, four
codes form a control byte, and control bytes are stored separately from data bytes, which allows
branchless decoding with table lookups. The 256 most frequent tokens take 1.25 bytes each.

Folder layout (all little-endian):

- `ranks.bin`: the token id for each rank, as unsigned 32-bit integers;
- `shard-NNNNNN.tokens`: blocks of documents, sorted by ascending document id. A block header contains
  the magic `TOK2`, the document count (32 bits), the body size (64 bits) and the CRC-32 of `ranks.bin`
  followed by the body. The body contains one `_ENTRY_DTYPE` entry per document, then all control bytes,
  then all data bytes. Each document is padded with rank 0 to a multiple of four values;
- `listing.parquet`: the manifest of shards, with their document and token counts.
"""

import struct
import zlib
from functools import partial
from itertools import accumulate, chain
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64

from tillwatch.functions.arrays import lengths_to_offsets, concat_ranges
from tillwatch.functions.columns import aliased_columns
from tillwatch.functions.literals import create_literal_df
from tillwatch.llm import task_files
from tillwatch.llm.tasks import Batches, chunk_batches, map_batches, sanitize_text
from tillwatch.llm.tokenizing import ID_TYPE, TOKENIZING_BYTES, broadcast_encoder
from tillwatch.llm.words import from_bytes, to_bytes, read_unaligned_ints
from tillwatch.storage.files import Folder
from tillwatch.storage.scratch import materialize

_RANKS_FILE = "ranks.bin"
_SHARD_SCHEMA = "file string, shard int, n_documents bigint, n_tokens bigint"
# Cap the shard count so the manifest is small enough to collect. Larger shards are safe because they are streamed.
_MAX_SHARDS = 1 << 16
_MAGIC = b"TOK2"
_BLOCK_HEADER = struct.Struct("<4sIQI")
_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4"), ("data_bytes", "<u4")]
)

# Lookup tables by control byte: the byte lengths of its four values, and masks that truncate a uint32 to each length.
_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3).astype(np.uint8) + 1
_MASKS = ((1 << 8 * _LENGTHS.astype(np.int64)) - 1).astype(ID_TYPE)


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_tokens: int = 1 << 25,
) -> DataFrame:
    """Write documents to the new folder `path` in shards of about `shard_tokens` tokens and return the manifest.

    `tokenizer_path` points to a `tokenizers` library file. Texts are tokenized once. Tokens are ranked by
    corpus-wide frequency, with ties broken by the smaller id. Documents are shuffled only in encoded form.

    Each row is a document, including duplicates. A null or empty text yields only `end_id`, and long texts
    are never split across shards. Null ids sort first, and rows with the same id are ordered by a hash of
    their tokens. Empty input produces a folder with no shards. Other columns are ignored. Raises
    FileExistsError if `path` is not empty.
    """
    spark = documents.sparkSession
    folder = task_files.create_output_folder(spark, path)
    texts = documents.select(
        col(id_column).cast("bigint").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )
    tokenize = partial(_tokenize, broadcast_encoder(spark, tokenizer_path, end_id))
    tokenized = map_batches(texts, tokenize, "doc_id bigint, ids binary")
    # The row number lets range partitioning split duplicate rows across partitions.
    tokenized = materialize(
        tokenized.withColumn("row_no", monotonically_increasing_id()),
        compression="zstd",
    )

    partial_counts = map_batches(
        tokenized.select("ids"), _count_ids, "id bigint, count bigint"
    )
    vocabulary = (
        partial_counts.groupBy("id").agg(*aliased_columns(count="sum(count)")).toArrow()
    )
    ranked = (
        vocabulary.sort_by([("count", "descending"), ("id", "ascending")])["id"]
        .to_numpy()
        .astype(ID_TYPE)
    )
    folder.write_bytes(_RANKS_FILE, ranked.tobytes())

    sort_keys = ["doc_id", "tie", "row_no"]
    encoded = map_batches(
        tokenized.withColumn("tie", xxhash64("ids")),
        partial(_encode_documents, spark.sparkContext.broadcast(ranked)),
        "doc_id bigint, tie bigint, row_no bigint, n_tokens bigint, control binary, data binary",
    )
    num_shards = min(
        max(ceil(vocabulary["count"].to_numpy().sum() / shard_tokens), 1), _MAX_SHARDS
    )
    sorted_documents = encoded.repartitionByRange(
        num_shards, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    write_partition = partial(_write_shard, folder.path, zlib.crc32(ranked))
    return task_files.commit_manifest(
        map_batches(sorted_documents, write_partition, _SHARD_SCHEMA), folder
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents in a token folder, streaming each shard block by block in its own task.

    Returns `doc_id`, `start` (the number of tokens before the document), `n_tokens`, and `ids` as
    little-endian unsigned 32-bit integers. The job fails if a shard is corrupt, is truncated, or was
    written with a rank table that differs from the folder's.
    """
    folder = Folder(spark, path)
    shards = sorted(
        task_files.read_manifest(spark, folder, _SHARD_SCHEMA).collect(),
        key=lambda row: row.shard,
    )
    starts = accumulate((shard.n_tokens for shard in shards), initial=0)
    ranges = [
        {"file": row.file, "start": start, "end": start + row.n_tokens}
        for row, start in zip(shards, starts)
    ]
    files = task_files.repartition_by_file(
        create_literal_df(spark, ranges, "file string, start bigint, end bigint"),
        len(ranges),
    )
    ranked = spark.sparkContext.broadcast(
        np.frombuffer(folder.read_bytes(_RANKS_FILE), ID_TYPE)
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(files, partial(_read_shards, folder.path, ranked), schema)


def encode_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode uint32 values as control bytes and data bytes. The number of values must be a multiple of four."""
    codes = (
        (values > 0xFF).view(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    ).reshape(-1, 4)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    byte_mask = _MASKS.take(control, axis=0).view(np.uint8).ravel() != 0
    return control, np.compress(
        byte_mask, values.astype(ID_TYPE, copy=False).view(np.uint8)
    )


def decode_values(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Decode the output of `encode_values`. Raises ValueError if the data length does not match the control bytes."""
    offsets = lengths_to_offsets(_LENGTHS.take(control, axis=0).ravel())
    if offsets[-1] != len(data):
        raise ValueError(
            f"the control bytes call for {offsets[-1]} data bytes, but there are {len(data)}"
        )
    return (
        read_unaligned_ints(data, np.uint32)[offsets[:-1]]
        & _MASKS.take(control, axis=0).ravel()
    )


def _tokenize(encoder: Broadcast, batches: Batches) -> Batches:
    for chunk in chunk_batches(batches, "text", TOKENIZING_BYTES):
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "ids": from_bytes(*encoder.value.encode(chunk["text"])),
            }
        )


def _count_ids(batches: Batches) -> Batches:
    counts = np.zeros(0, np.int64)
    for chunk in chunk_batches(batches, "ids", TOKENIZING_BYTES):
        chunk_counts = np.bincount(
            to_bytes(chunk["ids"])[0].view(ID_TYPE), minlength=len(counts)
        )
        counts = chunk_counts + np.pad(counts, (0, len(chunk_counts) - len(counts)))
    yield pa.record_batch({"id": np.flatnonzero(counts), "count": counts[counts > 0]})


def _encode_documents(ranked: Broadcast, batches: Batches) -> Batches:
    rank_by_id = np.zeros(ranked.value.max(initial=0) + 1, ID_TYPE)
    rank_by_id[ranked.value] = np.arange(len(ranked.value))
    for chunk in chunk_batches(batches, "ids"):
        id_bytes, offsets = to_bytes(chunk["ids"])
        offsets //= ID_TYPE.itemsize
        token_counts = np.diff(offsets)
        padded = np.insert(
            rank_by_id[id_bytes.view(ID_TYPE)],
            np.repeat(offsets[1:], -token_counts % 4),
            0,
        )
        control, data = encode_values(padded)
        control_offsets = lengths_to_offsets((token_counts + 3) // 4)
        data_offsets = lengths_to_offsets(
            _LENGTHS.sum(axis=1, dtype=np.uint8)[control]
        )[control_offsets]
        streams = {
            "control": from_bytes(control, control_offsets),
            "data": from_bytes(data, data_offsets),
        }
        key_columns = {name: chunk[name] for name in ("doc_id", "tie", "row_no")}
        yield pa.record_batch(key_columns | {"n_tokens": token_counts} | streams)


def _write_shard(folder: str, ranks_crc: int, batches: Batches) -> Batches:
    blocks = chunk_batches(batches, "data")
    if (first_block := next(blocks, None)) is None:
        return
    shard_id = TaskContext.get().partitionId()
    file_name = f"shard-{shard_id:06d}.tokens"
    num_documents = 0
    num_tokens = 0
    with task_files.new_file(folder, file_name) as file:
        for block in chain([first_block], blocks):
            _write_block(file, block, ranks_crc)
            num_documents, num_tokens = (
                num_documents + len(block),
                num_tokens + block["n_tokens"].sum().as_py(),
            )
    counts = {"n_documents": [num_documents], "n_tokens": [num_tokens]}
    yield pa.record_batch({"file": [file_name], "shard": np.int32([shard_id])} | counts)


def _write_block(file: pa.NativeFile, block: pa.RecordBatch, ranks_crc: int) -> None:
    data, offsets = to_bytes(block["data"])
    entries = np.empty(len(block), _ENTRY_DTYPE)
    entries["doc_id"], entries["has_id"] = (
        block["doc_id"].fill_null(0),
        block["doc_id"].is_valid(),
    )
    entries["n_tokens"], entries["data_bytes"] = block["n_tokens"], np.diff(offsets)
    body = b"".join([entries.tobytes(), to_bytes(block["control"])[0], data])
    file.writelines(
        [
            _BLOCK_HEADER.pack(
                _MAGIC, len(block), len(body), zlib.crc32(body, ranks_crc)
            ),
            body,
        ]
    )


def _read_shards(folder: str, ranked: Broadcast, batches: Batches) -> Batches:
    ranks_crc = zlib.crc32(ranked.value)
    for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
        start = shard["start"]
        with task_files.open_file(f"{folder}/{shard['file']}") as file:
            while file.tell() < file.size():
                entries, encoded = _read_block(file, shard["file"], ranks_crc)
                ranks, offsets = _decode_block(entries, encoded), lengths_to_offsets(
                    entries["n_tokens"]
                )
                spans = {"start": start + offsets[:-1], "n_tokens": np.diff(offsets)}
                doc_ids = pa.array(entries["doc_id"].copy(), mask=~entries["has_id"])
                yield pa.record_batch(
                    {"doc_id": doc_ids}
                    | spans
                    | {"ids": from_bytes(ranked.value[ranks], offsets)}
                )
                start += len(ranks)
        if start != shard["end"]:
            raise ValueError(
                f"{shard['file']} does not hold as many tokens as the listing says"
            )


def _read_block(
    file: pa.NativeFile, file_name: str, ranks_crc: int
) -> tuple[np.ndarray, np.ndarray]:
    """Read the next block, validate its header and checksum, and return its entries and encoded bytes."""
    offset = file.tell()
    header = file.read(_BLOCK_HEADER.size)
    if len(header) < _BLOCK_HEADER.size or not header.startswith(_MAGIC):
        raise ValueError(f"{file_name} has no block header at byte {offset}")
    _, num_documents, body_size, expected_crc = _BLOCK_HEADER.unpack(header)
    body = file.read(min(body_size, file.size() - file.tell()))
    if len(body) != body_size or zlib.crc32(body, ranks_crc) != expected_crc:
        raise ValueError(
            f"the block at byte {offset} of {file_name}, read with {_RANKS_FILE}, does not match its checksum"
        )
    entries = np.frombuffer(body, _ENTRY_DTYPE, num_documents)
    return entries, np.frombuffer(body, np.uint8, offset=entries.nbytes)


def _decode_block(entries: np.ndarray, encoded: np.ndarray) -> np.ndarray:
    """Decode a block into the concatenated token ranks of its documents, with padding removed."""
    token_counts = entries["n_tokens"].astype(np.int64)
    control_offsets = lengths_to_offsets((token_counts + 3) // 4)
    padded = decode_values(*np.split(encoded, control_offsets[-1:]))
    return np.delete(
        padded,
        concat_ranges(4 * control_offsets[:-1] + token_counts, -token_counts % 4),
    )
