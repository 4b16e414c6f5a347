"""Read and write WARC web archives, deduplicating payloads with revisit records."""

import io
import re
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, sha2, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from tillwatch.functions.columns import aliased_columns
from tillwatch.llm import task_files
from tillwatch.llm.joins import salted_join
from tillwatch.llm.tasks import CHUNK_BYTES, Batches, chunk_batches, map_batches
from tillwatch.llm.warc_records import (
    Record,
    pack_record,
    read_records,
    sha1_base32,
    normalize_digest,
)
from tillwatch.operators.keyed import fits_broadcast
from tillwatch.storage.files import Folder, literal_path
from tillwatch.storage.scratch import materialize

_FILES_SCHEMA = "file string, n_records bigint"
_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "stated_digest": pa.string(),
        "error": pa.string(),
    }
)
_DEFAULT_URL = "about:blank"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x1f\x7f\s]")
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_RECORDS_PER_BATCH = 4096


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    compression_level: int = 6,
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html` to the new folder `path` and return the manifest.

    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the smallest id is
    written as a response and the rest as revisits. Duplicates are detected from SHA-256 digests only, so
    a heavily duplicated payload is never shuffled into a single partition. Each task writes one file.

    Null HTML becomes an empty payload, and payloads are never truncated. A null URL becomes "about:blank";
    whitespace and control characters in URLs are percent-encoded. Pages with a null id are written as
    responses and never referenced. Duplicate rows produce identical records, so all rows tied for the
    smallest id are responses. Empty input produces no files, and other columns are ignored. Raises
    FileExistsError if `path` is not empty.
    """
    folder = task_files.create_output_folder(pages.sparkSession, path)
    payloads = pages.selectExpr(
        "CAST(page_id AS bigint) AS page_id",
        f"make_valid_utf8(coalesce(url, '{_DEFAULT_URL}')) AS url",
        "coalesce(CAST(html AS binary), X'') AS payload",
    ).withColumn("content", unhex(sha2("payload", 256)))

    revisits = _find_revisits(
        payloads.where(
            f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes}"
        )
    )
    revisits = revisits if fits_broadcast(revisits) else revisits.hint("shuffle_hash")
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = partial(_write_archive, folder.path, date, compression_level)
    records = payloads.join(revisits, ["page_id", "content"], "left")
    return task_files.commit_manifest(
        map_batches(records, write_partition, _FILES_SCHEMA), folder
    )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from a `write_warc` output folder, or recursively from the `*.warc.gz` files in any other.

    Each file is streamed in its own task. `error` is set on records whose block or payload fails digest
    validation, and each unreadable byte range yields one error row. Revisits have null `payload` and
    `payload_bytes`. `payload_digest` is the SHA-1 of the full payload; a revisit has it only if its header
    declares a SHA-1. `stated_digest` holds the declared digest, with its algorithm prefix, for records that
    use another algorithm. Fails if the path does not exist.
    """
    folder = Folder(spark, path)
    if task_files.has_manifest(folder):
        files = task_files.read_manifest(spark, folder, _FILES_SCHEMA).select("file")
    else:
        reader = spark.read.format("binaryFile").options(
            recursiveFileLookup=True, pathGlobFilter="*.warc.gz"
        )
        files = reader.load(literal_path(folder.path)).select(
            aliased_columns(file=f"substr(path, {len(folder.path) + 2})")
        )
    read_partition = partial(_read_archives, folder.path)
    return map_batches(
        task_files.repartition_by_file(files, files.count()),
        read_partition,
        from_arrow_schema(_RECORDS_SCHEMA),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Build an index of the responses and revisits returned by `read_warc`, without their payloads.

    Each revisit is joined to its response to get `payload_bytes`, `payload_digest` and the page id as `refers_to`.
    `error` is set if no valid response matches the referenced record id and digest. Other record types
    are kept only if they have an error, so that corruption is always reported.
    """
    index = materialize(
        records.where(
            "record_type IN ('response', 'revisit') OR error IS NOT NULL"
        ).drop("payload")
    )
    responses = index.where("record_type IS DISTINCT FROM 'revisit'")
    digest = coalesce("stated_digest", "payload_digest").alias("digest")
    targets = (
        responses.where("error IS NULL")
        .groupBy(col("record_id").alias("refers_to_record"), digest)
        .agg(
            *aliased_columns(
                refers_to="min(page_id)",
                payload_bytes="max(payload_bytes)",
                sha1="max(payload_digest)",
            )
        )
    )
    revisits = (
        index.where("record_type = 'revisit'").select("*", digest).drop("payload_bytes")
    )
    unmatched_error = when(
        col("payload_bytes").isNull(), "the revisited record is missing"
    )
    resolved = (
        salted_join(
            revisits, targets, ["refers_to_record", "digest"], spread_by="offset"
        )
        .withColumns(
            {
                "payload_digest": coalesce("sha1", "payload_digest"),
                "error": coalesce("error", unmatched_error),
            }
        )
        .drop("digest", "sha1")
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _find_revisits(payloads: DataFrame) -> DataFrame:
    """Return one row per `page_id` and `content` that duplicates a page with a smaller id, with its `original`."""
    digests = materialize(payloads.drop("payload"))
    by_digest = digests.groupBy("content").agg(
        *aliased_columns(original="min(struct(page_id, url))", copies="count(*)")
    )
    originals = materialize(by_digest.where("copies > 1").drop("copies"))
    duplicates = salted_join(digests, originals, ["content"], "page_id", "inner").where(
        "page_id > original.page_id"
    )
    return materialize(duplicates.select("page_id", "content", "original").distinct())


def _write_archive(folder: str, date: str, level: int, batches: Batches) -> Batches:
    pages = chain.from_iterable(
        chunk.to_pylist() for chunk in chunk_batches(batches, "payload")
    )
    if (first_page := next(pages, None)) is None:
        return
    file_name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
    num_records = 0
    warcinfo_headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(file_name, date, folder.encode()),
        "WARC-Date": date,
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    with task_files.new_file(folder, file_name) as file:
        file.write(
            pack_record(
                warcinfo_headers,
                b"software: tillwatch\r\nformat: WARC File Format 1.1\r\n",
                level,
            )
        )
        for page in chain([first_page], pages):
            file.write(pack_record(*_build_page_record(page, date), level))
            num_records += 1
    yield pa.record_batch({"file": [file_name], "n_records": [num_records]})


def _build_page_record(page: dict, date: str) -> tuple[dict, bytes]:
    headers = {
        "WARC-Type": "revisit" if page["original"] else "response",
        "WARC-Record-ID": _make_record_id(
            page["page_id"], page["url"], page["content"]
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(page["url"]),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(page['payload'])}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER % len(page["payload"])
    if not (original := page["original"]):
        return headers, http_header + page["payload"]
    revisit_headers = {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": _make_record_id(
            original["page_id"], original["url"], page["content"]
        ),
        "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return headers | revisit_headers, http_header


def _make_record_id(key: object, qualifier: str, content: bytes) -> str:
    """Build a deterministic record id, so that a revisit can reference a record written by another task."""
    return f"<{uuid5(NAMESPACE_URL, f'{key} {qualifier} {content.hex()}').urn}>"


def _escape_header_url(url: str) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url)


def _read_archives(folder: str, batches: Batches) -> Batches:
    rows, buffered_bytes = [], 0
    for file_name in chain.from_iterable(
        batch["file"].to_pylist() for batch in batches
    ):
        with io.BufferedReader(
            task_files.open_file(f"{folder}/{file_name}"), 4 * CHUNK_BYTES
        ) as file:
            for record in read_records(file):
                rows.append(_record_to_row(file_name, record))
                buffered_bytes += len(record.payload or b"")
                if buffered_bytes >= 4 * CHUNK_BYTES or len(rows) == _RECORDS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORDS_SCHEMA)


def _record_to_row(file_name: str, record: Record) -> dict:
    get_header = record.headers.get
    payload = None if get_header("warc-type") == "revisit" else record.payload
    declared_digest = normalize_digest(get_header("warc-payload-digest", "sha1:"))
    is_sha1 = declared_digest.startswith("sha1:")
    declared_sha1 = declared_digest.removeprefix("sha1:") if is_sha1 else None
    return {
        "file": file_name,
        "offset": record.offset,
        "record_id": get_header("warc-record-id"),
        "record_type": get_header("warc-type"),
        "page_id": _parse_page_id(get_header("page-id", "")),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "refers_to_record": get_header("warc-refers-to"),
        "payload": payload,
        "payload_bytes": None if payload is None else len(payload),
        "payload_digest": (
            (declared_sha1 or None) if payload is None else sha1_base32(payload)
        ),
        "stated_digest": None if is_sha1 else declared_digest,
        "error": record.error,
    }


def _parse_page_id(text: str) -> int | None:
    return (
        int(text)
        if re.fullmatch(r"-?\d{1,19}", text) and -(2**63) <= int(text) < 2**63
        else None
    )
