"""Tests for WARC archives: round trips, revisit records, and synthetic, deliberately corrupted files."""

import gzip
import hashlib
from base64 import b32encode
from io import BytesIO
from random import Random

import pytest
from pyspark.errors import AnalysisException

from tests.llm.support import NO_BROADCAST, sql, table, with_conflicting_columns
from tests.support import to_multiset
from tillwatch.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from tillwatch.llm.tables import SCHEMAS
from tillwatch.llm.warc import read_warc, resolve_revisits, write_warc
from tillwatch.llm.warc_records import pack_record, read_records

RECORD_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n\x1f"
LARGE_PAYLOAD = Random(0).randbytes(1_500_000).hex()


def resource(payload: bytes, **headers: str) -> bytes:
    return pack_record({"WARC-Type": "resource", **headers}, payload, level=6)


def read_payloads_or_errors(archive: bytes) -> list[bytes | str]:
    return [record.error or record.payload for record in read_records(BytesIO(archive))]


def test_sample_pages_match_reference_sql(spark, small_tables):
    assert to_multiset(archived_pages(spark, small_tables)) == to_multiset(
        sql(small_tables, ARCHIVED_PAGES_SQL)
    )


def test_edge_case_pages_round_trip_with_deduplicated_payloads(session_with, tmp_path):
    spark = session_with(NO_BROADCAST)
    archive_dir = str(tmp_path / "odd [name] 100%")
    duplicate_pages = [
        (page_id, "http://copy", "copied") for page_id in range(100, 400)
    ]
    pages = [
        (2, "http://a b\r\nWARC-Type: x", None),
        (-(2**63), None, ""),
        (3, "http://é", RECORD_LIKE_PAYLOAD),
        *[(4, "http://long", LARGE_PAYLOAD), (5, "http://long", LARGE_PAYLOAD)] * 2,
        (None, "http://anonymous", "copied"),
        *duplicate_pages,
    ]
    write_warc(
        with_conflicting_columns(
            table(spark, pages, SCHEMAS["pages"]), "payload", "content", "original"
        ),
        archive_dir,
    )

    def build_expected_row(page_id: int | None, html: str | None) -> tuple:
        payload = (html or "").encode()
        canonical_id = min(
            row[0]
            for row in pages
            if row[0] is not None and (row[2] or "") == (html or "")
        )
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        refers_to = None if page_id in (canonical_id, None) else canonical_id
        return (
            page_id,
            len(payload),
            digest,
            "response" if refers_to is None else "revisit",
            refers_to,
            None,
        )

    records_df = read_warc(spark, archive_dir)
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "error",
    ]
    assert to_multiset(resolve_revisits(records_df).select(columns)) == to_multiset(
        build_expected_row(row[0], row[2]) for row in pages
    )
    assert to_multiset(
        records_df.where("record_type = 'response'").selectExpr(
            "url", "string(payload)"
        )
    ) == to_multiset(
        [
            ("about:blank", ""),
            ("http://é", RECORD_LIKE_PAYLOAD),
            *[("http://long", LARGE_PAYLOAD)] * 2,
            ("http://anonymous", "copied"),
            ("http://copy", "copied"),
        ]
    )
    assert (
        records_df.where("page_id = 2").first().url
        == "http://a%20b%0D%0AWARC-Type:%20x"
    )


def test_respects_min_revisit_bytes_and_ignores_orphan_files_from_failed_tasks(
    spark, tmp_path
):
    pages_df = table(
        spark,
        [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")],
        SCHEMAS["pages"],
    )
    file_name = write_warc(pages_df, str(tmp_path), min_revisit_bytes=4).first().file
    assert gzip.decompress((tmp_path / file_name).read_bytes()).startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    )
    (tmp_path / "pages-999999.warc.gz").write_bytes((tmp_path / file_name).read_bytes())
    record_types_df = (
        read_warc(spark, str(tmp_path))
        .where("page_id IS NOT NULL")
        .select("page_id", "record_type")
    )
    assert to_multiset(record_types_df) == to_multiset(
        [(1, "response"), (2, "response"), (3, "response"), (4, "revisit")]
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path))


def test_empty_table_produces_empty_archive(spark, tmp_path):
    assert write_warc(table(spark, [], SCHEMAS["pages"]), str(tmp_path)).collect() == []
    assert resolve_revisits(read_warc(spark, str(tmp_path))).collect() == []


def test_reads_third_party_archive_and_reports_errors(spark, tmp_path):
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Refers-To": "<urn:gone>",
        "WARC-Payload-Digest": "sha1:ABC",
    }
    (tmp_path / "crawl.warc.gz").write_bytes(
        resource(b"text") + pack_record(revisit_headers, b"", level=1) + b"junk"
    )
    unresolved_revisit, corrupt_record = (
        resolve_revisits(read_warc(spark, str(tmp_path))).orderBy("offset").collect()
    )
    assert corrupt_record.error and corrupt_record.record_type is None
    assert (unresolved_revisit.offset, unresolved_revisit.error) == (
        len(resource(b"text")),
        "the revisited record is missing",
    )


def test_finds_archives_recursively_and_resolves_revisits_across_digest_formats(
    spark, tmp_path
):
    sha1 = hashlib.sha1(b"text")
    sha256 = hashlib.sha256(b"text")
    sha1_base32 = b32encode(sha1.digest()).decode()
    digest_pairs = [
        (None, f"sha1:{sha1.hexdigest()}"),
        (f"SHA-1:{sha1.hexdigest()}", f"sha1:{sha1_base32.lower()}"),
        (
            f"sha256:{sha256.hexdigest()}",
            f"SHA-256:{b32encode(sha256.digest()).decode()}",
        ),
        (
            f"sha256:{sha256.hexdigest()}",
            f"sha256:{hashlib.sha256(b'other').hexdigest()}",
        ),
    ]
    crawl_dir = tmp_path / "odd [name] 100%"
    for i, (response_digest, revisit_digest) in enumerate(digest_pairs):
        response_headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": f"<urn:{i}>",
            "WARC-Payload-Digest": response_digest,
        }
        revisit_headers = {
            "WARC-Type": "revisit",
            "WARC-Refers-To": f"<urn:{i}>",
            "WARC-Payload-Digest": revisit_digest,
        }
        file = crawl_dir / f"segment {i}" / "crawl.warc.gz"
        file.parent.mkdir(parents=True)
        file.write_bytes(
            pack_record(response_headers, b"text", level=1)
            + pack_record(revisit_headers, b"", level=1)
        )

    revisits_df = resolve_revisits(read_warc(spark, str(crawl_dir))).where(
        "record_type = 'revisit'"
    )
    assert to_multiset(
        revisits_df.select("file", "payload_bytes", "payload_digest", "error")
    ) == to_multiset(
        [
            *((f"segment {i}/crawl.warc.gz", 4, sha1_base32, None) for i in range(3)),
            ("segment 3/crawl.warc.gz", None, None, "the revisited record is missing"),
        ]
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_warc(spark, str(tmp_path / "mistyped"))


def test_decodes_chunked_payload_with_digest_of_raw_or_decoded_body():
    def build_response(
        body: bytes, digest_input: bytes, header: bytes = b"Transfer-Encoding: Chunked"
    ) -> bytes:
        digest = f"sha1:{hashlib.sha1(digest_input).hexdigest()}"
        block = b"HTTP/1.1 200 OK\r\n%b\r\n\r\n%b" % (header, body)
        return pack_record(
            {"Content-Type": "application/http", "WARC-Payload-Digest": digest},
            block,
            level=1,
        )

    chunked = b"3;note=x\r\none\r\nA\r\n\r\nand\r\ntwo\r\n0\r\nExpires: 0\r\n\r\n"
    decoded = b"one\r\nand\r\ntwo"
    assert (
        read_payloads_or_errors(
            build_response(chunked, decoded)
            + build_response(chunked, chunked)
            + build_response(decoded, decoded)
        )
        == [decoded] * 3
    )
    assert read_payloads_or_errors(build_response(chunked, b"other")) == [
        "the payload does not match its digest"
    ]
    assert read_payloads_or_errors(build_response(chunked[:22], chunked[:22])) == [
        chunked[:22]
    ]
    assert read_payloads_or_errors(
        build_response(chunked, chunked, b"X-Former-Transfer-Encoding: chunked")
    ) == [chunked]


def test_third_party_records_are_framed_by_content_length():
    digest = hashlib.sha256(b"abc").hexdigest()
    headers = f"warc-block-digest: SHA-256:{digest}\r\nNote: two\r\n lines\r\ncontent-length:3"
    record = f"WARC/1.0\r\n{headers}\r\n\r\nabc\r\n\r\n"
    first, second = read_records(BytesIO(gzip.compress(2 * record.encode())))
    assert (first.payload, first.error, second.headers["note"]) == (
        b"abc",
        None,
        "two lines",
    )


@pytest.mark.parametrize(
    "old, new, error",
    [
        (b"middle", b"muddle", "the block does not match its digest"),
        (
            b"Length: 6",
            b"Length: 5",
            "a record does not end where its Content-Length says",
        ),
        (
            b"Length: 6",
            b"Length: 99999999999999",
            "a record does not end where its Content-Length says",
        ),
        (b"Length: 6", b"Length: -6", "a record has no valid Content-Length"),
        (
            b"Content-L",
            b"WARC-Payload-Digest: sha1:AAAA\r\nContent-L",
            "the payload does not match its digest",
        ),
        (b"WARC/", b"ARC/", "a record does not start with a WARC version"),
    ],
)
def test_reports_invalid_record_and_reads_adjacent_records(old, new, error):
    invalid_record = gzip.compress(
        gzip.decompress(resource(b"middle")).replace(old, new)
    )
    assert read_payloads_or_errors(
        resource(b"first") + invalid_record + resource(b"last")
    ) == [b"first", error, b"last"]


def test_detects_corruption_and_truncation_without_losing_other_records():
    first = resource(b"first")
    middle = resource(b"middle")
    last = resource(b"last")
    for offset in range(10, len(middle)):
        for corrupt_record in (
            middle[:offset],
            middle[:offset] + bytes([middle[offset] ^ 1]) + middle[offset + 1 :],
        ):
            actual = read_payloads_or_errors(first + corrupt_record + last)
            assert actual[::2] == [b"first", b"last"]
            assert (
                isinstance(actual[1], str)
                or actual[1] == b"middle"
                and len(corrupt_record) == len(middle)
            )
    assert read_payloads_or_errors(first + middle[:-3]) == [
        b"first",
        "the file ends inside a gzip member",
    ]
