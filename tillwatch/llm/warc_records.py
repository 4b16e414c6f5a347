"""The WARC 1.1 record format (ISO 28500), with one gzip member per record."""

import hashlib
import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import BinaryIO

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_END = b"\r\n\r\n"
_READ_CHUNK_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 24

# Supported digest algorithms and their digest sizes in bytes.
_DIGEST_BYTES = {
    "md5": 16,
    "sha1": 20,
    "sha224": 28,
    "sha256": 32,
    "sha384": 48,
    "sha512": 64,
}
_HEX = re.compile("[0-9A-Fa-f]+")
_IS_CHUNKED = re.compile(rb"\r\ntransfer-encoding:[^\r]*chunked", re.IGNORECASE)
_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")


@dataclass
class Record:
    """A WARC record and the file offset of its gzip member. Header names are lowercase.

    The payload is the block without any HTTP header or chunk framing. `error` describes a parse or validation failure.
    """

    offset: int
    headers: dict[str, str] = field(default_factory=dict)
    payload: bytes | None = None
    error: str | None = None


def sha1_base32(content: bytes) -> str:
    return b32encode(hashlib.sha1(content).digest()).decode()


def normalize_digest(digest: str) -> str:
    """Normalize a labelled base32 or hex digest to a prefix like "sha1:" plus unpadded uppercase base32."""
    label, _, value = digest.partition(":")
    algorithm = label.lower().replace("-", "")
    if len(value) == 2 * _DIGEST_BYTES.get(algorithm, 0) and _HEX.fullmatch(value):
        value = b32encode(bytes.fromhex(value)).decode()
    return f"{algorithm}:{value.upper().rstrip('=')}"


def pack_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as one gzip member, adding its length and block digest and omitting null headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return zlib.compress(
        b"".join([f"WARC/1.1\r\n{lines}\r\n".encode(), block, _RECORD_END]),
        level,
        _GZIP_WBITS,
    )


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Stream the records of an archive, holding one in memory at a time.

    A byte range that cannot be decompressed or parsed yields one record with only an `error`, and
    reading resumes at the next intact gzip member.
    """
    is_resyncing = False
    while file.read(1):
        offset = file.seek(-1, io.SEEK_CUR)
        member = io.BufferedReader(_GzipMemberReader(file), _READ_CHUNK_BYTES)
        try:
            while member.peek(1):
                yield _read_next_record(member, offset)
                is_resyncing = False
        except (zlib.error, EOFError, ValueError) as error:
            if not is_resyncing:
                yield Record(offset, error=str(error))
            is_resyncing = True
            _seek_member(file, offset + 1)


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses one gzip member. At EOF, the file is positioned at the next member."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        inflated = b""
        while not inflated and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(
                _READ_CHUNK_BYTES
            )
            inflated = self._inflater.decompress(compressed, len(buffer))
            if self._inflater.eof:
                self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not inflated:
                raise EOFError("the file ends inside a gzip member")
        buffer[: len(inflated)] = inflated
        return len(inflated)


def _read_next_record(member: io.BufferedReader, offset: int) -> Record:
    if not member.readline(16).startswith(b"WARC/"):
        raise ValueError("a record does not start with a WARC version")
    headers = _read_headers(member)
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("a record has no valid Content-Length")

    # Read in chunks so that a corrupt Content-Length cannot trigger an oversized allocation.
    chunks = []
    remaining = int(headers["content-length"])
    while remaining and (chunk := member.read(min(remaining, 1 << 20))):
        chunks.append(chunk)
        remaining -= len(chunk)
    if remaining or member.read(len(_RECORD_END)) != _RECORD_END:
        raise ValueError("a record does not end where its Content-Length says")
    # Peek so that zlib verifies the member's CRC before the record is returned.
    member.peek(1)

    block = b"".join(chunks)
    is_http = headers.get("content-type", "").startswith("application/http")
    http_header, _, body = (
        block.partition(_RECORD_END) if is_http else (b"", b"", block)
    )
    record = Record(
        offset,
        headers,
        _decode_chunked_body(body) if _IS_CHUNKED.search(http_header) else body,
    )
    # The standard requires the digest of the decoded payload, but many crawlers hash the raw chunked body.
    payload_digest = (
        None
        if headers.get("warc-type") == "revisit"
        else headers.get("warc-payload-digest")
    )
    if not _digest_matches(headers.get("warc-block-digest"), block):
        record.error = "the block does not match its digest"
    elif not (
        _digest_matches(payload_digest, record.payload)
        or _digest_matches(payload_digest, body)
    ):
        record.error = "the payload does not match its digest"
    return record


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked HTTP body. A body that the crawler already decoded or truncated is returned unchanged."""
    chunks, position = [], 0
    while header := _CHUNK_HEADER.match(body, position):
        if not (size := int(header[1], 16)):
            return b"".join(chunks)
        end = header.end() + size
        if not body.startswith(b"\r\n", end):
            break
        chunks.append(body[header.end() : end])
        position = end + 2
    return body


def _read_headers(member: io.BufferedReader) -> dict[str, str]:
    headers = {}
    name = ""
    remaining = _MAX_HEADER_BYTES
    while (line := member.readline(remaining)) not in (b"\r\n", b"\n"):
        remaining -= len(line)
        text = line.decode(errors="replace")
        if name and text.startswith((" ", "\t")):
            headers[name] += f" {text.strip()}"
        elif ":" in text:
            name, _, value = text.partition(":")
            headers[name := name.strip().lower()] = value.strip()
        else:
            raise ValueError("a record has a malformed header")
    return headers


def _digest_matches(expected_digest: str | None, content: bytes) -> bool:
    """Check the content against a labelled base32 or hex digest. A missing digest counts as a match."""
    if expected_digest is None:
        return True
    algorithm, _, value = normalize_digest(expected_digest).partition(":")
    if algorithm not in _DIGEST_BYTES:
        return False
    return value == b32encode(hashlib.new(algorithm, content).digest()).decode().rstrip(
        "="
    )


def _seek_member(file: BinaryIO, position: int) -> None:
    """Seek to the first gzip signature at or after `position`, or to EOF if there is none."""
    file.seek(position)
    while len(window := file.read(_READ_CHUNK_BYTES)) >= len(_GZIP_MAGIC):
        if (index := window.find(_GZIP_MAGIC)) >= 0:
            file.seek(index - len(window), io.SEEK_CUR)
            return
        file.seek(1 - len(_GZIP_MAGIC), io.SEEK_CUR)
