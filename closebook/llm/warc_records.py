"""Serialise and parse WARC records (ISO 28500), and recover valid records from corrupt archives."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_MEMBER_OR_VERSION_LINE = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern
)
_REQUIRED_HEADERS = ("warc-record-id", "warc-type", "warc-date", "content-length")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_MAX_HEADER_BYTES = 1 << 22
_MAX_MEMBER_BYTES = 1 << 30
_INFLATE_CHUNK_BYTES = 1 << 14


class Record(NamedTuple):
    """A validated record. In a compressed archive, `start` and `end` are the offsets of its gzip member."""

    start: int
    end: int
    headers: dict[str, str]
    payload: bytes


class CorruptRange(NamedTuple):
    """A byte range with no valid record, and the first validation error in that range."""

    start: int
    end: int
    reason: str


class _CorruptRecordError(Exception):
    pass


def format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a record, omitting null headers and adding the block's length and digest."""
    digest = format_digest(hashlib.sha1(block).digest())
    fields = {**headers, "WARC-Block-Digest": digest, "Content-Length": len(block)}
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def recover_records(
    data: bytes, members: bool = True
) -> Iterator[Record | CorruptRange]:
    """Yield the valid records and corrupt ranges of an uncompressed or gzipped archive, in file order.

    After a validation error, the parser resynchronises by scanning from the next byte for a gzip member or version
    line that passes all checks. It never trusts the length declared by a corrupt record.
    """
    resync_pattern = _MEMBER_OR_VERSION_LINE if members else _VERSION_LINE
    offset, corrupt_range = 0, None
    while offset < len(data):
        try:
            if members and data.startswith(_GZIP_MAGIC, offset):
                content, end = _inflate(data, offset)
                entries = (
                    entry._replace(start=offset, end=end)
                    for entry in recover_records(content, members=False)
                )
            else:
                record = _parse_record(data, offset)
                entries, end = [record], record.end
        except _CorruptRecordError as error:
            corrupt_range = corrupt_range or CorruptRange(offset, len(data), str(error))
            candidate = resync_pattern.search(data, offset + 1)
            offset = candidate.start() if candidate else len(data)
            continue
        if corrupt_range:
            yield corrupt_range._replace(end=offset)
        yield from entries
        offset, corrupt_range = end, None
    if corrupt_range:
        yield corrupt_range


def _inflate(data: bytes, start: int) -> tuple[bytes, int]:
    """Decompress the gzip member at `start`, verify its CRC and length, and return its content and end offset."""
    decompressor = zlib.decompressobj(wbits=31)
    parts = []
    size = 0
    for offset in range(start, len(data), _INFLATE_CHUNK_BYTES):
        chunk = data[offset : offset + _INFLATE_CHUNK_BYTES]
        try:
            parts.append(decompressor.decompress(chunk))
        except zlib.error:
            raise _CorruptRecordError("corrupt gzip member") from None
        size += len(parts[-1])
        if size > _MAX_MEMBER_BYTES:
            raise _CorruptRecordError("gzip member of over 1 GiB")
        if decompressor.eof:
            return b"".join(parts), offset + len(chunk) - len(decompressor.unused_data)
    raise _CorruptRecordError("truncated gzip member")


def _parse_record(data: bytes, start: int) -> Record:
    version = _VERSION_LINE.match(data, start)
    if not version:
        raise _CorruptRecordError("no version line")
    header_end = data.find(_BLANK_LINE, start, start + _MAX_HEADER_BYTES)
    if header_end < 0:
        raise _CorruptRecordError("unterminated header")
    headers = _parse_headers(data[version.end() : header_end])
    block_start = header_end + len(_BLANK_LINE)
    block_end = block_start + int(headers["content-length"])
    if not data.startswith(_BLANK_LINE, block_end):
        raise _CorruptRecordError("block does not end at its stated length")
    block = data[block_start:block_end]
    is_http = headers.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if "warc-block-digest" in headers:
        _check_digest(headers["warc-block-digest"], block)
    elif "warc-payload-digest" in headers and headers["warc-type"] != "revisit":
        _check_digest(headers["warc-payload-digest"], payload)
    return Record(start, block_end + len(_BLANK_LINE), headers, payload)


def _parse_headers(raw: bytes) -> dict[str, str]:
    """Parse headers into a dict keyed by lower-case name, unfolding continuation lines."""
    if (
        _VERSION_LINE.search(raw)
        and raw.lower().count(b"warc-record-id:") + raw.lower().count(b"warc-type:") > 2
    ):
        raise _CorruptRecordError("header runs into the next record")
    fields = [
        line.partition(":")
        for line in re.sub(r"\r\n[ \t]+", " ", raw.decode(errors="replace")).split(
            "\r\n"
        )
    ]
    headers = {name.lower(): value.strip() for name, _, value in fields}
    if not all(colon for _, colon, _ in fields) or not all(
        name in headers for name in _REQUIRED_HEADERS
    ):
        raise _CorruptRecordError("malformed header")
    if not re.fullmatch(r"[0-9]{1,18}", headers["content-length"]):
        raise _CorruptRecordError("malformed length")
    return headers


def _check_digest(digest_header: str, content: bytes) -> None:
    """Verify `content` against a base32 or hexadecimal digest. Unsupported algorithms are skipped."""
    algorithm, _, expected = digest_header.lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise _CorruptRecordError("digest mismatch")
