"""Write web pages to WARC archives and read them back, tolerating corruption.

Tasks only serialise and validate bytes. All I/O goes through Spark's file sources, so archives can live in any storage
that Spark supports and task retries do not produce duplicate output.
"""

import gzip
import hashlib
import logging
import re
import string
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebook.llm.arrays import slice_by_bytes
from closebook.llm.warc_records import (
    CorruptRange,
    Record,
    format_record,
    format_digest,
    recover_records,
)
from closebook.operators.tuning import join_group_aggregates
from closebook.session import staging
from closebook.storage import filesystem

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ENTRY_SCHEMA = (
    "file string, start long, end long, damage string, record_type string, record_id string, refers_to string, "
    "page_id long, url string, date string, payload_digest string, payload_bytes long, payload_sha1 string, "
    "payload binary"
)
_BATCH_BYTES = 4 << 20


def write_warc(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 64 << 20,
) -> None:
    """Write one gzipped record per row of `pages` (page_id, url, html) to `output_dir`, which must not exist yet.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id is written as a response,
    and the others as revisit records that refer to it. Output rolls over to a new `.warc.gz` after about `file_bytes`.

    Null html becomes an empty payload. A null url is written as `about:blank`, and invalid URI characters are
    percent-encoded. Duplicate rows produce duplicate records. A page with a null id is always a response.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    hashed_pages = pages.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.sha1(payload).alias("sha1"),
    )
    large_pages = hashed_pages.where(F.length("payload") >= min_revisit_bytes).select(
        "page_id", "sha1"
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    with staging(large_pages, "digests") as digests:
        originals = digests.groupBy("sha1").agg(F.max("page_id").alias("original"))
        duplicates = join_group_aggregates(
            digests.distinct(), originals, ["sha1"]
        ).where(F.col("page_id") < F.col("original"))
        # Including the page id in the join key avoids skew when many pages share a payload.
        with staging(duplicates, "revisits") as revisits:
            records = hashed_pages.join(revisits, ["page_id", "sha1"], "left")
            members = records.mapInArrow(
                partial(_build_gzip_members, date, file_bytes),
                "segment int, member binary",
            )
            lines = members.select("segment", F.col("member").cast("string"))
            lines.write.partitionBy("segment").text(
                output_dir, compression="none", lineSep="\0"
            )
    filesystem.change_suffix(pages.sparkSession, output_dir, ".txt", ".warc.gz")


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read archives recursively from `path`, returning one row per valid record or quarantined corrupt range.

    A record is valid if its gzip member, version line, header, length and digest pass validation. A corrupt range has
    `file`, the byte offsets `start` and `end`, and the failure reason in `damage`; its other columns are null. Corrupt
    ranges are also logged. `payload_digest` comes from the record header, while `payload_bytes` and `payload_sha1` are
    computed. If `payloads` is false, the `payload` column is null, which avoids transferring it.

    Archives may be uncompressed or gzipped, and each is held in memory by the task that reads it. A corrupt gzip member
    is lost entirely, so little can be recovered from a file compressed as a single member. Empty files produce no rows.
    """
    schema = StructType.fromDDL(_ENTRY_SCHEMA)
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select("path", "content").mapInArrow(
        partial(_read_entries, to_arrow_schema(schema), payloads), schema
    )


def resolve_revisits(entries: DataFrame) -> DataFrame:
    """Return the responses and revisits in stored `read_warc` output, each with the size and SHA-1 of its full payload.

    `original` is the page id of a revisit's response. If that response is missing, it is null, as are size and SHA-1.
    """
    record_cols = ["page_id", "url", "record_type"]
    payload_cols = ["payload_bytes", "payload_sha1"]
    responses = entries.where(F.col("record_type") == "response")
    targets = responses.select(
        F.col("record_id").alias("refers_to"),
        F.col("page_id").alias("original"),
        *payload_cols,
    )
    revisits = entries.where(F.col("record_type") == "revisit").select(
        *record_cols, "refers_to"
    )
    resolved = join_group_aggregates(
        revisits, targets.distinct(), ["refers_to"], "left"
    ).drop("refers_to")
    return responses.select(*record_cols, *payload_cols).unionByName(
        resolved, allowMissingColumns=True
    )


def _make_record_id(page_id: int | None, sha1: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{sha1}').urn}>"


def _format_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    sha1: str,
    original: int | None,
) -> bytes:
    is_revisit = original is not None
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, sha1),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Page-ID": page_id,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _make_record_id(original, sha1) if is_revisit else None,
        "WARC-Payload-Digest": format_digest(bytes.fromhex(sha1)),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return format_record(
        headers, http_header.encode() + (b"" if is_revisit else payload)
    )


def _build_gzip_members(
    date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield gzip members without their trailing zero byte, which Spark's text writer restores as the line separator.

    A member ends with the most significant byte of its uncompressed size. If that is non-zero, an empty member is
    appended so that the last byte is always zero.
    """
    bytes_written = 0
    for rows in (
        batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["payload"])
    ):
        segments, members = [], []
        for page in rows.to_pylist():
            member = gzip.compress(
                _format_page_record(date, **page), compresslevel=4, mtime=0
            )
            if member[-1]:
                member += gzip.compress(b"", mtime=0)
            segments.append(bytes_written // file_bytes)
            members.append(member[:-1])
            bytes_written += len(member)
        yield pa.record_batch(
            {
                "segment": pa.array(segments, pa.int32()),
                "member": pa.array(members, pa.binary()),
            }
        )


def _read_entries(
    schema: pa.Schema, payloads: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for path, content in (
        file
        for batch in batches
        for file in zip(batch["path"].to_pylist(), batch["content"])
    ):
        for entry in recover_records(content.as_py()):
            if isinstance(entry, CorruptRange):
                logging.getLogger(__name__).warning(
                    "Quarantined bytes %d to %d (%s) of %s", *entry, path
                )
            columns = (
                {"damage": entry.reason}
                if isinstance(entry, CorruptRange)
                else _record_to_row(entry, payloads)
            )
            rows.append(
                {"file": path, "start": entry.start, "end": entry.end, **columns}
            )
            buffered_bytes += 1024 + len(columns.get("payload") or b"")
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def _record_to_row(record: Record, include_payload: bool) -> dict:
    get_header = record.headers.get
    page_id = (
        int(get_header("warc-page-id"))
        if re.fullmatch(r"-?[0-9]{1,19}", get_header("warc-page-id", ""))
        else None
    )
    return {
        "record_type": get_header("warc-type"),
        "record_id": get_header("warc-record-id"),
        "refers_to": get_header("warc-refers-to"),
        "page_id": (
            page_id if page_id is not None and -(1 << 63) <= page_id < 1 << 63 else None
        ),
        "url": get_header("warc-target-uri"),
        "date": get_header("warc-date"),
        "payload_digest": get_header("warc-payload-digest"),
        "payload_bytes": len(record.payload),
        "payload_sha1": hashlib.sha1(record.payload).hexdigest(),
        "payload": record.payload if include_payload else None,
    }
