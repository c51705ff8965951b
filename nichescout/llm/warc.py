"""Write pages as WARC 1.1 archives and read records back by byte range.

Payloads are deduplicated: each is stored once in a response record, and other pages with the same
payload get a revisit record that refers to it. Each record is a separate gzip member.
"""

from __future__ import annotations

import base64
import hashlib
import string
from collections.abc import Iterable, Iterator
from contextlib import closing
from datetime import UTC, datetime
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nichescout.llm.arrays import SLICE_BYTES, map_partitions
from nichescout.llm.corpus import text_or_empty
from nichescout.llm.gzip_members import MemberReader, MemberWriter
from nichescout.operators.skew import Lookup
from nichescout.sources import files
from nichescout.sources.scratch import materialize

MAX_FILE_BYTES = 2**30
CAPTURE_SCHEMA = (
    "url string, captured_at string, file string, offset long, length long,"
    " original struct<file: string, offset: long, length: long>"
)

_MAX_FILE_RECORDS = 100_000
_CHUNK_BYTES = 2**20
_ROWS_PER_BATCH = 64
_WRITE_RESULT_COLUMNS = {
    "url": "string",
    "digest": "binary",
    "is_revisit": "boolean",
    "is_shared": "boolean",
    "offset": "long",
    "length": "long",
    "file": "string",
}
_RECORD_COLUMNS = {
    "page_id": "long",
    "url": "string",
    "record_type": "string",
    "refers_to": "long",
    "payload_digest": "string",
    "payload": "binary",
}
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_BLANK_LINE = b"\r\n\r\n"


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    max_file_bytes: int = MAX_FILE_BYTES,
) -> DataFrame:
    """Eagerly write one record per `(page_id, url, html)` row to `<folder>/warc`.

    Returns the capture index: the location of each record and, for a revisit, of its `original`.
    Among pages with identical payloads of at least `min_revisit_bytes`, the one with the smallest
    id gets the response record. Output rolls over to a new file at `max_file_bytes`.

    Null html is written as an empty payload, and a null URL as `about:blank`. Null ids sort last.
    Duplicate rows each get their own record, all of the same type. Other columns are ignored.
    """
    spark = pages.sparkSession
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    payloads = pages.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    duplicate_digests = Lookup(
        payloads.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n_pages"))
        .filter("n_pages > 1")
        .drop("n_pages")
    )
    with_first_id = duplicate_digests.join_to(payloads, "digest", "left", "page_id")
    write_results = materialize(
        map_partitions(
            with_first_id.withColumn("serial", F.monotonically_increasing_id()),
            _write_files,
            _to_ddl_schema(_WRITE_RESULT_COLUMNS),
            folder=files.qualify_path(spark, f"{folder}/warc"),
            date=f"{capture_time:%Y-%m-%dT%H:%M:%SZ}",
            max_file_bytes=max_file_bytes,
        )
    )
    originals = Lookup(
        write_results.filter("is_shared AND NOT is_revisit")
        .groupBy("digest")
        .agg(F.min(F.struct("file", "offset", "length")).alias("original"))
    )
    return originals.join_to(write_results, "digest", "left", "offset").select(
        "url",
        F.lit(f"{capture_time:%Y%m%d%H%M%S}").alias("captured_at"),
        "file",
        "offset",
        "length",
        F.when(F.col("is_revisit"), F.col("original")).alias("original"),
    )


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the WARC record for each capture.

    Returns `page_id`, `url`, `record_type`, `refers_to`, `payload_digest` and `payload`. A
    revisit's payload is read from its original response. A payload digest mismatch fails the job.
    Reads are partitioned into 1 MiB file chunks and sorted by offset.
    """
    ranges = captures.select("url", "file", "offset", "length", "original")
    # Set the partition count explicitly, since range rows are small but expensive to process.
    n_partitions = 4 * captures.sparkSession.sparkContext.defaultParallelism
    chunks = ranges.repartition(
        n_partitions, "file", F.floor(F.col("offset") / _CHUNK_BYTES)
    )
    return map_partitions(
        chunks.sortWithinPartitions("file", "offset"),
        _read_ranges,
        _to_ddl_schema(_RECORD_COLUMNS),
        folder=files.qualify_path(captures.sparkSession, f"{folder}/warc"),
    )


def _write_files(
    batches: Iterable[pa.RecordBatch], folder: str, date: str, max_file_bytes: int
) -> Iterator[dict]:
    pages = _iter_rows(batches)
    page = next(pages, None)
    while page:
        writer, results = MemberWriter(folder), []
        writer.add(_build_warcinfo_record(date, page["serial"]))
        while page:
            is_shared = page["first_id"] is not None
            is_revisit = is_shared and page["page_id"] != page["first_id"]
            byte_range = writer.add(_build_page_record(page, date, is_revisit))
            results.append(
                (page["url"], page["digest"], is_revisit, is_shared, *byte_range)
            )
            page = next(pages, None)
            if writer.size >= max_file_bytes or len(results) >= _MAX_FILE_RECORDS:
                break
        file_names = [writer.finish(".warc.gz")] * len(results)
        yield dict(zip(_WRITE_RESULT_COLUMNS, [*zip(*results), file_names]))


def _read_ranges(batches: Iterable[pa.RecordBatch], folder: str) -> Iterator[dict]:
    records, n_bytes = [], 0
    with closing(MemberReader(folder)) as reader, closing(
        MemberReader(folder)
    ) as original_reader:
        for capture in _iter_rows(batches):
            location = capture["file"], capture["offset"], capture["length"]
            headers, payload = _parse_record(reader.read(*location))
            refers_to = None
            if headers["WARC-Type"] == "revisit":
                original_headers, payload = _parse_record(
                    original_reader.read(*capture["original"].values())
                )
                refers_to = _get_page_id(original_headers)
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            if headers["WARC-Payload-Digest"] != f"sha1:{digest}":
                raise ValueError(
                    f"The payload of the record at {location} has another digest."
                )
            record_type = headers["WARC-Type"]
            records.append(
                (
                    _get_page_id(headers),
                    capture["url"],
                    record_type,
                    refers_to,
                    digest,
                    payload,
                )
            )
            n_bytes += capture["length"] + len(payload)
            if n_bytes >= SLICE_BYTES:
                yield dict(zip(_RECORD_COLUMNS, zip(*records)))
                records, n_bytes = [], 0
    if records:
        yield dict(zip(_RECORD_COLUMNS, zip(*records)))


def _build_warcinfo_record(date: str, serial: int) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _make_record_id(date, serial),
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: nichescout\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict, date: str, is_revisit: bool) -> bytes:
    digest = base64.b32encode(page["digest"]).decode()
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(date, page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER % len(page["payload"]) + _BLANK_LINE
    if not is_revisit:
        return _serialize_record(headers, http_header + page["payload"])
    headers["WARC-Record-ID"] = _make_record_id(
        date, page["page_id"], digest, page["serial"]
    )
    headers["WARC-Refers-To"] = _make_record_id(date, page["first_id"], digest)
    headers["WARC-Profile"] = _REVISIT_PROFILE
    return _serialize_record(headers, http_header)


def _serialize_record(headers: dict, block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def _parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a record into its WARC headers and HTTP body."""
    header_bytes, _, rest = record.partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    return headers, rest[: int(headers["Content-Length"])].partition(_BLANK_LINE)[2]


def _make_record_id(*parts: object) -> str:
    return f"<{uuid5(NAMESPACE_URL, repr(parts)).urn}>"


def _get_page_id(headers: dict[str, str]) -> int | None:
    return int(headers["Page-ID"]) if "Page-ID" in headers else None


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _to_ddl_schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
