"""A two-level index from URLs to their captures in WARC archives.

Index lines `<key> <time> <capture as JSON>` are sorted by a URL key with the host reversed, so that
a site and its subdomains are adjacent. Each range partition becomes a shard: a file of compressed
blocks, and a sparse index (`directory`) with the first key and byte range of every block. A lookup
binary-searches the sparse index and reads only the blocks that may contain its key.

The shard table is written last, as a new version, so a failed job leaves the old index intact.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import closing
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nichescout.llm.arrays import map_partitions
from nichescout.llm.corpus import text_or_empty
from nichescout.llm.gzip_members import MemberReader, MemberWriter
from nichescout.llm.warc import CAPTURE_SCHEMA
from nichescout.sources import files
from nichescout.sources.tables import TableFolder

LINES_PER_BLOCK = 1000

_SHARD_SCHEMA = "first_key binary, last_key binary, blocks string, directory string, directory_bytes long"
_LINES_PER_BATCH = 10_000
# Groups: host, port, and path with query string. Scheme, userinfo, "www." and fragment are dropped.
_URL_PATTERN = r"(?i)^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)(:[^/?#]*)?/?([^#]*)"


def url_key(url: Column | str) -> Column:
    """`https://www.Blog.example.org:443/A?b#c` gives `org,example,blog)/A?b`; null gives `)/`."""
    escaped_url = F.regexp_replace(F.trim(text_or_empty(url)), r"[\x00-\x20]", "%20")
    host, port, path = (
        F.regexp_extract(escaped_url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    return F.concat(
        F.array_join(F.reverse(F.split(F.lower(host), r"\.")), ","),
        F.regexp_replace(port, "^:(80|443)$", ""),
        F.lit(")/"),
        path,
    )


def write_index(
    captures: DataFrame, folder: str, lines_per_block: int = LINES_PER_BLOCK
) -> None:
    """Write an index of all captures to `<folder>/index`, replacing any existing index.

    The sort key includes the file and offset, so a hot URL's captures can span several shards.
    """
    spark = captures.sparkSession
    sort_cols = ["key", "file", "offset"]
    partitioned = captures.withColumn("key", url_key("url")).repartitionByRange(
        *sort_cols
    )
    capture_json = F.to_json(
        F.struct("url", "captured_at", "file", "offset", "length", "original")
    )
    line = F.concat_ws(" ", "key", "captured_at", capture_json).cast("binary")
    shards = map_partitions(
        partitioned.sortWithinPartitions(*sort_cols).select(line.alias("line")),
        _write_shard,
        _SHARD_SCHEMA,
        folder=files.qualify_path(spark, f"{folder}/index"),
        lines_per_block=lines_per_block,
    )
    TableFolder(spark, f"{folder}/index").replace("shards", shards)


def find_urls(urls: DataFrame, folder: str) -> DataFrame:
    """Look up captures by the URL key of each `url` in `urls`, returning each capture once."""
    key = url_key("url")
    return _find_in_key_ranges(
        urls.select(key.alias("low"), F.concat(key, F.lit("\0")).alias("high")), folder
    )


def find_domains(domains: DataFrame, folder: str) -> DataFrame:
    """Look up the captures for each distinct `domain` in `domains`, including its subdomains."""
    host = F.substring_index(url_key("domain"), ")", 1)
    ranges = [
        F.struct(
            F.concat(host, F.lit(delimiter)).alias("low"),
            F.concat(host, F.lit(chr(ord(delimiter) + 1))).alias("high"),
        )
        for delimiter in "),:"
    ]
    return _find_in_key_ranges(domains.select(F.inline(F.array(ranges))), folder)


def _find_in_key_ranges(ranges: DataFrame, folder: str) -> DataFrame:
    """Return the captures whose keys fall in the half-open ranges `[low, high)`."""
    spark = ranges.sparkSession
    # Small enough to collect: one row per task that wrote the index.
    shard_rows = (
        TableFolder(spark, f"{folder}/index").read("shards").toArrow().to_pylist()
    )
    shards = sorted(shard_rows, key=itemgetter("first_key", "last_key"))
    key_ranges = ranges.select(
        F.col("low").cast("binary"), F.col("high").cast("binary")
    ).distinct()
    routed = map_partitions(
        key_ranges,
        _route_to_shards,
        "shard int, low binary, high binary",
        shards=shards,
    )
    matches = map_partitions(
        routed.repartition("shard").sortWithinPartitions("shard", "low"),
        _search_shards,
        "capture string",
        shards=shards,
        folder=files.qualify_path(spark, f"{folder}/index"),
    )
    return matches.select(F.inline(F.array(F.from_json("capture", CAPTURE_SCHEMA))))


def _write_shard(
    batches: Iterable[pa.RecordBatch], folder: str, lines_per_block: int
) -> Iterator[dict]:
    lines = (line for batch in batches for line in batch["line"].to_pylist())
    block_writer, index_entries = None, []
    while block := list(islice(lines, lines_per_block)):
        block_writer = block_writer or MemberWriter(folder)
        byte_range = block_writer.add(b"\n".join(block) + b"\n")
        index_entries.append(b"%s %d %d\n" % (_extract_key(block[0]), *byte_range))
        last_key = _extract_key(block[-1])
    if block_writer:
        index_writer = MemberWriter(folder)
        index_writer.add(b"".join(index_entries))
        yield {
            "first_key": [_extract_key(index_entries[0])],
            "last_key": [last_key],
            "blocks": [block_writer.finish(".cdxj.gz")],
            "directory": [index_writer.finish(".idx.gz")],
            "directory_bytes": [index_writer.size],
        }


def _route_to_shards(
    batches: Iterable[pa.RecordBatch], shards: list[dict]
) -> Iterator[dict]:
    first_keys, last_keys = (
        [shard[name] for shard in shards] for name in ("first_key", "last_key")
    )
    routed = (
        (shard_id, low, high)
        for low, high in _iter_tuples(batches)
        for shard_id in range(
            bisect_left(last_keys, low), bisect_left(first_keys, high)
        )
    )
    while chunk := list(islice(routed, _LINES_PER_BATCH)):
        yield dict(zip(("shard", "low", "high"), zip(*chunk)))


def _search_shards(
    batches: Iterable[pa.RecordBatch], shards: list[dict], folder: str
) -> Iterator[dict]:
    with closing(MemberReader(folder)) as reader:
        for shard_id, ranges in groupby(_iter_tuples(batches), itemgetter(0)):
            lines = _search_shard(reader, shards[shard_id], ranges)
            while chunk := list(islice(lines, _LINES_PER_BATCH)):
                yield {"capture": [line.split(b" ", 2)[2] for line in chunk]}


def _search_shard(
    reader: MemberReader, shard: dict, ranges: Iterable[tuple]
) -> Iterator[bytes]:
    index_entries = reader.read(
        shard["directory"], 0, shard["directory_bytes"]
    ).splitlines()
    first_keys = list(map(_extract_key, index_entries))
    cached_block_id = None
    for _, low, high in ranges:
        # Start one block early, since the preceding block may end with matching keys.
        for block_id in range(
            max(0, bisect_left(first_keys, low) - 1), bisect_left(first_keys, high)
        ):
            if block_id != cached_block_id:
                offset, length = map(int, index_entries[block_id].split(b" ")[1:])
                lines = reader.read(shard["blocks"], offset, length).splitlines()
                cached_block_id = block_id
                keys = list(map(_extract_key, lines))
            yield from lines[bisect_left(keys, low) : bisect_left(keys, high)]


def _extract_key(line: bytes) -> bytes:
    return line[: line.index(b" ")]


def _iter_tuples(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))
