"""Tests for WARC archives and the capture index, using round trips and direct file reads."""

import base64
import gzip
import hashlib
from collections import Counter
from datetime import UTC, datetime
from email.parser import BytesHeaderParser

import pytest
from pyspark.errors import PythonException

from nichescout.llm.capture_index import find_domains, find_urls, url_key, write_index
from nichescout.llm.plain_sql import ARCHIVED_PAGES
from nichescout.llm.queries import archived_pages
from nichescout.llm.warc import read_records, write_archives
from nichescout.operators import skew
from nichescout.sources.literals import create_dataframe
from tests.event_log import assert_plans_scale
from tests.llm.corpus_helpers import (
    assert_equals_sql,
    generate_text,
    collect_row_counts,
    with_conflicting_columns,
)

HOSTS = [
    "example.org",
    "blog.example.org",
    "example.org:8080",
    "examples.org",
    "example.com",
]
PAGES = [
    *(
        (n, f"https://{HOSTS[n % 5]}/{n}", f"<p>{generate_text(n % 150, 40)}")
        for n in range(200)
    ),
    *((n, "http://hot.example.net/", "<p>always the same") for n in range(200, 300)),
]


def create_pages_df(spark, rows):
    pages_df = create_dataframe(spark, rows, "page_id long, url string, html string")
    return with_conflicting_columns(pages_df, "digest", "file", "offset", "key")


def create_string_column_df(spark, column_name, values):
    return create_dataframe(spark, zip(values), f"{column_name} string")


def read_warc_records(archive_dir):
    """Yield each record's headers and content block, parsing sequentially like a WARC reader."""
    for path in (archive_dir / "warc").iterdir():
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            assert remaining.startswith(b"WARC/1.1\r\n")
            header_bytes, remaining = remaining[10:].split(b"\r\n\r\n", 1)
            headers = BytesHeaderParser().parsebytes(header_bytes)
            length = int(headers["Content-Length"])
            assert remaining[length : length + 4] == b"\r\n\r\n"
            yield headers, remaining[:length]
            remaining = remaining[length + 4 :]


@pytest.fixture
def archive(spark, tmp_path, many_partitions, monkeypatch):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    archive_dir = tmp_path / "an archive"
    capture_time = datetime(2026, 2, 2, tzinfo=UTC)
    captures_df = write_archives(
        create_pages_df(spark, PAGES),
        str(archive_dir),
        capture_time,
        max_file_bytes=9000,
    )
    write_index(captures_df, str(archive_dir), lines_per_block=6)
    return archive_dir


def test_archived_pages_matches_reference_sql(spark, sample, event_log):
    assert_equals_sql(archived_pages(spark, sample), ARCHIVED_PAGES, sample)
    assert_plans_scale(event_log.plans())


def test_writes_valid_warc_with_deduplicated_payloads(archive):
    records = {
        headers["WARC-Record-ID"]: (headers, block)
        for headers, block in read_warc_records(archive)
    }
    type_counts = Counter(headers["WARC-Type"] for headers, _ in records.values())
    assert (type_counts["response"], type_counts["revisit"]) == (
        151,
        149,
    ) and type_counts["warcinfo"] > 10
    for headers, block in records.values():
        assert headers["WARC-Date"] == "2026-02-02T00:00:00Z"
        if headers["WARC-Type"] != "warcinfo":
            _, url, html = PAGES[int(headers["Page-ID"])]
            _, response_block = records[
                headers.get("WARC-Refers-To", headers["WARC-Record-ID"])
            ]
            assert headers["WARC-Target-URI"] == url and response_block.endswith(
                b"\r\n\r\n" + html.encode()
            )
            assert (block == response_block) == (headers["WARC-Type"] == "response")


def test_lookups_find_all_captures_across_blocks_and_shards(spark, archive):
    def read_pages(captures_df):
        records = read_records(captures_df, str(archive)).collect()
        return sorted(
            (row["page_id"], row["url"], row["payload"].decode()) for row in records
        )

    urls = [
        "https://WWW.hot.example.net:443#top",
        "blog.example.org/151",
        "a.aa",
        "z.zz",
        None,
    ]
    matches_df = find_urls(create_string_column_df(spark, "url", urls), str(archive))
    assert read_pages(matches_df) == [PAGES[151], *PAGES[200:]]
    matches_df = find_domains(
        create_string_column_df(spark, "domain", ["example.org"]), str(archive)
    )
    assert read_pages(matches_df) == [page for page in PAGES[:200] if page[0] % 5 < 3]


def test_lookup_reads_only_candidate_index_blocks(spark, archive):
    # Zero out all blocks except those containing the target URL and the one just before them.
    for path in (archive / "index").glob("*.cdxj.gz"):
        content, members = path.read_bytes(), []
        for part in content.split(content[:10])[1:]:
            members.append(content[:10] + part)
        contains_key = [
            b"com,example)/104 " in gzip.decompress(member) for member in members
        ] + [False]
        keep_mask = [
            contains_key[i] or contains_key[i + 1] for i in range(len(members))
        ]
        path.write_bytes(
            b"".join(
                m if keep else bytes(len(m)) for m, keep in zip(members, keep_mask)
            )
        )
    assert (
        find_urls(
            create_string_column_df(spark, "url", ["example.com/104"]), str(archive)
        ).count()
        == 1
    )
    with pytest.raises(PythonException, match="decompressing"):
        find_urls(
            create_string_column_df(spark, "url", ["examples.org/3"]), str(archive)
        ).count()


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    expected_keys = {
        "https://user@www.Blog.example.org:443/A?b#c": "org,example,blog)/A?b",
        " example.org:8080?a b ": "org,example:8080)/?a%20b",
        "": ")/",
        None: ")/",
    }
    keys_df = create_string_column_df(spark, "url", expected_keys).select(
        "url", url_key("url")
    )
    assert dict(keys_df.collect()) == expected_keys


def test_edge_case_pages_round_trip(spark, tmp_path):
    # This payload deliberately mimics a WARC record boundary.
    boundary_payload = "é\0\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    cases = [
        ((1, None, None), None),
        ((2, "", ""), 1),
        ((-3, "http://a.example/\r\nWARC-Type: revisit é ", boundary_payload), None),
        ((None, "no url", boundary_payload), -3),
        *[((4, "http://a.example/" + "x" * 70_000, generate_text(0, 900_000)), None)]
        * 2,
        ((None, None, "alone"), None),
    ]
    create_pages_df(spark, [page for page, _ in cases]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = Counter()
    for (page_id, _, html), refers_to in cases:
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type = "revisit" if refers_to else "response"
        expected[page_id, len(payload), digest, record_type, refers_to] += 1
    assert collect_row_counts(archived_pages(spark, str(tmp_path))) == expected


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages_df = create_pages_df(
        spark, [(n, None, html) for n, html in enumerate(["ab", "ab", "abc", "abc"])]
    )
    captures_df = write_archives(pages_df, str(tmp_path), min_revisit_bytes=3)
    records_df = read_records(captures_df, str(tmp_path)).select("page_id", "refers_to")
    assert dict(records_df.collect()) == {0: None, 1: None, 2: None, 3: 2}


def test_empty_input_produces_empty_archive(spark, tmp_path):
    create_pages_df(spark, []).write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).collect() == []
