"""Tests for WARC archives: round trips, varying split sizes and payloads that look like archives."""

import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.corpora import text
from tripmill.llm import duckdb_sql, queries
from tripmill.llm.warc import read_archives, resolve_revisits, write_archives
from tripmill.llm.warc_format import GZIP_MAGIC, Archive, CorruptArchiveError, encode

PAGES_SCHEMA = "page_id long, url string, html string, payload int, original int"


def make_warc_member(record_id, block):
    return encode(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": record_id,
            "WARC-Date": "2024-01-01T00:00:00Z",
        },
        block,
    )


def read_in_ranges(content, size):
    archive = Archive("test", pa.BufferReader(content))
    return [
        record.block
        for start in range(0, len(content), size)
        for record in archive.records(start, start + size)
    ]


def digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


@pytest.mark.parametrize("size", [1, 2, 3, 50, 127, 10_000])
def test_reads_each_record_once_for_any_split_size(size):
    blocks = [
        b"",
        b"\r\n\r\n",
        GZIP_MAGIC * 9,
        b"WARC/1.1\r\n",
        text("block", 100).encode(),
    ]
    assert (
        read_in_ranges(
            b"".join(make_warc_member(n, block) for n, block in enumerate(blocks)), size
        )
        == blocks
    )


@pytest.mark.parametrize("size", [5_000, 70_001])
def test_archive_nested_in_payload_is_not_parsed_as_records(size):
    nested_members = [
        make_warc_member(n, random.Random(n).randbytes(9_000)) for n in range(20)
    ]
    blocks = [b"before", b"".join(nested_members), b"between", b"".join(nested_members)]
    content = b"".join(
        gzip.compress(gzip.decompress(make_warc_member(n, block)), 0)
        for n, block in enumerate(blocks)
    )
    assert any(member in content for member in nested_members)
    assert read_in_ranges(content, size) == blocks


@pytest.mark.parametrize("size", [1_000, 40_000, 10**6])
@pytest.mark.parametrize("at", [0, 100_000, -3])
def test_raises_on_corruption_at_any_offset(size, at):
    content = bytearray(
        b"".join(
            make_warc_member(n, random.Random(n).randbytes(5_000)) for n in range(40)
        )
    )
    # Flip one byte to simulate corruption.
    content[at] ^= 0xFF
    with pytest.raises(CorruptArchiveError):
        read_in_ranges(bytes(content), size)


def test_edge_case_pages_round_trip_with_revisits(spark, frame, tmp_path):
    archive_dir = str(tmp_path / "with space")
    long_html = text("long", 300_000)
    pages = [
        (1, "http://a.example/", "same é"),
        (3, None, "same é"),
        (3, None, "same é"),
        (None, "http://b.example/\r\nWARC-Type: x", "same é"),
        (4, "", None),
        (0, "http://c.example/é", ""),
        (-6, "http://d.example/", long_html),
    ]
    write_archives(
        frame(PAGES_SCHEMA, *((*page, 1, 2) for page in pages)),
        archive_dir,
        file_bytes=600,
    )
    (tmp_path / "with space" / "lost-attempt.warc.gz").write_bytes(
        make_warc_member("partial", b"x")[:-4]
    )
    records_df = read_archives(spark, archive_dir, split_bytes=40_000)
    assert records_df.filter("page_id = -6").first().payload == long_html.encode()
    assert_rows_equal(
        resolve_revisits(records_df),
        [
            (1, 7, digest("same é"), "revisit", 3, "http://a.example/"),
            *[(3, 7, digest("same é"), "response", None, "about:blank")] * 2,
            (
                None,
                7,
                digest("same é"),
                "revisit",
                3,
                "http://b.example/%0D%0AWARC-Type:%20x",
            ),
            (4, 0, digest(""), "response", None, "about:blank"),
            (0, 0, digest(""), "revisit", 4, "http://c.example/é"),
            (
                -6,
                len(long_html),
                digest(long_html),
                "response",
                None,
                "http://d.example/",
            ),
        ],
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, frame, tmp_path):
    pages_df = frame(
        PAGES_SCHEMA,
        *((n, None, html, 0, 0) for n, html in enumerate(["ab", "ab", "abc", "abc"])),
    )
    write_archives(pages_df.coalesce(1), str(tmp_path), min_revisit_bytes=3)
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert (
        decompressed.count(b"WARC-Type: response"),
        decompressed.count(b"WARC-Type: revisit"),
    ) == (3, 1)


def test_reads_external_archives_without_manifest(spark, tmp_path):
    header = b"WARC/1.0\r\nwarc-type: warcinfo\r\nWARC-Record-ID:\r\n <a>\r\nWARC-Date: d\r\nContent-Length: 2\r\n\r\n"
    (tmp_path / "a b.warc.gz").write_bytes(
        gzip.compress(header + b"hi\r\n\r\n") + make_warc_member("<b>", b"there")
    )
    (tmp_path / "empty.warc.gz").touch()
    records_df = read_archives(spark, str(tmp_path), split_bytes=30)
    assert_rows_equal(
        records_df.select("record_id", "payload"), [("<a>", b"hi"), ("<b>", b"there")]
    )


def test_empty_input_produces_no_records(spark, frame, tmp_path):
    write_archives(frame(PAGES_SCHEMA), str(tmp_path))
    assert resolve_revisits(read_archives(spark, str(tmp_path))).collect() == []


def test_archived_pages_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.archived_pages(spark, sample_dir), duckdb_sql.ARCHIVED_PAGES, sample_dir
    )
