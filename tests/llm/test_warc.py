"""Tests for WARC archives: lossless round trips, indexing and read coalescing."""

import gzip
import shutil
from collections import Counter
from pathlib import Path

import pytest

from skyledger.llm import warc
from skyledger.llm.warc_format import decode_record
from tests.builders import table, values
from tests.llm.corpus import prose

PAGE = "<p>ünï\r\n\r\nWARC/1.1\r\n" + "x" * 100
LARGE_TEXT = " ".join(prose(0, 300_000))
PAGES = [
    (5, "http://a.example/5", PAGE),
    (2, "http://a.example/2 with\r\nbreaks", PAGE),
    (9, None, PAGE),
    (9, None, PAGE),
    (None, "http://a.example/no-id", PAGE),
    (3, "", None),
    (4, "http://a.example/é", ""),
    (6, "http://a.example/6", "short"),
    (7, "http://a.example/7", "short"),
    (8, "http://a.example/8", LARGE_TEXT),
]
PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    return tmp_path_factory.mktemp("archives") / "with space"


@pytest.fixture(scope="module")
def index(spark, folder):
    pages = table(spark, PAGES, PAGES_SCHEMA).selectExpr(
        "*", "1 AS digest", "2 AS payload", "3 AS file"
    )
    return warc.write_archive(pages, str(folder), max_file_bytes=1000)


def test_round_trip_preserves_all_pages(index):
    def expected_row(page_id, url, html):
        refers_to = 2 if page_id in (5, 9) else None
        record_type = "revisit" if refers_to else "response"
        return page_id, url, record_type, refers_to, (html or "").encode()

    result = warc.read_pages(index, index).collect()
    assert Counter(map(tuple, result)) == Counter(expected_row(*page) for page in PAGES)


def test_index_offsets_point_to_standalone_gzip_records(index):
    entries = index.collect()
    assert len({entry.file for entry in entries}) > 2
    for entry in entries:
        archive = Path(entry.file.removeprefix("file:")).read_bytes()
        record = gzip.decompress(archive[entry.offset : entry.offset + entry.length])
        header_bytes, _, block = record.partition(b"\r\n\r\n")
        version, *lines = header_bytes.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        assert version == "WARC/1.1" and headers["WARC-Record-ID"] == entry.record_id
        assert block[int(headers["Content-Length"]) :] == b"\r\n\r\n"
        assert entry.record_type == "response" or b"xxx" not in block


def test_revisit_resolves_only_when_response_is_indexed(index):
    selected = index.filter("page_id = 5")
    assert values(warc.read_pages(selected, index), "payload") == [PAGE.encode()]
    assert values(warc.read_pages(selected, selected), "refers_to", "payload") == [
        (None, None)
    ]


def test_rebuilds_index_from_archives(spark, index, folder, tmp_path):
    shutil.copytree(folder / "records", tmp_path / "a copy")
    rebuilt = warc.index_archives(spark, str(tmp_path / "a copy"))
    columns = (
        "page_id",
        "record_id",
        "payload_digest",
        "refers_to_record",
        "offset",
        "length",
    )
    assert values(rebuilt, *columns) == values(index, *columns)


def test_coalesces_nearby_byte_ranges():
    far_offset = 100 + warc.MAX_GAP_BYTES
    max_length = warc.MAX_RANGE_BYTES
    groups = [
        [(0, 10), (0, 10), (10, 5), (50, 49)],
        [(far_offset, max_length)],
        [(far_offset + max_length, 1)],
    ]
    assert (
        list(warc.coalesce_ranges(span for group in groups for span in group)) == groups
    )


def test_truncated_record_raises():
    with pytest.raises(ValueError):
        decode_record(b"WARC/1.1\r\nContent-Length: 10\r\n\r\nshort")


def test_empty_input_produces_empty_archive(spark, tmp_path):
    index = warc.write_archive(
        table(spark, [], PAGES_SCHEMA), str(tmp_path / "archive")
    )
    assert index.isEmpty() and warc.read_pages(index, index).collect() == []
