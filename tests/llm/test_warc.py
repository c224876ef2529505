"""Tests for writing, normalising and reading WARC files. All records, including corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
from pathlib import Path

import pytest

from dinemart.llm import warc
from dinemart.llm.warc_records import encode_record, read_header
from tests.compare import assert_rows_equal
from tests.llm.texts import pages

BLOCKS = [
    b"",
    b"WARC/1.1\r\nContent-Length: 1\r\n\r\nx\r\n\r\n",
    random.Random(0).randbytes(3_000_000),
]
RECORDS = [
    encode_record(
        {
            "warc-TYPE": "resource",
            "WARC-Target-URI": f"urn:{i}",
            "Note": "folded\r\n line",
        },
        block,
    )
    for i, block in enumerate(BLOCKS)
]
WARC_BYTES = b"".join(RECORDS)


def round_trip(spark, base_dir: Path, rows: list[tuple]):
    warc.write_pages(pages(rows), str(base_dir / "whole"))
    return warc.describe_pages(
        warc.read_records(
            warc.normalise(spark, str(base_dir / "whole"), str(base_dir / "split"))
        )
    )


def test_normalise_writes_one_gzip_member_per_record_and_preserves_bytes(
    spark, tmp_path
):
    sources = {
        "a/crawl.warc.gz": gzip.compress(WARC_BYTES),
        "b/crawl.warc.gz": gzip.compress(WARC_BYTES[:77])
        + gzip.compress(WARC_BYTES[77:]),
        "c/100% plain.warc": WARC_BYTES,
    }
    for name, content in sources.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True)
        (tmp_path / "in" / name).write_bytes(content)
    index_df = warc.normalise(spark, str(tmp_path / "in"), str(tmp_path / "new folder"))

    entries = index_df.orderBy("path", "offset").collect()
    archives = {
        entry.path: Path(entry.path.removeprefix("file:")).read_bytes()
        for entry in entries
    }
    assert [gzip.decompress(archive) for archive in archives.values()] == [
        WARC_BYTES
    ] * 3
    assert [
        gzip.decompress(archives[entry.path][entry.offset :][: entry.length])
        for entry in entries
    ] == RECORDS * 3
    records = warc.read_records(index_df.filter("url = 'urn:1'")).collect()
    assert [(row.payload, row.fields["note"]) for row in records] == [
        (BLOCKS[1], "folded line")
    ] * 3


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(WARC_BYTES)[:-20],
        gzip.compress(WARC_BYTES[:-20]),
        gzip.compress(b"<html>"),
    ],
    ids=["cut stream", "cut record", "no archive"],
)
def test_corrupt_file_raises_with_filename_and_leaves_no_archive(
    spark, tmp_path, content
):
    (tmp_path / "bad.warc.gz").write_bytes(content)
    with pytest.raises(Exception, match="bad.warc.gz is damaged"):
        warc.normalise(spark, str(tmp_path / "bad.warc.gz"), str(tmp_path / "out"))
    assert not list((tmp_path / "out").glob("[!.]*"))


@pytest.mark.parametrize(
    "filler",
    [b"\0" * 64, b"Note: " + b"x" * 56 + b"\r\n"],
    ids=["one line", "many lines"],
)
def test_unterminated_header_fails_before_eof(filler):
    stream = io.BytesIO(b"WARC/1.1\r\n" + filler * 500_000)
    with pytest.raises(ValueError, match="header"):
        read_header(stream)
    assert stream.read(1)


def test_large_duplicate_payloads_become_revisits_of_highest_page_id(
    spark, tmp_path, as_if_large
):
    large_html = "é" * 500
    small_html = "x" * 999
    huge_html = "\r\n\r\n😀" * 400_000
    expected_originals = {
        (1, "https://a.example/\r\nWARC-Type: forged", large_html): 7,
        (7, None, large_html): None,
        (3, "", large_html): 7,
        (None, "https://a.example/é", large_html): None,
        (4, "u", small_html): None,
        (5, "u", small_html): None,
        (6, "u", None): None,
        (8, "u", huge_html): None,
    }
    rows = [*expected_originals, (7, None, large_html), (3, "", large_html)]
    expected = []
    for row in rows:
        payload = (row[2] or "").encode()
        original_id = expected_originals[row]
        record_type = "revisit" if original_id else "response"
        expected.append(
            (
                row[0],
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                record_type,
                original_id,
            )
        )
    assert_rows_equal(round_trip(spark, tmp_path, rows), expected)
    written_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("whole/*.warc.gz")
    )
    assert written_bytes.count(large_html.encode()) == 3


def test_empty_input_returns_no_records(spark, tmp_path):
    assert round_trip(spark, tmp_path, []).collect() == []


def test_write_pages_rejects_non_empty_directory(spark, tmp_path):
    (tmp_path / "part-00000.warc.gz").write_bytes(b"precious")
    with pytest.raises(FileExistsError):
        warc.write_pages(pages([(1, "u", "x")]), str(tmp_path))
