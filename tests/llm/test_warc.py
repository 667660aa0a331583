"""Test reading WARC archives by full scan, by index lookup and with a standard Zstandard decoder."""

import io
import random
from datetime import UTC, datetime

import pytest
import zstandard

from tablewright.llm.seekable_zstd import BundleReader, BundleWriter
from tablewright.llm.warc import WarcArchive, resolve_revisits
from tests.comparison import assert_same_rows
from tests.frames import frame
from tests.llm.corpus import random_text, with_conflicting_columns

RNG = random.Random(12)
COPIED, SHORT = "é" * 500, "x" * 999
# Synthetic pages, including a payload and a URL that mimic WARC record headers.
PAGES = [
    *(
        (page_id, f"https://a.example/{page_id}", random_text(RNG, 300))
        for page_id in range(100, 160)
    ),
    *((page_id, "https://copy.example/", COPIED) for page_id in (-1, 2, 2, 3, None)),
    *((4, "https://b.example/é", SHORT), (5, "https://b.example/", SHORT)),
    *(
        (6, None, None),
        (7, "", ""),
        (8, "https://c.example/", random_text(RNG, 200_000)),
    ),
    (
        9,
        "https://d.example/\r\nWARC-Type: x",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0",
    ),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("warc") / "crawl 1 é"


@pytest.fixture(scope="module")
def archive(spark, folder):
    pages = frame(spark, "page_id bigint, url string, html string", PAGES).repartition(
        2
    )
    warc_archive = WarcArchive(spark, str(folder))
    warc_archive.write(
        with_conflicting_columns(pages, "payload digest refers_to"),
        datetime(2025, 1, 2, tzinfo=UTC),
        frame_bytes=8000,
        bundle_bytes=20_000,
    )
    return warc_archive


def test_payloads_round_trip(archive):
    records = resolve_revisits(archive.records(), "payload").collect()
    assert_same_rows(
        ((row.page_id, bytes(row.payload), row.original_page_id) for row in records),
        [
            (n, (html or "").encode(), 3 if n in (-1, 2) else None)
            for n, _, html in PAGES
        ],
    )
    assert sorted(row.page_id for row in records if row.record_type == "revisit") == [
        -1,
        2,
        2,
    ]
    urls = {row.page_id: row.url for row in records}
    assert (urls[4], urls[6], urls[7]) == (
        "https://b.example/é",
        "about:blank",
        "about:blank",
    )
    assert urls[9] == "https://d.example/%0D%0AWARC-Type:%20x"


def test_fetches_individual_records_via_index(archive):
    expected = archive.records().filter("page_id % 7 = 2")
    assert_same_rows(archive.fetch(expected).collect(), expected.collect())
    assert archive.index().filter("frame > 0 AND offset > 0").count() > 10


def test_standard_zstd_decoder_reads_bundles(archive, folder):
    bundles = list((folder / "bundles").iterdir())
    decoder = zstandard.ZstdDecompressor()
    content = b"".join(
        decoder.stream_reader(path.read_bytes(), read_across_frames=True).read()
        for path in bundles
    )
    assert len(bundles) > 2
    assert content.startswith(b"WARC/1.1\r\nWARC-Type: re")
    assert content.count(b"\r\nWARC-Date: 2025-01-02T00:00:00Z\r\n") == len(PAGES)
    assert content.count(COPIED.encode()) == 2


def test_corrupt_frame_does_not_affect_other_frames():
    writer = BundleWriter(frame_bytes=10)
    locations = [writer.add(record) for record in (b"first ", b"second", b"third")]
    content = writer.finish()
    content[12] ^= 1
    reader = BundleReader(io.BytesIO(content))
    assert (locations, reader.frames, reader.frame(1)) == (
        [(0, 0), (0, 6), (1, 0)],
        2,
        b"third",
    )
    with pytest.raises(zstandard.ZstdError):
        reader.frame(0)
    with pytest.raises(ValueError, match="seek table"):
        BundleReader(io.BytesIO(content[:-1]))


def test_empty_archive_ignores_orphaned_bundles(spark, tmp_path):
    empty_archive = WarcArchive(spark, str(tmp_path))
    empty_archive.write(frame(spark, "page_id bigint, url string, html string", []))
    (tmp_path / "bundles").mkdir()
    (tmp_path / "bundles" / "from-a-failed-task.warc.zst").write_bytes(b"cut off")
    assert empty_archive.records().collect() == []
