"""Tests for reading and writing WARC archives. All pages are synthetic."""

import gzip
import hashlib
import io
import random
import shutil
import zlib

import pytest
from pyspark.errors import PythonException

from stallbook.llm import warc_records
from stallbook.llm.warc import read_manifest, read_warc, write_warc
from tests.llm.corpora import prose, with_conflicting_columns
from tests.support import sorted_rows, rows_of

FILE_BYTES = 4000
_RNG = random.Random(8)
PAGES = [(n, f"http://site.test/{n}", prose(_RNG, 100)) for n in range(10, 70)] + [
    (1, "http://site.test/first", "é" * 50),
    (1, "http://site.test/first", "é" * 50),
    (80, None, "é" * 50),
    (80, "http://site.test/same-id", "x" * 99),
    (81, "http://site.test/short", "x" * 99),
    (82, "", None),
    (83, "http://site.test/ü", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00"),
    (84, "http://site.test/long", prose(_RNG, 3000)),
    (None, None, "é" * 50),
]


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def read_archives(folder):
    return {
        path.name: path.read_bytes() for path in sorted(folder.glob("pages-*.warc.gz"))
    }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive") / "a crawl"
    write_warc(
        make_pages_df(spark, PAGES).coalesce(2), str(folder), FILE_BYTES, shards=3
    )
    return folder


def test_pages_round_trip(spark, folder):
    expected = []
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        record_fields = (
            ("revisit", 1, None)
            if (page_id, url) == (80, None)
            else ("response", None, payload)
        )
        expected.append(
            (
                page_id,
                url,
                len(payload),
                hashlib.sha256(payload).hexdigest(),
                *record_fields,
            )
        )
    records = read_warc(spark, str(folder)).collect()
    columns = (
        "page_id url payload_bytes payload_digest record_type refers_to payload".split()
    )
    assert sorted_rows(
        [row[name] for name in columns] for row in records
    ) == sorted_rows(expected)
    assert len({row.record_id for row in records}) == len(PAGES)
    original_id = next(row.record_id for row in records if row.page_id == 1)
    decompressed = gzip.decompress(b"".join(read_archives(folder).values()))
    assert f"WARC-Refers-To: {original_id}".encode() in decompressed


def test_files_are_sorted_rolled_by_size_and_listed_in_manifest(spark, folder):
    manifest = read_manifest(spark, str(folder)).orderBy("file").collect()
    archives = read_archives(folder)
    assert {row.file: row.sha256 for row in manifest} == {
        name: hashlib.sha256(content).hexdigest() for name, content in archives.items()
    }
    assert len({name[:11] for name in archives}) == 3 < len(archives)
    assert all(row.bytes <= FILE_BYTES or row.records == 1 for row in manifest)
    ids = [
        page_id for row in manifest for page_id in (row.first_page_id, row.last_page_id)
    ]
    assert ids[0] is None and ids[1:] == sorted(ids[1:])
    assert not list(folder.glob(".*.open"))

    remaining = archives[manifest[0].file]
    member_count = 0
    while remaining:
        decompressor = zlib.decompressobj(31)
        assert decompressor.decompress(remaining).startswith(b"WARC/1.1\r\n")
        remaining = decompressor.unused_data
        member_count = member_count + 1
    assert member_count == manifest[0].records + 1


@pytest.mark.parametrize("page_id", [7, None])
def test_skewed_page_id_is_distributed_across_shards(spark, tmp_path, page_id):
    texts = [f"{i:03d} " * 30 for i in range(120)]
    rows = [(page_id, None, text) for text in texts] + [
        (1, None, text) for text in texts[::10]
    ]
    manifest = write_warc(
        make_pages_df(spark, rows).coalesce(2), str(tmp_path), shards=4
    ).collect()
    assert len(manifest) == 4 and max(row.records for row in manifest) < 40

    revisits = read_warc(spark, str(tmp_path)).filter("record_type = 'revisit'")
    expected = [
        (7, 1, hashlib.sha256(text.encode()).hexdigest()) for text in texts[::10]
    ]
    actual = rows_of(revisits, "page_id", "refers_to", "payload_digest")
    assert actual == (sorted_rows(expected) if page_id else [])


def test_interrupted_write_is_not_visible_and_retry_is_byte_identical(
    spark, folder, tmp_path, monkeypatch
):
    shuffled_df = make_pages_df(spark, PAGES[::-1]).repartition(3)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr("stallbook.sources.files.create_text", lambda *_: 1 / 0)
        write_warc(shuffled_df, str(tmp_path), FILE_BYTES, shards=3)
    with pytest.raises(FileNotFoundError):
        read_warc(spark, str(tmp_path))
    write_warc(shuffled_df, str(tmp_path), FILE_BYTES, shards=3)
    assert read_archives(tmp_path) == read_archives(folder)
    with pytest.raises(FileExistsError):
        write_warc(shuffled_df, str(tmp_path))


def test_detects_corruption(spark, folder, tmp_path):
    # Both the record and the file are corrupted on purpose.
    page = warc_records.Page(1, "http://a.test/\r\nPage-ID: 2")
    payload = b"hello"
    record = warc_records.build_page_record(
        page, payload, warc_records.sha256(payload), "now", 0, None
    )
    (intact,) = warc_records.read_pages(io.BytesIO(record))
    assert (intact["page_id"], intact["url"]) == (1, "http://a.test/%0D%0APage-ID:%202")
    with pytest.raises(warc_records.CorruptArchive):
        list(warc_records.read_pages(io.BytesIO(record.replace(b"hello", b"jello"))))

    copy_dir = shutil.copytree(folder, tmp_path / "copy")
    name, content = read_archives(copy_dir).popitem()
    (copy_dir / name).write_bytes(content[:-1])
    with pytest.raises(PythonException, match="size in its manifest"):
        read_warc(spark, str(copy_dir)).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert (
        rows_of(write_warc(make_pages_df(spark, []).coalesce(1), str(tmp_path))) == []
    )
    assert rows_of(read_warc(spark, str(tmp_path))) == []
