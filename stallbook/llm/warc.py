"""Read and write pages as sharded, byte-for-byte reproducible WARC archives.

Pages are range-partitioned and sorted by id and then by content hash, so even a skewed id is spread
across shards. One task writes each range, rolling over to a new file when the next record would
exceed the compressed size limit. A file is renamed to its final path only when complete, and is
visible to readers only once the manifest lists it. Retries are idempotent: a retried task writes
the same bytes under the same names.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import math
import uuid
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    lit,
    sha2,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from stallbook.llm import warc_records
from stallbook.llm.texts import to_utf8_bytes
from stallbook.llm.warc_records import CorruptArchive, Page
from stallbook.operators.joins import find_hot_keys, salted_join
from stallbook.session import ship_package, stored
from stallbook.sources import files

_MANIFEST_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "records": pa.int64(),
        "bytes": pa.int64(),
        "sha256": pa.string(),
        "first_page_id": pa.int64(),
        "last_page_id": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "file": pa.string(),
    }
)
_SORT_KEY_DTYPE = np.dtype([("page_id", np.int64), ("content", np.int64)])
_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 50
_BATCH_BYTES = 4 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    file_bytes: int = 1_000_000_000,
    shards: int | None = None,
    min_revisit_bytes: int = 100,
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row to `folder` and return the manifest.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: pages with the smallest id
    become response records and the rest become revisit records. A file exceeds `file_bytes` only if
    a single record does. `shards` defaults to roughly the square root of the total size in
    megabytes. `date` is the capture timestamp.

    Null html is written as an empty payload, and a null URL or id reads back as null. Pages without
    an id sort first and are always responses. Duplicate rows each get a record with a unique record
    id. Spaces and control characters in URLs are percent-encoded. Other columns are ignored, and
    empty input produces an empty manifest. Raises `FileExistsError` if `folder` holds a committed
    archive; an uncommitted write is completed.
    """
    spark = pages.sparkSession
    ship_package(spark)
    folder = files.qualify_path(spark, folder)
    if _committed_manifest_path(spark, folder):
        raise FileExistsError(f"{folder} already holds an archive")
    pages = pages.select(
        col("page_id").cast("long"), "url", to_utf8_bytes("html").alias("payload")
    )
    pages = pages.withColumn("content", xxhash64("payload"))
    with_digests = pages.withColumns(
        {"digest": sha2("payload", 256), "size": length("payload")}
    )
    digest_index = stored(with_digests.drop("payload"), "page-digests")
    # Revisit markers sort just before their pages, so payloads are shuffled only once.
    revisit_markers = _find_revisits(
        digest_index.where(col("size") >= min_revisit_bytes)
    )
    bounds = _range_bounds(digest_index, shards)
    sorted_pages = (
        pages.unionByName(revisit_markers, allowMissingColumns=True)
        .withColumn("shard", _shard_index(bounds))
        .repartitionById(len(bounds) + 1, "shard")
        .sortWithinPartitions("page_id", "content", "payload", "url")
    )
    writer = partial(_write_shards, folder=folder, file_bytes=file_bytes, date=date)
    manifest = sorted_pages.mapInArrow(writer, from_arrow_schema(_MANIFEST_SCHEMA))
    attempt_dir = f"_manifest-{uuid.uuid4().hex}"
    manifest.write.parquet(f"{folder}/{attempt_dir}/files")
    files.create_text(spark, f"{folder}/_COMMITTED", attempt_dir)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the record count, size, SHA-256 and page id range of each committed file."""
    manifest_path = _committed_manifest_path(spark, folder)
    if not manifest_path:
        raise FileNotFoundError(f"No archive has been committed in {folder}")
    return spark.read.schema(from_arrow_schema(_MANIFEST_SCHEMA)).parquet(manifest_path)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read page records from the files in the manifest, failing on a size or digest mismatch.

    A revisit has a null `payload`, but carries the length and digest of the page it `refers_to`.
    """
    ship_package(spark)
    manifest = read_manifest(spark, folder).select("file", "bytes")
    reader = partial(_read_files, folder=files.qualify_path(spark, folder))
    return manifest.repartition(manifest.count() or 1).mapInArrow(
        reader, from_arrow_schema(_RECORD_SCHEMA)
    )


def _committed_manifest_path(spark: SparkSession, folder: str) -> str | None:
    marker_path = f"{folder}/_COMMITTED"
    if not files.exists(spark, marker_path):
        return None
    return f"{folder}/{files.read_text(spark, marker_path)}/files"


def _find_revisits(digest_index: DataFrame) -> DataFrame:
    """Return (page_id, content, digest, original) for pages duplicating a lower id's payload."""
    digest_index = digest_index.where("page_id IS NOT NULL")
    originals = digest_index.groupBy("digest").agg(
        F.min(struct("page_id", "url")).alias("original"), F.count("*").alias("copies")
    )
    duplicates = salted_join(
        digest_index,
        originals.where("copies > 1"),
        "digest",
        find_hot_keys(digest_index, "digest"),
    )
    revisits = duplicates.where("page_id > original.page_id")
    return revisits.select("page_id", "content", "digest", "original")


def _sort_key() -> list[Column]:
    """Return the archive sort key as two non-null columns: page id and content hash."""
    return [coalesce("page_id", lit(-(2**63))), col("content")]


def _range_bounds(digest_index: DataFrame, shards: int | None) -> list[tuple[int, int]]:
    """Compute range partition boundaries that give shards of roughly equal size in bytes.

    Spark's range partitioner samples differently on each run. This uses a deterministic hash-based
    sample, weighted by page size.
    """
    weight = col("size") + _HEADER_BYTES
    shards = (
        shards
        or math.isqrt((digest_index.agg(F.sum(weight)).first()[0] or 0) >> 20) + 1
    )
    sample_priority = shiftrightunsigned(xxhash64(*_sort_key()), 1) / weight
    sample = digest_index.orderBy(sample_priority, *_sort_key()).select(*_sort_key())
    keys = sorted(map(tuple, sample.take(shards * _SAMPLES_PER_SHARD)))
    return (
        sorted({keys[len(keys) * i // shards] for i in range(1, shards)})
        if keys
        else []
    )


def _shard_index(bounds: list[tuple[int, int]]) -> Column:
    boundary_keys = np.array(bounds, _SORT_KEY_DTYPE)

    @arrow_udf("int")
    def find_shard(page_ids: pa.Array, content_hashes: pa.Array) -> pa.Array:
        keys = np.rec.fromarrays(
            [page_ids.to_numpy(), content_hashes.to_numpy()], _SORT_KEY_DTYPE
        )
        return pa.array(np.searchsorted(boundary_keys, keys), pa.int32())

    return find_shard(*_sort_key())


def _write_shards(
    batches: Iterable[pa.RecordBatch], folder: str, file_bytes: int, date: str
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(folder)
    fs.create_dir(root)
    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        members = _iter_gzip_members(shard_rows, date)
        page_id, member = next(members)
        for file_index in count():
            filename = f"pages-{shard:05d}-{file_index:05d}.warc.gz"
            warcinfo = _gzip_record(warc_records.build_warcinfo_record(filename, date))
            entry = {"file": filename, "records": 0, "first_page_id": page_id}
            digest = hashlib.sha256(warcinfo)
            temp_path = f"{root}/.{filename}.{uuid.uuid4().hex}.open"
            with fs.open_output_stream(
                temp_path, None, buffer_size=_BATCH_BYTES
            ) as out:
                out.write(warcinfo)
                while member and (
                    not entry["records"] or out.tell() + len(member) <= file_bytes
                ):
                    out.write(member)
                    digest.update(member)
                    entry.update(records=entry["records"] + 1, last_page_id=page_id)
                    page_id, member = next(members, (None, None))
                entry.update(bytes=out.tell(), sha256=digest.hexdigest())
            fs.move(temp_path, f"{root}/{filename}")
            yield pa.RecordBatch.from_pylist([entry], _MANIFEST_SCHEMA)
            if not member:
                break


def _iter_gzip_members(
    rows: Iterable[dict], date: str
) -> Iterator[tuple[int | None, bytes]]:
    """Yield each page's id and record, as a separate gzip member so readers can seek to it."""
    for (page_id, _), page_rows in groupby(rows, itemgetter("page_id", "content")):
        originals, occurrences = {}, Counter()
        for row in page_rows:
            if row["original"]:
                originals[row["digest"]] = Page(**row["original"])
                continue
            page = Page(page_id, row["url"])
            digest = warc_records.sha256(row["payload"])
            record = warc_records.build_page_record(
                page,
                row["payload"],
                digest,
                date,
                occurrences[digest],
                originals.get(digest),
            )
            occurrences[digest] += 1
            yield page_id, _gzip_record(record)


def _gzip_record(record: bytes) -> bytes:
    """Gzip a record. The header has no timestamp, so the output is deterministic."""
    compressor = zlib.compressobj(wbits=31)
    return compressor.compress(record) + compressor.flush()


def _read_files(
    batches: Iterable[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_filesystem(folder)
    for entry in (row for batch in batches for row in batch.to_pylist()):
        path = f"{root}/{entry['file']}"
        if fs.get_file_info(path).size != entry["bytes"]:
            raise CorruptArchive(f"{path} does not have the size in its manifest")
        buffer, buffered_bytes = [], 0
        with fs.open_input_stream(path, None, buffer_size=_BATCH_BYTES) as stream:
            for page in warc_records.read_pages(
                io.BufferedReader(gzip.GzipFile(fileobj=stream))
            ):
                buffer.append(page | {"file": entry["file"]})
                buffered_bytes += page["payload_bytes"] + _HEADER_BYTES
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    """Convert a Hadoop URI to a PyArrow filesystem and path."""
    scheme, _, rest = folder.partition(":")
    if scheme == "file":
        return LocalFileSystem(), "/" + rest.lstrip("/")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")
