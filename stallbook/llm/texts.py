"""Shared helpers for byte-level text processing, spans and sampling labelled documents."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")
Span = tuple[int, int]

SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

_ROW_BATCH_SIZE = 256
_WORD_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()


def to_utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column).cast("binary"), lit(b""))


def split_words(text: bytes) -> list[bytes]:
    """Split text into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_WORD_TRANSLATION_TABLE).split()


def word_spans(text: bytes) -> list[Span]:
    """Return the byte span of each word produced by `split_words`."""
    return [
        word.span()
        for word in re.finditer(rb"[^ ]+", text.translate(_WORD_TRANSLATION_TABLE))
    ]


def to_spark_schema(fields: pa.Schema | pa.StructType) -> StructType:
    return from_arrow_schema(pa.schema(list(fields)))


def iter_rows(batches: Iterable[pa.RecordBatch], *columns: str) -> Iterator[tuple]:
    """Yield `columns` as row tuples, converting only a small chunk to Python objects at a time."""
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            chunk = batch.slice(start, _ROW_BATCH_SIZE)
            yield from zip(*(chunk[name].to_pylist() for name in columns))


def batched(
    items: Iterable[T], size_fn: Callable[[T], float], target_size: float
) -> Iterator[list[T]]:
    """Batch consecutive items, yielding a batch once its size reaches or exceeds `target_size`."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def merge_spans(spans: Iterable[Span]) -> list[Span]:
    """Merge overlapping or adjacent half-open spans and return them sorted."""
    merged: list[Span] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def without(text: bytes, spans: list[Span]) -> bytes:
    """Remove `spans` from `text`. The spans must be sorted and non-overlapping."""
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return (doc_id, text, label) for at most `max_examples` ids from `labels` (doc_id, label).

    Ids are sampled by hash, so the result does not depend on partitioning. The bounded sample is
    broadcast to avoid shuffling the texts. Null ids and labels other than 0 and 1 are ignored; an
    id with conflicting labels is labelled 1.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.max("label").cast("int").alias("label")
    )
    sampled_labels = deduped_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return documents.select("doc_id", to_utf8_bytes().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )


def deterministic_sample(examples: DataFrame, max_examples: int) -> DataFrame:
    """Return up to `max_examples` distinct rows in deterministic hash order."""
    columns = examples.columns
    return examples.distinct().orderBy(xxhash64(*columns), *columns).limit(max_examples)
