"""Exact substring deduplication: remove long byte sequences that occur more than once in a corpus.

A single task cannot index the whole corpus, so the work is partitioned by content. Texts are split
into segments such that equal windows share an anchor (`anchors`). Segments are then shuffled by
anchor, and each task merges their Burrows-Wheeler transforms (`bwt`). Three optimizations bound
that work without missing any duplicates:

- A segment with a unique anchor cannot contain a duplicate, so it is never extracted.
- Identical segments are deduplicated before the shuffle. All their bytes count as duplicates.
- If an anchor's segments are too large for one task, they are split again with finer anchors.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_set,
    concat,
    isnotnull,
    length,
    lit,
    sha2,
    struct,
    substring,
    unhex,
    when,
)

from stallbook.llm import anchors, bwt
from stallbook.llm.texts import (
    SPANS_TYPE,
    batched,
    merge_spans,
    iter_rows,
    to_spark_schema,
    to_utf8_bytes,
    without,
)
from stallbook.operators.joins import broadcast_if_small, find_hot_keys, salted_join
from stallbook.session import ship_package, stored

_LONG, _BYTES = pa.int64(), pa.binary()
_SEGMENT_BOUNDS_SCHEMA = pa.schema(
    {"key": _BYTES, "anchor": _LONG, "start": _LONG, "end": _LONG, "weight": _LONG}
)
_SEGMENT_SCHEMA = pa.schema(
    {"key": _BYTES, "origin": _LONG, "anchor": _LONG, "data": _BYTES, "copies": _LONG}
)
_REPEAT_SCHEMA = pa.schema({"key": _BYTES, "start": _LONG, "end": _LONG})
_CLEANED_TYPE = pa.struct({"spans": SPANS_TYPE, "kept": _BYTES})

# Anchor groups are batched until they reach this many bytes, small enough to fit in CPU cache.
_MERGE_BYTES = 1 << 18
_REFINEMENT_FACTOR = 8


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 400, max_anchor_bytes: int = 1 << 21
) -> DataFrame:
    """Return doc_id, n_bytes, the merged removed `spans` (start, end) and `kept` bytes per row.

    A byte is removed if it lies in a `min_bytes`-long substring that also occurs elsewhere, in the
    same text or another. All occurrences are removed, including overlapping ones, and matching uses
    the original input. A span may split a multi-byte character. `max_anchor_bytes` bounds task
    memory, at roughly 100 times its value, and never affects the result.

    Null texts are treated as empty, and texts shorter than `min_bytes` are unchanged. Duplicate
    rows match each other, so all their bytes are removed. Ids may be null or duplicated, other
    columns are ignored, and empty input returns no rows.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    ship_package(documents.sparkSession)
    key_bytes = concat(to_utf8_bytes("label"), lit(b"\0"), "data")
    texts = documents.select(
        "doc_id",
        col("doc_id").cast("string").alias("label"),
        to_utf8_bytes().alias("data"),
    ).select("doc_id", "data", _digest(key_bytes).alias("key"))
    reach = min(2 * min_bytes // 3 + 1, anchors.MAX_REACH)
    weighted_texts = texts.selectExpr("key", "data", "1L AS copies")
    duplicate_spans = _find_duplicate_spans(
        weighted_texts, min_bytes, reach, max_anchor_bytes
    )
    spans_by_text = duplicate_spans.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("found")
    )

    @arrow_udf(to_spark_schema(_CLEANED_TYPE))
    def remove_spans_udf(data: pa.Array, found: pa.Array) -> pa.Array:
        return pa.array(
            map(_remove_duplicate_spans, data.to_pylist(), found.to_pylist()),
            _CLEANED_TYPE,
        )

    # Only texts with duplicate spans need to be serialized to the Python worker.
    cleaned = remove_spans_udf(when(isnotnull("found"), col("data")), "found")
    return (
        texts.join(spans_by_text, "key", "left")
        .withColumn("cleaned", cleaned)
        .selectExpr(
            "doc_id",
            "bigint(length(data)) AS n_bytes",
            "cleaned.spans",
            "coalesce(cleaned.kept, data) AS kept",
        )
    )


def _find_duplicate_spans(
    texts: DataFrame, min_bytes: int, reach: int, max_anchor_bytes: int
) -> DataFrame:
    """Return spans (key, start, end) of the duplicate substrings in `texts` (key, data, copies)."""
    segments = stored(_shared_segments(texts, min_bytes, reach), "segments")
    grouped = segments.groupBy("anchor", "data", col("segment").alias("key"))
    distinct = stored(grouped.agg(F.sum("copies").alias("copies")), "distinct-segments")

    anchor_sizes = distinct.groupBy("anchor").agg(F.sum(length("data")).alias("bytes"))
    # When reach is 1, an anchor hashes a whole window, so its segments are already deduplicated.
    is_oversized = (col("bytes") > max_anchor_bytes) & lit(reach > 1)
    hot_anchors = broadcast_if_small(
        stored(anchor_sizes.filter(is_oversized).select("anchor"), "crowded-anchors")
    )
    spans = (
        distinct.join(hot_anchors, "anchor", "left_anti")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_search_segments, min_bytes=min_bytes),
            to_spark_schema(_REPEAT_SCHEMA),
        )
    )
    if not hot_anchors.isEmpty():
        hot_segments = distinct.join(hot_anchors, "anchor", "left_semi").select(
            "key", "data", "copies"
        )
        spans = spans.union(
            _find_duplicate_spans(
                hot_segments,
                min_bytes,
                reach // _REFINEMENT_FACTOR or 1,
                max_anchor_bytes,
            )
        )

    occurrences = segments.select("key", "origin", "segment")
    segment_spans = stored(spans, "repeats").withColumnRenamed("key", "segment")
    return salted_join(
        occurrences, segment_spans, "segment", find_hot_keys(occurrences, "segment")
    ).selectExpr("key", "origin + start AS start", "origin + end AS end")


def _shared_segments(texts: DataFrame, min_bytes: int, reach: int) -> DataFrame:
    """Extract the segments whose anchor occurs more than once, with their digest in `segment`."""
    raw_bounds = texts.mapInArrow(
        partial(_find_segment_bounds, min_bytes=min_bytes, reach=reach),
        to_spark_schema(_SEGMENT_BOUNDS_SCHEMA),
    )
    bounds = stored(raw_bounds, "cuts")
    shared_anchors = (
        bounds.groupBy("anchor").agg(F.sum("weight").alias("total")).filter("total > 1")
    )
    bounds_by_text = (
        salted_join(bounds, shared_anchors, "anchor", find_hot_keys(bounds, "anchor"))
        .groupBy("key")
        .agg(collect_set(array("anchor", "start", "end")).alias("cuts"))
    )
    segments = texts.join(bounds_by_text, "key").mapInArrow(
        _extract_segments, to_spark_schema(_SEGMENT_SCHEMA)
    )
    return segments.withColumn("segment", _digest(col("data")))


def _digest(data: Column) -> Column:
    return unhex(substring(sha2(data, 256), 1, 32))


def _find_segment_bounds(
    batches: Iterable[pa.RecordBatch], min_bytes: int, reach: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bounds = [
            anchors.segments(data.as_py(), min_bytes, reach) for data in batch["data"]
        ]
        row_indices = np.repeat(np.arange(len(bounds)), list(map(len, bounds)))
        anchor, start, end, is_repeated = np.concatenate(bounds).T
        weight = batch["copies"].to_numpy()[row_indices] + is_repeated
        yield pa.record_batch(
            [batch["key"].take(row_indices), anchor, start, end, weight],
            _SEGMENT_BOUNDS_SCHEMA,
        )


def _extract_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segments = (
        (key, start, anchor, data[start:end], copies)
        for key, data, copies, bounds in iter_rows(
            batches, "key", "data", "copies", "cuts"
        )
        for anchor, start, end in sorted(bounds, key=itemgetter(1))
    )
    for rows in batched(segments, lambda row: len(row[3]), 16 * _MERGE_BYTES):
        yield pa.record_batch(list(map(list, zip(*rows))), _SEGMENT_SCHEMA)


def _search_segments(
    batches: Iterable[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans within segments. The input must be sorted by anchor."""
    rows = iter_rows(batches, "anchor", "key", "data", "copies")
    anchor_groups = (
        [row[1:] for row in group] for _, group in groupby(rows, itemgetter(0))
    )
    for group_batch in batched(anchor_groups, _estimate_search_bytes, _MERGE_BYTES):
        segments = [segment for group in group_batch for segment in group]
        spans = [(key, 0, len(data)) for key, data, copies in segments if copies > 1]
        if candidates := [
            segment
            for group in group_batch
            if _needs_search(group)
            for segment in group
        ]:
            keys, strings, copies = zip(*candidates)
            for index, start, end in bwt.find_repeated_intervals(
                strings, min_bytes
            ).tolist():
                if copies[index] == 1:
                    spans.append((keys[index], start, end))
        if spans:
            yield pa.record_batch(list(map(list, zip(*spans))), _REPEAT_SCHEMA)


def _needs_search(family: list[tuple[bytes, bytes, int]]) -> bool:
    return any(copies == 1 for _, _, copies in family)


def _estimate_search_bytes(family: list[tuple[bytes, bytes, int]]) -> float:
    """Estimate an anchor group's cost. Groups that need no index count 1%, as they use memory."""
    return sum(len(data) for _, data, _ in family) / (
        1 if _needs_search(family) else 100
    )


def _remove_duplicate_spans(
    data: bytes | None, found: list[dict] | None
) -> tuple[list, bytes | None]:
    if data is None:
        return [], None
    spans = merge_spans((span["start"], span["end"]) for span in found)
    return spans, without(data, spans)
