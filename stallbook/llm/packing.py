"""Pack documents into full training windows, each with a fixed mixture of sources.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1995): in
every round a queue is credited its share of a window (its quantum), emits as many whole tokens as
its credit allows and carries the rest over as its deficit. Tokens are emitted individually, so
after r rounds a queue has emitted floor(r * quantum) tokens, capped at its total. Any task can thus
compute the schedule from any round, and the result matches a sequential run over the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    isnotnull,
    lit,
    nullifzero,
    rpad,
    struct,
)

from stallbook.llm.texts import to_spark_schema, to_utf8_bytes
from stallbook.llm.tokens import encoder_for, slice_by_offsets
from stallbook.operators.running import with_preceding_aggregates
from stallbook.session import settings, ship_package, stored

# Fixed-point scale: the number of credit units per token.
CREDIT_UNITS = 1 << 16
# By default, sources with less than this fraction of all tokens share a single queue.
_MIN_SOURCE_SHARE = 1 / 64
_DOCUMENT_BATCH_SIZE = 1000
# Keep Arrow batches small: the JVM and the Python worker hold several off-heap copies of each.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(8 << 20)}

_PLACEMENT_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "length": pa.int64(),
        "sequence_id": pa.int64(),
        "offset": pa.int64(),
        "ids": pa.binary(),
    }
)
_PASSTHROUGH_COLUMNS = ["doc_id", "source", "doc_tokens"]


@dataclass(frozen=True)
class Schedule:
    """Deficit round-robin schedule: each queue's quantum and token count, in service order."""

    window: int
    quanta: np.ndarray
    totals: np.ndarray

    @classmethod
    def of(cls, window: int, weights: list[float], totals: list[int]) -> Schedule:
        """Build a schedule that splits each window's credit among non-empty queues by weight."""
        shares = np.array(weights, float) * (np.array(totals) > 0)
        cumulative_credit = np.round(
            shares.cumsum() / (shares.sum() or 1) * window * CREDIT_UNITS
        )
        quanta = np.maximum(np.diff(cumulative_credit, prepend=0), 1).astype(np.int64)
        return cls(window, quanta, np.array(totals, np.int64))

    def sent(self, queue: np.ndarray | int, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has emitted after the given number of rounds."""
        quantum = self.quanta[queue]
        total = self.totals[queue]
        rounds = np.minimum(rounds, total * CREDIT_UNITS // quantum + 1)
        return np.minimum(rounds * quantum // CREDIT_UNITS, total)

    def round_of(self, queue: np.ndarray, token_idx: np.ndarray) -> np.ndarray:
        """Return the zero-based round in which a queue emits the token at `token_idx`."""
        return ((token_idx + 1) * CREDIT_UNITS - 1) // self.quanta[queue]

    def pieces(
        self, queue: np.ndarray, queue_offset: np.ndarray, n_tokens: np.ndarray
    ) -> tuple:
        """Split documents into pieces, given each document's token offset in its `queue`.

        Returns, for each piece in document order, its document index, its start offset in that
        document, its length, and its global position across all windows.
        """
        last_token = queue_offset + n_tokens - 1
        doc_idx, rounds = _expand_ranges(
            self.round_of(queue, queue_offset), self.round_of(queue, last_token)
        )
        queue = queue[doc_idx]
        local_start = np.maximum(self.sent(queue, rounds), queue_offset[doc_idx])
        local_end = np.minimum(self.sent(queue, rounds + 1), last_token[doc_idx] + 1)
        other_tokens = sum(
            self.sent(other_queue, rounds + (other_queue < queue))
            * (other_queue != queue)
            for other_queue in range(len(self.quanta))
        )
        start = local_start + other_tokens
        end = local_end + other_tokens

        # A queue whose quantum is less than one token emits nothing in some rounds.
        first_window = start // self.window
        last_window = np.where(end > start, (end - 1) // self.window, first_window - 1)
        span_idx, windows = _expand_ranges(first_window, last_window)
        position = np.maximum(start[span_idx], windows * self.window)
        length = np.minimum(end[span_idx], (windows + 1) * self.window) - position
        return (
            doc_idx[span_idx],
            position - other_tokens[span_idx] - queue_offset[doc_idx[span_idx]],
            length,
            position,
        )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    window: int = 1024,
    mixture: Mapping[str, float] | None = None,
    other_weight: float | None = None,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize (`doc_id`, `text`, `source`) rows and pack them into windows of `window` tokens.

    Returns one row per piece, with the document's doc_id, source and `doc_tokens`, the piece's
    `start` and `length` in the document, its `sequence_id` and `offset`, and its token `ids` as
    little-endian 32-bit integers. Each document ends with `eos_id`, each token belongs to exactly
    one piece, and all windows but the last are full.

    `mixture` maps sources to weights. Unlisted and null sources share one extra queue weighted by
    `other_weight`, which defaults to the smallest weight in the mixture. When a queue is exhausted,
    the others keep their relative proportions. Without a mixture, every window follows the source
    distribution of the corpus.

    A null text yields only `eos_id`. Each queue is ordered by id (nulls first), then by content
    hash. Duplicate rows are all packed. Other columns are ignored, and empty input returns no rows.
    """
    explicit_weights = [
        *(mixture or {}).values(),
        *([] if other_weight is None else [other_weight]),
    ]
    if window < 1 or min(explicit_weights, default=1) <= 0:
        raise ValueError("The window and all weights must be positive")
    encoded, dtype = _tokenize_documents(documents, tokenizer_file, eos_id)
    token_counts = encoded.groupBy("source").agg(F.sum("doc_tokens").alias("tokens"))
    weights = mixture or _proportional_mixture(token_counts)
    sources = sorted(weights, key=lambda source: (-weights[source], source))
    queue = _queue_index(sources).alias("queue")

    tokens_by_queue = dict(token_counts.groupBy(queue).sum("tokens").collect())
    totals = [
        tokens_by_queue.get(queue_idx, 0) for queue_idx in range(len(sources) + 1)
    ]
    fallback_weight = (other_weight or min(explicit_weights)) if mixture else totals[-1]
    schedule = Schedule.of(
        window, [*(weights[source] for source in sources), fallback_weight], totals
    )

    queued = encoded.select(queue, "doc_id", "content", "row", "doc_tokens")
    queue_offsets = with_preceding_aggregates(
        queued, ["queue"], ["doc_id", "content", "row"], {"ahead": "doc_tokens"}
    )
    joined = encoded.join(queue_offsets.select("row", "queue", "ahead"), "row")
    output_schema = encoded.select(_PASSTHROUGH_COLUMNS).schema
    for field in to_spark_schema(_PLACEMENT_SCHEMA):
        output_schema.add(field)
    return joined.mapInArrow(
        partial(_split_into_pieces, schedule=schedule, dtype=dtype), output_schema
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into (sequence_id, n_tokens, ids), with `ids` padded to the full window."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    token_ids = aggregate(
        sorted_pieces, lit(b""), lambda acc, piece: concat(acc, piece.ids)
    )
    padding = lit(pad_id.to_bytes(4, "little"))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        rpad(token_ids, 4 * window, padding).alias("ids"),
    )


def _tokenize_documents(
    documents: DataFrame, tokenizer_file: str, eos_id: int
) -> tuple[DataFrame, np.dtype]:
    """Tokenize the documents, materialising the result so that each text is encoded only once."""
    spark = documents.sparkSession
    ship_package(spark)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    dtype = encoder_for(tokenizer_json.value).dtype

    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return encoder_for(tokenizer_json.value).encode(texts)

    ids = concat(encode(to_utf8_bytes()), lit(np.array(eos_id, dtype).tobytes())).alias(
        "ids"
    )
    encoded = documents.select("doc_id", "source", ids).selectExpr(
        "*",
        f"length(ids) div {dtype.itemsize} AS doc_tokens",
        "xxhash64(source, ids) AS content",
        "monotonically_increasing_id() AS row",
    )
    with settings(spark, _SMALL_BATCH_CONF):
        return stored(encoded, "tokens"), dtype


def _proportional_mixture(token_counts: DataFrame) -> dict[str, int]:
    min_tokens = (token_counts.agg(F.sum("tokens")).first()[0] or 0) * _MIN_SOURCE_SHARE
    return dict(
        token_counts.filter(
            isnotnull("source") & (col("tokens") >= min_tokens)
        ).collect()
    )


def _queue_index(sources: list[str]) -> Column:
    position = array_position(lit(sources).cast("array<string>"), col("source"))
    return coalesce(nullifzero(position) - 1, lit(len(sources)))


def _split_into_pieces(
    batches: Iterable[pa.RecordBatch], schedule: Schedule, dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk_start in range(0, len(batch), _DOCUMENT_BATCH_SIZE):
            chunk = batch.slice(chunk_start, _DOCUMENT_BATCH_SIZE)
            schedule_args = (
                chunk[name].to_numpy() for name in ("queue", "ahead", "doc_tokens")
            )
            doc_idx, start, length, position = schedule.pieces(*schedule_args)
            ids = np.frombuffer(b"".join(chunk["ids"].to_pylist()), dtype).astype("<u4")
            id_slices = slice_by_offsets(ids, 4 * np.append(0, length.cumsum())).cast(
                pa.binary()
            )
            placement = [
                start,
                length,
                *np.divmod(position, schedule.window),
                id_slices,
            ]
            passthrough = chunk.select(_PASSTHROUGH_COLUMNS).take(doc_idx).columns
            yield pa.record_batch(
                [*passthrough, *placement],
                [*_PASSTHROUGH_COLUMNS, *_PLACEMENT_SCHEMA.names],
            )


def _expand_ranges(
    first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand inclusive ranges into parallel arrays of range indexes and values."""
    counts = last - first + 1
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) - (counts.cumsum() - counts - first)[range_idx],
    )
