"""Detect and remove benchmark contamination in training documents.

The benchmark items' words are compiled into a suffix automaton, which is broadcast. Each document
is scanned once, and a match counts when it is long enough or covers enough of its item.

Words are runs of digits, letters a-z and non-ASCII characters, after lower-casing A-Z.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, struct

from stallbook.llm.automaton import ROOT, SuffixAutomaton
from stallbook.llm.texts import (
    SPANS_TYPE,
    Span,
    batched,
    merge_spans,
    to_spark_schema,
    to_utf8_bytes,
    without,
    word_spans,
    split_words,
)
from stallbook.session import ship_package, stored

BenchmarkItem = tuple[str | None, bytes]

_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "spans": SPANS_TYPE,
        "items": pa.list_(pa.string()),
        "remainder": pa.binary(),
    }
)


class ItemIndex:
    """Index of item n-grams, where n is `min_words` or `min_coverage` of the item if smaller."""

    def __init__(
        self, items: Sequence[BenchmarkItem], min_words: int, min_coverage: float
    ):
        tokenized = [
            (item_id, words) for item_id, text in items if (words := split_words(text))
        ]
        self._automaton = automaton = SuffixAutomaton(words for _, words in tokenized)
        # State -> n-gram size -> ids of the items with an n-gram at that state.
        self._windows: dict[int, dict[int, set]] = defaultdict(dict)
        min_size = min_words
        for item_id, words in tokenized:
            size = min(min_words, math.ceil(min_coverage * len(words)))
            min_size = min(min_size, size)
            for state, length in automaton.matches(words, size):
                if length == size:
                    self._windows[state].setdefault(size, set()).add(item_id)
        # State -> nearest state on its suffix link path that has an n-gram, or the root if none.
        self._nearest = nearest = [ROOT] * len(automaton.links)
        for state in sorted(range(1, len(nearest)), key=automaton.longest.__getitem__):
            nearest[state] = (
                state if state in self._windows else nearest[automaton.links[state]]
            )
        self._long_enough = re.compile(b"\x01{%d,}" % min_size)

    def search(self, words: list[bytes]) -> tuple[list[Span], set[str | None]]:
        """Return the spans of indexed n-grams in `words` and the ids of the matching items."""
        automaton = self._automaton
        nearest = self._nearest
        spans, matched = [], set()
        # An out-of-vocabulary word resets the automaton, so only scan the runs between such words.
        in_vocabulary = bytes(map(automaton.moves[ROOT].__contains__, words))
        for run in self._long_enough.finditer(in_vocabulary):
            matches = automaton.matches(words[run.start() : run.end()])
            for end, (state, length) in enumerate(matches, run.start() + 1):
                while (state := nearest[state]) != ROOT:
                    for size in self._windows[state]:
                        if size <= length:
                            spans.append((end - size, end))
                            matched.add((state, size))
                    state = automaton.links[state]
        return spans, set().union(
            *(self._windows[state][size] for state, size in matched)
        )


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = 10,
    min_coverage: float = 1.0,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Add an `overlap` column describing each text's matches in `benchmark` (item_id, text).

    A word is a hit if it is part of an n-gram shared with an item, where n is `min_words` or
    `min_coverage` of the item's word count, whichever is smaller. `overlap` contains `n_words`,
    `n_hit`, the merged hit `spans` as word offsets, the sorted string ids of the matched `items`,
    and the `remainder` of the text with those spans removed (null if there are no hits).

    Items are broadcast in blocks of `block_bytes`, each using about 60 times that much worker
    memory. Each additional block costs another scan of the documents.

    A null text has no words, and an item without words matches nothing. An item with a null id
    produces hits but is not listed; a duplicate id is listed once. Rows are evaluated
    independently, including duplicates. Other columns pass through, but an existing `overlap`
    column is replaced. Either input may be empty.
    """
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "min_words must be positive, and min_coverage above 0 and at most 1"
        )
    spark = documents.sparkSession
    ship_package(spark)
    items = benchmark.select(
        col("item_id").cast("string"), to_utf8_bytes()
    ).toLocalIterator()
    blocks = batched(
        ((i, bytes(text)) for i, text in items),
        lambda item: len(item[1]) + 1,
        block_bytes,
    )

    def build_overlap_column(
        block: list[BenchmarkItem], *prior_hit_cols: str
    ) -> Column:
        return _make_overlap_udf(spark, ItemIndex(block, min_words, min_coverage))(
            to_utf8_bytes(), *prior_hit_cols
        )

    nested = documents.drop("overlap").select(struct("*").alias("document"), "text")
    # Salt the join key so that heavily duplicated texts do not skew the join below.
    keyed = nested.selectExpr(
        "*", "sha2(text, 256) AS digest", "hash(document.doc_id) AS salt"
    )
    block, hits = next(blocks, []), None
    for next_block in blocks:
        block_hits = keyed.select(
            "digest", "salt", build_overlap_column(block).alias("found")
        )
        block_hits = block_hits.select("digest", "salt", "found.spans", "found.items")
        block_hits = block_hits.filter("size(spans) > 0")
        hits = stored(
            (hits.union(block_hits) if hits else block_hits).distinct(),
            "benchmark-hits",
        )
        block = next_block
    if hits is None:
        return nested.select("document.*", build_overlap_column(block).alias("overlap"))
    prior_hits = hits.groupBy("digest", "salt").agg(
        expr("collect_list((spans, items)) AS earlier")
    )
    joined = keyed.join(prior_hits, ["digest", "salt"], "left")
    return joined.select(
        "document.*", build_overlap_column(block, "earlier").alias("overlap")
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    max_hit_share: float = 0.5,
    length_column: str | None = None,
    **overlap_options: float,
) -> DataFrame:
    """Remove the spans reported by `find_overlaps` from each document's `text`.

    A document is dropped if more than `max_hit_share` of its words are hits. Spans are computed on
    the input; the cleaned text is not rescanned. If `length_column` exists, it is updated with the
    character count of each modified text. Rows without hits (including null texts) and all other
    columns are unchanged.
    """
    nested = documents.select(struct("*").alias("document"), "doc_id", "text")
    overlaps = find_overlaps(nested, benchmark, **overlap_options)
    remainder = col("overlap.remainder").cast("string")
    document = col("document")
    cleaned = document.withField("text", coalesce(remainder, "text"))
    if length_column in documents.columns:
        length = F.length(remainder).cast(documents.schema[length_column].dataType)
        cleaned = cleaned.withField(
            length_column, coalesce(length, document[length_column])
        )
    return (
        overlaps.filter(col("overlap.n_hit") <= max_hit_share * col("overlap.n_words"))
        .select(cleaned.alias("document"))
        .select("document.*")
    )


def _make_overlap_udf(spark: SparkSession, index: ItemIndex):
    """Build an overlap UDF that takes the text column and, optionally, hits from prior blocks."""
    broadcast_index = spark.sparkContext.broadcast(index)

    @arrow_udf(to_spark_schema(_OVERLAP_TYPE))
    def scan(*columns: pa.Array) -> pa.Array:
        rows = ([value.as_py() for value in row] for row in zip(*columns))
        return pa.array(
            [_compute_overlap(broadcast_index.value, *row) for row in rows],
            _OVERLAP_TYPE,
        )

    # Prevent Spark from inlining the UDF into a downstream filter and evaluating it twice.
    return scan.asNondeterministic()


def _compute_overlap(
    index: ItemIndex, text: bytes, prior_hits: list[dict] | None = None
) -> tuple:
    words = split_words(text)
    spans, item_ids = index.search(words)
    for hit in prior_hits or ():
        spans += [(span["start"], span["end"]) for span in hit["spans"]]
        item_ids.update(hit["items"])
    if not spans:
        return len(words), 0, [], [], None
    spans = merge_spans(spans)
    offsets = word_spans(text)
    remainder = without(
        text, [(offsets[start][0], offsets[end - 1][1]) for start, end in spans]
    )
    n_hit = sum(end - start for start, end in spans)
    return len(words), n_hit, spans, sorted(item_ids - {None}), remainder
