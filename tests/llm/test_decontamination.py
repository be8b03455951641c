import math
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm.automaton import SuffixAutomaton
from stallbook.llm.decontamination import ItemIndex, decontaminate, find_overlaps
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose
from tests.support import final_plan, sorted_rows, rows_of

BENCHMARK_SCHEMA = "item_id long, text string"
LETTERS = st.text("abc", max_size=14)


def tokenize(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(text, items, min_words=10, min_coverage=1.0):
    """Return the positions of matched words in `text` and the IDs of matched benchmark items."""
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        size = min(min_words, math.ceil(min_coverage * len(item_words)))
        ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for start in range(len(words) - size + 1):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                matched_ids.add(item_id)
    return hit_positions, matched_ids


@given(st.lists(LETTERS, max_size=5), st.text("abcd", max_size=30), st.integers(1, 20))
@settings(deadline=None)
def test_automaton_tracks_longest_match(sequences, stream, limit):
    expected = [
        max(
            n
            for n in range(min(end, limit) + 1)
            if stream[end - n : end] in "|".join(sequences)
        )
        for end in range(1, len(stream) + 1)
    ]
    automaton = SuffixAutomaton(sequences)
    assert [length for _, length in automaton.matches(stream, limit)] == expected
    assert len(automaton.links) <= 2 * sum(map(len, sequences)) + 1


@given(
    st.lists(LETTERS, max_size=5),
    st.text("abcd", max_size=40),
    st.integers(1, 6),
    st.sampled_from([0.3, 0.5, 1.0]),
)
@settings(deadline=None, max_examples=300)
def test_index_matches_ngrams_by_length_or_coverage(
    sequences, stream, min_words, min_coverage
):
    items = [(str(item_id), " ".join(item)) for item_id, item in enumerate(sequences)]
    index = ItemIndex(
        [(i, text.encode()) for i, text in items], min_words, min_coverage
    )
    spans, matched_ids = index.search([letter.encode() for letter in stream])
    hit_positions = {position for start, end in spans for position in range(start, end)}
    assert (hit_positions, matched_ids) == brute_force(
        " ".join(stream), items, min_words, min_coverage
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_overlaps_match_brute_force_for_any_block_size(spark, block_bytes):
    rng = random.Random(4)
    items = [(item_id, prose(rng, 25)) for item_id in (2, 10, 7, 7)]
    items += [
        (30, "Same ROW"),
        (31, None),
        (32, "?!"),
        (None, "without an"),
        (33, items[0][1]),
    ]
    first_words = tokenize(items[0][1])
    second_words = tokenize(items[1][1])
    rows = [
        (1, f"{prose(rng, 30)} {items[0][1]} {'--'.join(second_words[3:13]).title()}"),
        (2, " ".join(first_words[:9] + ["broken"] + first_words[10:19])),
        (3, f"{prose(rng, 20_000)} {items[2][1]} {items[3][1]}"),
        (4, prose(rng, 50)),
        *EDGE_CASE_ROWS,
    ]
    expected = []
    for doc_id, text, *_ in rows:
        hit_positions, matched_ids = brute_force(text, items)
        expected.append(
            (
                doc_id,
                len(tokenize(text)),
                len(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA).coalesce(1)
    overlaps = find_overlaps(documents(spark, rows), benchmark, block_bytes=block_bytes)
    columns = ("doc_id", "overlap.n_words", "overlap.n_hit", "overlap.items")
    assert rows_of(overlaps, *columns) == sorted_rows(expected)


def test_removes_matched_spans_and_drops_heavily_contaminated_documents(spark):
    benchmark = spark.createDataFrame(
        [(1, "what is two plus two")], BENCHMARK_SCHEMA
    ).coalesce(1)
    rows = [
        (1, "Ünd then they asked: WHAT is two, plus two? Nobody knew it at all."),
        (2, "So what is two plus two"),
        (3, "what is two plus three"),
        (4, None),
    ]
    cleaned = decontaminate(documents(spark, rows), benchmark)
    assert cleaned.columns == documents(spark, rows).columns
    assert rows_of(cleaned, "doc_id", "text", "document") == [
        (1, "Ünd then they asked: ? Nobody knew it at all.", "document"),
        (3, "what is two plus three", "document"),
        (4, None, "document"),
    ]


def test_recomputes_length_only_for_modified_texts_and_evaluates_udf_once(spark):
    benchmark = spark.createDataFrame([(1, "two plus two")], BENCHMARK_SCHEMA).coalesce(
        1
    )
    docs = documents(spark, [(1, "é is not two plus two"), (2, "untouched"), (3, None)])
    docs_with_length = docs.selectExpr("*", "-1 AS n_chars")
    cleaned = decontaminate(docs_with_length, benchmark, length_column="n_chars")
    assert cleaned.dtypes == docs_with_length.dtypes
    assert rows_of(cleaned, "doc_id", "n_chars") == [(1, 9), (2, -1), (3, -1)]
    assert final_plan(cleaned).count("ArrowEvalPython") == 1
    assert (
        decontaminate(docs, benchmark, length_column="n_chars").columns == docs.columns
    )


def test_handles_empty_benchmark_and_corpus(spark):
    empty_benchmark = spark.createDataFrame([], BENCHMARK_SCHEMA).coalesce(1)
    assert rows_of(
        find_overlaps(documents(spark, [(1, "a b")]), empty_benchmark), "overlap.n_hit"
    ) == [(0,)]
    assert decontaminate(documents(spark, []), empty_benchmark).collect() == []
