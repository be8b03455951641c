import random
from collections import Counter, defaultdict
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallbook.llm import anchors, bwt
from stallbook.llm.substring_dedup import remove_duplicate_substrings
from stallbook.llm.texts import merge_spans
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose
from tests.support import sorted_rows

STRINGS = st.lists(
    st.lists(st.sampled_from(b"ab\x00\xff"), max_size=40).map(bytes), min_size=1
)


def brute_force(texts, size):
    """Return the maximal spans of each text covered by windows that occur more than once."""
    windows = [
        [text[i : i + size] for i in range(len(text) - size + 1)] for text in texts
    ]
    counts = Counter(window for text_windows in windows for window in text_windows)
    return [
        merge_spans(
            (i, i + size) for i, window in enumerate(text_windows) if counts[window] > 1
        )
        for text_windows in windows
    ]


def assert_matches_brute_force(spark, rows, size, **limits):
    texts = [(row[1] or "").encode() for row in rows]
    expected = []
    for row, text, spans in zip(rows, texts, brute_force(texts, size)):
        removed_offsets = {
            offset for start, end in spans for offset in range(start, end)
        }
        kept_bytes = bytes(
            byte for offset, byte in enumerate(text) if offset not in removed_offsets
        )
        expected.append((row[0], len(text), spans, kept_bytes))
    actual = remove_duplicate_substrings(
        documents(spark, rows), size, **limits
    ).collect()
    assert sorted_rows(actual) == sorted_rows(expected)


def test_merges_adjacent_and_overlapping_spans():
    assert merge_spans([(5, 7), (0, 2), (2, 3), (5, 6), (8, 9)]) == [
        (0, 3),
        (5, 7),
        (8, 9),
    ]


@given(STRINGS)
@settings(deadline=None)
def test_suffix_array_matches_naive_sort(strings):
    text = bwt.encode_symbols(strings)
    assert bwt.build_suffix_array(text).tolist() == sorted(
        range(len(text)), key=lambda i: list(text[i:])
    )


@given(st.lists(STRINGS, min_size=1, max_size=3), st.integers(1, 12))
@settings(deadline=None)
def test_bwt_merge_returns_global_suffix_order_and_lcp_array(shards, depth):
    transforms, suffixes = [], []
    for strings in shards:
        text = bwt.encode_symbols(strings)
        suffix_array = bwt.build_suffix_array(text)
        shard_suffixes = [
            string[i : i + depth] for string in strings for i in range(len(string) + 1)
        ]
        transforms.append(text[suffix_array - 1])
        suffixes += [shard_suffixes[start] for start in suffix_array]
    order, lcp = bwt.merge(transforms, depth)
    merged = [suffixes[row] for row in order]
    assert merged == sorted(suffixes)
    assert lcp[1:-1].tolist() == [
        len(commonprefix(pair)) for pair in zip(merged, merged[1:])
    ]


@given(STRINGS, st.integers(1, 9), st.integers(1, 4))
@settings(deadline=None)
def test_repeated_intervals_match_brute_force(strings, size, shards):
    intervals = defaultdict(list)
    for index, start, end in bwt.find_repeated_intervals(
        strings, size, shards
    ).tolist():
        intervals[index].append((start, end))
    assert [merge_spans(intervals[n]) for n in range(len(strings))] == brute_force(
        strings, size
    )


@pytest.mark.parametrize("reach", [1, 5, 12])
def test_equal_windows_share_an_anchor_across_slices(reach):
    text = bytes(random.Random(1).choices(b"ab", k=70_000)) + b"abc" * 50
    segments = anchors.segments(text, 12, reach)
    starts, anchor_by_window = [], {}
    for anchor, start, end, may_repeat in segments.tolist():
        windows = [text[i : i + 12] for i in range(start, end - 11)]
        starts += range(start, end - 11)
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert may_repeat or len(set(windows)) == len(windows)
    assert starts == list(range(len(text) - 11))
    assert np.size(anchors.segments(b"short", 12, reach)) == 0


def test_substring_dedup_matches_brute_force(spark):
    rng = random.Random(2)
    passage = prose(rng, 120)
    threshold_text = "".join(rng.choices("QRSTUVWXYZ", k=400))
    rows = [(n, f"{prose(rng, 90)} {passage} {prose(rng, n)}") for n in range(6)]
    rows += [
        (10, f"1{threshold_text}2"),
        (11, f"3{threshold_text}4"),
        (12, f"5{threshold_text[::-1][:399]}6"),
        (13, f"7{threshold_text[::-1][:399]}8"),
        # These two rows would match the passage only if matches could span document boundaries.
        (14, passage[:300]),
        (15, passage[300:600]),
        (16, "la " * 134 + "l"),
        (17, "z" * 400),
        (18, "y" * 401),
        (19, prose(rng, 12_000) + passage),
        *[(20, prose(rng, 100))] * 2,
        (21, prose(rng, 200)),
    ]
    assert_matches_brute_force(spark, rows + EDGE_CASE_ROWS, 400)


def test_splitting_oversized_anchor_groups_preserves_results(spark):
    rng = random.Random(3)
    shared_text = prose(rng, 3)
    rows = [(n, f"{prose(rng, 2)}{shared_text}{prose(rng, 2)}") for n in range(150)]
    assert_matches_brute_force(spark, rows, 20, max_anchor_bytes=300)


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_minimum_duplicate_length_is_measured_in_bytes_not_words(spark):
    rng = random.Random(11)
    short, long = (
        " ".join(rng.choices("abcdefgh", k=201))[:size] for size in (399, 400)
    )
    texts = [f"<{short}>", f"[{short}]", f"<{long}>", f"[{long}]", prose(rng, 300)]
    deduped_df = remove_duplicate_substrings(
        documents(spark, list(enumerate(texts)))
    ).orderBy("doc_id")
    assert [row.kept.decode() for row in deduped_df.collect()] == [
        *texts[:2],
        "<>",
        "[]",
        texts[4],
    ]
