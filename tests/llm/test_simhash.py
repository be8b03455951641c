import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from stallbook.llm import vantage
from stallbook.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
    find_spanning_edges,
)
from tests.llm.corpora import EDGE_CASE_ROWS, documents, prose
from tests.support import reference_components, sorted_rows, rows_of


def reference_simhash(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def make_fingerprints(seed):
    """Generate random fingerprints, near-duplicate chains and a dense cluster (1/3 of the total)."""
    rng = random.Random(seed)

    def flip_bits(value, count, high_bits=64):
        return value ^ sum(
            1 << bit for bit in rng.sample(range(64 - high_bits, 64), count)
        )

    fingerprints = [rng.getrandbits(64) for _ in range(300)]
    for _ in range(500):
        fingerprints.append(flip_bits(rng.choice(fingerprints), rng.randint(1, 6)))
    fingerprints += [
        flip_bits(fingerprints[0], rng.randint(1, 7), high_bits=24) for _ in range(400)
    ]
    return sorted(set(fingerprints))


def close(fingerprints, max_distance):
    return {
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (a ^ b).bit_count() <= max_distance
    }


@pytest.mark.parametrize(
    "text",
    ["", "One", "a b c", "a b c d e", "ÄB\x0b Ab\x1c\xa0x\ty z w", "to be " * 40_000],
)
def test_simhash_matches_reference(text):
    assert simhash(text.encode()) == reference_simhash(text)


@pytest.mark.parametrize("limit", [0, 4, 7])
def test_vp_tree_finds_all_pairs_within_distance(limit):
    fingerprints = make_fingerprints(1)
    points = np.array(fingerprints, np.uint64)
    slack = np.full(len(points), limit, np.int8)
    pairs = np.hstack(
        list(
            vantage.find_close_pairs(
                vantage.build_tree(points, 4), points, slack, limit
            )
        )
    )
    assert {(a, b) for a, b in pairs.T.tolist() if a < b} == close(fingerprints, limit)


def test_distance_bounds_prune_most_of_a_large_tree():
    points = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    visited = vantage.reach(
        vantage.build_tree(points, 8), points[:100], np.full(100, 4, np.int8)
    )
    assert sum(
        len(leaf.points) * len(queries) for leaf, queries, _ in visited
    ) < 0.06 * 100 * len(points)


def test_spanning_edges_preserve_components_across_shards(spark):
    fingerprints = make_fingerprints(2)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(value,) for value in signed], "fingerprint long")
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_spanning_edges(df, 4, shard_size=60).collect()
    ]
    assert reference_components(edges) == reference_components(close(fingerprints, 4))
    assert len(edges) < len(close(fingerprints, 4))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    rows = [(doc_id, prose(rng, 700)) for doc_id in range(100, 110)]
    rows += [
        (doc_id, f"{rows[doc_id % 4][1].title()} {doc_id}") for doc_id in range(20)
    ]
    return [*rows, (200, prose(rng, 40_000)), *EDGE_CASE_ROWS]


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = [reference_simhash(row[1]) for row in rows]
    groups = reference_components(
        [(value, value) for value in fingerprints] + list(close(fingerprints, 4))
    )
    group_ids = {}
    for group in groups:
        ids = [
            row[0]
            for row, value in zip(rows, fingerprints)
            if value in group and row[0] is not None
        ]
        group_ids[group] = min(ids, default=None)
    assert len(groups) < len(set(fingerprints))
    return fingerprints, group_ids


def test_groups_match_brute_force(spark, rows, expected):
    fingerprints, group_ids = expected
    group_by_fingerprint = {
        value: group_id for group, group_id in group_ids.items() for value in group
    }
    actual = near_duplicate_groups(documents(spark, rows)).collect()
    assert sorted_rows(
        (i, value % 2**64, group_id) for i, value, group_id in actual
    ) == sorted_rows(
        (row[0], value, group_by_fingerprint[value])
        for row, value in zip(rows, fingerprints)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark, rows, expected):
    deduped_df = drop_near_duplicates(documents(spark, rows))
    assert deduped_df.columns == documents(spark, rows).columns
    assert rows_of(deduped_df, "doc_id", "row") == sorted_rows(
        (i, "row") for i in expected[1].values()
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
