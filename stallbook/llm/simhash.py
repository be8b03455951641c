"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and exact Hamming search.

The top levels of a vantage-point tree, built from a sample, partition the distinct fingerprints
into shards. Each fingerprint is indexed in one shard and also queries other shards whose boundary
is within its search radius. Each task builds a subtree over a shard's indexed points and runs all
queries routed to it. The sample only affects partitioning; no matching pair is ever missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    isnull,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from stallbook.llm import vantage
from stallbook.llm.texts import batched, iter_rows, to_spark_schema, to_utf8_bytes
from stallbook.operators.graph import connected_components
from stallbook.operators.joins import broadcast_if_small, find_hot_keys, salted_join
from stallbook.session import ship_package, stored

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_MIN_SHARDS, _SAMPLES_PER_SHARD = 16, 100
_LEAF_SIZE = 48
_QUERY_BATCH_SIZE = _LINKS_AT_ONCE = 1 << 19

# Fingerprints are shuffled in packed blocks of a few thousand per row, with one slack byte each.
_ROUTED_BLOCK_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "free_band": pa.int32(),
        "visiting": pa.bool_(),
        "prints": pa.binary(),
        "slack": pa.binary(),
    }
)
_EDGE_SCHEMA = pa.schema({"a": pa.int64(), "b": pa.int64()})


def simhash(text: bytes, shingle_words: int = 4) -> int:
    """Compute a 64-bit SimHash by bitwise majority vote over the XXH64 hashes of a text's shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than `shingle_words`
    words is a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(0, np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 4_000_000,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a signed long) and the group's `component_id` for each row.

    Fingerprints match if their Hamming distance is at most `max_distance`. Each group is a
    connected component, identified by its smallest id. A task holds at most about `shard_size`
    fingerprints.

    Null and empty texts have fingerprint zero and are matched normally. Duplicate rows each get a
    result. Null ids sort last, so `component_id` is null only if every id in the group is null.
    Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(documents, shingle_words)
    groups = _with_representatives(fingerprints, max_distance, shard_size)
    return groups.selectExpr("doc_id", "fingerprint", "leader.doc_id AS component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    shard_size: int = 4_000_000,
) -> DataFrame:
    """Keep exactly one row per group, choosing the smallest id and preserving all columns."""
    rows = _compute_fingerprints(
        documents, shingle_words, struct("*").alias("document")
    )
    groups = _with_representatives(rows.drop("document"), max_distance, shard_size)
    duplicates = stored(groups.filter("row <> leader.row").select("row"), "near-copies")
    return rows.join(broadcast_if_small(duplicates), "row", "left_anti").select(
        "document.*"
    )


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all pairs within `max_distance`.

    Every matching pair is found, but each task emits at most one edge per matched fingerprint.
    """
    if not 0 <= max_distance <= 64:
        raise ValueError("max_distance must be from 0 to 64")
    spark = fingerprints.sparkSession
    ship_package(spark)
    distinct = stored(fingerprints.select("fingerprint").distinct(), "fingerprints")
    target_shards = max(distinct.count() // shard_size + 1, _MIN_SHARDS)
    sample = distinct.orderBy(xxhash64("fingerprint")).limit(
        target_shards * _SAMPLES_PER_SHARD
    )
    points = sample.toArrow()["fingerprint"].to_numpy().view(np.uint64)
    partitioner = _TreePartitioner(points, len(points) // target_shards + 1)
    route = partial(
        _route_to_shards,
        atlas=spark.sparkContext.broadcast(partitioner),
        max_distance=max_distance,
    )
    return (
        distinct.mapInArrow(route, to_spark_schema(_ROUTED_BLOCK_SCHEMA))
        .repartitionById(partitioner.shards, "shard")
        .sortWithinPartitions("shard", "visiting")
        .mapInArrow(
            partial(_build_spanning_forest, max_distance=max_distance),
            to_spark_schema(_EDGE_SCHEMA),
        )
    )


class _TreePartitioner:
    """Partition by the top levels of the tree, salting oversized leaves across several shards."""

    def __init__(self, sample: np.ndarray, samples_per_shard: int):
        self.tree = vantage.build_tree(sample, samples_per_shard)
        self.shards_of: dict[vantage.Leaf, range] = {}
        self.shards = 0
        for leaf in vantage.get_leaves(self.tree):
            first_shard = self.shards
            self.shards += max(len(leaf.points) - 1, 0) // samples_per_shard + 1
            self.shards_of[leaf] = range(first_shard, self.shards)

    def homes(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the shard that owns each fingerprint. The input must be sorted and distinct."""
        shard_ids = np.empty(len(fingerprints), np.int64)
        for leaf, points, _ in vantage.reach(
            self.tree, fingerprints, np.zeros(len(fingerprints), np.int8)
        ):
            shards = self.shards_of[leaf]
            # Salt modulo a large prime so that every bit contributes, even in a tight cluster.
            shard_ids[np.searchsorted(fingerprints, points)] = (
                shards.start + points % 1_000_003 % len(shards)
            )
        return shard_ids


def _compute_fingerprints(
    documents: DataFrame, shingle_words: int, *extra_columns: Column
) -> DataFrame:
    ship_package(documents.sparkSession)

    @arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        hashes = (simhash(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.fromiter(hashes, np.uint64).view(np.int64))

    row_id = monotonically_increasing_id().alias("row")
    fingerprints = documents.select(
        "doc_id",
        row_id,
        simhash_udf(to_utf8_bytes()).alias("fingerprint"),
        *extra_columns,
    )
    return stored(fingerprints, "fingerprinted")


def _with_representatives(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Add each group's representative, as `leader`, to rows of (doc_id, row, fingerprint)."""
    components = connected_components(
        find_spanning_edges(fingerprints, max_distance, shard_size)
    )
    joined = salted_join(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        "fingerprint",
        find_hot_keys(fingerprints, "fingerprint"),
        "left",
    )
    members = stored(
        joined.withColumn("component", coalesce("component", "fingerprint")), "groups"
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "row")
    representatives = members.groupBy("component").agg(F.min(sort_key).alias("leader"))
    return salted_join(
        members, representatives, "component", find_hot_keys(members, "component")
    )


def _route_to_shards(
    batches: Iterable[pa.RecordBatch],
    atlas: Broadcast[_TreePartitioner],
    max_distance: int,
) -> Iterator[pa.RecordBatch]:
    """Route each fingerprint to its own shard and to higher-numbered shards within its radius.

    Pairs with lower-numbered shards are covered by the queries those shards send.
    """
    for batch in batches:
        fingerprints = np.sort(batch["fingerprint"].to_numpy().view(np.uint64))
        shard_ids = atlas.value.homes(fingerprints)
        radius = np.full(len(fingerprints), max_distance, np.int8)
        blocks = []
        for leaf, candidates, slack in vantage.reach(
            atlas.value.tree, fingerprints, radius
        ):
            owner_shards = shard_ids[np.searchsorted(fingerprints, candidates)]
            for shard in atlas.value.shards_of[leaf]:
                blocks += [
                    (
                        shard,
                        leaf.free_band,
                        is_query,
                        candidates[mask].tobytes(),
                        slack[mask].tobytes(),
                    )
                    for is_query, mask in (
                        (False, owner_shards == shard),
                        (True, owner_shards <= shard),
                    )
                    if mask.any()
                ]
        yield pa.record_batch(list(map(list, zip(*blocks))), _ROUTED_BLOCK_SCHEMA)


def _build_spanning_forest(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    pairs = _search_shards(
        iter_rows(batches, *_ROUTED_BLOCK_SCHEMA.names), max_distance
    )
    forest = np.empty((2, 0), np.uint64)
    for pair_batch in batched(pairs, lambda edges: edges.shape[1], _LINKS_AT_ONCE):
        forest = _to_star_edges(np.hstack([forest, *pair_batch]))
    yield pa.record_batch(list(forest.view(np.int64)), _EDGE_SCHEMA)


def _search_shards(blocks: Iterable[tuple], max_distance: int) -> Iterator[np.ndarray]:
    """Yield matching pairs per shard, holding its index in memory and streaming the queries."""
    for (_, free_band), shard_blocks in groupby(blocks, itemgetter(0, 1)):
        tree = vantage.Leaf(np.empty(0, np.uint64), free_band)
        for is_query, group in groupby(shard_blocks, itemgetter(2)):
            payloads = (block[3:] for block in group)
            if not is_query:
                points = np.frombuffer(
                    b"".join(fingerprints for fingerprints, _ in payloads), np.uint64
                )
                tree = vantage.build_tree(points, _LEAF_SIZE, free_band)
                continue
            for query_batch in batched(
                payloads, lambda payload: len(payload[1]), _QUERY_BATCH_SIZE
            ):
                fingerprints, slack = map(b"".join, zip(*query_batch))
                queries = np.frombuffer(fingerprints, np.uint64), np.frombuffer(
                    slack, np.int8
                )
                yield from vantage.find_close_pairs(tree, *queries, max_distance)


def _to_star_edges(pairs: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root fingerprint to the smallest in its connected component."""
    nodes, edges = np.unique(pairs[:, pairs[0] != pairs[1]], return_inverse=True)
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(0), edges.min(0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = roots != np.arange(len(nodes))
    return np.stack([nodes[is_child], nodes[roots[is_child]]])
