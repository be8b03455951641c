"""Vantage-point trees over 64-bit fingerprints under Hamming distance (Yianilos, 1993).

Each node partitions its points by distance to a vantage point, and the triangle inequality gives a
lower bound on the distance from a query to any point in the other subtree. Using all 64 bits would
prune very little, since almost every distance is close to 32, so each level measures distance on a
separate band of bits. Because the bands are disjoint, the lower bounds along a path are additive,
and a query is pruned as soon as their sum exceeds its search radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_BAND_BITS = 3
_BANDS = 64 // _BAND_BITS
_COMPARISON_BATCH_SIZE = 1 << 16


@dataclass(eq=False)
class Leaf:
    """Leaf node holding its points and the index of the first band not used by an ancestor."""

    points: np.ndarray
    free_band: int


@dataclass(eq=False)
class Node:
    """Internal node. `inner` holds the points within `radius` of `vantage` on the `mask` bits."""

    vantage: np.uint64
    mask: np.uint64
    radius: int
    inner: Node | Leaf
    outer: Node | Leaf


def build_tree(points: np.ndarray, leaf_size: int, free_band: int = 0) -> Node | Leaf:
    """Split unsigned `points` at median distances until leaves fit `leaf_size` or bands run out."""
    while len(points) > leaf_size and free_band < _BANDS:
        mask = np.uint64((2**_BAND_BITS - 1) << (_BAND_BITS * free_band))
        free_band += 1
        vantage = points[len(points) // 2]
        distances = np.bitwise_count((points ^ vantage) & mask)
        cumulative_counts = np.bincount(distances).cumsum()[:-1]
        if len(cumulative_counts):
            radius = int(np.abs(2 * cumulative_counts - len(points)).argmin())
            splits = points[distances <= radius], points[distances > radius]
            return Node(
                vantage,
                mask,
                radius,
                *(build_tree(s, leaf_size, free_band) for s in splits),
            )
    return Leaf(points, free_band)


def get_leaves(tree: Node | Leaf) -> list[Leaf]:
    return (
        [tree]
        if isinstance(tree, Leaf)
        else get_leaves(tree.inner) + get_leaves(tree.outer)
    )


def reach(
    tree: Node | Leaf, queries: np.ndarray, budgets: np.ndarray
) -> Iterator[tuple[Leaf, np.ndarray, np.ndarray]]:
    """Yield each reachable leaf with its unpruned queries and their remaining distance budgets.

    `budgets` holds each query's unused search radius. At 0, a query reaches only its own leaf.
    """
    if isinstance(tree, Leaf):
        yield tree, queries, budgets
        return
    margins = (
        np.bitwise_count((queries ^ tree.vantage) & tree.mask).view(np.int8)
        - tree.radius
    )
    for child, lower_bound in ((tree.inner, margins), (tree.outer, 1 - margins)):
        remaining = budgets - np.maximum(lower_bound, 0)
        active_indices = np.flatnonzero(remaining >= 0)
        if len(active_indices):
            yield from reach(child, queries[active_indices], remaining[active_indices])


def find_close_pairs(
    tree: Node | Leaf, queries: np.ndarray, budgets: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield all (query, point) pairs within `max_distance` bits in batches, one pair per column."""
    for leaf, leaf_queries, _ in reach(tree, queries, budgets):
        batch_size = _COMPARISON_BATCH_SIZE // max(len(leaf.points), 1) + 1
        for start in range(0, len(leaf_queries), batch_size):
            batch = leaf_queries[start : start + batch_size]
            matches = np.flatnonzero(
                np.bitwise_count(leaf.points[:, None] ^ batch) <= max_distance
            )
            if len(matches):
                yield np.stack(
                    [batch[matches % len(batch)], leaf.points[matches // len(batch)]]
                )
