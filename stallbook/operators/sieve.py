"""Hash prefiltering: shuffle only key hashes to find the few rows that need a full shuffle.

Hashes only select candidate rows, which are then compared by value, so collisions do not affect
results. If there are too many candidate hashes to broadcast, all rows are shuffled instead. Inputs
are read more than once, so they should be materialised.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from stallbook.operators.joins import is_broadcastable
from stallbook.session import checkpoint

HASH = "_hash"

_BROADCAST_HASHES = 1_000_000


class KeyHashFilter:
    """Split rows by whether their `key_hash` is in `hashes`."""

    def __init__(self, hashes: DataFrame, key: Sequence[str]):
        self._hashes = checkpoint(hashes.select(HASH).distinct())
        self._selective = self._hashes.count() <= _BROADCAST_HASHES
        self._listed = xxhash64(*key) == col(HASH)

    def caught(self, rows: DataFrame) -> DataFrame:
        """Return rows with a matching key hash, or all rows if the hashes cannot be broadcast."""
        return self._join(rows, "left_semi") if self._selective else rows

    def passed(self, rows: DataFrame) -> DataFrame:
        """Return the rows that `caught` excludes."""
        return (
            self._join(rows, "left_anti") if self._selective else rows.filter("false")
        )

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(broadcast(self._hashes), self._listed, how)


class KeyOverlap(NamedTuple):
    """A batch split by possible key conflicts with an existing table.

    `new` holds batch rows whose keys are definitely new, `contested` the remaining batch rows, and
    `rivals` the existing rows that may conflict with them.
    """

    new: DataFrame
    contested: DataFrame
    rivals: DataFrame


def key_hash(key: Sequence[str]) -> Column:
    return xxhash64(*key).alias(HASH)


def resolve_duplicate_keys(
    rows: DataFrame, key: Sequence[str], resolve: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `resolve` to rows that may have duplicate keys and pass the rest through.

    `resolve` must handle each key independently and leave rows with a unique key unchanged.
    """
    hash_filter = KeyHashFilter(
        rows.groupBy(key_hash(key)).count().filter("count > 1"), key
    )
    return hash_filter.passed(rows).unionByName(resolve(hash_filter.caught(rows)))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate like `rows.distinct()`, without shuffling the unique rows of a large table."""
    if is_broadcastable(rows):
        return rows.distinct()
    return resolve_duplicate_keys(
        rows, rows.columns, lambda candidates: candidates.distinct()
    )


def overlap(batch: DataFrame, table: DataFrame, key: Sequence[str]) -> KeyOverlap:
    """Split off the rows of a large batch whose keys are definitely not in `table`."""
    if is_broadcastable(batch):
        return KeyOverlap(batch.filter("false"), batch, table)
    batch_hashes, table_hashes = (rows.select(key_hash(key)) for rows in (batch, table))
    hash_filter = KeyHashFilter(
        table_hashes.join(batch_hashes.distinct(), HASH, "left_semi"), key
    )
    return KeyOverlap(
        hash_filter.passed(batch), hash_filter.caught(batch), hash_filter.caught(table)
    )
