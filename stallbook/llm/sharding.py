"""Balanced, stable assignment of rows to shards using Maglev consistent hashing.

Each shard has a preference list over the slots of a prime-sized lookup table, derived from its name
(Eisenbud et al., "Maglev", 2016). Filling the table round-robin balances the shards to within one
slot, and fixed preferences mean that adding or removing a shard moves few rows between the others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit, pmod, xxhash64

# Capped because the lookup table is broadcast. This size balances 10,000 shards to within 1%.
MAX_SLOTS = 1_000_003


def build_slot_table(
    shards: Sequence[str] | Mapping[str, float], slots: int
) -> list[str]:
    """Build the slot-to-shard lookup table. Pass a mapping to allocate in proportion to weights.

    The order in which the shards are listed does not matter.
    """
    weights = (
        dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1.0)
    )
    if not weights or min(weights.values()) <= 0:
        raise ValueError("Give at least one shard, and only positive weights")
    if not len(weights) <= slots <= MAX_SLOTS or not _is_prime(slots):
        raise ValueError(f"slots must be a prime from {len(weights)} to {MAX_SLOTS}")

    max_weight = max(weights.values())
    preferences = {name: _preferences(name, slots) for name in sorted(weights)}
    credit = dict.fromkeys(weights, 0.0)
    shard_by_slot: dict[int, str] = {}
    while len(shard_by_slot) < slots:
        for name, candidates in preferences.items():
            credit[name] += weights[name]
            if credit[name] >= max_weight and len(shard_by_slot) < slots:
                credit[name] -= max_weight
                shard_by_slot[
                    next(slot for slot in candidates if slot not in shard_by_slot)
                ] = name
    return [shard_by_slot[slot] for slot in range(slots)]


def assign_shards(
    df: DataFrame,
    shards: Sequence[str] | Mapping[str, float],
    key: str = "doc_id",
    slots: int = 65_537,
) -> DataFrame:
    """Add `slot` and `shard` columns by hashing `key`, using a broadcast join to avoid a shuffle.

    Equal keys map to the same shard, and null is treated like any other key. Existing `slot` and
    `shard` columns are replaced, other columns pass through, and empty input returns no rows.
    """
    slot_table = pa.table(
        {
            "slot": pa.array(range(slots), pa.int32()),
            "shard": build_slot_table(shards, slots),
        }
    )
    with_slot = df.withColumn("slot", pmod(xxhash64(key), lit(slots)).cast("int"))
    with_slot = with_slot.drop("shard")
    lookup = broadcast(df.sparkSession.createDataFrame(slot_table))
    return with_slot.join(lookup, with_slot["slot"] == lookup["slot"]).drop(
        lookup["slot"]
    )


def write_shards(assigned: DataFrame, folder: str) -> None:
    """Write assigned rows as Parquet partitioned by shard, splitting large shards across tasks."""
    assigned.drop("slot").hint("rebalance", "shard").write.parquet(
        folder, partitionBy="shard"
    )


def _preferences(name: str, slots: int) -> Iterator[int]:
    """Return a shard's permutation of the slots. `slots` is prime, so any step visits them all."""
    offset = xxhash.xxh64_intdigest(name.encode(), 0) % slots
    step = xxhash.xxh64_intdigest(name.encode(), 1) % (slots - 1) + 1
    return ((offset + i * step) % slots for i in range(slots))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )
