"""Join helpers for skewed keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    broadcast,
    desc,
    explode,
    expr,
    xxhash64,
)

_HOT_PER_PARTITION = 2
_SAMPLE_SHARE = 0.01
# Sampled key counts below this threshold may be sampling noise.
_TELLING_COUNT = 10
_MIN_SALTS = 32
_BROADCAST_ROWS = 500_000
_FILTER_WORDS = 500_000


def find_hot_keys(
    rows: DataFrame,
    *keys: str | Sequence[str],
    prepare: Callable[[DataFrame], DataFrame] = lambda sample: sample,
) -> list[int]:
    """Return hashes of the values of any of `keys` that would each fill half a shuffle partition.

    Each key has at most twice as many hot values as there are partitions. Counts are estimated from
    a sample; they affect only how rows are partitioned, never the join result. Use `prepare` to
    derive expensive keys on the sample only.
    """
    max_hot_keys = _HOT_PER_PARTITION * _num_shuffle_partitions(rows) * len(keys)
    hashes = explode(array(*(xxhash64(*_key_columns(key)) for key in keys))).alias(
        "hash"
    )
    counts = (
        prepare(rows.sample(_SAMPLE_SHARE, seed=0))
        .select(hashes)
        .rollup("hash")
        .count()
    )
    # The first row is the rollup's grand total.
    top = counts.orderBy(desc("count"), asc_nulls_first("hash")).take(max_hot_keys + 1)
    return [
        value
        for value, count in top[1:]
        if count >= max(top[0][1] / max_hot_keys, _TELLING_COUNT)
    ]


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether a materialised table is small enough to broadcast. Triggers a count."""
    return rows.count() <= _BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialised table and add a broadcast hint if it is small enough."""
    return broadcast(df) if is_broadcastable(df) else df


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, *key: str) -> DataFrame:
    """Return the rows of a large table whose key occurs in a materialised batch.

    The keys of a small batch are broadcast, so the table is scanned but not shuffled.
    """
    batch_keys = batch.select(*key).distinct()
    batch_keys = broadcast(batch_keys) if is_broadcastable(batch) else batch_keys
    return table.join(batch_keys, list(key), "left_semi").select(*table.columns)


def prefilter_by_batch_keys(table: DataFrame, batch: DataFrame, *key: str) -> DataFrame:
    """Prefilter `table` with a Bloom filter of the keys in `batch`, without shuffling `table`.

    False positives are possible, so follow this with a join on the actual keys. Each batch key sets
    three bits in one of a fixed number of 64-bit words, which bounds the broadcast regardless of
    batch size. A larger batch only raises the false positive rate.
    """
    # Equal values of different types hash differently.
    if table.select(*key).dtypes != batch.select(*key).dtypes:
        return table
    key_hash = f"xxhash64({', '.join(key)})"
    word_index = f"pmod({key_hash}, {_FILTER_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {n}) & 63))" for n in (46, 52, 58)
    )
    bloom = batch.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    might_contain = expr(f"{word_index} = _word AND (({mask}) & ~_bits) = 0")
    return table.join(broadcast(bloom), might_contain, "left_semi")


def is_hot(key: Sequence[str], hot: Sequence[int]) -> str:
    """Return a SQL predicate matching keys whose hash is in `hot` (see `find_hot_keys`)."""
    return f"xxhash64({', '.join(key)}) IN ({', '.join(f'{value}L' for value in hot)})"


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str | Sequence[str],
    hot: Sequence[int],
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting `hot` keys to spread their left rows across tasks.

    Right rows are replicated only for hot keys. Adaptive query execution handles any remaining
    skew and decides whether to broadcast a small right side.
    """
    key = _key_columns(key)
    if not hot:
        return left.join(right, key, how)
    num_salts = max(_num_shuffle_partitions(left), _MIN_SALTS)
    is_hot_key = is_hot(key, hot)
    # Salts are deterministic across task retries. The partition id also spreads exact duplicates.
    salt = f"pmod(hash(*, spark_partition_id()), {num_salts})"
    salted = left.selectExpr("*", f"if({is_hot_key}, {salt}, 0) AS _salt")
    replicated = right.selectExpr(
        "*", f"explode(sequence(0, if({is_hot_key}, {num_salts - 1}, 0))) AS _salt"
    )
    return salted.join(replicated, [*key, "_salt"], how).drop("_salt")


def null_safe_filter_join(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Run a null-safe semi or anti join on all columns of `keys`."""
    renamed_keys = keys.toDF(*(f"_wanted_{name}" for name in keys.columns))
    condition = " AND ".join(f"{name} <=> _wanted_{name}" for name in keys.columns)
    return rows.join(renamed_keys, expr(condition), how)


def _num_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _key_columns(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)
