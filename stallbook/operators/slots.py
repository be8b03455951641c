"""Join a large table on several keys while shuffling its rows only once.

Rows are assigned to partitions of bounded size (slots), one task each. Lookup tables are then
co-partitioned with them: each lookup row is replicated once to every slot that references its key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from stallbook.operators.joins import is_broadcastable, is_hot

_SLOT = "_slot"
_SLOT_ROWS = 1_000_000


def join_in_slots(
    rows: DataFrame,
    key: Sequence[str],
    parents: DataFrame,
    lookups: Sequence[DataFrame],
    size: int,
    hot: Sequence[int] = (),
    source: DataFrame | None = None,
) -> DataFrame:
    """Left join `rows` to each of `lookups` on its first column, and to `parents` on `key[0]`.

    Rows are co-partitioned with their parent, whose id must have the same type on both sides. Rows
    of a `hot` parent are partitioned by the full `key`. `size` is the larger of the row and parent
    counts. Join keys are read in a separate pass, so if `rows` only adds columns to a materialised
    table, pass that table as `source`.
    """
    num_slots = max(
        math.ceil(size / _SLOT_ROWS), rows.sparkSession.sparkContext.defaultParallelism
    )
    is_hot_key = is_hot(key[:1], hot) if hot else "false"
    parent_slot, key_slot = (
        f"int(pmod(xxhash64({', '.join(cols)}), {num_slots}))"
        for cols in (key[:1], key)
    )
    slot = f"if({is_hot_key}, {key_slot}, {parent_slot})"

    def repartition(df: DataFrame, slot_expr: str) -> DataFrame:
        return df.withColumn(_SLOT, expr(slot_expr)).repartitionById(
            num_slots, col(_SLOT)
        )

    joined = repartition(rows, slot)
    for lookup in lookups:
        join_key = lookup.columns[0]
        if is_broadcastable(lookup):
            joined = joined.join(broadcast(lookup), join_key, "left")
        else:
            grouped = (rows if source is None else source).groupBy(join_key)
            matched = lookup.join(
                grouped.agg(expr(f"collect_set({slot}) AS {_SLOT}")), join_key
            )
            # A slot receives no more lookup keys than it has rows, so they fit in a hash table.
            replicated = repartition(matched, f"explode({_SLOT})").hint("shuffle_hash")
            joined = joined.join(replicated, [join_key, _SLOT], "left")
    target_slots = (
        f"explode(if({is_hot_key}, sequence(0, {num_slots - 1}), array({parent_slot})))"
    )
    return joined.join(
        repartition(parents, target_slots).hint("merge"), [key[0], _SLOT], "left"
    ).drop(_SLOT)
