"""Running aggregates over groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, spark_partition_id

from stallbook.session import checkpoint


def with_preceding_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, str],
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add running aggregates over the preceding rows in each group, excluding the current row.

    `sums` and `maxima` map output columns to input columns. For a group's first row, sums are 0 and
    maxima are null. `order` is ascending and must be unique within a group. `group` may be empty,
    and its columns must not be null.

    A plain window would sort a whole group in one task. Instead, rows are evenly range-partitioned,
    aggregated per partition, and combined with the group's totals from earlier partitions.
    """
    maxima = maxima or {}
    aggregates = {name: F.sum for name in sums} | {name: F.max for name in maxima}
    inputs = {**sums, **maxima}
    frame = (Window.unboundedPreceding, -1)

    # Spark samples to pick range boundaries, so checkpoint to fix them before reading twice.
    partitioned = checkpoint(
        df.repartitionByRange(*group, *order).withColumn("_slice", spark_partition_id())
    )
    partition_totals = partitioned.groupBy("_slice", *group).agg(
        *(aggregate(inputs[name]).alias(name) for name, aggregate in aggregates.items())
    )
    partition_window = Window.partitionBy(*group).orderBy("_slice").rowsBetween(*frame)
    offsets = partition_totals.select(
        "_slice",
        *group,
        count("*").over(partition_window).alias("_cuts"),
        *(
            aggregate(name).over(partition_window).alias(f"_carried_{name}")
            for name, aggregate in aggregates.items()
        ),
    ).filter("_cuts > 0")

    row_window = (
        Window.partitionBy("_slice", *group).orderBy(*order).rowsBetween(*frame)
    )
    local_totals = partitioned.withColumns(
        {
            name: aggregate(inputs[name]).over(row_window)
            for name, aggregate in aggregates.items()
        }
    )
    # Only one group can span each boundary, so there are fewer offset rows than partitions.
    return local_totals.join(broadcast(offsets), ["_slice", *group], "left").selectExpr(
        *df.columns,
        *(
            f"coalesce({name}, 0) + coalesce(_carried_{name}, 0) AS {name}"
            for name in sums
        ),
        *(f"greatest({name}, _carried_{name}) AS {name}" for name in maxima),
    )
