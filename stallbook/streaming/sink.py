"""Streaming sink that writes each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stallbook.functions.measures import sum_totals
from stallbook.schema import Table
from stallbook.sources.store import Store


def start(
    stream: DataFrame,
    location: str,
    tables: Sequence[Table],
    process_batch: Callable[[Store, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume a stream that writes to the `tables` at `location` using `process_batch`.

    A batch's changes are committed together with its batch ID, so a batch that Spark replays after
    a crash is detected and skipped. With a trigger `interval` such as '1 minute' the stream keeps
    running; without one it stops after processing all available data. Small files written by the
    batches are compacted by a separate job, `compact_tables`.
    """
    spark = stream.sparkSession
    initial_store = Store(spark, location)
    if not initial_store.version:
        initial_store.create(*tables)
        initial_store.publish(last_batch=-1)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(spark, location)
        if batch_id > store.notes["last_batch"]:
            process_batch(store, batch_df)
            store.publish(last_batch=batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(commit_batch)
        .option("checkpointLocation", f"{initial_store.root}/_checkpoint")
        .trigger(**trigger)
        .start()
    )


def add_to_stored_totals(store: Store, table: Table, deltas: DataFrame) -> DataFrame:
    """Return the stored totals of a small table with `deltas` added per key."""
    combined = store.read(table.name).select(*deltas.columns).union(deltas)
    measures = [name for name in deltas.columns if name not in table.key]
    return combined.groupBy(*table.key).agg(*sum_totals(combined, *measures))
