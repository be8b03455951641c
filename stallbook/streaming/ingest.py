"""Streaming ingestion of raw CSV records into typed tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stallbook.plans.staging import QUARANTINE, reject_malformed, store_records
from stallbook.schema import FEEDS, REASON, Field, Table
from stallbook.session import run_concurrently
from stallbook.sources.csv import feed_records
from stallbook.sources.store import Store
from stallbook.streaming import sink

FILE_RECORD_COUNTS = Table(
    "file_account",
    (
        Field("feed"),
        Field("file_name"),
        *(
            Field(name, "bigint")
            for name in ("records", "ragged", "unparsable", "typed")
        ),
    ),
    key=("feed", "file_name"),
)


def start_csv_ingest(
    records: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream of landing-table records to one typed table per feed, or to the quarantine.

    Field length and key validation are left to staging. `file_account` tracks record counts per
    file.
    """
    return sink.start(
        records, location, [*FEEDS, QUARANTINE, FILE_RECORD_COUNTS], _ingest, interval
    )


def _ingest(store: Store, records: DataFrame) -> None:
    def load_feed(feed: Table) -> None:
        store_records(store, feed, reject_malformed(feed_records(records, feed)))

    previous_snapshot = store.at()
    known_feeds_sql = ", ".join(f"'{feed.name}'" for feed in FEEDS)
    # Filters are not pushed down to a micro-batch's files, so cache it to avoid a scan per feed.
    records.persist()
    try:
        data_records = records.filter("record_no <> 1")
        feed_rows = (
            data_records.selectExpr(f"if(feed IN ({known_feeds_sql}), feed, NULL)")
            .distinct()
            .collect()
        )
        batch_feeds = {name for (name,) in feed_rows}
        run_concurrently(
            store.spark,
            [partial(load_feed, feed) for feed in FEEDS if feed.name in batch_feeds],
        )
        if None in batch_feeds:
            unknown = data_records.filter(
                f"feed NOT IN ({known_feeds_sql})"
            ).selectExpr("*", f"'ragged' AS {REASON}")
            store.append(QUARANTINE.name, unknown.select(*QUARANTINE.columns))
        deltas = _count_record_outcomes(
            records, store.read(QUARANTINE.name, since=previous_snapshot)
        )
        store.replace(
            FILE_RECORD_COUNTS.name,
            sink.add_to_stored_totals(store, FILE_RECORD_COUNTS, deltas),
        )
    finally:
        records.unpersist()


def _count_record_outcomes(records: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Count every non-header record as typed, then reclassify quarantined records by reason."""
    increment = "if(record_no = 1, 0L, 1L)"
    received = records.selectExpr(
        *FILE_RECORD_COUNTS.key, increment, "0L", "0L", increment
    )
    adjustments = quarantined.selectExpr(
        *FILE_RECORD_COUNTS.key,
        "0L",
        f"if({REASON} = 'ragged', 1L, 0L)",
        f"if({REASON} = 'unparsable', 1L, 0L)",
        "-1L",
    )
    return received.toDF(*FILE_RECORD_COUNTS.columns).union(adjustments)
