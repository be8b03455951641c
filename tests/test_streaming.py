"""Streams are tested with out-of-order micro-batches across a restart, a crash and a compaction."""

import random
from dataclasses import replace
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stallbook.crosscheck import duckdb_sql
from stallbook.plans.build import warehouse_of
from stallbook.plans.layout import compact_tables
from stallbook.plans.staging import staged_export
from stallbook.schema import CSV_RECORDS, FEEDS, ORDER_ITEMS, ORDERS
from stallbook.session import settings
from stallbook.sources.export import export_name, export_path, stream_export
from stallbook.sources.store import Store
from stallbook.streaming import ingest, orders, sales
from tests.markets import TINY, arrow, make_df, line
from tests.support import LARGE_DATA_SETTINGS, as_text, assert_matches_sql


class StreamHarness:
    """Writes input files one at a time and runs a streaming query that loads them into a store."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.inbox = folder / "in"
        self.location = str(folder / "out")

    def send(self, table, rows):
        folder = self.inbox / f"{export_name(table)}.parquet"
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(rows, folder / f"{len(list(folder.iterdir()))}.parquet")

    def catch_up(self, start_query, *tables):
        streams = (
            stream_export(self.spark, str(self.inbox), table, 1) for table in tables
        )
        start_query(*streams, location=self.location).awaitTermination()
        return Store(self.spark, self.location)


@pytest.fixture
def arrivals(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def run_roughly(arrivals, dirty_dir, monkeypatch):
    """Stream the dirty dataset in three batches, failing the second before and after publish."""
    original_publish = Store.publish

    def make_failing_publish(fail_after_publish):
        def failing_publish(store, **notes):
            if fail_after_publish:
                original_publish(store, **notes)
            raise OSError("power cut")

        return failing_publish

    def run(start_query, *tables):
        for batch_index in range(3):
            for table in tables:
                rows = pq.read_table(export_path(dirty_dir, table))
                permutation = random.Random(table.name).sample(
                    range(len(rows)), len(rows)
                )
                arrivals.send(table, rows.take(permutation[batch_index::3]))
            for fail_after_publish in (False, True) if batch_index == 1 else ():
                with monkeypatch.context() as patch:
                    patch.setattr(
                        Store, "publish", make_failing_publish(fail_after_publish)
                    )
                    with pytest.raises(StreamingQueryException, match="power cut"):
                        arrivals.catch_up(start_query, *tables)
            store = arrivals.catch_up(start_query, *tables)
            if batch_index == 1:
                compact_tables(store, keep_versions=1)
        return store

    return run


@pytest.fixture
def assert_equals_batch(dirty_dir):
    return lambda df, query_name: assert_matches_sql(
        df, dirty_dir, duckdb_sql(query_name)
    )


def test_late_arriving_line_updates_retracts_or_restores_sale(spark, tiny, arrivals):
    start_query = partial(
        sales.start_sales, orders=make_df(spark, ORDERS, TINY[ORDERS]), dims=tiny
    )
    for product_id, price, expected in [
        ("p3", "30.00", "2017 1 1 30.00"),
        ("p3", "20.00", "2017 1 1 20.00"),
        ("p2", "-1.00", ""),
        ("p3", "10.00", ""),
        ("p1", "50.00", "2017 1 1 50.00"),
    ]:
        arrivals.send(
            ORDER_ITEMS, arrow(ORDER_ITEMS, [line("o1", 1, product_id, "s1", price)])
        )
        assert (
            as_text(arrivals.catch_up(start_query, ORDER_ITEMS).read("monthly_sales"))
            == expected
        )


def rows_shuffled_by(spark, job_group):
    """Return a job group's total shuffle write records from Spark's in-memory status store."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(
        status_store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages
    )


def test_small_batch_avoids_full_shuffle_of_orders_customers_and_sales(
    spark, tiny, arrivals
):
    ids = spark.range(20_000).selectExpr(
        "string(id) AS order_id", "string(id) AS customer_id"
    )
    orders_df = ids.selectExpr(
        "*", "TIMESTAMP_NTZ '2023-01-01' AS order_purchase_timestamp"
    )
    customers_df = ids.selectExpr(
        "customer_id", "'u' customer_unique_id", "1001 customer_zip_code_prefix"
    )
    queries = []

    def start_query(lines, location):
        queries.append(
            sales.start_sales(
                lines, orders_df, replace(tiny, dim_customer=customers_df), location
            )
        )
        return queries[-1]

    with settings(spark, LARGE_DATA_SETTINGS):
        for item_id, count in ((1, 20_000), (2, 5)):
            rows = [
                line(str(order_id), item_id, "p1", "s1", "1.00")
                for order_id in range(count)
            ]
            arrivals.send(ORDER_ITEMS, arrow(ORDER_ITEMS, rows))
            store = arrivals.catch_up(start_query, ORDER_ITEMS)
    assert as_text(store.read("monthly_sales")) == "2023 1 20005 20005.00"
    assert 0 < rows_shuffled_by(spark, queries[-1].runId) < 200


def test_csv_ingest(run_roughly, assert_equals_batch):
    store = run_roughly(ingest.start_csv_ingest, CSV_RECORDS)
    assert_equals_batch(store.read("file_account"), "file_account")
    summary = (
        store.read("file_account").toPandas().groupby("feed").sum(numeric_only=True)
    )
    assert (
        store.read("quarantine").count()
        == summary.ragged.sum() + summary.unparsable.sum()
    )
    for feed in FEEDS:
        assert store.read(feed.name).count() == summary.typed[feed.name]


def test_hourly_orders(run_roughly, assert_equals_batch):
    store = run_roughly(orders.start_hourly_orders, ORDERS)
    assert_equals_batch(store.read("hourly_orders"), "hourly_orders")


def test_order_line_join(run_roughly, assert_equals_batch):
    store = run_roughly(orders.start_order_line_join, ORDER_ITEMS, ORDERS)
    assert_equals_batch(store.read("matched_lines"), "matched_lines")
