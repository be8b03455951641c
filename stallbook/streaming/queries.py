"""Run each streaming job over all available data in a data folder and return its output table.

Jobs that also need static tables read their streaming input from `inbox`, if one is given.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stallbook.plans.build import get_or_build_dimensions
from stallbook.plans.staging import staged_export
from stallbook.schema import (
    CSV_RECORDS,
    FACT_SALES,
    ORDER_ITEMS,
    ORDERS,
    SALE_COLUMNS,
    Table,
)
from stallbook.session import scratch_folder
from stallbook.sources.export import read_export, stream_export
from stallbook.sources.store import Store
from stallbook.streaming import ingest, orders, sales
from stallbook.warehouse import Dimensions

# Target number of micro-batches for a multi-file table. Each batch is published separately.
BATCHES = 3


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV records into typed tables and return the record counts per file."""
    start_query = partial(
        ingest.start_csv_ingest, _stream_in_batches(spark, data_dir, CSV_RECORDS)
    )
    return _run_stream_and_read(spark, start_query, ingest.FILE_RECORD_COUNTS)


def fact_sales(
    spark: SparkSession, data_dir: str, inbox: str | None = None
) -> DataFrame:
    """Return the sales fact table, loaded from a stream of order lines."""
    return _run_stream_and_read(
        spark, _sales_stream_starter(spark, data_dir, inbox, []), FACT_SALES
    ).select(*SALE_COLUMNS)


def monthly_sales(
    spark: SparkSession, data_dir: str, inbox: str | None = None
) -> DataFrame:
    """Return the monthly sales trend, updated with each batch of order lines."""
    report = sales.MONTHLY_SALES
    return _run_stream_and_read(
        spark, _sales_stream_starter(spark, data_dir, inbox, [report]), report.table
    )


def state_logistics(
    spark: SparkSession, data_dir: str, inbox: str | None = None
) -> DataFrame:
    """Return each state's freight share and diagnosis, updated with each batch of order lines."""
    report = sales.STATE_LOGISTICS
    states = _run_stream_and_read(
        spark, _sales_stream_starter(spark, data_dir, inbox, [report]), report.table
    )
    return states.select(
        "state", "lines", "avg_price", "avg_freight", "freight_pct", "diagnosis"
    )


def hourly_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of distinct orders per clock hour."""
    start_query = partial(
        orders.start_hourly_orders, _stream_in_batches(spark, data_dir, ORDERS)
    )
    return _run_stream_and_read(spark, start_query, orders.HOURLY_ORDERS)


def repeat_buyers(
    spark: SparkSession, data_dir: str, inbox: str | None = None
) -> DataFrame:
    """Return the repeat customers identified from the order stream."""
    customers = Dimensions.of(get_or_build_dimensions(spark, data_dir)).dim_customer
    order_stream = _stream_in_batches(spark, inbox or data_dir, ORDERS)
    start_query = partial(orders.start_repeat_buyers, order_stream, customers)
    return _run_stream_and_read(spark, start_query, orders.REPEAT_BUYERS)


def order_line_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the order line stream to the order stream and return the matched lines."""
    streams = (
        _stream_in_batches(spark, data_dir, feed) for feed in (ORDER_ITEMS, ORDERS)
    )
    return _run_stream_and_read(
        spark, partial(orders.start_order_line_join, *streams), orders.MATCHED_LINES
    )


def _stream_in_batches(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    num_files = len(read_export(spark, folder, table).inputFiles())
    return stream_export(
        spark, folder, table, files_per_batch=math.ceil(num_files / BATCHES)
    )


def _sales_stream_starter(
    spark: SparkSession,
    data_dir: str,
    inbox: str | None,
    reports: Sequence[sales.IncrementalReport],
) -> Callable[[str], StreamingQuery]:
    return partial(
        sales.start_sales,
        _stream_in_batches(spark, inbox or data_dir, ORDER_ITEMS),
        staged_export(spark, data_dir, ORDERS),
        Dimensions.of(get_or_build_dimensions(spark, data_dir)),
        reports=reports,
    )


def _run_stream_and_read(
    spark: SparkSession, start_query: Callable[[str], StreamingQuery], table: Table
) -> DataFrame:
    location = scratch_folder(spark, "stream")
    start_query(location).awaitTermination()
    return Store(spark, location).read(table.name)
