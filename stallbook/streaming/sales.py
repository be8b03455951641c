"""Incrementally maintain the sales fact table and two reports from a stream of order lines.

Orders and dimensions are static. Lines are deduplicated by key with the same precedence as in
staging, regardless of arrival order, so a late-arriving line can replace or retract a stored sale.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from stallbook.functions.labels import freight_diagnosis
from stallbook.functions.measures import TOTAL_TYPE, freight_means, freight_totals
from stallbook.operators.joins import (
    find_hot_keys,
    is_broadcastable,
    filter_by_batch_keys,
)
from stallbook.operators.keys import ascending, first_per_key
from stallbook.operators.rules import filter_valid_rows, refused
from stallbook.operators.sieve import overlap
from stallbook.plans.fact import order_headers, validate_with_headers
from stallbook.plans.staging import stage_materialized
from stallbook.reports.regions import LOW_VOLUME_THRESHOLD
from stallbook.reports.sales import sales_by_month
from stallbook.schema import (
    FACT_SALES,
    MONEY,
    ORDER_ITEMS,
    REJECTED_LINES,
    Field,
    Table,
)
from stallbook.session import checkpoint, stored, materialize_bucketed
from stallbook.sources.store import Months, Store, distinct_months
from stallbook.streaming import sink
from stallbook.warehouse import Dimensions


@dataclass(frozen=True)
class IncrementalReport:
    """A stored report of additive measures, updated as sales are inserted and deleted.

    `totals` aggregates sales by the table's key, and `finish` derives the remaining columns.
    """

    table: Table
    totals: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame] = lambda totals: totals

    def update(
        self, store: Store, inserted_sales: DataFrame, deleted_sales: DataFrame
    ) -> None:
        inserted_totals = self.totals(inserted_sales)
        negated_exprs = [
            name if name in self.table.key else f"-{name}"
            for name in inserted_totals.columns
        ]
        deltas = inserted_totals.union(
            self.totals(deleted_sales).selectExpr(*negated_exprs)
        )
        updated_totals = sink.add_to_stored_totals(store, self.table, deltas).filter(
            "lines > 0"
        )
        store.replace(self.table.name, self.finish(updated_totals))


def _with_means_and_diagnosis(totals: DataFrame) -> DataFrame:
    diagnosis = when(
        col("lines") > LOW_VOLUME_THRESHOLD, freight_diagnosis(col("freight_pct"))
    )
    return totals.select("*", *freight_means()).withColumn("diagnosis", diagnosis)


MONTHLY_SALES = IncrementalReport(
    Table(
        "monthly_sales",
        (
            Field("year", "int"),
            Field("month", "int"),
            Field("lines", "bigint"),
            Field("revenue", TOTAL_TYPE),
        ),
        key=("year", "month"),
    ),
    sales_by_month,
)
STATE_LOGISTICS = IncrementalReport(
    Table(
        "state_logistics",
        (
            Field("state"),
            Field("lines", "bigint"),
            Field("revenue", TOTAL_TYPE),
            Field("freight", TOTAL_TYPE),
            Field("freight_lines", "bigint"),
            Field("avg_price", MONEY),
            Field("avg_freight", MONEY),
            Field("freight_pct", "decimal(5,2)"),
            Field("diagnosis"),
        ),
        key=("state",),
    ),
    lambda sales: sales.groupBy("state").agg(*freight_totals()),
    _with_means_and_diagnosis,
)


def start_sales(
    lines: DataFrame,
    orders: DataFrame,
    dims: Dimensions,
    location: str,
    reports: Sequence[IncrementalReport] = (MONTHLY_SALES, STATE_LOGISTICS),
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that atomically updates the fact table, its rejected lines and the `reports`.

    `lines` is the unstaged stream and `orders` are the staged orders.
    """
    headers = _materialize_order_headers(orders, dims)

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        with ExitStack() as stack:
            incoming = stack.enter_context(
                store.scratch(stage_materialized(batch_df, ORDER_ITEMS))
            )
            if is_broadcastable(incoming):
                matching_headers = filter_by_batch_keys(headers, incoming, "order_id")
                batch_headers = stack.enter_context(store.scratch(matching_headers))
                batch_dims = replace(
                    dims,
                    dim_product=filter_by_batch_keys(
                        dims.dim_product, incoming, "product_id"
                    ),
                    dim_seller=filter_by_batch_keys(
                        dims.dim_seller, incoming, "seller_id"
                    ),
                )
            else:
                batch_headers, batch_dims = headers, dims.for_lines(incoming)
            # The order determines a line's month, so no other partition can hold the same key.
            upserts, deleted_sales = _remove_superseded_lines(
                store, incoming, distinct_months(batch_headers, "purchase_date")
            )
            hot_keys = find_hot_keys(
                incoming, "product_id", "seller_id"
            ), find_hot_keys(incoming, "order_id")
            validated = validate_with_headers(
                upserts, batch_headers, batch_dims, *hot_keys
            )
            inserted_sales = store.append_screened(
                FACT_SALES.name, REJECTED_LINES.name, validated
            )
        for report in reports:
            report.update(store, inserted_sales, deleted_sales)

    tables = [FACT_SALES, REJECTED_LINES, *(report.table for report in reports)]
    return sink.start(lines, location, tables, process_batch, interval)


def _materialize_order_headers(orders: DataFrame, dims: Dimensions) -> DataFrame:
    """Materialize `order_headers`, bucketing large inputs by order to avoid a shuffle per batch."""
    headers = order_headers(orders, dims, find_hot_keys(orders, "customer_id"))
    if is_broadcastable(orders):
        return stored(headers, "order-headers")
    return materialize_bucketed(headers, "order_id", "order-headers")


def _remove_superseded_lines(
    store: Store, incoming: DataFrame, months: Months
) -> tuple[DataFrame, DataFrame]:
    """Delete stored lines that are superseded by an incoming line with the same key.

    Returns the incoming lines to upsert and the sales that were deleted.
    """
    key_columns = list(FACT_SALES.key)
    sales = store.read(FACT_SALES.name, months=months)
    rejected = store.read(REJECTED_LINES.name)
    if not store.paths(FACT_SALES.name, months) and not store.paths(
        REJECTED_LINES.name
    ):
        return incoming, sales

    key_overlap = overlap(
        incoming, sales.unionByName(rejected, allowMissingColumns=True), key_columns
    )
    existing = checkpoint(
        filter_by_batch_keys(key_overlap.rivals, key_overlap.contested, *key_columns)
    )
    candidates = existing.selectExpr(*ORDER_ITEMS.columns, "false AS is_new").union(
        key_overlap.contested.selectExpr(*ORDER_ITEMS.columns, "true")
    )
    # Ties keep the stored line, so exact duplicates do not trigger a rewrite.
    deduplicated = first_per_key(
        candidates, key_columns, ascending([*ORDER_ITEMS.values, "is_new"])
    )
    upserts = checkpoint(deduplicated.filter("is_new").drop("is_new"))
    superseded = existing.join(upserts, key_columns, "left_semi")
    for table, to_delete in (
        (FACT_SALES, filter_valid_rows(superseded)),
        (REJECTED_LINES, refused(superseded)),
    ):
        if not to_delete.isEmpty():
            with store.scratch(to_delete.select(*key_columns)) as keys:
                store.delete(table.name, keys, months)
    return upserts.unionByName(key_overlap.new), filter_valid_rows(superseded)
