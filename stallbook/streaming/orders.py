"""Streaming materialized views over the unstaged order feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count_distinct, window
from pyspark.sql.streaming import StreamingQuery

from stallbook.operators.joins import (
    find_hot_keys,
    is_broadcastable,
    null_safe_filter_join,
    filter_by_batch_keys,
    salted_join,
)
from stallbook.operators.sieve import distinct_rows, overlap
from stallbook.schema import FACT_SALES, ORDER_ITEMS, SALE_COLUMNS, TIME, Field, Table
from stallbook.session import run_concurrently
from stallbook.sources.store import Store, distinct_months
from stallbook.streaming import sink

CUSTOMER_KEY = "customer_unique_id"
_PURCHASE_RANGE_FIELDS = (Field("first_purchase", TIME), Field("last_purchase", TIME))

HOURLY_ORDERS = Table(
    "hourly_orders",
    (Field("window_start", TIME), Field("window_end", TIME), Field("orders", "bigint")),
    key=("window_start", "window_end"),
)
REPEAT_BUYERS = Table(
    "repeat_buyers",
    (Field(CUSTOMER_KEY), Field("orders", "bigint"), *_PURCHASE_RANGE_FIELDS),
    key=(CUSTOMER_KEY,),
)
MATCHED_LINES = Table(
    "matched_lines", FACT_SALES.fields[: len(SALE_COLUMNS)], by_month="purchase_date"
)

_SEEN_HOURS = Table(
    "seen_hours",
    (*HOURLY_ORDERS.fields[:2], Field("order_id")),
    by_month="window_start",
)
_SEEN_PURCHASES = Table(
    "seen_purchases", (Field(CUSTOMER_KEY), Field("order_id"), *_PURCHASE_RANGE_FIELDS)
)
_SEEN_LINES = Table("seen_lines", ORDER_ITEMS.fields, by_month="shipping_limit_date")
_SEEN_ORDERS = Table(
    "seen_orders",
    (Field("order_id"), Field("customer_id"), Field("purchase_date", TIME)),
    by_month="purchase_date",
)


def start_hourly_orders(
    orders: DataFrame, location: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain an exact count of distinct orders per one-hour tumbling window of purchase time."""
    windowed_orders = (
        orders.dropna(subset=["order_id", "order_purchase_timestamp"])
        .select(window("order_purchase_timestamp", "1 hour"), "order_id")
        .selectExpr(
            "window.start AS window_start", "window.end AS window_end", "order_id"
        )
    )

    def process_batch(store: Store, batch: DataFrame) -> None:
        new_orders = _append_unseen(store, _SEEN_HOURS, batch)
        deltas = new_orders.selectExpr(*HOURLY_ORDERS.key, "1L AS orders")
        store.replace(
            HOURLY_ORDERS.name, sink.add_to_stored_totals(store, HOURLY_ORDERS, deltas)
        )

    return sink.start(
        windowed_orders, location, [HOURLY_ORDERS, _SEEN_HOURS], process_batch, interval
    )


def start_repeat_buyers(
    orders: DataFrame,
    dim_customer: DataFrame,
    location: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Track customers with multiple distinct orders, along with their first and last purchase.

    Each batch recomputes only the customers that appear in it.
    """
    customers = dim_customer.select("customer_id", CUSTOMER_KEY)

    def agg_purchase_range(first_col: str, last_col: str) -> list[Column]:
        return [
            F.min(first_col).alias("first_purchase"),
            F.max(last_col).alias("last_purchase"),
        ]

    def process_batch(store: Store, batch: DataFrame) -> None:
        grouped = batch.groupBy("customer_id", "order_id").agg(
            *agg_purchase_range("bought", "bought")
        )
        with store.scratch(grouped) as purchases:
            buyers = filter_by_batch_keys(customers, purchases, "customer_id")
            hot_keys = find_hot_keys(purchases, "customer_id")
            enriched = salted_join(purchases, buyers, "customer_id", hot_keys)
            new_purchases = store.append(
                _SEEN_PURCHASES.name, enriched.select(*_SEEN_PURCHASES.columns)
            )
        customer_stats = (
            filter_by_batch_keys(
                store.read(_SEEN_PURCHASES.name), new_purchases, CUSTOMER_KEY
            )
            .groupBy(CUSTOMER_KEY)
            .agg(
                count_distinct("order_id").alias("orders"),
                *agg_purchase_range("first_purchase", "last_purchase"),
            )
        )
        store.upsert(
            REPEAT_BUYERS.name, customer_stats.filter("orders > 1"), REPEAT_BUYERS.key
        )

    valid_orders = orders.selectExpr(
        "order_id", "customer_id", "order_purchase_timestamp AS bought"
    )
    valid_orders = valid_orders.dropna(subset=["order_id", "customer_id"])
    return sink.start(
        valid_orders,
        location,
        [REPEAT_BUYERS, _SEEN_PURCHASES],
        process_batch,
        interval,
    )


def start_order_line_join(
    lines: DataFrame,
    orders: DataFrame,
    location: str,
    ship_within_days: int = 30,
    interval: str | None = None,
) -> StreamingQuery:
    """Join lines to their orders and append each distinct match once, whichever arrives first.

    A line matches an order row if it is due to ship within `ship_within_days` of the purchase.

    Without a watermark, Spark's stream-stream join would keep both feeds in state indefinitely,
    with all lines of an order in one task. Instead, both feeds are stored as tables, and each batch
    joins the new rows on either side to the other side's month partitions within the time range.
    """
    headers = orders.selectExpr(
        "order_id", "customer_id", "order_purchase_timestamp purchase_date"
    )
    combined = lines.unionByName(headers, allowMissingColumns=True).filter(
        "order_id IS NOT NULL"
    )
    ship_window = f"INTERVAL {ship_within_days} DAYS"
    in_ship_window = (
        f"shipping_limit_date BETWEEN purchase_date AND purchase_date + {ship_window}"
    )

    def process_batch(store: Store, batch: DataFrame) -> None:
        previous_snapshot = store.at()
        new_lines, new_orders = run_concurrently(
            store.spark,
            [
                partial(
                    _append_unseen,
                    store,
                    table,
                    batch.filter(f"{time_col} IS NOT NULL"),
                )
                for table, time_col in (
                    (_SEEN_LINES, "shipping_limit_date"),
                    (_SEEN_ORDERS, "purchase_date"),
                )
            ],
        )
        candidate_orders = _read_join_candidates(
            store,
            _SEEN_ORDERS,
            new_lines,
            f"shipping_limit_date - {ship_window}",
            "shipping_limit_date",
        )
        old_lines = _read_join_candidates(
            previous_snapshot,
            _SEEN_LINES,
            new_orders,
            "purchase_date",
            f"purchase_date + {ship_window}",
        )
        with store.scratch(old_lines) as candidate_lines:
            hot_keys = find_hot_keys(new_lines.union(candidate_lines), "order_id")
            joined = salted_join(
                new_lines, candidate_orders, "order_id", hot_keys
            ).union(salted_join(candidate_lines, new_orders, "order_id", hot_keys))
            _append_unseen(store, MATCHED_LINES, joined.filter(in_ship_window))

    return sink.start(
        combined,
        location,
        [MATCHED_LINES, _SEEN_LINES, _SEEN_ORDERS],
        process_batch,
        interval,
    )


def _read_join_candidates(
    store: Store, table: Table, batch: DataFrame, start: str, end: str
) -> DataFrame:
    """Read rows for the batch's orders from the months covered by any `start` to `end` range.

    For a large batch, return those months unfiltered, as filtering would need an extra shuffle.
    """
    month_ranges = batch.selectExpr(
        *(f"trunc(date({bound}), 'month')" for bound in (start, end))
    ).distinct()
    months_df = month_ranges.toDF("a", "b").selectExpr(
        "explode(sequence(a, b, INTERVAL 1 MONTH)) AS month"
    )
    candidates = store.read(table.name, months=distinct_months(months_df, "month"))
    return (
        filter_by_batch_keys(candidates, batch, "order_id")
        if is_broadcastable(batch)
        else candidates
    )


def _append_unseen(store: Store, table: Table, rows: DataFrame) -> DataFrame:
    """Deduplicate `rows`, then append and return those not already in the table."""
    with store.scratch(rows.select(*table.columns)) as batch:
        new_rows = distinct_rows(batch)
        if store.paths(table.name):
            stored_rows = store.read(
                table.name, months=distinct_months(batch, table.by_month)
            )
            _, batch_candidates, stored_candidates = overlap(
                batch, stored_rows, table.columns
            )
            if is_broadcastable(batch_candidates):
                # Joining in this direction avoids shuffling either the batch or the stored table.
                existing_rows = broadcast(
                    null_safe_filter_join(
                        stored_candidates, broadcast(batch_candidates)
                    )
                )
            else:
                existing_rows = stored_candidates
            new_rows = null_safe_filter_join(new_rows, existing_rows, "left_anti")
        return store.append(table.name, new_rows)
