"""Update a warehouse incrementally as new deliveries arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from stallbook.functions.measures import sum_totals
from stallbook.operators.joins import null_safe_filter_join, prefilter_by_batch_keys
from stallbook.operators.keys import (
    ascending,
    first_per_key,
    reject_duplicate_keys,
    reject_existing_keys,
)
from stallbook.operators.rules import filter_valid_rows
from stallbook.operators.sieve import overlap
from stallbook.plans.database import publish_amendment
from stallbook.plans.dimensions import load_dimensions
from stallbook.plans.fact import find_hot_join_keys, screen_lines
from stallbook.plans.staging import (
    compute_delivery_id,
    drop_staging,
    fitting,
    stage_delivery,
    staged_feed_reader,
)
from stallbook.reports.sales import sales_by_month
from stallbook.schema import (
    FACT_SALES,
    ORDER_ITEMS,
    ORDERS,
    REASON,
    REJECTED_DELIVERY_LINES,
    REJECTED_LINES,
    Table,
)
from stallbook.session import checkpoint
from stallbook.sources.csv import BlankPolicy, filter_well_formed
from stallbook.sources.store import Store
from stallbook.warehouse import Dimensions

MONTHLY_SALES = "monthly_sales"


def load_csv(warehouse: Store, input_dir: str, blanks: BlankPolicy = "zero") -> None:
    """Stage a CSV delivery and run `load_delivery`. Quarantined records remain under `_staging`."""
    delivery_id = compute_delivery_id(warehouse.spark, input_dir, blanks)
    if delivery_id not in warehouse.notes.get("deliveries", []):
        staging_path = f"{warehouse.root}/_staging/{delivery_id}"
        staging = stage_delivery(warehouse.spark, input_dir, staging_path, blanks)
        load_delivery(warehouse, staging)
        drop_staging(staging)


def load_delivery(warehouse: Store, staging: Store) -> None:
    """Append a staged delivery's valid rows with new keys in a single commit.

    Existing rows are never overwritten. A line may reference existing or newly delivered dimension
    rows, but its order must be in the same delivery. Previously loaded deliveries are skipped.
    """
    delivery_id = staging.notes["source"]
    loaded_ids = warehouse.notes.get("deliveries", [])
    if delivery_id in loaded_ids:
        return
    warehouse.create(FACT_SALES, REJECTED_DELIVERY_LINES)
    load_dimensions(warehouse, staged_feed_reader(staging))
    lines = staging.read(ORDER_ITEMS.name)
    orders = staging.read(ORDERS.name)
    key_checked = _reject_existing_sales(lines, warehouse.read(FACT_SALES.name))
    filtered_orders = prefilter_by_batch_keys(orders, lines, "order_id")
    dims = Dimensions.of(warehouse).for_lines(lines).for_orders(filtered_orders)
    validated = screen_lines(
        key_checked, filtered_orders, dims, find_hot_join_keys(lines, orders), lines
    )
    tagged = validated.selectExpr(
        "*", f"{len(loaded_ids) + 1} AS delivery", f"{REASON} AS first_reason"
    )
    warehouse.append_screened(FACT_SALES.name, REJECTED_DELIVERY_LINES.name, tagged)
    publish_amendment(warehouse, deliveries=[*loaded_ids, delivery_id])


def replay_rejected_lines(warehouse: Store, orders: DataFrame) -> DataFrame:
    """Move lines rejected by the build that are now valid into the fact table in a single commit.

    `orders` must have one row per currently known order. Lines whose key already exists in the fact
    table stay rejected, so a second replay recovers nothing. Returns the recovered sales with
    their previous reject reasons.
    """
    lines = warehouse.read(REJECTED_LINES.name).withColumnRenamed(REASON, "old_reason")
    key_checked = reject_existing_keys(
        lines, warehouse.read(FACT_SALES.name), FACT_SALES.key
    )
    recovered = checkpoint(
        filter_valid_rows(_revalidate_lines(warehouse, lines, key_checked, orders))
    )
    if not recovered.isEmpty():
        warehouse.append(FACT_SALES.name, recovered.select(*FACT_SALES.columns))
        warehouse.delete(REJECTED_LINES.name, recovered.select(*FACT_SALES.key))
        publish_amendment(warehouse)
    return recovered.withColumnRenamed("old_reason", REASON)


def replay_delivered_lines(warehouse: Store, orders: DataFrame) -> DataFrame:
    """Revalidate rejected delivery lines against current data in a single commit.

    A line is pending if its key is not in the fact table and no later delivery superseded it. It is
    either loaded or stays rejected with its current reason. Returns the pending lines with their
    `delivery`, `first_reason` and `reason`, plus `customer_id` and `purchase_date` if recovered.
    """
    key = list(FACT_SALES.key)
    rejects_table = REJECTED_DELIVERY_LINES.name
    lines = warehouse.read(rejects_table).withColumnRenamed(REASON, "last_reason")
    key_checked = reject_existing_keys(lines, warehouse.read(FACT_SALES.name), key)
    # Keys are unique within a delivery, so there are no hot keys.
    deduplicated = reject_duplicate_keys(key_checked, key, [desc("delivery")], hot=[])
    validated = checkpoint(_revalidate_lines(warehouse, lines, deduplicated, orders))
    pending = validated.filter(
        f"nvl({REASON}, '') NOT IN ('stored_key', 'repeated_key')"
    )
    snapshot = warehouse.at()
    if not pending.filter(f"NOT {REASON} <=> last_reason").isEmpty():
        warehouse.clear(rejects_table)
        warehouse.append_screened(
            FACT_SALES.name, rejects_table, validated.drop("last_reason")
        )
        publish_amendment(warehouse)
    recovered = warehouse.read(FACT_SALES.name, since=snapshot)
    purchase_details = recovered.select(*key, "customer_id", "purchase_date")
    return pending.select(*REJECTED_DELIVERY_LINES.columns).join(
        purchase_details, key, "left"
    )


def get_known_orders(
    *loads: DataFrame, for_lines: DataFrame | None = None
) -> DataFrame:
    """Union and deduplicate staged orders across loads, keeping the row from the earliest load.

    With `for_lines`, most orders not referenced by those lines are filtered out before the shuffle.
    """
    tagged_loads = [
        orders.withColumn("load", lit(index)) for index, orders in enumerate(loads)
    ]
    all_orders = reduce(DataFrame.unionByName, tagged_loads)
    if for_lines is not None:
        all_orders = prefilter_by_batch_keys(all_orders, for_lines, *ORDERS.key)
    return first_per_key(all_orders, ORDERS.key, ascending(["load"])).drop("load")


def get_latest_records(typed_records: DataFrame, feed: Table) -> DataFrame:
    """Return the most recently received valid record for each key in a delivered feed."""
    valid_records = fitting(filter_well_formed(typed_records), feed).select(
        *feed.columns, "received_at", "record_id"
    )
    latest_first = [desc("received_at"), desc("record_id")]
    return first_per_key(valid_records, feed.key, latest_first).select(*feed.columns)


def refresh_monthly_sales(warehouse: Store, reports: Store) -> None:
    """Incrementally refresh the monthly sales report to this warehouse version.

    Only sales added since the last refresh are read, and only their months are upserted. If sales
    have been removed or the warehouse rebuilt, the report is fully recomputed.
    """
    last_root, last_version = reports.notes.get(
        "monthly_sales_as_of", (warehouse.root, 0)
    )
    if (last_root, last_version) == (warehouse.root, warehouse.version):
        return
    last_snapshot = Store(warehouse.spark, last_root, last_version)
    if warehouse.extends(last_snapshot, FACT_SALES.name):
        delta_totals = sales_by_month(
            warehouse.read(FACT_SALES.name, since=last_snapshot)
        )
        existing_totals = null_safe_filter_join(
            reports.read(MONTHLY_SALES), delta_totals.select("year", "month")
        )
        combined = existing_totals.unionByName(delta_totals)
        monthly_totals = combined.groupBy("year", "month").agg(
            *sum_totals(combined, "lines", "revenue")
        )
        reports.upsert(MONTHLY_SALES, monthly_totals, ["year", "month"])
    else:
        reports.replace(MONTHLY_SALES, sales_by_month(warehouse.read(FACT_SALES.name)))
    reports.publish(monthly_sales_as_of=[warehouse.root, warehouse.version])


def _reject_existing_sales(lines: DataFrame, sales: DataFrame) -> DataFrame:
    """Run `reject_existing_keys` on stored lines; large inputs shuffle only key hash matches."""
    key = FACT_SALES.key
    new_lines, possible_duplicates, _ = overlap(
        lines, prefilter_by_batch_keys(sales, lines, *key), key
    )
    return reject_existing_keys(possible_duplicates, sales, key).unionByName(
        new_lines, allowMissingColumns=True
    )


def _revalidate_lines(
    warehouse: Store, rejected: DataFrame, screened: DataFrame, orders: DataFrame
) -> DataFrame:
    """Run `screen_lines` on `screened`, which holds the stored `rejected` lines after key checks."""
    headers = orders.select("order_id", "customer_id", "order_purchase_timestamp")
    filtered_orders = checkpoint(prefilter_by_batch_keys(headers, rejected, "order_id"))
    dims = Dimensions.of(warehouse).for_lines(rejected).for_orders(filtered_orders)
    return screen_lines(
        screened, filtered_orders, dims, find_hot_join_keys(rejected, filtered_orders)
    )
