"""Build the sales fact table from lines with a matching order, customer, product and seller."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or

from stallbook.operators.joins import find_hot_keys, is_broadcastable, salted_join
from stallbook.operators.rules import refuse
from stallbook.operators.sieve import KeyHashFilter, key_hash
from stallbook.operators.slots import join_in_slots
from stallbook.schema import FACT_SALES, REASON, SALE_COLUMNS
from stallbook.session import run_concurrently
from stallbook.warehouse import Dimensions

INVALID_AMOUNT = " OR ".join(
    rule.broken
    for rule in FACT_SALES.rules
    if rule.column in ("price", "freight_value")
)


def find_hot_join_keys(lines: DataFrame, orders: DataFrame) -> list[int]:
    """Find the order, product, seller and customer keys that would skew the joins."""
    line_hot_keys, customer_hot_keys = run_concurrently(
        orders.sparkSession,
        [
            lambda: find_hot_keys(lines, "order_id", "product_id", "seller_id"),
            lambda: find_hot_keys(orders, "customer_id"),
        ],
    )
    return line_hot_keys + customer_hot_keys


def screen_lines(
    lines: DataFrame,
    orders: DataFrame,
    dims: Dimensions,
    hot_keys: Sequence[int] | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Enrich staged lines to the fact schema and tag invalid ones with a reject reason.

    Order status is ignored, so canceled orders are included, and an order may be partly rejected.
    Pass `hot_keys` from `find_hot_join_keys` when `lines` or `orders` are expensive to scan twice.
    If `source`, the stored table behind `lines`, is given, large inputs shuffle once for all joins.
    """
    hot_keys = find_hot_join_keys(lines, orders) if hot_keys is None else hot_keys
    headers = order_headers(orders, dims, hot_keys)
    if source is None or is_broadcastable(source):
        return validate_with_headers(lines, headers, dims, hot_keys, hot_keys)
    lookups = [_seller_lookup(dims), _product_lookup(dims)]
    row_count = max(source.count(), orders.count())
    joined = join_in_slots(
        lines, FACT_SALES.key, headers, lookups, row_count, hot_keys, source
    )
    return _with_reject_reason(_join_states(joined, dims), lines)


def order_headers(
    orders: DataFrame, dims: Dimensions, hot_keys: Sequence[int]
) -> DataFrame:
    """Build the order-level fact columns, joining customers per order rather than per line."""
    headers = orders.selectExpr(
        "order_id",
        "customer_id",
        "order_purchase_timestamp AS purchase_date",
        "true AS has_order",
    )
    return _join_customer(headers, dims, hot_keys)


def validate_with_headers(
    lines: DataFrame,
    headers: DataFrame,
    dims: Dimensions,
    hot_dim_keys: Sequence[int],
    hot_order_keys: Sequence[int],
) -> DataFrame:
    """Validate lines like `screen_lines`, using precomputed `order_headers`.

    Hot product and seller keys are passed separately, as only hot orders need headers reshuffled.
    """
    # The order join comes last because it adds the widest columns.
    enriched = _join_product_and_seller(lines, dims, hot_dim_keys)
    joined = _join_states(
        salted_join(enriched, headers, "order_id", hot_order_keys, "left"), dims
    )
    return _with_reject_reason(joined, lines)


def star_join(sales: DataFrame, dims: Dimensions) -> DataFrame:
    """Return sales with attributes from the dimensions in place of their denormalized values.

    This is slower than reading those values, but can verify that the five tables are consistent.
    For large inputs, only IDs and attributes are shuffled for the comparison; a full row is joined
    only if a dimension conflicts with it.
    """
    hot_keys = find_hot_keys(sales, "customer_id", "product_id", "seller_id")
    dim_columns = [
        "customer_unique_id",
        "customer_zip",
        "seller_zip",
        "category",
        "product_weight_g",
    ]

    def join_dimensions(df: DataFrame) -> DataFrame:
        joined = _join_product_and_seller(df.select(*SALE_COLUMNS), dims, hot_keys)
        return _join_customer(joined, dims, hot_keys).select(
            *SALE_COLUMNS, *dim_columns
        )

    if is_broadcastable(sales) or not set(dim_columns) <= set(sales.columns):
        enriched = join_dimensions(sales)
    else:
        consistent = sales.select(*SALE_COLUMNS, *dim_columns)
        conflicting = consistent.filter("false")
        lookups = (
            _buyers(dims),
            _product_lookup(dims).drop("has_product"),
            _seller_lookup(dims),
        )
        for key_filter in run_concurrently(
            sales.sparkSession,
            [partial(_conflicting_ids_filter, sales, lookup) for lookup in lookups],
        ):
            conflicting = conflicting.union(key_filter.caught(consistent))
            consistent = key_filter.passed(consistent)
        enriched = (
            consistent
            if conflicting.isEmpty()
            else consistent.union(join_dimensions(conflicting))
        )
    return _join_states(enriched, dims).select(
        *SALE_COLUMNS,
        "customer_unique_id",
        "state",
        "seller_state",
        "category",
        "product_weight_g",
    )


def _with_reject_reason(joined: DataFrame, lines: DataFrame) -> DataFrame:
    reject_conditions = {
        "no_order": "has_order IS NULL",
        "no_customer": "customer_unique_id IS NULL",
        "no_product": "has_product IS NULL",
        "no_seller": "seller_zip IS NULL",
        "bad_amount": INVALID_AMOUNT,
    }
    extra_columns = [
        name for name in lines.columns if name not in (*FACT_SALES.columns, REASON)
    ]
    return refuse(joined, reject_conditions).select(
        *FACT_SALES.columns, *extra_columns, REASON
    )


def _conflicting_ids_filter(sales: DataFrame, lookup: DataFrame) -> KeyHashFilter:
    """Build a filter for IDs whose sales attributes don't match `lookup`, keyed by its first column."""
    key = lookup.columns[:1]
    sales_attributes = sales.selectExpr(*lookup.columns, "false AS listed")
    grouped = sales_attributes.union(lookup.selectExpr("*", "true")).groupBy(
        *lookup.columns
    )
    unmatched = grouped.agg(bool_or("listed").alias("listed")).filter("NOT listed")
    return KeyHashFilter(unmatched.select(key_hash(key)), key)


def _seller_lookup(dims: Dimensions) -> DataFrame:
    return dims.dim_seller.selectExpr(
        "seller_id", "seller_zip_code_prefix AS seller_zip"
    )


def _product_lookup(dims: Dimensions) -> DataFrame:
    return dims.dim_product.selectExpr(
        "product_id",
        "product_category_name AS category",
        "product_weight_g",
        "true AS has_product",
    )


def _buyers(dims: Dimensions) -> DataFrame:
    return dims.dim_customer.selectExpr(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix AS customer_zip"
    )


def _join_product_and_seller(
    df: DataFrame, dims: Dimensions, hot_keys: Sequence[int]
) -> DataFrame:
    with_seller = salted_join(df, _seller_lookup(dims), "seller_id", hot_keys, "left")
    return salted_join(
        with_seller, _product_lookup(dims), "product_id", hot_keys, "left"
    )


def _join_customer(
    df: DataFrame, dims: Dimensions, hot_keys: Sequence[int]
) -> DataFrame:
    return salted_join(df, _buyers(dims), "customer_id", hot_keys, "left")


def _join_states(df: DataFrame, dims: Dimensions) -> DataFrame:
    return dims.with_state(dims.with_state(df, "customer_zip"), "seller_zip", "seller_")
