"""Market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, sort_array

from stallbook.operators.graph import connected_components, build_cooccurrence_edges
from stallbook.operators.joins import find_hot_keys, salted_join
from stallbook.session import checkpoint
from stallbook.warehouse import Warehouse


def category_pairs(wh: Warehouse) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of categories bought in the same order.

    A basket is an order's set of distinct categories, so order size does not matter. Identical
    baskets are aggregated first, so only distinct baskets are exploded into pairs.
    """
    order_baskets = (
        wh.sales.filter("category IS NOT NULL")
        .groupBy("order_id")
        .agg(sort_array(collect_set("category")).alias("basket"))
    )
    basket_counts = checkpoint(order_baskets.groupBy("basket").count())
    order_count = F.sum("count").alias("orders")
    basket_items = basket_counts.selectExpr(
        "*", "posexplode(basket) AS (position, category_b)"
    )
    category_counts = basket_items.groupBy("category_b").agg(order_count)
    pair_counts = (
        basket_items.selectExpr(
            "*", "explode(slice(basket, 1, position)) AS category_a"
        )
        .groupBy("category_a", "category_b")
        .agg(order_count)
    )
    return (
        pair_counts.join(category_counts.toDF("category_a", "orders_a"), "category_a")
        .join(category_counts.toDF("category_b", "orders_b"), "category_b")
        .withColumn("baskets", basket_counts.agg(order_count).scalar())
        .selectExpr(
            *pair_counts.columns,
            "orders_a",
            "orders_b",
            "double(orders) * baskets / (double(orders_a) * orders_b) AS lift",
        )
    )


def copurchase_groups(wh: Warehouse) -> DataFrame:
    """Find products to stock together: connected components of pairs sharing at least two orders.

    Returns every sold product with its group's smallest product id and size.
    """
    edges = build_cooccurrence_edges(
        wh.sales.selectExpr("order_id AS basket", "product_id AS item")
    )
    components = checkpoint(connected_components(edges).toDF("product_id", "component"))
    groups = components.groupBy("component").agg(
        F.min("product_id").alias("group_id"), count("*").alias("group_size")
    )
    membership = salted_join(
        components, groups, "component", find_hot_keys(components, "component")
    )
    return (
        wh.sales.select("product_id")
        .distinct()
        .join(membership, "product_id", "left")
        .selectExpr(
            "product_id",
            "coalesce(group_id, product_id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
