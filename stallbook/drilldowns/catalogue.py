"""Drill-down queries on products and their categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, trim

from stallbook.functions.exact import mean, percent, decimal_divide
from stallbook.functions.labels import MEDIUM_FROM, MEDIUM_TO
from stallbook.functions.measures import lines, revenue
from stallbook.operators.updates import flag_unlisted, update_from_lookup, update_where
from stallbook.plans.build import get_dimensions, warehouse_of
from stallbook.plans.dimensions import CATEGORY
from stallbook.plans.queries import untranslated_products
from stallbook.plans.staging import staged_export
from stallbook.reports.products import weight_band_economics
from stallbook.schema import DEFAULT_CATEGORY, PRODUCTS, TRANSLATION

_MAX_WEIGHT_GRAMS = 2**31 - 1
_BAND_GRAMS = {
    "light": (1, MEDIUM_FROM - 1),
    "medium": (MEDIUM_FROM, MEDIUM_TO),
    "heavy": (MEDIUM_TO + 1, _MAX_WEIGHT_GRAMS),
}


def listed_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count staged products per category. Nulls map to the default category; blanks do not."""
    category = coalesce(CATEGORY, lit(DEFAULT_CATEGORY)).alias("category")
    by_category = staged_export(spark, data_dir, PRODUCTS).groupBy(category)
    return by_category.agg(count("*").alias("products"))


def blank_categories_defaulted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return untranslated products with empty or space-only categories set to the default."""
    products_df = untranslated_products(spark, data_dir)
    return update_where(
        products_df, CATEGORY, trim(CATEGORY) == "", lit(DEFAULT_CATEGORY)
    )


def looked_up_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate product categories using the lookup table, leaving unmatched values unchanged."""
    lookup_df = staged_export(spark, data_dir, TRANSLATION)
    return update_from_lookup(
        untranslated_products(spark, data_dir), CATEGORY, lookup_df
    )


def lost_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return categories missing from the lookup, which the warehouse resets to the default."""
    categorized_df = looked_up_products(spark, data_dir).filter(
        col(CATEGORY) != DEFAULT_CATEGORY
    )
    counts_df = categorized_df.groupBy(CATEGORY).count()
    english_df = staged_export(spark, data_dir, TRANSLATION).select(
        "product_category_name_english"
    )
    unmatched_df = flag_unlisted(counts_df, CATEGORY, english_df).filter("is_unlisted")
    return unmatched_df.selectExpr(CATEGORY, "count AS products")


def cheapest_parcel_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products in the weight band whose sales have the lowest freight share.

    Ties go to the lighter band. The result is empty if all freight values are null.
    """
    wh = warehouse_of(spark, data_dir)
    shares = weight_band_economics(wh).select("freight_pct", "band").dropna().collect()
    if not shares:
        return wh.dim_product.limit(0)
    _, bounds = min((share, _BAND_GRAMS[band]) for share, band in shares)
    return wh.dim_product.filter(
        coalesce("product_weight_g", lit(_MAX_WEIGHT_GRAMS)).between(*bounds)
    )


def sold_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products with at least one sale."""
    wh = warehouse_of(spark, data_dir)
    return wh.dim_product.join(
        wh.sales.select("product_id").distinct(), "product_id", "left_semi"
    )


def products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line count and revenue per sold product, sorted by revenue descending."""
    products_df = (
        warehouse_of(spark, data_dir)
        .sales.groupBy("product_id")
        .agg(lines(), revenue())
    )
    return products_df.orderBy(desc("revenue"), "product_id")


def category_revenue_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's revenue and its percentage of total revenue."""
    categories_df = (
        warehouse_of(spark, data_dir).sales.groupBy("category").agg(revenue())
    )
    total_revenue = categories_df.agg(F.sum("revenue")).scalar()
    return categories_df.withColumn(
        "revenue_pct", percent(col("revenue"), total_revenue)
    )


def category_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min and max price, weight and purchase time of each category's sales."""
    columns = {
        "price": "price",
        "weight_g": "product_weight_g",
        "purchase": "purchase_date",
    }
    agg_exprs = [
        expr(f"{agg_func}({column}) AS {agg_func}_{name}")
        for name, column in columns.items()
        for agg_func in ("min", "max")
    ]
    return warehouse_of(spark, data_dir).sales.groupBy("category").agg(*agg_exprs)


def category_mean_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean product weight per category, rounded to whole grams."""
    avg_weight = mean("product_weight_g", scale=0).cast("int").alias("avg_weight_g")
    return get_dimensions(spark, data_dir).dim_product.groupBy(CATEGORY).agg(avg_weight)


def freight_per_kilogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return freight per kilogram by category, excluding sales with null freight or weight."""
    valid_df = warehouse_of(spark, data_dir).sales.dropna(
        subset=["freight_value", "product_weight_g"]
    )
    rate = decimal_divide(
        F.sum("freight_value") * 1000, F.sum("product_weight_g"), 20, 2
    )
    return valid_df.groupBy("category").agg(rate.alias("freight_per_kg"))
