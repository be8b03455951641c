"""Build the four dimensions. Each `validate_` function retains invalid rows with a reject reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from stallbook.functions.exact import mean
from stallbook.operators.keys import reject_existing_keys
from stallbook.operators.rules import filter_valid_rows, refuse, validate_rows
from stallbook.operators.updates import flag_unlisted, update_from_lookup, update_where
from stallbook.plans.staging import StagedFeedReader
from stallbook.schema import (
    CUSTOMERS,
    DEFAULT_CATEGORY,
    DIM_CUSTOMER,
    DIM_GEO,
    DIM_PRODUCT,
    DIM_SELLER,
    DIMENSIONS,
    GEOLOCATION,
    PRODUCTS,
    REASON,
    SELLERS,
    SOURCE_CATEGORIES,
    TRANSLATION,
    Table,
)
from stallbook.session import run_concurrently
from stallbook.sources.store import Store
from stallbook.warehouse import Dimensions

CATEGORY = "product_category_name"


def validate_geo(samples: DataFrame) -> DataFrame:
    """Average coordinates by zip and state, accepting each zip's first valid state in binary order.

    Samples from different states are never averaged together, and duplicate samples are included.
    """
    centroids = samples.groupBy(
        col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        col("geolocation_state").alias("state"),
    ).agg(
        mean("geolocation_lat", 10, 8).alias("lat"),
        mean("geolocation_lng", 11, 8).alias("lng"),
    )
    first_valid_state = F.min(when(isnull(REASON), col("state")))
    validated = validate_rows(centroids, DIM_GEO).withColumn(
        "winner", first_valid_state.over(Window.partitionBy("zip_code_prefix"))
    )
    return refuse(validated, {"repeated_key": "state <> winner"}).drop("winner")


def validate_products(products: DataFrame) -> DataFrame:
    """Fill null categories with the default and validate that weights are positive or null."""
    with_defaults = products.select(*DIM_PRODUCT.columns).fillna(
        {CATEGORY: DEFAULT_CATEGORY}
    )
    return validate_rows(with_defaults, DIM_PRODUCT)


def validate_customers(customers: DataFrame, dim_geo: DataFrame) -> DataFrame:
    """Validate that each customer has a `customer_unique_id` and a zip that exists in `dim_geo`."""
    return validate_rows(
        customers.select(*DIM_CUSTOMER.columns), DIM_CUSTOMER, {DIM_GEO: dim_geo}
    )


def validate_sellers(sellers: DataFrame, dim_geo: DataFrame) -> DataFrame:
    """Validate that each seller's zip exists in `dim_geo`."""
    return validate_rows(
        sellers.select(*DIM_SELLER.columns), DIM_SELLER, {DIM_GEO: dim_geo}
    )


def translate_categories(
    products: DataFrame, translation: DataFrame, collation: str | None = None
) -> DataFrame:
    """Translate categories to English and reset unrecognized names to the default.

    Names already in the English list are preserved. As with SQL `NOT IN`, a null English name in
    the lookup means nothing is reset. Comparison is binary unless `collation` is given.
    """
    translated = update_from_lookup(products, CATEGORY, translation, collation)
    english_names = translation.select("product_category_name_english")
    flagged = flag_unlisted(translated, CATEGORY, english_names, collation)
    with_defaults = update_where(
        flagged, CATEGORY, col("is_unlisted"), lit(DEFAULT_CATEGORY)
    )
    return with_defaults.drop("is_unlisted")


def validate_translated_products(read_staged: StagedFeedReader) -> DataFrame:
    """Run `validate_products` on the staged products and translate their categories."""
    return translate_categories(
        validate_products(read_staged(PRODUCTS)), read_staged(TRANSLATION)
    )


def derive_dimensions(read_staged: StagedFeedReader) -> Dimensions:
    """Return the dimensions as lazy DataFrames over the staged feeds, without writing them."""
    dim_geo = filter_valid_rows(validate_geo(read_staged(GEOLOCATION)))
    return Dimensions(
        dim_geo,
        filter_valid_rows(validate_translated_products(read_staged)),
        filter_valid_rows(validate_customers(read_staged(CUSTOMERS), dim_geo)),
        filter_valid_rows(validate_sellers(read_staged(SELLERS), dim_geo)),
    )


def load_dimensions(store: Store, read_staged: StagedFeedReader) -> None:
    """Append valid rows with new keys to the dimension tables, without publishing.

    Existing rows are never updated. Rejected rows go to each dimension's rejects table.
    """
    store.create(*DIMENSIONS, SOURCE_CATEGORIES)

    def reject_existing(table: Table, validated: DataFrame) -> DataFrame:
        if not store.paths(table.name):
            return validated
        return reject_existing_keys(validated, store.read(table.name), table.key)

    def append_new_rows(table: Table, validated: DataFrame) -> None:
        store.append_screened(
            table.name, table.rejects, reject_existing(table, validated)
        )

    def load_geo_and_dependents() -> None:
        append_new_rows(DIM_GEO, validate_geo(read_staged(GEOLOCATION)))
        dim_geo = store.read(DIM_GEO.name)
        run_concurrently(
            store.spark,
            [
                lambda: append_new_rows(
                    DIM_CUSTOMER, validate_customers(read_staged(CUSTOMERS), dim_geo)
                ),
                lambda: append_new_rows(
                    DIM_SELLER, validate_sellers(read_staged(SELLERS), dim_geo)
                ),
            ],
        )

    new_products = filter_valid_rows(
        reject_existing(DIM_PRODUCT, validate_products(read_staged(PRODUCTS)))
    )
    source_categories = new_products.select(*SOURCE_CATEGORIES.columns)
    run_concurrently(
        store.spark,
        [
            load_geo_and_dependents,
            lambda: append_new_rows(
                DIM_PRODUCT, validate_translated_products(read_staged)
            ),
            lambda: store.append(SOURCE_CATEGORIES.name, source_categories),
        ],
    )
