"""Apply customer and product corrections and propagate them to the denormalized sales columns."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, desc, expr

from stallbook.operators.joins import find_hot_keys, null_safe_filter_join, salted_join
from stallbook.operators.keys import first_per_key
from stallbook.operators.rules import (
    filter_valid_rows,
    conform_to_schema,
    refused,
    validate_rows,
)
from stallbook.plans.database import publish_amendment
from stallbook.plans.dimensions import CATEGORY, translate_categories
from stallbook.schema import (
    CUSTOMER_CORRECTIONS,
    DEFAULT_CATEGORY,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    PRODUCT_CORRECTIONS,
    SOURCE_CATEGORIES,
    Table,
)
from stallbook.session import stored, run_concurrently
from stallbook.sources.store import Store
from stallbook.warehouse import Dimensions

_ZIP = "customer_zip_code_prefix"


def correct_dimensions(
    warehouse: Store,
    zip_corrections: DataFrame,
    category_corrections: DataFrame,
    translation: DataFrame,
) -> None:
    """Apply zip and category corrections and retranslate all products in a single commit.

    Corrections with an unknown ID, an unknown zip or an over-long name go to their rejects table.
    The rest are deduplicated per ID by latest `corrected_at`, then highest `correction_id`. Only
    files containing changed rows are rewritten, so a rerun publishes nothing.
    """
    snapshot = warehouse.at()
    updated_customers, updated_products = run_concurrently(
        warehouse.spark,
        [
            partial(_correct_customer_zips, warehouse, zip_corrections),
            partial(
                _recategorise_products, warehouse, category_corrections, translation
            ),
        ],
    )
    _update_sales(warehouse, updated_customers, updated_products)
    if any(
        name not in snapshot or warehouse.paths(name) != snapshot.paths(name)
        for name in warehouse
    ):
        publish_amendment(warehouse)


def _correct_customer_zips(warehouse: Store, corrections: DataFrame) -> DataFrame:
    latest = _resolve_corrections(
        warehouse, CUSTOMER_CORRECTIONS, corrections, "customer_id"
    )
    customers = warehouse.read(DIM_CUSTOMER.name).withColumnRenamed(_ZIP, "old_zip")
    updates = customers.join(latest, "customer_id").filter(f"{_ZIP} <> old_zip")
    return _overwrite(warehouse, DIM_CUSTOMER, updates)


def _recategorise_products(
    warehouse: Store, corrections: DataFrame, translation: DataFrame
) -> DataFrame:
    latest = _resolve_corrections(
        warehouse, PRODUCT_CORRECTIONS, corrections, "product_id"
    )
    with_defaults = latest.fillna({CATEGORY: DEFAULT_CATEGORY})
    source_updates = null_safe_filter_join(
        with_defaults, warehouse.read(SOURCE_CATEGORIES.name), "left_anti"
    )
    _overwrite(warehouse, SOURCE_CATEGORIES, source_updates)
    # Directly appended products have no source category, so fall back to the stored one.
    untranslated = (
        warehouse.read(DIM_PRODUCT.name)
        .withColumnRenamed(CATEGORY, "old_name")
        .join(warehouse.read(SOURCE_CATEGORIES.name), "product_id", "left")
        .withColumn(CATEGORY, coalesce(CATEGORY, "old_name"))
    )
    updates = translate_categories(untranslated, translation).filter(
        f"NOT {CATEGORY} <=> old_name"
    )
    return _overwrite(warehouse, DIM_PRODUCT, updates)


def _resolve_corrections(
    warehouse: Store, table: Table, corrections: DataFrame, id_column: str
) -> DataFrame:
    """Return the latest valid correction per ID and append any rejects not already recorded."""
    parents = {
        f.parent: warehouse.read(f.parent.name) for f in table.fields if f.parent
    }
    validated = stored(
        validate_rows(conform_to_schema(corrections, table), table, parents), table.name
    )
    new_rejects = refused(validated)
    if table.rejects in warehouse:
        new_rejects = null_safe_filter_join(
            new_rejects, warehouse.read(table.rejects), "left_anti"
        )
    if not new_rejects.isEmpty():
        warehouse.append(table.rejects, new_rejects)
    latest_first = [desc("corrected_at"), desc("correction_id")]
    return first_per_key(filter_valid_rows(validated), [id_column], latest_first)


def _overwrite(warehouse: Store, table: Table, df: DataFrame) -> DataFrame:
    updates = stored(df.select(*table.columns), table.name)
    if not updates.isEmpty():
        warehouse.upsert(table.name, updates, table.key)
    return updates


def _update_sales(warehouse: Store, customers: DataFrame, products: DataFrame) -> None:
    address_updates = (
        Dimensions.of(warehouse)
        .with_state(customers, _ZIP)
        .selectExpr("customer_id", f"struct({_ZIP} AS zip, state) AS address")
    )
    category_updates = products.selectExpr(
        "product_id", f"struct({CATEGORY} AS category) AS listing"
    )
    hot_keys = find_hot_keys(
        warehouse.read(FACT_SALES.name), "customer_id", "product_id"
    )

    def join_updates(sales: DataFrame) -> DataFrame:
        with_address = salted_join(
            sales, address_updates, "customer_id", hot_keys, "left"
        )
        return salted_join(
            with_address, category_updates, "product_id", hot_keys, "left"
        )

    updated_columns = {
        "customer_zip": coalesce("address.zip", "customer_zip"),
        "state": coalesce("address.state", "state"),
        "category": expr("nvl2(listing, listing.category, category)"),
    }
    warehouse.rewrite(
        FACT_SALES.name,
        lambda sales: join_updates(sales).filter(
            "address IS NOT NULL OR listing IS NOT NULL"
        ),
        lambda sales: join_updates(sales)
        .withColumns(updated_columns)
        .select(*FACT_SALES.columns),
    )
