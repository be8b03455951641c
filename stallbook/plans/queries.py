"""End-to-end entry points that run each load job on a data directory and return its output.

A data directory contains a typed export and the subsequent CSV delivery. These jobs write only to
the shared scratch directory, so they are a safe way to try a job on new data.
"""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, to_date

from stallbook.functions.clock import year_month
from stallbook.functions.measures import lines, revenue
from stallbook.operators.rules import filter_valid_rows, refused
from stallbook.operators.updates import IGNORE_CASE_AND_ACCENTS
from stallbook.plans import (
    build,
    corrections,
    database,
    dimensions,
    fact,
    incremental,
    inserts,
    layout,
    reconcile,
    staging,
)
from stallbook.plans.staging import staged_delivery, staged_export
from stallbook.schema import (
    CSV_FOLLOWUP,
    CUSTOMER_CORRECTIONS,
    CUSTOMERS,
    DIM_CUSTOMER,
    FACT_SALES,
    GEOLOCATION,
    ORDERS_BY_MONTH,
    ORDER_ITEMS,
    ORDERS,
    PRODUCT_CORRECTIONS,
    PRODUCTS,
    REASON,
    REJECTED_DELIVERY_LINES,
    REJECTED_LINES,
    REVIEWS,
    SALE_COLUMNS,
    SELLERS,
    TRANSLATION,
    WAREHOUSE_TABLES,
)
from stallbook.session import (
    application_folder,
    checkpoint,
    scratch_folder,
    run_concurrently,
)
from stallbook.sources.csv import read_delivery, filter_well_formed
from stallbook.sources.export import export_path, read_export
from stallbook.sources.store import Store
from stallbook.warehouse import Dimensions, Warehouse


def staged_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported order lines that pass length validation, deduplicated by key."""
    return staged_export(spark, data_dir, ORDER_ITEMS)


def staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported orders that pass length validation, deduplicated by ID."""
    return staged_export(spark, data_dir, ORDERS)


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery into a new staging database and count each feed's records by outcome."""
    location = scratch_folder(spark, "staging")
    return staging.staging_account(
        staging.load_staging(
            spark, data_dir, _unique_database_name("staging"), location
        )
    )


def quarantined_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the delivery and return quarantined records with their source, reason and raw text."""
    store = staging.stage_delivery(spark, data_dir, scratch_folder(spark, "staging"))
    return store.read(staging.QUARANTINE.name)


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage only the delivered reviews, preserving free text, and return the staged table."""
    store = _create_temp_store(spark, "reviews")
    staging.stage_feeds(store, data_dir, [REVIEWS])
    store.publish()
    return store.read(REVIEWS.name)


def products_by_blank_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered products that pass dimension validation under each blank policy.

    Parsing a blank weight as 0 rejects the product, and therefore all of its sales.
    """
    zero_policy_df, null_policy_df = (
        filter_valid_rows(
            dimensions.validate_products(
                staged_delivery(spark, data_dir, PRODUCTS, blanks)
            )
        ).selectExpr(f"'{blanks}' AS blanks", "*")
        for blanks in ("zero", "null")
    )
    return zero_policy_df.union(null_policy_df)


def drop_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and drop the delivery. Return each table's prior row count and whether it remains."""
    db_name = _unique_database_name("staging")
    location = scratch_folder(spark, "staging")
    store = staging.load_staging(spark, data_dir, db_name, location)
    tables = [table.name for table in staging.STAGING_TABLES]
    counts_before = checkpoint(_row_counts({"rows_before": store}, tables))
    staging.drop_staging(store, db_name)
    reader = Store(spark, location)
    remaining = [
        t for t in tables if t in reader or spark.catalog.tableExists(f"{db_name}.{t}")
    ]
    return counts_before.withColumn("kept", col("table_name").isin(remaining))


def dim_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one state and the mean coordinates for each zip code."""
    return filter_valid_rows(
        dimensions.validate_geo(staged_export(spark, data_dir, GEOLOCATION))
    )


def untranslated_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension with categories in the source language."""
    return filter_valid_rows(
        dimensions.validate_products(staged_export(spark, data_dir, PRODUCTS))
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension with English categories."""
    return filter_valid_rows(
        dimensions.validate_translated_products(partial(staged_export, spark, data_dir))
    )


def dim_product_folded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `dim_product` using case- and accent-insensitive category matching."""
    return dimensions.translate_categories(
        untranslated_products(spark, data_dir),
        staged_export(spark, data_dir, TRANSLATION),
        IGNORE_CASE_AND_ACCENTS,
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers with a `customer_unique_id` and a known zip code."""
    customers = staged_export(spark, data_dir, CUSTOMERS)
    return filter_valid_rows(
        dimensions.validate_customers(customers, dim_geo(spark, data_dir))
    )


def dim_seller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sellers with a known zip code."""
    sellers = staged_export(spark, data_dir, SELLERS)
    return filter_valid_rows(
        dimensions.validate_sellers(sellers, dim_geo(spark, data_dir))
    )


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the sales facts from the export in a single plan, without writing any tables."""
    return filter_valid_rows(_validated_lines(spark, data_dir)).select(*SALE_COLUMNS)


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged order lines that fail validation, with their reason, price and freight."""
    return refused(_validated_lines(spark, data_dir)).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "price",
        "freight_value",
        REASON,
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged order lines and those that load as sales."""
    return _validated_lines(spark, data_dir).selectExpr(
        "count(*) AS staged_rows", f"count_if({REASON} IS NULL) AS loaded_rows"
    )


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new warehouse and return its sales joined to its four dimensions."""
    wh = Warehouse.of(
        build.build_warehouse(spark, data_dir, scratch_folder(spark, "warehouse"))
    )
    return fact.star_join(wh.sales, wh)


def resume_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a build that stops, resumes and reruns. Return visible row counts at each step."""
    location = scratch_folder(spark, "warehouse")
    snapshots = {}
    for phase, commit in (
        ("at_stop", False),
        ("after_restart", True),
        ("after_rerun", True),
    ):
        build.build_warehouse(spark, data_dir, location, commit=commit)
        snapshots[f"rows_{phase}"] = Store(spark, location)
    return _row_counts(snapshots, [table.name for table in WAREHOUSE_TABLES])


def warehouse_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the warehouse tables in a new database and count their rows with SQL."""
    db_name = _unique_database_name("warehouse")
    database.register_database(_branch_warehouse(spark, data_dir), db_name)
    return spark.sql(
        " UNION ALL ".join(
            f"SELECT '{t.name}' AS table_name, count(*) AS row_count FROM {db_name}.{t.name}"
            for t in WAREHOUSE_TABLES
        )
    )


def publish_sql_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the warehouse from another SQL session after the build and after the delivery load."""
    db_name = _unique_database_name("warehouse")
    reader_session = spark.newSession()
    statement = " UNION ALL ".join(
        [
            *(
                f"SELECT '{t.name}', NULL, count(*), NULL FROM {t.name}"
                for t in WAREHOUSE_TABLES
            ),
            "SELECT 'state_logistics', state, lines, freight_pct FROM state_logistics",
            "SELECT 'category_scorecard', category, lines, freight_pct FROM category_scorecard",
            """SELECT 'weight_band', band, count(*), NULL
               FROM (SELECT weight_band(product_weight_g) AS band FROM dim_product)
               GROUP BY band""",
        ]
    )
    warehouse = build.build_database(
        spark, data_dir, db_name, scratch_folder(spark, "warehouse")
    )
    reader_session.catalog.setCurrentDatabase(db_name)
    results = _create_temp_store(spark, "seen")

    def capture_results(phase: str) -> None:
        df = reader_session.sql(statement).toDF(
            "object_name", "label", "row_count", "freight_pct"
        )
        results.append("objects", df.selectExpr(f"'{phase}' AS moment", "*"))

    capture_results("built")
    incremental.load_delivery(warehouse, _staged_delivery(spark, data_dir))
    capture_results("loaded")
    return results.read("objects")


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery into the warehouse built from the export and return the new sales."""
    warehouse = _branch_warehouse(spark, data_dir)
    snapshot = warehouse.at()
    incremental.load_csv(warehouse, data_dir)
    new_sales = warehouse.read(FACT_SALES.name, since=snapshot)
    dims = Dimensions.of(warehouse).for_lines(new_sales).for_orders(new_sales)
    return fact.star_join(new_sales, dims).drop("seller_state", "product_weight_g")


def replay_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected export lines recovered after the delivery, with their original reason."""
    warehouse, delivery = _prepare_warehouse_and_delivery(spark, data_dir)
    incremental.load_delivery(warehouse, delivery)
    orders = _orders_to_replay(warehouse, data_dir, delivery)
    return incremental.replay_rejected_lines(warehouse, orders).select(
        *SALE_COLUMNS, REASON
    )


def replay_delivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivery and its follow-up, then retry their rejected lines."""
    followup_path = export_path(data_dir, CSV_FOLLOWUP)
    (warehouse, delivery), followup = run_concurrently(
        spark,
        [
            partial(_prepare_warehouse_and_delivery, spark, data_dir),
            partial(_staged_delivery, spark, followup_path),
        ],
    )
    order_batches = [staged_orders(spark, data_dir)]
    for staged in (delivery, followup):
        incremental.load_delivery(warehouse, staged)
        order_batches.append(staged.read(ORDERS.name))
    rejected_df = warehouse.read(REJECTED_DELIVERY_LINES.name)
    orders = incremental.get_known_orders(*order_batches, for_lines=rejected_df)
    replayed_df = incremental.replay_delivered_lines(warehouse, orders)
    return replayed_df.select(*SALE_COLUMNS, "delivery", "first_reason", REASON)


def correct_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply corrections and the latest translations. Return sales with old and new attributes."""
    warehouse = _branch_warehouse(spark, data_dir)
    original_df = warehouse.read(FACT_SALES.name).selectExpr(
        *FACT_SALES.key, "state AS old_state", "category AS old_category"
    )
    lookup = checkpoint(staged_delivery(spark, data_dir, TRANSLATION))
    corrections.correct_dimensions(
        warehouse,
        read_export(spark, data_dir, CUSTOMER_CORRECTIONS),
        read_export(spark, data_dir, PRODUCT_CORRECTIONS),
        staged_export(spark, data_dir, TRANSLATION) if lookup.isEmpty() else lookup,
    )
    corrected_df = Warehouse.open(spark, warehouse.root).sales.selectExpr(
        *FACT_SALES.key,
        "customer_id",
        "product_id",
        "price",
        "customer_zip AS customer_zip_code_prefix",
        "state",
        "category",
    )
    return corrected_df.join(original_df, list(FACT_SALES.key))


def reconcile_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between the incrementally loaded warehouse and a full rebuild."""
    live, delivery = _prepare_warehouse_and_delivery(spark, data_dir)
    location = scratch_folder(spark, "rebuilt")
    rebuilt, _ = run_concurrently(
        spark,
        [
            partial(reconcile.rebuild, spark, data_dir, [delivery], location),
            partial(incremental.load_delivery, live, delivery),
        ],
    )
    return reconcile.write_differences(
        live, rebuilt, _create_temp_store(spark, "differences")
    )


def refresh_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored monthly report refreshed after the delivery, with lines added per month."""
    warehouse, delivery = _prepare_warehouse_and_delivery(spark, data_dir)
    reports = _create_temp_store(spark, "reports")
    incremental.refresh_monthly_sales(warehouse, reports)
    before_df = reports.read(incremental.MONTHLY_SALES).alias("before")
    incremental.load_delivery(warehouse, delivery)
    incremental.refresh_monthly_sales(warehouse, reports)
    return (
        reports.read(incremental.MONTHLY_SALES)
        .alias("now")
        .join(
            before_df,
            expr("now.year <=> before.year AND now.month <=> before.month"),
            "left",
        )
        .selectExpr("now.*", "now.lines - coalesce(before.lines, 0) AS added_lines")
    )


def append_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered customers twice to exercise idempotency, and return the dimension."""
    store = build.get_or_build_dimensions(spark, data_dir).branch(
        scratch_folder(spark, "dimensions")
    )
    snapshot = store.at()
    batch = filter_well_formed(read_delivery(spark, data_dir, CUSTOMERS))
    for _ in range(2):
        inserts.append_ignore(store, DIM_CUSTOMER, batch)
    old_df = snapshot.read(DIM_CUSTOMER.name)
    new_df = store.read(DIM_CUSTOMER.name, since=snapshot)
    return old_df.selectExpr("*", "false AS added").union(
        new_df.selectExpr("*", "true")
    )


def append_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delivered lines in strict mode, one batch per purchase day, and report on each."""
    warehouse, delivery = _prepare_warehouse_and_delivery(spark, data_dir)
    snapshot = warehouse.at()
    dimensions.load_dimensions(warehouse, staging.staged_feed_reader(delivery))
    warehouse.publish()
    candidates = fact.screen_lines(
        delivery.read(ORDER_ITEMS.name),
        delivery.read(ORDERS.name),
        Dimensions.of(warehouse),
    ).filter(f"{REASON} IS NULL OR {REASON} = 'bad_amount'")
    day = to_date("purchase_date")
    batch_results = inserts.append_batches(warehouse, FACT_SALES, candidates, day)
    counts = (
        warehouse.read(FACT_SALES.name, since=snapshot)
        .groupBy(day.alias("day"))
        .agg(lines())
    )
    return batch_results.join(counts, expr("batch <=> day"), "left").selectExpr(
        "batch AS purchase_day",
        "candidate_rows",
        "invalid_rows AS bad_amount_rows",
        "stored_key_rows",
        "coalesce(lines, 0) AS appended_rows",
    )


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered orders and return all orders, marked inserted, updated or unchanged."""
    store = _create_temp_store(spark, "orders")
    store.create(ORDERS_BY_MONTH)
    store.append(ORDERS_BY_MONTH.name, staged_orders(spark, data_dir))
    store.publish()
    values = f"struct({', '.join(ORDERS.values)})"
    before_df = store.read(ORDERS.name).selectExpr("order_id", f"{values} AS before")
    changes = incremental.get_latest_records(
        read_delivery(spark, data_dir, ORDERS), ORDERS
    )
    inserts.merge(store, ORDERS_BY_MONTH, changes)
    action = f"""CASE WHEN before IS NULL THEN 'inserted'
                      WHEN before <=> {values} THEN 'unchanged'
                      ELSE 'updated' END AS action"""
    merged_df = store.read(ORDERS.name).join(before_df, "order_id", "left")
    return merged_df.selectExpr(*ORDERS.columns, action)


def write_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales partitioned by month and summarize each partition."""
    store = _create_temp_store(spark, "by-month")
    layout.write_by_month(store, build.warehouse_of(spark, data_dir).fact_sales)
    return (
        store.read(layout.SALES_BY_MONTH.name)
        .groupBy(year_month("purchase_date").alias("ym"))
        .agg(
            lines(),
            revenue(),
            F.min("purchase_date").alias("first_purchase"),
            F.max("purchase_date").alias("last_purchase"),
        )
    )


def sales_date_lookup(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2023, 10, 15),
    end: datetime = datetime(2023, 12, 14, 23, 59, 59),
) -> DataFrame:
    """Read the sales from `start` to `end` from the warehouse's monthly partitions."""
    return layout.read_sales_between(
        build.get_or_build_store(spark, data_dir), start, end
    )


def live_sales_by_date(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2023, 10, 15),
    end: datetime = datetime(2024, 1, 14, 23, 59, 59),
) -> DataFrame:
    """Return sales from `start` to `end` after a load and replay, with the run that added each."""
    warehouse, delivery = _prepare_warehouse_and_delivery(spark, data_dir)
    built = warehouse.at()
    incremental.load_delivery(warehouse, delivery)
    loaded = warehouse.at()
    orders = _orders_to_replay(warehouse, data_dir, delivery)
    incremental.replay_rejected_lines(warehouse, orders)
    runs = {
        "built": (None, built),
        "loaded": (built, loaded),
        "replayed": (loaded, warehouse),
    }
    sales_by_run = [
        layout.read_sales_between(after, start, end, since=before).withColumn(
            "origin", lit(origin)
        )
        for origin, (before, after) in runs.items()
    ]
    return reduce(DataFrame.union, sales_by_run)


def _validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    read_staged = partial(staged_export, spark, data_dir)
    read_raw = partial(read_export, spark, data_dir)
    dims = dimensions.derive_dimensions(read_staged)
    hot_keys = fact.find_hot_join_keys(read_raw(ORDER_ITEMS), read_raw(ORDERS))
    return fact.screen_lines(
        read_staged(ORDER_ITEMS), read_staged(ORDERS), dims, hot_keys
    )


def _create_temp_store(spark: SparkSession, purpose: str) -> Store:
    return Store(spark, scratch_folder(spark, purpose))


def _unique_database_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex}"


def _branch_warehouse(spark: SparkSession, data_dir: str) -> Store:
    return build.get_or_build_store(spark, data_dir).branch(
        scratch_folder(spark, "warehouse")
    )


def _staged_delivery(spark: SparkSession, data_dir: str) -> Store:
    """Stage the delivery once per application, as `get_or_build_store` does for the warehouse."""
    with application_folder(spark, "staging", data_dir) as location:
        return staging.stage_delivery(spark, data_dir, location)


def _prepare_warehouse_and_delivery(spark: SparkSession, data_dir: str) -> list[Store]:
    return run_concurrently(
        spark,
        [
            partial(step, spark, data_dir)
            for step in (_branch_warehouse, _staged_delivery)
        ],
    )


def _orders_to_replay(warehouse: Store, data_dir: str, delivery: Store) -> DataFrame:
    batches = staged_orders(warehouse.spark, data_dir), delivery.read(ORDERS.name)
    return incremental.get_known_orders(
        *batches, for_lines=warehouse.read(REJECTED_LINES.name)
    )


def _row_counts(snapshots: dict[str, Store], table_names: list[str]) -> DataFrame:
    """Return one row per table, with a row count column for each labelled snapshot."""
    dfs = [
        store.read(name).selectExpr(f"'{name}' AS table_name", f"'{label}' AS label")
        for label, store in snapshots.items()
        for name in table_names
    ]
    placeholder_df = (
        dfs[0].sparkSession.range(1).select(explode(lit(table_names)), lit(None))
    )
    return (
        reduce(DataFrame.union, [*dfs, placeholder_df])
        .groupBy("table_name")
        .agg(*(expr(f"count_if(label = '{label}') AS {label}") for label in snapshots))
    )
