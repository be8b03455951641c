import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from stallbook.plans import build, incremental, inserts, layout
from stallbook.plans.fact import star_join
from stallbook.plans.staging import stage_delivery
from stallbook.reports.sales import monthly_sales
from stallbook.schema import (
    CSV_RECORDS,
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_SALES,
    ORDERS_BY_MONTH,
    ORDERS,
    REJECTED_DELIVERY_LINES,
)
from stallbook.session import settings
from stallbook.sources.store import Store
from stallbook.warehouse import Warehouse
from tests.markets import TINY, make_df, records, write_market
from tests.support import LARGE_DATA_SETTINGS, as_text, rows_of

# Synthetic incremental delivery to load on top of the TINY dataset.
DELIVERY_RECORDS = {
    "geolocation": ["9999,-10,-40,town,BA", "1001,0,0,town,AA"],
    "sellers": ["s4,9999,town,BA", "s1,9999,moved,BA"],
    "customers": ["c7,u1,9999,town,BA"],
    "products": ["p8,brinquedos,1,1,1,100,1,1,1", "p1,brinquedos,1,1,1,5,1,1,1"],
    "translation": ["brinquedos,toys"],
    "orders": [
        "o7,c7,placed,2017-01-20 08:00:00,,,,",
        "o1,c1,delivered,2017-01-15 10:05:00,,,,",
    ],
    "order_items": [
        "o7,1,p8,s4,,5.00,1.00",
        "o7,2,p1,s1,,6.00,1.00",
        "o7,3,p1,s1,,-1.00,1.00",
        "o1,1,p1,s1,,999.00,1.00",
        "o2,2,p1,s1,,7.00,1.00",
    ],
}


@pytest.fixture(scope="module")
def sent_dir(tmp_path_factory):
    return write_market(
        tmp_path_factory.mktemp("sent"), {CSV_RECORDS: records(DELIVERY_RECORDS)}
    )


@pytest.fixture(scope="module")
def delivery(spark, sent_dir, tmp_path_factory):
    return stage_delivery(spark, sent_dir, str(tmp_path_factory.mktemp("staging")))


def as_text_by_key(lines, *columns):
    return as_text(lines.orderBy(*FACT_SALES.key).select(*FACT_SALES.key, *columns))


def test_load_inserts_new_keys_without_updating_existing_rows(tiny_store, sent_dir):
    snapshot = tiny_store.at()
    for _ in range(2):
        incremental.load_csv(tiny_store, sent_dir)

    assert tiny_store.version == snapshot.version + 1
    inserted = tiny_store.read("fact_sales", since=snapshot)
    assert (
        as_text_by_key(inserted, "category", "seller_state")
        == "o7 1 toys BA; o7 2 beauty SP"
    )
    rejected = as_text_by_key(tiny_store.read(REJECTED_DELIVERY_LINES.name), "reason")
    assert rejected == "o1 1 stored_key; o2 2 no_order; o7 3 bad_amount"
    warehouse = Warehouse.of(tiny_store)
    joined = star_join(warehouse.sales, warehouse)
    assert rows_of(joined) == rows_of(warehouse.sales, *joined.columns)


def test_reload_inserts_no_rows_after_delivery_history_is_cleared(tiny_store, delivery):
    incremental.load_delivery(tiny_store, delivery)
    tiny_store.publish(deliveries=[])
    snapshot = tiny_store.at()
    incremental.load_delivery(tiny_store, delivery)
    for name in ("dim_geo", "dim_product", "dim_customer", "dim_seller", "fact_sales"):
        assert tiny_store.read(name, since=snapshot).isEmpty()


def test_failure_before_fact_load_publishes_no_dimension_rows(
    spark, tiny_store, delivery, monkeypatch
):
    monkeypatch.setattr(incremental, "screen_lines", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        incremental.load_delivery(tiny_store, delivery)
    assert Warehouse.open(spark, tiny_store.root).dim_seller.count() == 3


def test_replay_recovers_each_line_once(spark, tiny_store, delivery):
    incremental.load_delivery(tiny_store, delivery)
    orders = incremental.get_known_orders(
        make_df(spark, ORDERS, TINY[ORDERS]), delivery.read("orders")
    )

    recovered = incremental.replay_rejected_lines(tiny_store, orders)
    assert as_text_by_key(recovered, "reason") == "o4 3 no_seller"
    assert incremental.replay_rejected_lines(tiny_store, orders).isEmpty()
    assert as_text_by_key(tiny_store.at().read("rejected_lines")) == "o4 2; o5 1; o9 1"

    replayed = incremental.replay_delivered_lines(tiny_store, orders)
    assert as_text_by_key(
        replayed, "customer_id", "delivery", "first_reason", "reason"
    ) == ("o2 2 c2 1 no_order None; o7 3 None 1 bad_amount bad_amount")
    version = tiny_store.version
    assert (
        as_text_by_key(incremental.replay_delivered_lines(tiny_store, orders)) == "o7 3"
    )
    assert tiny_store.version == version
    assert (
        as_text_by_key(tiny_store.at().read(REJECTED_DELIVERY_LINES.name))
        == "o1 1; o7 3"
    )
    assert tiny_store.at().read("fact_sales").count() == 13


def test_rebuild_requires_replace_to_discard_loaded_delivery(spark, delivery, tmp_path):
    export_dir = write_market(tmp_path / "in", TINY)
    warehouse_dir = str(tmp_path / "warehouse")
    incremental.load_delivery(
        build.build_warehouse(spark, export_dir, warehouse_dir), delivery
    )
    os.utime(tmp_path / "in/raw_sellers.parquet", (0, 0))
    with pytest.raises(build.RebuildRefused):
        build.build_warehouse(spark, export_dir, warehouse_dir)
    assert Warehouse.open(spark, warehouse_dir).sales.count() == 11
    assert (
        build.build_warehouse(spark, export_dir, warehouse_dir, replace=True)
        .read("fact_sales")
        .count()
        == 9
    )


def test_monthly_refresh_reflects_late_arriving_sales_and_deletes(
    spark, tiny_store, delivery, store
):
    def refresh_and_assert_current():
        for _ in range(2):
            incremental.refresh_monthly_sales(tiny_store, Store(spark, store.root))
        report = Store(spark, store.root).read("monthly_sales")
        assert rows_of(report) == rows_of(monthly_sales(Warehouse.of(tiny_store)))

    refresh_and_assert_current()
    incremental.load_delivery(tiny_store, delivery)
    refresh_and_assert_current()
    tiny_store.delete("fact_sales", spark.sql("SELECT 'o4' AS order_id"))
    tiny_store.publish()
    refresh_and_assert_current()
    assert Store(spark, store.root).version == 3


def test_append_ignore_keeps_valid_row_over_invalid_duplicate(spark, tiny_store):
    snapshot = tiny_store.at()
    rows = [("s5", 7, "a"), ("s5", 1002, "b"), ("s5", 3003, "c"), ("s1", 1002, "d")]
    inserts.append_ignore(tiny_store, DIM_SELLER, make_df(spark, DIM_SELLER, rows))
    rejected = tiny_store.read(DIM_SELLER.rejects, since=snapshot).orderBy(
        "seller_city"
    )
    assert as_text(rejected.select("reason")) == (
        "foreign_key:seller_zip_code_prefix; repeated_key; stored_key"
    )
    inserts.append_ignore(tiny_store, DIM_SELLER, make_df(spark, DIM_SELLER, rows))
    assert rows_of(tiny_store.at().read("dim_seller", since=snapshot)) == [
        ("s5", 1002, "b")
    ]


@pytest.mark.parametrize(
    "fault",
    [
        {"price": "-0.01"},
        {"price": "NULL"},
        {"product_id": "'unknown'"},
        {"order_id": "'o2'"},
        {"order_id": "'good'"},
    ],
    ids=["negative price", "null price", "orphan", "stored key", "repeated key"],
)
def test_append_strict_rejects_batch_on_any_violation(spark, tiny_store, tiny, fault):
    sale = tiny.sales.filter("order_id = 'o2'")
    valid_sale = sale.withColumn("order_id", lit("good"))
    invalid_sale = sale.withColumns(
        {c: expr(sql) for c, sql in ({"order_id": "'bad'"} | fault).items()}
    )
    with pytest.raises(inserts.BatchRejectedError):
        inserts.append_strict(tiny_store, FACT_SALES, valid_sale.union(invalid_sale))
    assert Store(spark, tiny_store.root).read("fact_sales").count() == 9


def test_append_strict_applies_column_defaults(spark, store):
    inserts.append_strict(store, DIM_PRODUCT, spark.sql("SELECT 'p' AS product_id"))
    assert rows_of(store.at().read("dim_product")) == [("p", "General", None)]


def test_merge_upserts_whole_rows_and_is_idempotent(spark, store):
    inserts.merge(
        store, DIM_PRODUCT, make_df(spark, DIM_PRODUCT, [("a", "x", 1), ("b", "x", 1)])
    )
    for _ in range(2):
        inserts.merge(
            store, DIM_PRODUCT, make_df(spark, DIM_PRODUCT, [("a",), ("c", "y", 2)])
        )
    assert store.version == 2
    merged = rows_of(store.at().read("dim_product"))
    assert merged == [("a", None, None), ("b", "x", 1), ("c", "y", 2)]


@pytest.mark.parametrize("open_files", ["0", "4"])
def test_skewed_partition_is_split_into_files_sorted_by_purchase_date(
    spark, tmp_path, open_files
):
    sales = spark.range(8000).selectExpr(
        "string(id) AS order_id",
        "1 AS order_item_id",
        "timestampadd(MINUTE, pmod(hash(id), 3), TIMESTAMP_NTZ '2023-11-17') AS purchase_date",
    )
    with settings(
        spark,
        LARGE_DATA_SETTINGS | {"spark.sql.maxConcurrentOutputFileWriters": open_files},
    ):
        layout.write_by_month(Store(spark, str(tmp_path)), sales)
    files = [
        pq.ParquetFile(path).read() for path in tmp_path.rglob("ym=202311/*.parquet")
    ]
    assert sum(map(len, files)) == 8000
    assert max(map(len, files)) < 2000
    for timestamps in (file["purchase_date"].to_pylist() for file in files):
        assert timestamps == sorted(timestamps)


def test_rewrite_by_month_leaves_no_duplicates_for_parquet_readers(
    spark, tiny, tmp_path
):
    for _ in range(2):
        layout.write_by_month(Store(spark, str(tmp_path)), tiny.fact_sales)
    parquet_sales = spark.read.parquet(str(tmp_path / layout.SALES_BY_MONTH.name))
    assert rows_of(parquet_sales.drop("ym")) == rows_of(tiny.fact_sales)


def test_date_range_read_includes_new_sales_and_prunes_partitions(tiny_store, delivery):
    snapshot = tiny_store.at()
    incremental.load_delivery(tiny_store, delivery)
    sales = layout.read_sales_between(
        tiny_store, datetime(2017, 1, 20, 8), datetime(2017, 2, 1)
    )
    assert as_text_by_key(sales) == "o2 1; o3 1; o3 2; o3 3; o7 1; o7 2"
    assert not any("ym=201802" in file for file in sales.inputFiles())
    unchanged_months = [201702, 201802]
    assert tiny_store.paths("fact_sales", unchanged_months) == snapshot.paths(
        "fact_sales", unchanged_months
    )


def test_merge_rewrites_only_affected_partitions(spark, store):
    inserts.merge(store, ORDERS_BY_MONTH, make_df(spark, ORDERS, TINY[ORDERS]))
    other_month_paths = store.paths("orders", range(201702, 999999))
    inserts.merge(
        store,
        ORDERS_BY_MONTH,
        make_df(spark, ORDERS, [("o1", "c1", "lost", "2017-01-15")]),
    )
    assert (
        len(other_month_paths) == 3
        and store.paths("orders", range(201702, 999999)) == other_month_paths
    )
    assert rows_of(store.read("orders", months=[201701]), "order_status") == [
        ("canceled",),
        ("lost",),
    ]
