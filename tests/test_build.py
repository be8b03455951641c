import pytest
from pyspark.sql.functions import expr

from stallbook.operators.updates import IGNORE_CASE_AND_ACCENTS
from stallbook.plans import build
from stallbook.plans.audit import Audit, LoadRefused, audit_and_publish, audit_sales
from stallbook.plans.dimensions import translate_categories
from stallbook.plans.fact import find_hot_join_keys, screen_lines
from stallbook.schema import DIM_PRODUCT, ORDER_ITEMS, ORDERS, SELLERS, TRANSLATION
from stallbook.session import settings, run_concurrently
from stallbook.sources.store import Store
from stallbook.warehouse import Warehouse
from tests.markets import TINY, make_df, write_market
from tests.support import LARGE_DATA_SETTINGS, as_text, rows_of


def test_builds_expected_dimensions_from_tiny_dataset(tiny):
    assert as_text(tiny.dim_geo.orderBy("zip_code_prefix")) == (
        "1001 SP -23.55000000 -46.65000000; 1002 SP -22.00000000 -47.00000000; "
        "2002 RJ -22.90000000 -43.20000000; 3003 MG -19.90000000 -43.90000000"
    )
    assert as_text(tiny.dim_product.orderBy("product_id")) == (
        "p1 beauty 1999; p2 beauty 2000; p3 furniture 10000; p4 furniture 10001; "
        "p5 General None; p6 General 500"
    )
    assert rows_of(tiny.dim_customer, "customer_id") == [
        ("c1",),
        ("c2",),
        ("c3",),
        ("c4",),
    ]
    assert rows_of(tiny.dim_seller, "seller_id") == [("s1",), ("s2",), ("s3",)]


def test_rejected_rows_are_stored_with_reason(tiny_store):
    def get_reject_reasons(table, *key_cols):
        return as_text(
            tiny_store.read(table).select(*key_cols, "reason").orderBy(*key_cols)
        )

    assert (
        get_reject_reasons("dim_geo_rejects", "state")
        == "BA range:lat; SP repeated_key"
    )
    assert (
        get_reject_reasons("dim_product_rejects", "product_id")
        == "p7 range:product_weight_g"
    )
    assert (
        get_reject_reasons("dim_seller_rejects", "seller_id")
        == "s4 foreign_key:seller_zip_code_prefix"
    )
    assert get_reject_reasons("dim_customer_rejects", "customer_id") == (
        "c5 foreign_key:customer_zip_code_prefix; c6 not_null:customer_zip_code_prefix"
    )
    assert get_reject_reasons("rejected_lines", "order_id", "order_item_id") == (
        "o4 2 no_product; o4 3 no_seller; o5 1 no_customer; o9 1 no_order"
    )
    assert tiny_store.notes["audit"] == {
        "staged_rows": 13,
        "loaded_rows": 9,
        "faults": 0,
    }


@pytest.mark.parametrize(
    ("lookup", "collation", "expected"),
    [
        ([("maçã", "apple")], None, "apple; General; apple; General; General"),
        (
            [("maçã", "apple")],
            IGNORE_CASE_AND_ACCENTS,
            "apple; apple; apple; Apple; General",
        ),
        (
            [("maçã", "b"), ("maçã", "a"), ("a", "z")],
            None,
            "a; General; General; General; General",
        ),
        ([("maçã", None)], None, "None; MACA; apple; Apple; maçã "),
        ([], None, "General; General; General; General; General"),
    ],
)
def test_translate_categories(spark, lookup, collation, expected):
    categories = ["maçã", "MACA", "apple", "Apple", "maçã "]
    products = make_df(
        spark, DIM_PRODUCT, [(f"p{i}", name) for i, name in enumerate(categories)]
    )
    translated = translate_categories(
        products, make_df(spark, TRANSLATION, lookup), collation
    )
    assert (
        as_text(translated.orderBy("product_id").select("product_category_name"))
        == expected
    )


def test_failed_build_resumes_without_reloading_dimensions(
    spark, tiny_dir, tiny, tmp_path, monkeypatch
):
    def crash(*_):
        raise OSError("executors lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="executors lost"):
        patch.setattr("stallbook.plans.audit.audit_sales", crash)
        build.build_warehouse(spark, tiny_dir, str(tmp_path))
    partial_warehouse = Warehouse.open(spark, str(tmp_path))
    assert (
        partial_warehouse.dim_customer.count(),
        partial_warehouse.sales.count(),
    ) == (4, 0)
    (staging_dir,) = map(str, tmp_path.glob("_builds/*/staging"))
    assert Store(spark, staging_dir).read(ORDER_ITEMS.name).count() == 13

    monkeypatch.setattr(build, "load_dimensions", crash)
    resumed_store = build.build_warehouse(spark, tiny_dir, str(tmp_path))
    assert rows_of(Warehouse.open(spark, str(tmp_path)).sales) == rows_of(tiny.sales)
    assert ORDER_ITEMS.name not in Store(spark, staging_dir)
    assert not list(tmp_path.glob("_builds/*/staging/**/*.parquet"))
    assert (
        build.build_warehouse(spark, tiny_dir, str(tmp_path)).version
        == resumed_store.version
    )


def test_rebuild_publishes_atomically_after_audit_passes(spark, tiny_store, tmp_path):
    def count_published_rows():
        warehouse = Warehouse.open(spark, tiny_store.root)
        return warehouse.dim_seller.count(), warehouse.sales.count()

    single_seller_dir = write_market(tmp_path / "in", TINY | {SELLERS: [("s2", 2002)]})
    with pytest.raises(LoadRefused, match="lost more than 0.5"):
        build.build_warehouse(spark, single_seller_dir, tiny_store.root, max_loss=0.5)
    assert count_published_rows() == (3, 9)
    build.build_warehouse(spark, single_seller_dir, tiny_store.root)
    assert count_published_rows() == (1, 2)


def test_rule_change_triggers_rebuild_of_same_input(
    spark, tiny_dir, tiny_store, monkeypatch
):
    def build_and_get_fact_paths():
        return build.build_warehouse(spark, tiny_dir, tiny_store.root).paths(
            "fact_sales"
        )

    assert build_and_get_fact_paths() == tiny_store.paths("fact_sales")
    monkeypatch.setattr(build, "DECLARATIONS", "stricter")
    assert build_and_get_fact_paths() != tiny_store.paths("fact_sales")


def test_empty_export_does_not_overwrite_warehouse(spark, tiny_store, empty_dir):
    with pytest.raises(LoadRefused, match="empty"):
        build.build_warehouse(spark, empty_dir, tiny_store.root)
    assert build.warehouse_of(spark, tiny_store.root).sales.count() == 9


def test_warehouse_of_is_thread_safe_and_detects_export_changes(spark, tmp_path):
    def count_sales():
        return build.warehouse_of(spark, str(tmp_path)).sales.count()

    write_market(tmp_path, TINY)
    assert run_concurrently(spark, [count_sales, count_sales]) == [9, 9]
    write_market(tmp_path, TINY | {ORDERS: TINY[ORDERS][:1]})
    assert count_sales() == 4


def test_audit_max_loss_threshold_is_inclusive():
    Audit(staged_rows=100, loaded_rows=71, faults=0).require_pass(max_loss=0.29)
    with pytest.raises(LoadRefused):
        Audit(staged_rows=100, loaded_rows=70, faults=0).require_pass(max_loss=0.29)


def test_audit_detects_duplicate_keys_and_invalid_amounts(tiny):
    duplicate_sale = tiny.sales.filter("order_id = 'o2'")
    negative_sale = duplicate_sale.replace("o2", "o7").withColumn(
        "price", duplicate_sale.price * -1
    )
    audit = audit_sales(
        tiny.sales.union(duplicate_sale).union(negative_sale), tiny.sales, tiny
    )
    assert audit == Audit(staged_rows=9, loaded_rows=11, faults=2)
    with pytest.raises(LoadRefused, match="rules"):
        audit.require_pass()


@pytest.mark.parametrize("column", ["product_id", "seller_id", "customer_id"])
def test_audit_detects_orphaned_foreign_key(tiny, column):
    sales = tiny.sales.withColumn(
        column, expr(f"if(order_id = 'o2', 'gone', {column})")
    )
    assert audit_sales(sales, tiny.sales, tiny).faults == 1


def test_rejected_load_preserves_published_fact_table(spark, tiny, store):
    lines, orders = (make_df(spark, feed, TINY[feed]) for feed in (ORDER_ITEMS, ORDERS))
    audit_and_publish(store, lines, orders, tiny, max_loss=0.5)
    with pytest.raises(LoadRefused) as exc_info:
        audit_and_publish(
            store, lines, orders.filter("order_id = 'o2'"), tiny, max_loss=0.5
        )
    assert exc_info.value.audit.loaded_rows == 1
    assert rows_of(Store(spark, store.root).read("fact_sales")) == rows_of(tiny.sales)


def test_salted_join_matches_unsalted_join(spark, tiny):
    orders = make_df(spark, ORDERS, TINY[ORDERS])
    lines = spark.range(120_000).selectExpr(
        "element_at(array('o1', 'o1', 'o3', 'o9'), int(id % 4) + 1) AS order_id",
        "int(id) AS order_item_id",
        "if(id % 3 = 0, NULL, 'p1') AS product_id",
        "if(id % 5 = 0, 's4', 's1') AS seller_id",
        "CAST(NULL AS timestamp_ntz) AS shipping_limit_date",
        "CAST(id % 7 - 1 AS decimal(10,2)) AS price",
        "CAST(1 AS decimal(10,2)) AS freight_value",
    )
    hot_keys = find_hot_join_keys(lines, orders)
    assert len(hot_keys) >= 6
    with settings(spark, LARGE_DATA_SETTINGS):
        salted, unsalted = (
            screen_lines(lines, orders, tiny, keys)
            .selectExpr("count(*)", "sum(hash(*))")
            .first()
            for keys in (hot_keys, [])
        )
    assert salted == unsalted
