"""Tests for corrections, reconciliation, compaction and the SQL database on the tiny warehouse."""

from pathlib import Path

import pytest

from stallbook.plans import build, database, incremental, layout, reconcile
from stallbook.plans.corrections import correct_dimensions
from stallbook.plans.fact import star_join
from stallbook.plans.staging import stage_delivery
from stallbook.reports.run import REPORTS, VIEWS
from stallbook.schema import (
    CSV_RECORDS,
    CUSTOMER_CORRECTIONS,
    PRODUCT_CORRECTIONS,
    TRANSLATION,
    WAREHOUSE_TABLES,
)
from stallbook.sources.store import Store
from stallbook.warehouse import Warehouse
from tests.markets import make_df, records, write_market
from tests.support import as_text, rows_of
from tests.test_incremental import DELIVERY_RECORDS


@pytest.fixture(scope="module")
def delivery(spark, tmp_path_factory):
    source_dir = write_market(
        tmp_path_factory.mktemp("sent"), {CSV_RECORDS: records(DELIVERY_RECORDS)}
    )
    return stage_delivery(spark, source_dir, str(tmp_path_factory.mktemp("staging")))


def test_corrections_update_sales_in_one_commit_and_are_idempotent(spark, tiny_store):
    zip_corrections = [
        (2, "2024-01-02", "c4", 1002),
        (1, "2024-01-02", "c4", 2002),
        (3, "2024-01-01", "c4", 1001),
    ]
    zip_corrections += [(4, "2024-01-03", "c4", 4004), (5, "2024-01-03", "C4", 1001)]
    category_corrections = [
        (1, "2024-01-01", "p5", "moveis"),
        (2, "2024-01-02", "p5", "x" * 101),
    ]
    translations = [("beleza", "beauty"), ("moveis", "furniture")]
    inputs = {
        CUSTOMER_CORRECTIONS: zip_corrections,
        PRODUCT_CORRECTIONS: category_corrections,
        TRANSLATION: translations,
    }
    before = tiny_store.at()
    for _ in range(2):
        correct_dimensions(
            tiny_store, *(make_df(spark, table, rows) for table, rows in inputs.items())
        )

    assert tiny_store.version == before.version + 1
    wh = Warehouse.open(spark, tiny_store.root)
    changed_df = wh.sales.exceptAll(before.read("fact_sales"))
    assert rows_of(changed_df, "product_id", "customer_zip", "state", "category") == [
        ("p5", 1002, "SP", "furniture"),
        ("p6", 1002, "SP", "General"),
    ]
    joined_df = star_join(wh.sales, wh)
    assert rows_of(joined_df) == rows_of(wh.sales, *joined_df.columns)
    assert tiny_store.paths("fact_sales", [201701]) == before.paths(
        "fact_sales", [201701]
    )
    assert rows_of(
        tiny_store.read(CUSTOMER_CORRECTIONS.rejects), "correction_id", "reason"
    ) == [
        (4, "foreign_key:customer_zip_code_prefix"),
        (5, "foreign_key:customer_id"),
    ]


def test_new_translation_restores_defaulted_category(spark, tiny_store):
    empty_corrections = [
        make_df(spark, table, [])
        for table in (CUSTOMER_CORRECTIONS, PRODUCT_CORRECTIONS)
    ]
    correct_dimensions(
        tiny_store,
        *empty_corrections,
        make_df(spark, TRANSLATION, [("outros", "other")]),
    )
    categorized_df = tiny_store.read("fact_sales").filter("category <> 'General'")
    assert rows_of(categorized_df, "order_id", "category") == [
        ("o2", "other"),
        ("o4", "other"),
    ]


def test_reconciliation_reports_differences_between_live_and_rebuilt_warehouse(
    spark, tiny_dir, tiny_store, delivery, store
):
    incremental.load_delivery(tiny_store, delivery)
    rebuilt_store = reconcile.rebuild(
        spark, tiny_dir, [delivery], f"{store.root}/rebuilt"
    )
    differences_df = reconcile.write_differences(tiny_store, rebuilt_store, store)
    assert as_text(differences_df.orderBy("table_name", "id")) == (
        "dim_geo 1001 None changed state,lat,lng None; "
        "fact_sales o2 2 only_rebuilt None 7.00; fact_sales o4 3 only_rebuilt None 10.00"
    )
    assert Store(spark, tiny_store.root).version == tiny_store.version


def test_published_changes_are_visible_to_other_sql_sessions(
    spark, tiny_store, delivery, tmp_path
):
    other_session = spark.newSession()

    def assert_catalog_matches_store():
        for table in WAREHOUSE_TABLES[-2:]:
            assert rows_of(other_session.table(f"live.{table.name}")) == rows_of(
                tiny_store.read(table.name)
            )

    database.register_database(tiny_store, "live")
    incremental.load_delivery(tiny_store.branch(str(tmp_path / "trial")), delivery)
    assert_catalog_matches_store()
    incremental.load_delivery(tiny_store, delivery)
    assert_catalog_matches_store()
    layout.compact_tables(tiny_store, keep_versions=1)
    assert_catalog_matches_store()
    database.register_database(tiny_store, "live")
    totals_df = other_session.sql(
        "SELECT live.weight_band(2000), sum(lines) FROM live.state_logistics"
    )
    assert as_text(totals_df) == "medium 11"


def test_registered_views_match_reports(spark, dirty_dir, tmp_path):
    branch_store = build.get_or_build_store(spark, dirty_dir).branch(str(tmp_path))
    database.register_database(branch_store, "dirty")
    for name in VIEWS:
        view_df = spark.table(f"dirty.{name}")
        report_df = REPORTS[name](Warehouse.of(branch_store))
        assert view_df.dtypes == report_df.dtypes and rows_of(view_df) == rows_of(
            report_df
        )


def test_compaction_merges_only_small_files_and_vacuums_originals(spark, store):
    large_df = store.append(
        "t", spark.range(5000, numPartitions=1).selectExpr("xxhash64(id) AS v")
    )
    for value in ("1L", "1L", "bigint(NULL)"):
        store.append("t", spark.sql(f"SELECT {value} AS v"))
    store.publish()
    original_rows = rows_of(store.read("t"))
    original_file_sizes = store.file_sizes("t")

    layout.compact_tables(store, small_bytes=10_000, commit=False)
    assert Store(spark, store.root).file_sizes("t") == original_file_sizes
    for _ in range(2):
        layout.compact_tables(store, small_bytes=10_000)
    assert store.version == 2 and len(store.file_sizes("t")) == 2
    assert set(large_df.inputFiles()) < set(store.read("t").inputFiles())
    assert rows_of(store.read("t")) == rows_of(store.at(1).read("t")) == original_rows

    layout.compact_tables(store, small_bytes=10_000, keep_versions=1)
    assert len(list(Path(store.root.removeprefix("file:")).rglob("*.parquet"))) == 2


def test_compaction_preserves_month_partitions(tiny_store, delivery):
    incremental.load_delivery(tiny_store, delivery)
    before = tiny_store.at()
    layout.compact_tables(tiny_store, ["fact_sales"])
    assert (
        len(before.file_sizes("fact_sales")),
        len(tiny_store.file_sizes("fact_sales")),
    ) == (4, 3)
    assert tiny_store.paths("fact_sales", [201802]) == before.paths(
        "fact_sales", [201802]
    )
    assert tiny_store.read("fact_sales", months=[201701]).count() == 7
