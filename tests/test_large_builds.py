import pytest
from pyspark.sql.functions import expr

from stallbook.operators import slots
from stallbook.operators.rules import conform_to_schema
from stallbook.plans import incremental
from stallbook.plans.audit import Audit, write_and_audit_sales
from stallbook.quality.checks import missing_parents
from stallbook.schema import (
    DIM_PRODUCT,
    DIM_SELLER,
    FACT_SALES,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
)
from stallbook.session import settings
from stallbook.warehouse import Dimensions
from tests.support import (
    measure_shuffle_bytes,
    generate_lines,
    generate_orders,
    full_shuffle_bytes,
    rows_of,
)

pytestmark = pytest.mark.usefixtures("as_if_many")


@pytest.fixture
def stocked(spark, tiny_store):
    """Return the tiny warehouse with too many synthetic products and sellers to broadcast."""
    zip_code = tiny_store.read(DIM_SELLER.name).first().seller_zip_code_prefix
    dim_rows = spark.range(211).selectExpr(
        "md5('p' || id) AS product_id",
        "md5('s' || id) AS seller_id",
        f"{zip_code} AS seller_zip_code_prefix",
    )
    for table in (DIM_PRODUCT, DIM_SELLER):
        tiny_store.append(table.name, conform_to_schema(dim_rows, table))
    tiny_store.publish()
    return tiny_store


@pytest.fixture
def staged(spark, store):
    """Stage 200 synthetic orders of 100 lines each, using the products and sellers in `stocked`."""
    lines = generate_lines(spark, 200, "explode(sequence(1, 100))")
    key_hash = "xxhash64(order_id, order_item_id)"
    overrides = {
        "product_id": expr(f"md5('p' || pmod({key_hash}, 211))"),
        "seller_id": expr(f"md5('s' || pmod({key_hash}, 199))"),
        "price": expr(f"CAST(pmod({key_hash}, 99999989) AS decimal(10,2))"),
        "freight_value": expr(f"CAST(pmod({key_hash}, 99999971) AS decimal(10,2))"),
    }
    store.create(*FEEDS)
    store.append(ORDER_ITEMS.name, lines.withColumns(overrides))
    store.append(ORDERS.name, conform_to_schema(generate_orders(spark, 200), ORDERS))
    store.publish(source="a delivery")
    return store


def test_build_shuffles_lines_once_for_join_and_once_for_write(spark, stocked, staged):
    lines = staged.read(ORDER_ITEMS.name)
    orders = staged.read(ORDERS.name)
    dims, audits = Dimensions.of(stocked), []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: audits.append(write_and_audit_sales(stocked, lines, orders, dims)),
    )
    assert audits == [Audit(20_000, 20_000, 0)]
    assert rows_of(stocked.read(FACT_SALES.name), *lines.columns) == rows_of(lines)
    assert shuffle_bytes / full_shuffle_bytes(lines) < 3


def test_load_shuffles_lines_once_for_join_and_once_for_write(spark, stocked, staged):
    lines = staged.read(ORDER_ITEMS.name)
    stocked.append(
        FACT_SALES.name,
        conform_to_schema(lines.filter("order_item_id = 1"), FACT_SALES),
    )
    stocked.publish()
    snapshot = stocked.at()
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: incremental.load_delivery(stocked, staged)
    )
    inserted = stocked.read(FACT_SALES.name, since=snapshot)
    assert rows_of(inserted, *lines.columns) == rows_of(
        lines.filter("order_item_id > 1")
    )
    assert (
        rows_of(stocked.read("rejected_delivery_lines"), "reason")
        == [("stored_key",)] * 200
    )
    assert shuffle_bytes / full_shuffle_bytes(lines) < 3.5


@pytest.mark.parametrize("hot_parents", [[], ["0L", "1L", "bigint(NULL)"]])
def test_slot_join_matches_left_join_for_null_missing_duplicate_and_hot_keys(
    spark, monkeypatch, hot_parents
):
    monkeypatch.setattr(slots, "_SLOT_ROWS", 50)
    facts = spark.range(600).selectExpr(
        "nullif(id % 40, 7) AS parent",
        "id % 90 AS number",
        "nullif(id % 170, 3) AS large",
        "nullif(id % 9, 2) AS small",
    )
    parents = spark.range(60).selectExpr("nullif(id % 35 + 1, 5) AS parent", "id AS a")
    large_dim = spark.range(200).selectExpr("nullif(id % 150, 4) AS large", "id AS b")
    small_dim = spark.range(8).selectExpr("nullif(id % 6, 1) AS small", "id AS c")
    hot_key_hashes = [
        spark.sql(f"SELECT xxhash64({parent})").first()[0] for parent in hot_parents
    ]
    joined = slots.join_in_slots(
        facts,
        ["parent", "number"],
        parents,
        [small_dim, large_dim],
        600,
        hot_key_hashes,
    )
    expected = facts.join(small_dim, "small", "left").join(large_dim, "large", "left")
    expected = expected.join(parents, "parent", "left")
    assert sorted(joined.columns) == sorted(expected.columns)
    assert rows_of(joined, *expected.columns) == rows_of(expected)


def test_missing_parents_aggregates_before_join_when_parent_size_is_underestimated(
    spark, store
):
    child = store.append(
        "child", spark.range(50_000).selectExpr("pmod(xxhash64(id), 9) AS k")
    )
    parents = store.append("parents", spark.range(1, 9))
    broadcast_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "1m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "1",
    }
    collected_rows = []
    with settings(spark, broadcast_settings):
        orphan_counts = missing_parents(child, "k", parents)
        shuffle_bytes = measure_shuffle_bytes(
            spark, lambda: collected_rows.extend(rows_of(orphan_counts))
        )
    assert collected_rows == [(0, child.filter("k = 0").count())]
    assert shuffle_bytes / full_shuffle_bytes(child) < 0.5
