import pytest

from stallbook.operators import joins
from stallbook.operators.keys import flag_existing_keys
from stallbook.operators.rules import conform_to_schema
from stallbook.plans import incremental
from stallbook.schema import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    FEEDS,
    ORDER_ITEMS,
    ORDERS,
)
from tests.support import (
    measure_shuffle_bytes,
    generate_lines,
    generate_orders,
    full_shuffle_bytes,
    rows_of,
)

pytestmark = pytest.mark.usefixtures("as_if_many")


@pytest.fixture
def ids(spark):
    return generate_lines(spark, 20_000).select("order_id")


@pytest.fixture
def large_store(tiny_store, ids):
    """Return the tiny warehouse with a synthetic customer, product and sale per row in `ids`."""
    keys = ids.selectExpr(
        "order_id",
        "1 AS order_item_id",
        "order_id AS customer_id",
        "order_id AS product_id",
    )
    for table in (DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES):
        tiny_store.append(table.name, conform_to_schema(keys, table))
    tiny_store.publish()
    return tiny_store


def test_load_does_not_shuffle_existing_tables(spark, large_store, ids, store):
    new_lines = generate_lines(spark, 150, 2)
    store.create(*FEEDS)
    store.append(ORDER_ITEMS.name, new_lines.union(generate_lines(spark, 5)))
    store.append(ORDERS.name, conform_to_schema(generate_orders(spark, 150), ORDERS))
    store.publish(source="a delivery")
    snapshot = large_store.at()
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: incremental.load_delivery(large_store, store)
    )
    inserted = large_store.read(FACT_SALES.name, since=snapshot)
    assert rows_of(inserted, *ORDER_ITEMS.columns) == rows_of(new_lines)
    assert (
        rows_of(large_store.read("rejected_delivery_lines"), "reason")
        == [("stored_key",)] * 5
    )
    assert shuffle_bytes < full_shuffle_bytes(ids) / 2


@pytest.mark.parametrize(
    "words, kind", [(1, "bigint"), (1000, "bigint"), (1000, "int")]
)
def test_flag_existing_keys_is_exact_with_saturated_filter_or_type_mismatch(
    spark, monkeypatch, words, kind
):
    monkeypatch.setattr(joins, "_FILTER_WORDS", words)
    batch = spark.range(300).selectExpr(f"{kind}(nullif(id, 299)) AS k")
    existing_keys = spark.range(0, 900, 3).selectExpr("nullif(id, 600) AS k")
    expected = [*((k, k % 3 == 0) for k in range(299)), (None, False)]
    assert rows_of(flag_existing_keys(batch, existing_keys, ["k"])) == expected


def test_replay_does_not_shuffle_existing_tables_or_all_orders(spark, large_store, ids):
    rejected_lines = generate_lines(spark, 150, 2)
    recovered = []
    large_store.replace(
        "rejected_lines", rejected_lines.selectExpr("*", "'no_order' AS reason")
    )
    order_batches = [
        large_store.append("orders", generate_orders(spark, count))
        for count in (50, 20_000)
    ]
    orders = incremental.get_known_orders(*order_batches, for_lines=rejected_lines)
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: recovered.append(
            incremental.replay_rejected_lines(large_store, orders)
        ),
    )
    assert rows_of(recovered[0], *ORDER_ITEMS.columns) == rows_of(rejected_lines)
    assert shuffle_bytes < full_shuffle_bytes(ids) / 2
