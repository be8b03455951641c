from dataclasses import replace

import pytest

from stallbook.operators.rules import conform_to_schema
from stallbook.schema import DIM_PRODUCT, ORDER_ITEMS
from stallbook.sources.export import export_path, stream_export
from stallbook.sources.store import Store
from stallbook.streaming import sales
from tests.support import (
    as_text,
    measure_shuffle_bytes,
    generate_lines,
    generate_orders,
    full_shuffle_bytes,
)

pytestmark = pytest.mark.usefixtures("as_if_many")


def run_single_batch(spark, folder, orders, dims, report):
    """Process a micro-batch of 200 lines and return the `report` table and the bytes shuffled."""
    input_dir = str(folder / "in")
    output_dir = str(folder / "out")
    generate_lines(spark, 200).write.parquet(export_path(input_dir, ORDER_ITEMS))

    def run_query():
        lines_stream = stream_export(spark, input_dir, ORDER_ITEMS)
        query = sales.start_sales(lines_stream, orders, dims, output_dir, [report])
        query.awaitTermination()
        return query

    shuffle_bytes = measure_shuffle_bytes(spark, run_query)
    return Store(spark, output_dir).read(report.table.name), shuffle_bytes


def test_large_batch_does_not_shuffle_orders(spark, tiny, tmp_path, monkeypatch):
    # Sample all lines so that their shared product and seller are detected as hot keys.
    monkeypatch.setattr("stallbook.operators.joins._SAMPLE_SHARE", 1.0)
    orders = generate_orders(spark, 20_000)
    tables_before = spark.sql("SHOW TABLES").collect()
    monthly_sales, shuffle_bytes = run_single_batch(
        spark, tmp_path, orders, tiny, sales.MONTHLY_SALES
    )
    assert as_text(monthly_sales) == f"2023 1 200 {sum(range(200))}.00"
    assert shuffle_bytes < full_shuffle_bytes(orders) / 2
    assert spark.sql("SHOW TABLES").collect() == tables_before


def test_large_batch_does_not_shuffle_full_product_dimension(spark, tiny, tmp_path):
    unsold_products = conform_to_schema(
        generate_lines(spark, 20_000).selectExpr("order_id AS product_id"), DIM_PRODUCT
    )
    dims = replace(tiny, dim_product=tiny.dim_product.union(unsold_products))
    orders = generate_orders(spark, 200)
    state_logistics, shuffle_bytes = run_single_batch(
        spark, tmp_path, orders, dims, sales.STATE_LOGISTICS
    )
    assert as_text(state_logistics.select("lines", "avg_price")) == "200 99.50"
    assert shuffle_bytes < full_shuffle_bytes(unsold_products) / 2
