import pytest
from pyspark.sql.functions import lit

from stallbook.schema import ORDER_ITEMS
from stallbook.sources.export import export_path, stream_export
from stallbook.sources.store import Store
from stallbook.streaming import sales
from tests.support import (
    as_text,
    measure_shuffle_bytes,
    generate_lines,
    full_shuffle_bytes,
)


@pytest.mark.usefixtures("as_if_many")
def test_large_batch_does_not_shuffle_existing_sales(spark, tiny, tmp_path):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    first_batch = generate_lines(spark, 5000)
    orders = first_batch.selectExpr(
        "order_id",
        "'c1' AS customer_id",
        "shipping_limit_date AS order_purchase_timestamp",
    )

    def run_batch(lines):
        lines.write.parquet(export_path(input_dir, ORDER_ITEMS), "append")
        lines_stream = stream_export(spark, input_dir, ORDER_ITEMS)
        query = sales.start_sales(
            lines_stream, orders, tiny, output_dir, [sales.MONTHLY_SALES]
        )
        query.awaitTermination()
        return query

    # These share keys with existing rows priced 0 to 4. Deduplication keeps the lower price,
    # so 0 and 1 are retained, 2 ties, and 3 and 4 are replaced.
    duplicates = generate_lines(spark, 5).withColumn(
        "price", lit(2).cast("decimal(10,2)")
    )
    first_shuffle_bytes = measure_shuffle_bytes(spark, lambda: run_batch(first_batch))
    second_shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: run_batch(generate_lines(spark, 5000, 2).union(duplicates))
    )
    revenue = 2 * sum(range(5000)) - 3
    assert (
        as_text(Store(spark, output_dir).read("monthly_sales"))
        == f"2023 1 10000 {revenue}.00"
    )
    assert second_shuffle_bytes - first_shuffle_bytes < full_shuffle_bytes(first_batch)
