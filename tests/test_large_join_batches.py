import pytest

from stallbook.schema import ORDER_ITEMS, ORDERS
from stallbook.sources.export import export_path, stream_export
from stallbook.sources.store import Store
from stallbook.streaming.orders import start_order_line_join
from tests.support import (
    measure_shuffle_bytes,
    generate_lines,
    full_shuffle_bytes,
    rows_of,
)


@pytest.mark.usefixtures("as_if_many")
def test_large_batch_deduplication_does_not_shuffle_rows(spark, tmp_path):
    input_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    first_batch = generate_lines(spark, 5000)
    second_batch = generate_lines(spark, 5000, 2)
    first_batch.selectExpr(
        "order_id",
        "'c1' AS customer_id",
        "shipping_limit_date AS order_purchase_timestamp",
    ).write.parquet(export_path(input_dir, ORDERS))

    def run_batch(lines):
        lines.write.parquet(export_path(input_dir, ORDER_ITEMS), "append")
        streams = (
            stream_export(spark, input_dir, feed) for feed in (ORDER_ITEMS, ORDERS)
        )
        query = start_order_line_join(*streams, output_dir)
        query.awaitTermination()
        return query

    run_batch(first_batch)
    duplicates = generate_lines(spark, 5).union(generate_lines(spark, 5, 2))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: run_batch(second_batch.union(duplicates))
    )
    matched = Store(spark, output_dir).read("matched_lines")
    columns = [*ORDER_ITEMS.key, "price"]
    assert rows_of(matched, *columns) == rows_of(
        first_batch.union(second_batch), *columns
    )
    # Allow one shuffle for each side of the join and one for each of the two output tables.
    assert shuffle_bytes < 7 * full_shuffle_bytes(second_batch)
