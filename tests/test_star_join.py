import pytest
from pyspark.sql.functions import broadcast, col, lit

from stallbook.plans.fact import star_join
from stallbook.schema import SALE_COLUMNS
from tests.support import (
    measure_shuffle_bytes,
    generate_lines,
    full_shuffle_bytes,
    rows_of,
)


@pytest.mark.usefixtures("as_if_many")
def test_star_join_shuffles_only_sales_with_dimension_mismatches(spark, tiny, store):
    template_df = broadcast(tiny.sales.filter("order_id = 'o2'").drop("order_id"))
    df = generate_lines(spark, 10_000).select("order_id").crossJoin(template_df)
    template_row = template_df.first()
    mismatches = {
        "customer_id": ("customer_unique_id", "someone else"),
        "product_id": ("category", None),
        "seller_id": ("seller_zip", 7),
    }
    for key, (attribute, value) in mismatches.items():
        other_sales = tiny.sales.filter(col(key) != template_row[key])
        for column, bad_value in ((attribute, value), (key, "gone"), (key, None)):
            df = df.unionByName(other_sales.withColumn(column, lit(bad_value)))
    sales = store.append("sales", df.coalesce(1))
    actual = []
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: actual.extend(rows_of(star_join(sales, tiny)))
    )
    assert actual == rows_of(star_join(sales.select(*SALE_COLUMNS), tiny))
    assert shuffle_bytes < full_shuffle_bytes(sales) / 2
