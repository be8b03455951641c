import pytest
from pyspark.sql.functions import expr, sha2

from stallbook.operators.rules import conform_to_schema
from stallbook.plans.reconcile import DIFFERENCES, write_differences
from stallbook.schema import FACT_SALES, WAREHOUSE_TABLES
from stallbook.sources.store import Store
from tests.support import (
    as_text,
    measure_shuffle_bytes,
    generate_lines,
    full_shuffle_bytes,
)


@pytest.mark.usefixtures("as_if_many")
def test_reconciliation_does_not_shuffle_identical_rows(spark, store, tmp_path):
    def create_warehouse(name, lines):
        warehouse_store = Store(spark, str(tmp_path / name))
        warehouse_store.create(*WAREHOUSE_TABLES)
        warehouse_store.append(FACT_SALES.name, conform_to_schema(lines, FACT_SALES))
        return warehouse_store

    lines = generate_lines(spark, 5000).withColumn("customer_id", sha2("order_id", 256))
    modified_lines = lines.withColumn("freight_value", expr("if(price = 3, 0, NULL)"))
    live = create_warehouse("live", lines.filter("price <> 1"))
    rebuilt = create_warehouse("rebuilt", modified_lines.filter("price <> 2"))
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: write_differences(live, rebuilt, store)
    )
    differences = store.read(DIFFERENCES).select(
        "difference", "changed_columns", "revenue_change"
    )
    assert as_text(differences.orderBy("difference")) == (
        "changed freight_value 0.00; only_live None -2.00; only_rebuilt None 1.00"
    )
    assert shuffle_bytes < full_shuffle_bytes(lines)
