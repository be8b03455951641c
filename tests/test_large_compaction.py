from dataclasses import replace

import pytest
from pyspark.sql.functions import expr

from stallbook.schema import ORDER_ITEMS
from tests.support import measure_shuffle_bytes, generate_lines, rows_of


@pytest.mark.parametrize("by_month, files", [(None, 1), ("shipping_limit_date", 2)])
def test_compaction_merges_files_without_shuffle(spark, store, by_month, files):
    table = replace(ORDER_ITEMS, by_month=by_month)
    nullable_ts = expr("if(price < 40, shipping_limit_date, NULL)")
    store.create(table)
    for _ in range(3):
        store.append(
            table.name,
            generate_lines(spark, 100).withColumn("shipping_limit_date", nullable_ts),
        )

    def read_rows_by_month():
        return [
            rows_of(store.read(table.name, months=[month])) for month in (202301, None)
        ]

    rows_before = read_rows_by_month()
    assert measure_shuffle_bytes(spark, lambda: store.compact(table.name)) == 0
    assert len(store.file_sizes(table.name)) == files
    assert all(rows_before) and read_rows_by_month() == rows_before
