import pytest
from pyspark.sql.functions import lit

from stallbook.operators import sieve
from stallbook.plans.staging import stage, staged_export
from stallbook.schema import ORDER_ITEMS
from stallbook.sources.export import export_path
from tests.support import (
    measure_shuffle_bytes,
    generate_lines,
    full_shuffle_bytes,
    rows_of,
)

pytestmark = pytest.mark.usefixtures("as_if_many")


def test_staging_large_export_shuffles_only_duplicate_keys(spark, tmp_path):
    duplicates = generate_lines(spark, 9).withColumn(
        "price", lit(4).cast("decimal(10,2)")
    )
    lines = (
        generate_lines(spark, 5000)
        .union(duplicates)
        .union(generate_lines(spark, 2, "int(NULL)"))
    )
    lines.write.parquet(export_path(str(tmp_path), ORDER_ITEMS))
    staged = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: staged.extend(
            rows_of(staged_export(spark, str(tmp_path), ORDER_ITEMS))
        ),
    )
    assert staged == rows_of(stage(lines, ORDER_ITEMS))
    assert shuffle_bytes < full_shuffle_bytes(lines) / 2


@pytest.mark.parametrize("room", [0, 1000])
def test_hash_collisions_and_broadcast_limit_do_not_affect_correctness(
    spark, monkeypatch, room
):
    monkeypatch.setattr(sieve, "_BROADCAST_HASHES", room)
    # Spark's hash functions skip nulls, so (n, null) collides with (null, n).
    left = spark.range(150, numPartitions=1).selectExpr("id AS a", "bigint(NULL) AS b")
    right = (
        left.selectExpr("b AS a", "a AS b")
        .filter("b < 9")
        .union(left.filter("a > 147"))
    )
    assert rows_of(sieve.distinct_rows(left.union(right))) == rows_of(
        left.union(right).distinct()
    )

    new_rows, left_candidates, right_candidates = map(
        rows_of, sieve.overlap(left, right, ["a", "b"])
    )
    assert sorted(new_rows + left_candidates) == rows_of(left)
    assert set(left_candidates) & set(right_candidates) == {(148, None), (149, None)}
    assert len(new_rows) == (139 if room else 0)


def test_stored_ids_are_compressed(spark, store):
    store.append("ids", generate_lines(spark, 5000).select("order_id"))
    assert sum(store.file_sizes("ids").values()) < 0.7 * 50 * 5000
