"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import io
import uuid
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pytest

from stallbook.crosscheck import duckdb_sql
from stallbook.schema import INPUT_TABLES
from stallbook.sources.export import export_name, export_path

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}

# Disable automatic broadcast joins and partition coalescing so small data behaves like large data.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each input table in `data_dir`."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(export_path(str(data_dir), table))
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {export_name(table)} AS FROM '{source}'")
    return connection


def sorted_rows(rows):
    """Return the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


def rows_of(frame, *columns):
    return sorted_rows((frame.select(*columns) if columns else frame).collect())


def as_text(frame):
    """Format the rows as a string without sorting them, e.g. 'a 1.50; b None'."""
    return "; ".join(" ".join(map(str, row)) for row in frame.collect())


def final_plan(frame):
    """Execute the DataFrame and return its final physical plan."""
    frame.collect()
    with redirect_stdout(io.StringIO()) as output:
        frame.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def measure_shuffle_bytes(spark, action):
    """Run `action` and return the shuffle bytes written by its jobs.

    An action that runs a streaming query must return it, so that the query's jobs are measured.
    """
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job_group = getattr(action(), "runId", job_group)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    return sum(
        status_store.lastStageAttempt(stage).shuffleWriteBytes() for stage in stages
    )


def generate_lines(spark, count, order_item_id=1):
    """Generate one order line for each of `count` synthetic orders with hard-to-compress IDs."""
    return spark.range(count, numPartitions=1).selectExpr(
        "left(sha2(string(id), 256), 50) AS order_id",
        f"{order_item_id} AS order_item_id",
        "'p1' AS product_id",
        "'s1' AS seller_id",
        "TIMESTAMP_NTZ '2023-01-02' AS shipping_limit_date",
        "CAST(id AS decimal(10,2)) AS price",
        "CAST(NULL AS decimal(10,2)) AS freight_value",
    )


def generate_orders(spark, count):
    """Generate the orders matching `generate_lines`, all for the same customer."""
    return generate_lines(spark, count).selectExpr(
        "order_id",
        "'c1' AS customer_id",
        "shipping_limit_date AS order_purchase_timestamp",
    )


def full_shuffle_bytes(df):
    """Return the bytes written by one full shuffle of `df`."""
    writer = df.repartition(2, *df.columns).write.format("noop").mode("append")
    return measure_shuffle_bytes(df.sparkSession, writer.save)


def sql_rows(data_dir, name):
    """Run one of the library's SQL statements in DuckDB and return a pandas DataFrame."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(duckdb_sql(name)).df()


def assert_matches_sql(frame, data_dir, sql):
    """Assert that the schema and rows match the DuckDB result, with a tolerance for floats only."""
    with connect_duckdb(data_dir) as connection:
        relation = connection.sql(sql)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in relation.types
        ]
        assert frame.dtypes == list(zip(relation.columns, types))
        expected = sorted_rows(relation.fetchall())
    actual = rows_of(frame)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in expected_row
        )


def reference_components(edges):
    """Return the connected components of an edge list as sets of nodes."""
    components = {}
    for a, b in edges:
        smaller, larger = sorted(
            (components.setdefault(a, {a}), components.setdefault(b, {b})), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(members)
        for members in {id(c): c for c in components.values()}.values()
    }
