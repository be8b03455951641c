"""Expose a store's tables to SQL users as a catalog database.

Each table has a typed external table `<name>_loads`, partitioned by load, and a view `<name>`
filtered to the published load. All views read the load ID from the single-row view
`published_load`, so one catalog call switches them atomically. That view also lists any
files in the load's directories that a rewrite has superseded.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stallbook.schema import Table
from stallbook.session import is_local_mode, run_concurrently
from stallbook.sources import files
from stallbook.sources.store import Store


def default_location(spark: SparkSession, database: str) -> str:
    """A database's folder under `spark.sql.warehouse.dir`, which a cluster must have set."""
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if re.fullmatch("file:.*/spark-warehouse", warehouse_dir) and not is_local_mode(
        spark
    ):
        raise RuntimeError(
            "Give a location, or set spark.sql.warehouse.dir to a shared folder"
        )
    return f"{warehouse_dir}/{database}"


def validate_database_name(database: str) -> None:
    if not re.fullmatch(r"[A-Za-z_]\w*", database, re.ASCII):
        raise ValueError(
            f"A database name has letters, digits and underscores only: {database!r}"
        )


def create_tables(store: Store, database: str, tables: Sequence[Table]) -> None:
    """Create the database, its empty tables and their views if they do not exist."""
    spark = store.spark
    catalog_dir = f"{store.root}/_catalog"
    validate_database_name(database)

    def create_table_and_view(table: Table) -> None:
        qualified_name = f"{database}.{table.name}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {qualified_name}_loads ({table.ddl}, load_id string, part int)"
            " USING parquet PARTITIONED BY (load_id, part)"
            f" LOCATION {_sql_literal(f'{catalog_dir}/{table.name}')}"
        )
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {qualified_name} AS SELECT {', '.join(table.columns)}"
            f" FROM {qualified_name}_loads WHERE load_id = (SELECT load_id FROM {database}.published_load)"
            f" AND NOT array_contains((SELECT superseded FROM {database}.published_load),"
            " part || '/' || _metadata.file_name)"
        )

    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {_sql_literal(catalog_dir)}"
    )
    spark.sql(f"CREATE VIEW IF NOT EXISTS {database}.published_load AS {_load('', [])}")
    run_concurrently(spark, [partial(create_table_and_view, table) for table in tables])


def register_tables(store: Store, database: str, tables: Sequence[Table]) -> None:
    """Atomically switch the database's tables to the store's published version."""
    spark = store.spark
    load_id = files.digest(str([store.paths(table.name) for table in tables]))
    validate_database_name(database)

    def add_partitions(table: Table) -> list[str]:
        """Register whole directories as partitions and return the superseded files in them."""
        paths = set(store.paths(table.name))
        directories = sorted(
            {files.parent(p) if files.is_data_file(p) else p for p in paths}
        )
        partition_specs = " ".join(
            f"PARTITION (load_id = '{load_id}', part = {part}) LOCATION {_sql_literal(directory)}"
            for part, directory in enumerate(directories)
        )
        if partition_specs:
            spark.sql(
                f"ALTER TABLE {database}.{table.name}_loads ADD IF NOT EXISTS {partition_specs}"
            )
        return [
            f"{part}{file.removeprefix(directory)}"
            for part, directory in enumerate(directories)
            if directory not in paths
            for file in files.data_file_sizes(spark, directory).keys() - paths
        ]

    superseded = sum(
        run_concurrently(spark, [partial(add_partitions, table) for table in tables]),
        [],
    )
    spark.sql(f"ALTER VIEW {database}.published_load AS {_load(load_id, superseded)}")


def drop_tables(spark: SparkSession, database: str, tables: Sequence[Table]) -> None:
    """Drop the tables and their views if they exist. The tables are external, so files are kept."""
    validate_database_name(database)
    for table in tables:
        spark.sql(f"DROP VIEW IF EXISTS {database}.{table.name}")
        spark.sql(f"DROP TABLE IF EXISTS {database}.{table.name}_loads")


def register_view(name: str, df: DataFrame) -> DataFrame:
    """Create or replace a temporary view and return a DataFrame that reads from it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def _load(load_id: str, superseded: Sequence[str]) -> str:
    file_literals = ", ".join(map(_sql_literal, superseded))
    return f"SELECT '{load_id}' AS load_id, CAST(array({file_literals}) AS array<string>) AS superseded"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
