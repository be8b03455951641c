"""Read the typed export: a folder with one Parquet table `raw_<feed>.parquet` per feed.

An export only guarantees column types. Any value may be null and rows may be duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallbook.schema import FEEDS, Table


def export_name(table: Table) -> str:
    """Return the table's name within a data folder."""
    return f"raw_{table.name}" if table in FEEDS else table.name


def export_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{export_name(table)}.parquet"


def read_export(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table from a data folder as is, using its declared schema."""
    return spark.read.schema(table.ddl).parquet(export_path(data_dir, table))


def stream_export(
    spark: SparkSession, data_dir: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table from a data folder as a stream that picks up new files."""
    reader = spark.readStream.schema(table.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream needs a folder or a glob. The braces make this a glob, so a single file works.
    return reader.parquet(f"{data_dir}/{{{export_name(table)}}}.parquet")
