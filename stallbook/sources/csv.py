"""Parse CSV deliveries: split records into fields and cast them to their schema types.

A delivery is a landing table of raw records, a directory containing such a table named
`csv_records.parquet`, or a directory of plain CSV files. Malformed records never fail a read: a
wrong field count is flagged as `ragged`, and a value that cannot be cast as `unparsable`.
"""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from stallbook.schema import CSV_RECORDS, FEEDS, TIME, Field, Table
from stallbook.sources import files
from stallbook.sources.csv_files import read_csv_files
from stallbook.sources.export import export_path

BlankPolicy = Literal["zero", "null"]

# Sentinels used in the source files for null values and null timestamps.
NULL_MARKER = r"\N"
ZERO_TIME = "0000-00-00 00:00:00"

# The only accepted formats. A plain cast would also accept whitespace, exponents and partial dates.
_INTEGER_PATTERN = r"\A-?[0-9]+\z"
_DECIMAL_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)

# Matches a quoted or unquoted field and its comma without backtracking, so any length is safe.
# `from_csv` is unsuitable: it fails on very wide records and corrupts some control characters.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_SPLIT_FIELDS_SQL = rf"""transform(
    regexp_extract_all(
        if(endswith(record_text, '\r'), left(record_text, length(record_text) - 1), record_text)
            || ',',
        r'{_FIELD_PATTERN}'),
    field -> if(startswith(field, '"') AND endswith(field, '"'),
                replace(substr(field, 2, length(field) - 2), '""', '"'),
                field))"""


def split_records(records: DataFrame) -> DataFrame:
    """Drop header rows from landing-table records and add the `fields` and `ragged` columns.

    Records with the wrong field count or an unknown feed are `ragged` and have null `fields`.
    """
    field_count_cases = " ".join(
        f"WHEN '{feed.name}' THEN {len(feed.fields)}" for feed in FEEDS
    )
    count_matches = f"size(fields) <=> CASE feed {field_count_cases} END"
    split_df = _with_columns_computed_once(
        records.filter("record_no <> 1"), {"fields": _SPLIT_FIELDS_SQL}
    )
    return split_df.selectExpr(
        *records.columns,
        f"if({count_matches}, fields, NULL) AS fields",
        f"NOT ({count_matches}) AS ragged",
    )


def coerce_types(
    split_df: DataFrame, feed: Table, blanks: BlankPolicy = "zero"
) -> DataFrame:
    """Replace `fields` with the feed's typed columns, mapped by position, and add `unparsable`.

    With `blanks='zero'`, an empty field becomes an empty string, 0 or a null timestamp; with
    'null', it always becomes null. Failed casts and all values of a ragged record are null.
    """
    if blanks not in ("zero", "null"):
        raise ValueError(f"blanks must be 'zero' or 'null', not {blanks!r}")
    raw_exprs = {
        field: f"fields[{position}]" for position, field in enumerate(feed.fields)
    }
    cast_exprs = {
        field.name: _cast_expr(field, raw_expr, blanks)
        for field, raw_expr in raw_exprs.items()
    }
    any_cast_failed = " OR ".join(
        _cast_failed_expr(field, raw_expr) for field, raw_expr in raw_exprs.items()
    )
    return (
        _with_columns_computed_once(split_df, cast_exprs)
        .withColumn("unparsable", expr(f"NOT ragged AND ({any_cast_failed})"))
        .drop("fields")
    )


def filter_well_formed(typed_df: DataFrame) -> DataFrame:
    """Return the records that are neither ragged nor unparsable, dropping both flag columns."""
    return typed_df.filter("NOT (ragged OR unparsable)").drop("ragged", "unparsable")


def feed_records(
    records: DataFrame, feed: Table, blanks: BlankPolicy = "zero"
) -> DataFrame:
    """Parse one feed's landing-table records into typed columns."""
    return coerce_types(
        split_records(records.filter(f"feed = '{feed.name}'")), feed, blanks
    )


def find_landing_table(spark: SparkSession, delivery_path: str) -> str | None:
    """Return the path of a delivery's landing table, or None if it has only plain files."""
    path = (
        delivery_path
        if files.is_data_file(delivery_path)
        else export_path(delivery_path, CSV_RECORDS)
    )
    return path if files.exists(spark, path) else None


def read_records(spark: SparkSession, delivery_path: str) -> DataFrame:
    """Read a delivery's raw records using the landing table schema."""
    if path := find_landing_table(spark, delivery_path):
        return spark.read.schema(CSV_RECORDS.ddl).parquet(path)
    return read_csv_files(spark, delivery_path)


def read_delivery(
    spark: SparkSession, delivery_path: str, feed: Table, blanks: BlankPolicy = "zero"
) -> DataFrame:
    """Read and parse a delivery's records for `feed`, with source metadata and both error flags."""
    return feed_records(read_records(spark, delivery_path), feed, blanks)


def delivery_fingerprint(spark: SparkSession, delivery_path: str) -> str:
    """Return a fingerprint that changes whenever the delivery's files change."""
    return files.fingerprint(
        spark, [find_landing_table(spark, delivery_path) or delivery_path]
    )


def _cast_expr(field: Field, raw_expr: str, blanks: BlankPolicy) -> str:
    if field.type == "string":
        null_markers = f"r'{NULL_MARKER}'" + (", ''" if blanks == "null" else "")
        return f"if({raw_expr} IN ({null_markers}), NULL, {raw_expr})"
    pattern = {"int": _INTEGER_PATTERN, TIME: _TIMESTAMP_PATTERN}.get(
        field.type, _DECIMAL_PATTERN
    )
    blank_value = "'0'" if blanks == "zero" and field.type != TIME else "NULL"
    validated_expr = f"CASE WHEN {raw_expr} RLIKE r'{pattern}' THEN {raw_expr} WHEN {raw_expr} = '' THEN {blank_value} END"
    return f"try_cast({validated_expr} AS {field.type})"


def _cast_failed_expr(field: Field, raw_expr: str) -> str:
    null_markers = f"'', r'{NULL_MARKER}'" + (
        f", '{ZERO_TIME}'" if field.type == TIME else ""
    )
    return f"({field.name} IS NULL AND {raw_expr} NOT IN ({null_markers}))"


def _with_columns_computed_once(
    df: DataFrame, column_exprs: dict[str, str]
) -> DataFrame:
    """Add expensive columns through a single-row generator so that each is evaluated once.

    With a plain projection, Spark would inline each expression into every filter on its column.
    """
    struct_fields = ", ".join(f"{sql} AS {name}" for name, sql in column_exprs.items())
    return df.selectExpr("*", f"inline(array(struct({struct_fields})))")
