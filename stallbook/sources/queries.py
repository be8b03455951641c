"""Queries for inspecting a data folder's raw CSV records before staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stallbook.schema import CSV_RECORDS, ORDER_ITEMS
from stallbook.sources.csv import read_delivery, split_records
from stallbook.sources.export import read_export


def record_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each record into fields, flagging records with the wrong field count."""
    parsed = split_records(read_export(spark, data_dir, CSV_RECORDS))
    return parsed.select("record_id", "feed", "ragged", "fields")


def typed_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed order lines that have the expected field count, flagging failed casts."""
    typed = read_delivery(spark, data_dir, ORDER_ITEMS).filter("NOT ragged")
    return typed.select("record_id", *ORDER_ITEMS.columns, "unparsable")
