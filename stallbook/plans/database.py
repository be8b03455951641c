"""Expose the warehouse as a catalog database that any session on that catalog can query in SQL."""

from __future__ import annotations

from typing import Any

from stallbook.functions.labels import register_weight_band
from stallbook.schema import WAREHOUSE_TABLES
from stallbook.sources import catalog
from stallbook.sources.store import Store


def register_database(warehouse: Store, database: str) -> None:
    """Idempotently register the five tables, two report views and the `weight_band` function.

    Changes that jobs later publish to the warehouse are visible under the same names.
    """
    spark = warehouse.spark
    catalog.create_tables(warehouse, database, WAREHOUSE_TABLES)
    register_weight_band(spark, database)
    for view, query in _view_definitions(database).items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{view} AS {query}")
    # Branches inherit this metadata, so key it by root to record which warehouse owns the database.
    if warehouse.notes.get("database") != {warehouse.root: database}:
        warehouse.publish(database={warehouse.root: database})
    sync_database(warehouse)


def sync_database(warehouse: Store) -> None:
    """Point the warehouse's database at the published version, if it exists in this catalog."""
    database = warehouse.notes.get("database", {}).get(warehouse.root)
    if database and warehouse.spark.catalog.databaseExists(database):
        catalog.register_tables(warehouse, database, WAREHOUSE_TABLES)


def publish_amendment(warehouse: Store, **metadata: Any) -> None:
    """Publish a change that a full rebuild would not reproduce, then sync the catalog."""
    warehouse.publish(amended=True, **metadata)
    sync_database(warehouse)


def _view_definitions(database: str) -> dict[str, str]:
    """Return two reports reimplemented in SQL, since a catalog can only store views as text."""
    total_price = "sum(price)"
    total_freight = "sum(freight_value)"
    scaled_avg_freight = f"{total_freight} * count(*)"
    scaled_avg_price = f"{total_price} * count(freight_value)"
    avg_weight_g = _decimal_divide_sql(
        "sum(product_weight_g)", "count(product_weight_g)", 10, 0
    )
    return {
        "state_logistics": f"""
            SELECT state, count(*) AS lines, {_decimal_divide_sql(total_price, "count(*)", 10, 2)} AS avg_price,
                   {_decimal_divide_sql(total_freight, "count(freight_value)", 10, 2)} AS avg_freight,
                   {_freight_share_sql(scaled_avg_freight, scaled_avg_price)} AS freight_pct
            FROM {database}.fact_sales
            GROUP BY state""",
        "category_scorecard": f"""
            SELECT category, count(*) AS lines, {total_price} AS revenue,
                   {database}.weight_band({avg_weight_g}) AS band,
                   {_freight_share_sql(total_freight, total_price)} AS freight_pct,
                   {_decimal_divide_sql(total_price, "count(*)", 10, 2)} AS avg_price
            FROM {database}.fact_sales
            GROUP BY category
            HAVING lines > 10
            ORDER BY revenue DESC, category""",
    }


def _freight_share_sql(freight: str, revenue: str) -> str:
    return _decimal_divide_sql(f"{freight} * 100", f"{freight} + {revenue}", 5, 2)


def _decimal_divide_sql(dividend: str, divisor: str, precision: int, scale: int) -> str:
    """Return the SQL equivalent of `exact.decimal_divide`."""
    scaled = f"{dividend} * {10 ** (scale + 1)}BD"
    divisor = f"nullifzero({divisor})"
    quotient = f"CAST(({scaled} - {scaled} % {divisor}) / {divisor} AS decimal({precision + 1},0))"
    return f"CAST({quotient} * 0.{'0' * scale}1 AS decimal({precision},{scale}))"
