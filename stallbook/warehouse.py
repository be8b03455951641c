"""Read-only snapshot of the warehouse: five DataFrames from the same version."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from stallbook.functions.geo import great_circle_km
from stallbook.functions.labels import weight_band
from stallbook.functions.measures import TOTAL_EXPRESSIONS
from stallbook.operators.joins import prefilter_by_batch_keys
from stallbook.schema import DIMENSIONS, SALE_COLUMNS, WAREHOUSE_TABLES
from stallbook.sources.store import Store


def axis(name: str) -> Column:
    """Return the grouping expression for a column, `year`, `month`, `hour` or weight `band`."""
    if name in ("year", "month", "hour"):
        return expr(f"{name}(purchase_date) AS {name}")
    return (
        weight_band(col("product_weight_g")).alias(name)
        if name == "band"
        else col(name)
    )


def open_warehouse_store(spark: SparkSession, location: str) -> Store:
    """Open the store of an existing warehouse."""
    store = Store(spark, location)
    if not all(table.name in store for table in WAREHOUSE_TABLES):
        raise FileNotFoundError(f"No warehouse has been published at {location}")
    return store


@dataclass(frozen=True)
class Dimensions:
    """The geography, product, customer and seller dimensions, each with a unique, non-null key."""

    dim_geo: DataFrame
    dim_product: DataFrame
    dim_customer: DataFrame
    dim_seller: DataFrame

    @classmethod
    def of(cls, store: Store) -> Dimensions:
        return cls(*(store.read(table.name) for table in DIMENSIONS))

    def for_lines(self, lines: DataFrame) -> Dimensions:
        """Filter out most products and sellers not referenced by `lines` before a join."""
        return replace(
            self,
            dim_product=prefilter_by_batch_keys(self.dim_product, lines, "product_id"),
            dim_seller=prefilter_by_batch_keys(self.dim_seller, lines, "seller_id"),
        )

    def for_orders(self, orders: DataFrame) -> Dimensions:
        """Filter out most customers not referenced by `orders` before a join."""
        return replace(
            self,
            dim_customer=prefilter_by_batch_keys(
                self.dim_customer, orders, "customer_id"
            ),
        )

    def with_state(self, df: DataFrame, zip_column: str, prefix: str = "") -> DataFrame:
        """Add the zip code's `state`, prepending `prefix` to the column name."""
        return self._with_geo(df, zip_column, prefix, "state")

    def with_position(
        self, df: DataFrame, zip_column: str, prefix: str = ""
    ) -> DataFrame:
        """Add the zip code's `lat` and `lng`, prepending `prefix` to the column names."""
        return self._with_geo(df, zip_column, prefix, "lat", "lng")

    def _with_geo(
        self, df: DataFrame, zip_column: str, prefix: str, *columns: str
    ) -> DataFrame:
        geo_lookup = self.dim_geo.selectExpr(
            f"zip_code_prefix AS {zip_column}",
            *(f"{name} AS {prefix}{name}" for name in columns),
        )
        # Safe to broadcast: there are at most 100,000 zip code prefixes.
        return df.join(broadcast(geo_lookup), zip_column, "left")


@dataclass(frozen=True)
class Warehouse(Dimensions):
    """`sales` has one row per sold order line, with its buyer, locations, category and weight."""

    sales: DataFrame

    @classmethod
    def of(cls, store: Store) -> Warehouse:
        return cls(*(store.read(table.name) for table in WAREHOUSE_TABLES))

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Warehouse:
        """Open the latest published snapshot at `location`. Later loads do not affect it."""
        return cls.of(open_warehouse_store(spark, location))

    def totals(self, *measure_names: str, by: Sequence[str] = ()) -> DataFrame:
        """Aggregate sales using the named `TOTAL_EXPRESSIONS`, overall or grouped on `by`."""
        measures = [
            expr(f"{TOTAL_EXPRESSIONS[name]} AS {name}") for name in measure_names
        ]
        return self.sales.groupBy(*map(axis, by)).agg(*measures)

    @property
    def fact_sales(self) -> DataFrame:
        """Sales without the denormalized dimension attributes."""
        return self.sales.select(*SALE_COLUMNS)

    @property
    def dated_sales(self) -> DataFrame:
        """Sales with a non-null `purchase_date`."""
        return self.sales.filter("purchase_date IS NOT NULL")

    @property
    def routed_sales(self) -> DataFrame:
        """Sales with customer and seller coordinates and their great-circle distance, `km`."""
        geocoded = self.with_position(self.sales, "customer_zip")
        geocoded = self.with_position(geocoded, "seller_zip", "seller_")
        return geocoded.withColumn(
            "km", great_circle_km("seller_lat", "seller_lng", "lat", "lng")
        )
