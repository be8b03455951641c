"""Run all reports as a single job and expose the warehouse as SQL views."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from stallbook.functions.labels import register_weight_band
from stallbook.functions.measures import TOTAL_EXPRESSIONS
from stallbook.plans.build import build_from_csv
from stallbook.reports import people, products, regions, sales
from stallbook.schema import WAREHOUSE_TABLES
from stallbook.session import run_concurrently
from stallbook.sources.catalog import register_view
from stallbook.sources.store import Store
from stallbook.warehouse import Warehouse, axis

REPORTS: dict[str, Callable[[Warehouse], DataFrame]] = {
    report.__name__: report
    for report in (
        sales.date_range,
        sales.total_revenue,
        sales.entity_counts,
        sales.price_range,
        products.weight_range,
        sales.monthly_sales,
        sales.average_order_value,
        people.top_sellers,
        people.orders_per_seller,
        products.category_volume,
        people.loyal_customers,
        regions.customers_by_state,
        regions.category_rank_by_state,
        products.weight_band_economics,
        regions.demand_centroid,
        people.repeat_rate,
        sales.hourly_demand,
        regions.state_logistics,
        regions.logistics_diagnosis,
        products.category_scorecard,
    )
}
VIEWS = ("state_logistics", "category_scorecard")

# Reports that use distinct counts, split by the grain they require: order line or order.
_LINE_LEVEL_REPORTS = ("entity_counts", "top_sellers", "category_rank_by_state")
_ORDER_LEVEL_REPORTS = (
    "average_order_value",
    "orders_per_seller",
    "loyal_customers",
    "customers_by_state",
    "repeat_rate",
)
# All other reports aggregate over one of these grouping sets.
_GROUPING_SETS = (
    (),
    ("year", "month"),
    ("hour",),
    ("category",),
    ("band",),
    ("state",),
    ("customer_zip", "state"),
)
_GROUPING_COLUMNS = sorted(
    {name for grouping_set in _GROUPING_SETS for name in grouping_set}
)


@dataclass(frozen=True)
class _PreaggregatedWarehouse(Warehouse):
    """A warehouse that serves totals from `cells`, the output of `_aggregate_grouping_sets`."""

    cells: DataFrame

    def totals(self, *names: str, by: Sequence[str] = ()) -> DataFrame:
        if tuple(by) not in _GROUPING_SETS:
            return super().totals(*names, by=by)
        grouping_id = int(
            "".join("0" if name in by else "1" for name in _GROUPING_COLUMNS), 2
        )
        totals_df = self.cells.filter(f"level = {grouping_id}").select(*by, *names)
        # Grouping sets yield no rows for empty input, but a grand total must still return one row.
        return (
            totals_df
            if by
            else totals_df.selectExpr(*(f"max({name}) AS {name}" for name in names))
        )


def register_report_views(wh: Warehouse) -> None:
    """Create or replace the two report views used by downstream SQL."""
    for name in VIEWS:
        register_view(name, REPORTS[name](wh))


def register_sql(wh: Warehouse) -> None:
    """Register the five tables, `sales`, the report views and `weight_band()` in this session."""
    for name in ("sales", *(table.name for table in WAREHOUSE_TABLES)):
        register_view(name, getattr(wh, name))
    register_report_views(wh)
    register_weight_band(wh.sales.sparkSession)


def run_reports(
    spark: SparkSession, warehouse_location: str, output_location: str
) -> Store:
    """Write each report to its own directory, using a single warehouse snapshot.

    The results are published together and replace any previous output. The fact table is scanned
    five times: for the grouping sets, the order-level aggregate and the three line-level reports.
    """
    wh = Warehouse.open(spark, warehouse_location)
    results = Store(spark, output_location)

    def write_reports(names: Iterable[str], source: Warehouse) -> None:
        run_concurrently(
            spark, [partial(_write_report, results, name, source) for name in names]
        )

    def write_additive() -> None:
        with results.scratch(_aggregate_grouping_sets(wh.sales)) as aggregates_df:
            additive_reports = [
                name
                for name in REPORTS
                if name not in (*_LINE_LEVEL_REPORTS, *_ORDER_LEVEL_REPORTS)
            ]
            write_reports(
                additive_reports,
                _PreaggregatedWarehouse(**vars(wh), cells=aggregates_df),
            )

    def write_order_level() -> None:
        by_order = wh.sales.groupBy(
            "order_id", "customer_id", "customer_unique_id", "state"
        )
        with results.scratch(by_order.agg(F.sum("price").alias("price"))) as orders_df:
            write_reports(_ORDER_LEVEL_REPORTS, replace(wh, sales=orders_df))

    write_line_level = partial(write_reports, _LINE_LEVEL_REPORTS, wh)
    create_views = partial(register_report_views, wh)
    run_concurrently(
        spark, [write_additive, write_order_level, write_line_level, create_views]
    )
    # Metadata from an earlier incremental refresh is stale now that the results are overwritten.
    results.notes.clear()
    results.publish()
    results.expire(*REPORTS)
    return results


def control_totals(results: Store) -> DataFrame:
    """Return each written report's row count, line total and revenue total for reconciliation."""

    def read_measures(name: str) -> DataFrame:
        report_df = results.read(name)
        lines_expr, revenue_expr = (
            c if c in report_df.columns else "NULL" for c in ("lines", "revenue")
        )
        return report_df.selectExpr(
            f"'{name}' AS report", "1 AS one", lines_expr, revenue_expr
        )

    name_literals = ", ".join(f"'{name}'" for name in REPORTS)
    all_reports_df = results.spark.sql(
        f"SELECT explode(array({name_literals})) AS report, 0 AS one, NULL AS lines, NULL AS revenue"
    )
    return (
        reduce(DataFrame.union, map(read_measures, REPORTS), all_reports_df)
        .groupBy("report")
        .agg(
            F.sum("one").alias("row_count"),
            F.sum("lines").alias("lines_sum"),
            F.sum("revenue").cast("decimal(20,2)").alias("revenue_sum"),
        )
    )


def scorecard_from_csv(
    spark: SparkSession,
    input_dir: str,
    warehouse_location: str,
    max_loss: float | None = None,
) -> DataFrame:
    """Stage a CSV delivery, publish the warehouse and return its category scorecard."""
    warehouse_store = build_from_csv(spark, input_dir, warehouse_location, max_loss)
    register_report_views(Warehouse.of(warehouse_store))
    return spark.table("category_scorecard")


def _write_report(results: Store, name: str, source: Warehouse) -> None:
    results.replace(name, REPORTS[name](source))


def _aggregate_grouping_sets(sales_df: DataFrame) -> DataFrame:
    measures = [expr(f"{sql} AS {name}") for name, sql in TOTAL_EXPRESSIONS.items()]
    grouped = sales_df.withColumns(
        {name: axis(name) for name in _GROUPING_COLUMNS}
    ).groupingSets(list(map(list, _GROUPING_SETS)), *_GROUPING_COLUMNS)
    return grouped.agg(F.grouping_id().alias("level"), *measures)
