"""Run the warehouse jobs from a shell or a scheduler."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from importlib import import_module

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from stallbook.plans import (
    build,
    corrections,
    database,
    incremental,
    layout,
    reconcile,
    staging,
)
from stallbook.plans.audit import LoadRefused
from stallbook.reports import run
from stallbook.schema import (
    CUSTOMER_CORRECTIONS,
    FACT_SALES,
    PRODUCT_CORRECTIONS,
    TRANSLATION,
)
from stallbook.session import start_session
from stallbook.sources.export import read_export
from stallbook.sources.store import SMALL_FILE_BYTES, Store
from stallbook.warehouse import Warehouse, open_warehouse_store

_QUERY_PACKAGES = (
    "sources",
    "quality",
    "plans",
    "reports",
    "analytics",
    "streaming",
    "models",
)
_DRILLDOWNS = ("orders", "catalogue", "sellers", "places", "periods")


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:40} {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("stallbook").setLevel(logging.INFO)
    try:
        result_df = args.job(SparkSession.getActiveSession() or start_session(), args)
        if args.output:
            result_df.write.parquet(args.output)
        else:
            result_df.show(args.rows, truncate=False)
    except (
        LoadRefused,
        build.RebuildRefused,
        FileNotFoundError,
        AnalysisException,
    ) as exc:
        raise SystemExit(f"stallbook: {exc}") from exc


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the queries that run on a data directory, keyed like 'reports.top_sellers'."""
    modules = {
        name: import_module(f"stallbook.{name}.queries") for name in _QUERY_PACKAGES
    }
    modules |= {
        name: import_module(f"stallbook.drilldowns.{name}") for name in _DRILLDOWNS
    }
    return {
        f"{namespace}.{name}": function
        for namespace, module in modules.items()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _stage(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load a CSV batch into staging tables and reconcile the record counts."""
    staged = staging.load_staging(
        spark, args.input, args.database, args.location, args.blanks
    )
    return staging.staging_account(staged)


def _build(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build a warehouse, or resume an interrupted build."""
    options = {"max_loss": args.max_loss, "replace": args.replace}
    if args.source == "export":
        warehouse = build.build_warehouse(spark, args.input, args.warehouse, **options)
    elif args.source == "csv":
        warehouse = build.build_from_csv(
            spark, args.input, args.warehouse, blanks=args.blanks, **options
        )
    else:
        warehouse = Store(spark, args.warehouse)
        build.build_from_staging(
            staging.open_staging(spark, args.input), warehouse, **options
        )
    if args.database:
        database.register_database(warehouse, args.database)
    audit = warehouse.notes["audit"]
    return spark.range(1).selectExpr(
        *(f"{count}L AS {name}" for name, count in audit.items())
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally load a CSV batch into a warehouse."""
    warehouse = open_warehouse_store(spark, args.warehouse)
    snapshot = warehouse.at()
    incremental.load_csv(warehouse, args.input, args.blanks)
    return warehouse.read(FACT_SALES.name, since=snapshot).selectExpr(
        "count(*) AS added_sales"
    )


def _correct(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Apply a directory's zip code and category corrections and translations to a warehouse."""
    warehouse = open_warehouse_store(spark, args.warehouse)
    tables = (CUSTOMER_CORRECTIONS, PRODUCT_CORRECTIONS)
    correction_dfs = [read_export(spark, args.input, table) for table in tables]
    lookup_df = staging.staged_export(spark, args.input, TRANSLATION)
    corrections.correct_dimensions(warehouse, *correction_dfs, lookup_df)
    return spark.range(1).selectExpr(f"{warehouse.version} AS version")


def _compare(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the differences between a live warehouse and a rebuilt one."""
    live, rebuilt = (
        open_warehouse_store(spark, location) for location in (args.live, args.rebuilt)
    )
    return reconcile.write_differences(live, rebuilt, Store(spark, args.results))


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compact the small files of the tables at a location."""
    store = Store(spark, args.location)
    layout.compact_tables(store, small_bytes=args.small_bytes)
    return spark.range(1).selectExpr(
        f"{sum(len(store.file_sizes(t)) for t in store)}L AS files"
    )


def _between(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read the sales between two timestamps, inclusive."""
    time_range = map(datetime.fromisoformat, (args.start, args.end))
    return layout.read_sales_between(
        open_warehouse_store(spark, args.warehouse), *time_range
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write the twenty reports and show their control totals."""
    return run.control_totals(run.run_reports(spark, args.warehouse, args.reports))


def _scorecard(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Build a new warehouse from a CSV batch and compute the category scorecard."""
    return run.scorecard_from_csv(spark, args.input, args.warehouse, args.max_loss)


def _show(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Read a published table, such as a report, a quarantine table or rejected rows."""
    store = Store(spark, args.location)
    if args.table not in store:
        raise FileNotFoundError(
            f"No table {args.table} has been published at {args.location}"
        )
    return store.read(args.table)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a SQL statement over a warehouse's tables and views."""
    run.register_sql(Warehouse.open(spark, args.warehouse))
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in query on a data directory."""
    queries = discover_queries()
    if args.name not in queries:
        raise SystemExit(
            f"stallbook: No query is called {args.name}; see `stallbook list`"
        )
    return queries[args.name](spark, args.folder)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stallbook", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, job: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for argument in arguments:
            subparser.add_argument(argument)
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many result rows to print"
        )
        subparser.add_argument(
            "--output", help="write the result to this new Parquet folder instead"
        )
        subparser.set_defaults(job=job)
        return subparser

    stage_parser = add_command("stage", _stage, "input", "database")
    stage_parser.add_argument("--location", help="where to keep the staging tables")
    build_parser = add_command("build", _build, "input", "warehouse")
    build_parser.add_argument(
        "--source", choices=["export", "csv", "staging"], default="export"
    )
    build_parser.add_argument(
        "--database", help="also declare the warehouse as this SQL database"
    )
    build_parser.add_argument(
        "--replace", action="store_true", help="discard later loads if need be"
    )
    load_parser = add_command("load", _load, "input", "warehouse")
    add_command("correct", _correct, "input", "warehouse")
    add_command("compare", _compare, "live", "rebuilt", "results")
    compact_parser = add_command("compact", _compact, "location")
    compact_parser.add_argument(
        "--small-bytes", type=int, default=SMALL_FILE_BYTES, help="the size limit"
    )
    add_command("between", _between, "warehouse", "start", "end")
    add_command("report", _report, "warehouse", "reports")
    scorecard_parser = add_command("scorecard", _scorecard, "input", "warehouse")
    add_command("show", _show, "location", "table")
    add_command("sql", _sql, "warehouse", "statement")
    add_command("query", _query, "name", "folder")
    subparsers.add_parser("list", help="List the ready-made queries.")
    for csv_parser in (stage_parser, build_parser, load_parser):
        csv_parser.add_argument(
            "--blanks",
            choices=["zero", "null"],
            default="zero",
            help="what an empty field means",
        )
    for audited_parser in (build_parser, scorecard_parser):
        audited_parser.add_argument(
            "--max-loss",
            type=float,
            help="refuse a load that loses a larger share of its lines",
        )
    return parser
