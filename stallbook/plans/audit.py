"""Write-audit-publish: a new fact table is published only after its written rows pass an audit."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, isnull, when

from stallbook.functions.clock import year_month
from stallbook.operators.rules import validate_rows
from stallbook.operators.sieve import distinct_rows
from stallbook.plans.fact import screen_lines
from stallbook.quality.checks import missing_parents
from stallbook.schema import FACT_SALES, REASON, REJECTED_LINES
from stallbook.session import stored, run_concurrently
from stallbook.sources.store import Store
from stallbook.warehouse import Dimensions


class LoadRefused(Exception):
    """A load failed its audit and was not published."""

    def __init__(self, reason: str, audit: Audit):
        super().__init__(f"Load refused because {reason}: {audit}")
        self.audit = audit


@dataclass(frozen=True)
class Audit:
    """Load audit metrics. `faults` counts invalid rows, duplicates and orphaned foreign keys."""

    staged_rows: int
    loaded_rows: int
    faults: int

    def require_pass(
        self, max_loss: float | None = None, allow_empty: bool = False
    ) -> None:
        """Reject a load that is invalid, empty, or dropped more than `max_loss` of its lines."""
        dropped_rows = self.staged_rows - self.loaded_rows
        if self.faults:
            raise LoadRefused("it breaks the rules of the fact", self)
        if not self.loaded_rows and not allow_empty:
            raise LoadRefused("it is empty", self)
        if (
            max_loss is not None
            and dropped_rows > Fraction(str(max_loss)) * self.staged_rows
        ):
            raise LoadRefused(f"it lost more than {max_loss} of the staged lines", self)


def audit_sales(sales: DataFrame, lines: DataFrame, dims: Dimensions) -> Audit:
    """Audit written sales against the fact table's rules, the dimensions and the staged lines."""
    totals = validate_rows(sales, FACT_SALES).agg(count("*"), count(REASON))
    orphans = [
        missing_parents(
            sales, field.name, getattr(dims, field.parent.name).select(field.name)
        )
        for field in FACT_SALES.fields
        if field.parent
    ]
    staged_rows, (loaded_rows, invalid_rows), distinct_keys, orphan_ids = (
        run_concurrently(
            sales.sparkSession,
            [
                lines.count,
                totals.first,
                lambda: distinct_rows(sales.select(*FACT_SALES.key)).count(),
                reduce(DataFrame.union, orphans).count,
            ],
        )
    )
    return Audit(
        staged_rows,
        loaded_rows,
        invalid_rows + loaded_rows - distinct_keys + orphan_ids,
    )


def prepare_load(lines: DataFrame, orders: DataFrame, dims: Dimensions) -> DataFrame:
    """Materialise the validated lines, clustered by month, for reuse across load attempts.

    Each attempt writes and audits its own fact table from them without repeating the joins.
    """
    month = when(isnull(REASON), year_month(FACT_SALES.by_month))
    validated = screen_lines(lines, orders, dims, source=lines)
    rebalanced = validated.withColumn("ym", month).hint("rebalance", "ym")
    return stored(
        rebalanced.sortWithinPartitions("ym", FACT_SALES.by_month).drop("ym"), "load"
    )


def write_and_audit_sales(
    store: Store,
    lines: DataFrame,
    orders: DataFrame,
    dims: Dimensions,
    hot: Sequence[int] | None = None,
    prepared: DataFrame | None = None,
) -> Audit:
    """Overwrite the fact table and its rejected lines without publishing, then audit the result."""
    store.create(FACT_SALES, REJECTED_LINES)
    store.clear(FACT_SALES.name, REJECTED_LINES.name)
    is_prepared = prepared is not None
    validated = (
        prepared
        if is_prepared
        else screen_lines(lines, orders, dims, hot, source=lines)
    )
    store.append_screened(FACT_SALES.name, REJECTED_LINES.name, validated, is_prepared)
    return audit_sales(store.read(FACT_SALES.name), lines, dims)


def audit_and_publish(
    store: Store,
    lines: DataFrame,
    orders: DataFrame,
    dims: Dimensions,
    max_loss: float | None = None,
    prepared: DataFrame | None = None,
) -> Audit:
    """Reload, audit and publish the fact table. On `LoadRefused` the previous version is kept.

    Attempts with the same `lines`, `orders` and `dims` can share one `prepare_load` result.
    """
    audit = write_and_audit_sales(store, lines, orders, dims, prepared=prepared)
    try:
        audit.require_pass(max_loss)
    except LoadRefused:
        store.discard()
        raise
    store.publish(audit=asdict(audit))
    return audit
