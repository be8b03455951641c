"""Write a batch to a table in one of three modes: skip invalid rows, reject the batch, or upsert."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit

from stallbook.operators.joins import (
    broadcast_if_small,
    find_hot_keys,
    null_safe_filter_join,
)
from stallbook.operators.keys import (
    ascending,
    flag_existing_keys,
    reject_duplicate_keys,
    reject_existing_keys,
)
from stallbook.operators.rules import conform_to_schema, validate_rows
from stallbook.plans.database import publish_amendment
from stallbook.schema import REASON, Table
from stallbook.session import checkpoint
from stallbook.sources.store import Store


class BatchRejectedError(Exception):
    """Raised when a strict append finds a constraint violation. No rows are written."""


def append_ignore(store: Store, table: Table, df: DataFrame) -> None:
    """Append valid rows with new keys, write the rest to the rejects table, and publish.

    Missing columns take their defaults. Validation runs before key checks, so an invalid row never
    displaces a valid one. Existing rows are kept; new duplicates keep the first by non-key columns.
    """
    store.create(table)
    validated = _validate_for_table(store, table, df)
    hot_keys = find_hot_keys(conform_to_schema(df, table), table.key)
    if store.paths(table.name):
        validated = reject_existing_keys(
            validated, store.read(table.name), table.key, hot_keys
        )
    validated = reject_duplicate_keys(
        validated, table.key, ascending(table.values), hot_keys
    )
    store.append_screened(table.name, table.rejects, validated)
    publish_amendment(store)


def append_batches(
    store: Store, table: Table, df: DataFrame, batch_expr: Column
) -> DataFrame:
    """Append and publish the batches in `df` that have no constraint violations in any row.

    `batch_expr` derives each row's batch from the table's columns. All batches are validated
    together and written together. Returns one row per batch: `batch`, `candidate_rows`, the
    violation counts `invalid_rows`, `stored_key_rows` and `repeated_key_rows`, and `passed`.
    """
    store.create(table)
    with store.scratch(conform_to_schema(df, table)) as candidates:
        validated = _validate_for_table(store, table, candidates)
        with store.scratch(
            validated.select(batch_expr.alias("batch"), *table.key, REASON)
        ) as keys:
            summary = checkpoint(
                _summarize_batch_violations(
                    keys, store.read(table.name), list(table.key)
                )
            )
        valid_batches = summary.filter("passed").select("batch")
        if not valid_batches.isEmpty():
            valid_rows = null_safe_filter_join(
                candidates.withColumn("batch", batch_expr),
                broadcast_if_small(valid_batches),
            )
            store.append(table.name, valid_rows.select(*table.columns))
            publish_amendment(store)
    return summary


def append_strict(store: Store, table: Table, df: DataFrame) -> None:
    """Append all rows and publish, or raise `BatchRejectedError` without appending any."""
    failure = append_batches(store, table, df, lit("all")).filter("NOT passed").first()
    if failure:
        raise BatchRejectedError(
            f"Of {failure.candidate_rows} rows for {table.name}, {failure.invalid_rows} break a"
            f" rule, {failure.stored_key_rows} have a stored key and {failure.repeated_key_rows}"
            " share a key"
        )


def merge(store: Store, table: Table, updates: DataFrame) -> None:
    """Upsert whole rows by key in a single commit.

    `updates` must have unique keys. Rows identical to an existing row are skipped, so rerunning a
    merge rewrites nothing.
    """
    store.create(table)
    updates = conform_to_schema(updates, table)
    existing_rows = store.read(table.name).join(
        updates.select(*table.key), list(table.key), "left_semi"
    )
    changed_rows = checkpoint(
        null_safe_filter_join(updates, existing_rows, "left_anti")
    )
    if not changed_rows.isEmpty():
        store.upsert(table.name, changed_rows, table.key)
        publish_amendment(store)


def _validate_for_table(store: Store, table: Table, df: DataFrame) -> DataFrame:
    parents = {f.parent: store.read(f.parent.name) for f in table.fields if f.parent}
    return validate_rows(conform_to_schema(df, table), table, parents)


def _summarize_batch_violations(
    candidates: DataFrame, existing_rows: DataFrame, key: list[str]
) -> DataFrame:
    key_counts = candidates.groupBy("batch", *key).agg(
        count("*").alias("copies"), count(REASON).alias("invalid")
    )
    duplicate_keys = candidates.groupBy(*key).count().filter("count > 1")
    return (
        flag_existing_keys(key_counts, existing_rows, key)
        .join(duplicate_keys, key, "left")
        .groupBy("batch")
        .agg(
            expr("sum(copies) AS candidate_rows"),
            expr("sum(invalid) AS invalid_rows"),
            expr("sum(if(is_stored, copies, 0)) AS stored_key_rows"),
            expr("sum(if(count > 1, copies, 0)) AS repeated_key_rows"),
        )
        .selectExpr(
            "*", "invalid_rows + stored_key_rows + repeated_key_rows = 0 AS passed"
        )
    )
