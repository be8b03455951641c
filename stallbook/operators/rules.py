"""Row validation: tag each row with the first declared rule that it violates.

A validated DataFrame keeps all its rows and has a `reason` column, which is null for valid rows.
Later checks never overwrite an existing rejection reason.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from stallbook.operators.joins import find_hot_keys, salted_join
from stallbook.schema import REASON, Table


def too_long(table: Table) -> str:
    """Return a SQL predicate that is true if any string exceeds its declared length, else false."""
    violations = [rule.broken for rule in table.rules if rule.kind == "length"]
    return f"coalesce({' OR '.join(violations) or 'false'}, false)"


def null_key(table: Table) -> str:
    """Return a SQL predicate that is true if any key column is null."""
    return f"({' OR '.join(f'{name} IS NULL' for name in table.key) or 'false'})"


def refuse(df: DataFrame, reasons: Mapping[str, str]) -> DataFrame:
    """Tag each still-valid row with the first rejection reason whose SQL condition is true."""
    branches = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in reasons.items()
    )
    existing_reason = REASON if REASON in df.columns else "NULL"
    return df.withColumn(
        REASON, expr(f"coalesce({existing_reason}, CASE {branches} END)")
    )


def filter_valid_rows(validated: DataFrame) -> DataFrame:
    return validated.filter(f"{REASON} IS NULL").drop(REASON)


def refused(validated: DataFrame) -> DataFrame:
    return validated.filter(f"{REASON} IS NOT NULL")


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in schema order and cast them to their declared types.

    A column missing from `df` gets its declared default, or null if it has none. Explicit nulls
    are preserved.
    """
    defaults = {
        f.name: lit(f.default) for f in table.fields if f.name not in df.columns
    }
    casts = [
        f"CAST({field.name} AS {field.type}) AS {field.name}" for field in table.fields
    ]
    return df.withColumns(defaults).selectExpr(*casts)


def validate_rows(
    df: DataFrame, table: Table, parents: Mapping[Table, DataFrame] | None = None
) -> DataFrame:
    """Check for null keys, then apply the column rules, then check foreign keys against `parents`.

    Rejection reasons name the rule kind and column, such as 'range:price'.
    """
    columns = [name for name in df.columns if name != REASON]
    reasons = {"null_key": null_key(table)}
    reasons.update({f"{rule.kind}:{rule.column}": rule.broken for rule in table.rules})
    foreign_keys = [
        field for field in table.fields if parents and field.parent in parents
    ]
    shuffle_keys = [field.name for field in foreign_keys if not field.parent.small]
    hot = find_hot_keys(df, *shuffle_keys) if shuffle_keys else []
    for field in foreign_keys:
        match_col = f"_found_{field.name}"
        parent_keys = parents[field.parent].selectExpr(
            f"{field.parent.key[0]} AS {field.name}", f"true AS {match_col}"
        )
        if field.parent.small:
            df = df.join(broadcast(parent_keys), field.name, "left")
        else:
            df = salted_join(df, parent_keys, field.name, hot, "left")
        reasons[f"foreign_key:{field.name}"] = (
            f"{field.name} IS NOT NULL AND {match_col} IS NULL"
        )
    return refuse(df, reasons).select(*columns, REASON)
