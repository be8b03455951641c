"""Primary key, foreign key and column checks, plus column profiling, for any DataFrame.

Every check aggregates before it shuffles or joins, so a heavily skewed value produces only one
row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    when,
)

from stallbook.operators.rules import null_key
from stallbook.schema import Rule, Table


def key_problems(df: DataFrame, table: Table) -> DataFrame:
    """Return null or duplicate keys with `problem`, `row_count` and `versions` (distinct rows)."""
    versions = df.groupBy(*table.columns).agg(count("*").alias("copies"))
    key_counts = versions.groupBy(*table.key).agg(
        F.sum("copies").alias("row_count"), count("*").alias("versions")
    )
    problem = f"if({null_key(table)}, 'null_key', 'repeated_key') AS problem"
    violations = key_counts.filter(f"{null_key(table)} OR row_count > 1")
    return violations.selectExpr(*table.key, problem, "row_count", "versions")


def missing_parents(child: DataFrame, column: str, parent_keys: DataFrame) -> DataFrame:
    """Count rows for each non-null `column` value missing from the single-column `parent_keys`."""
    counts = (
        child.filter(isnotnull(column))
        .groupBy(column)
        .agg(count("*").alias("row_count"))
    )
    parents = parent_keys.toDF(column).distinct().withColumn("_known", lit(True))
    # Avoid an anti join: Spark may push it below the aggregation and shuffle every row of `child`.
    return counts.join(parents, column, "left").filter("_known IS NULL").drop("_known")


def rule_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Count the checked and failed rows for each rule in a single scan."""
    rule_structs = ", ".join(
        f"struct('{rule.column}' AS column_name, '{rule.kind}' AS rule,"
        f" count(*) AS checked_rows, count_if({rule.broken}) AS failed_rows)"
        for rule in rules
    )
    return df.selectExpr(f"array({rule_structs}) AS results").select(inline("results"))


def profile(df: DataFrame) -> DataFrame:
    """Return row, null and distinct counts per column, plus empty count and max length for strings.

    The table is scanned once and aggregated into value counts for each column.
    """
    columns = df.columns
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    when_clauses = " ".join(
        f"WHEN grouping({name}) = 0 THEN '{name}'" for name in columns
    )
    # In each grouping set, all columns except the grouped one are null.
    value_counts = df.groupingSets([[name] for name in columns], *columns).agg(
        expr(f"CASE {when_clauses} END AS column_name"),
        expr(f"{' AND '.join(f'{name} IS NULL' for name in columns)} AS _is_null"),
        expr(f"char_length(coalesce({', '.join([*string_cols, 'NULL'])})) AS _length"),
        expr("count(*) AS _rows"),
    )
    # An empty table produces no groups, so add placeholder rows to list every column.
    placeholder_df = df.sparkSession.range(1).select(
        explode(lit(columns)), lit(True), lit(None), lit(0)
    )
    empty_rows = when(
        col("column_name").isin(string_cols), expr("sum(if(_length = 0, _rows, 0))")
    )
    return (
        value_counts.drop(*columns)
        .union(placeholder_df)
        .groupBy("column_name")
        .agg(
            expr("sum(_rows) AS row_count"),
            expr("sum(if(_is_null, _rows, 0)) AS null_rows"),
            expr("count_if(NOT _is_null) AS distinct_values"),
            empty_rows.alias("empty_rows"),
            expr("max(_length) AS max_length"),
        )
    )
