"""Threshold rules that map numeric measures to categorical labels."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import when

# Inclusive bounds of the medium weight band, in grams.
MEDIUM_FROM, MEDIUM_TO = 2000, 10000

# Inclusive freight share bounds, in percent, for classifying a state's shipping as optimizable.
OPTIMIZABLE_FROM, OPTIMIZABLE_TO = 13.5, 16


def weight_band(grams: Column) -> Column:
    """Classify a weight in whole grams as 'light', 'medium' or 'heavy'. Null maps to 'heavy'."""
    return (
        when(grams < MEDIUM_FROM, "light")
        .when(grams <= MEDIUM_TO, "medium")
        .otherwise("heavy")
    )


def register_weight_band(spark: SparkSession, database: str | None = None) -> None:
    """Register `weight_band(grams)` as a temporary SQL function, or a permanent one in `database`.

    Fractional weights, such as means, are rounded to whole grams first.
    """
    function_clause = (
        f"FUNCTION {database}.weight_band"
        if database
        else "TEMPORARY FUNCTION weight_band"
    )
    spark.sql(f"""
        CREATE OR REPLACE {function_clause}(grams DOUBLE) RETURNS STRING
        RETURN CASE WHEN round(grams) < {MEDIUM_FROM} THEN 'light'
                    WHEN round(grams) <= {MEDIUM_TO} THEN 'medium'
                    ELSE 'heavy' END
        """)


def freight_diagnosis(
    share: Column, low: float = OPTIMIZABLE_FROM, high: float = OPTIMIZABLE_TO
) -> Column:
    """Label a freight share 'review' if > `high`, 'optimizable' if >= `low`, else 'efficient'."""
    return (
        when(share > high, "review")
        .when(share >= low, "optimizable")
        .otherwise("efficient")
    )
