import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, expr, lit

from stallbook.functions.clock import (
    calendar_days_between,
    month_start,
    timestamp_ntz_literal,
    year_month,
)
from stallbook.functions.exact import mean, percent, decimal_divide
from stallbook.functions.geo import great_circle_km
from stallbook.functions.labels import (
    freight_diagnosis,
    register_weight_band,
    weight_band,
)
from stallbook.functions.measures import freight_means
from tests.support import as_text


def half_away_from_zero(value, places=2):
    unscaled = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(unscaled if value >= 0 else -unscaled).scaleb(-places)


def test_decimal_divide_rounds_exact_quotient_once(spark):
    rng = random.Random(0)
    pairs = [
        (rng.randrange(-9999, 9999), rng.choice([-8, 2, 3, 4, 7, 200]))
        for _ in range(500)
    ]
    just_below_half = (10**17 - 1, 2 * 10**17)
    rows = [
        (Decimal(cents) / 100, divisor) for cents, divisor in [*pairs, just_below_half]
    ]
    operands = spark.createDataFrame(rows, "a decimal(38,2), b bigint")
    for a, b, result in operands.select(
        "*", decimal_divide(col("a"), col("b"), 20, 2)
    ).collect():
        assert result == half_away_from_zero(Fraction(a) / b)


def test_percent_does_not_overflow_on_extreme_growth(spark):
    previous, current = (
        expr(f"CAST({value} AS decimal(20,2))") for value in ("0.01", "1000000000000")
    )
    assert (
        as_text(spark.range(1).select(percent(current - previous, previous, 24)))
        == "9999999999999900.00"
    )


def test_division_by_zero_and_mean_of_nulls_return_null(spark):
    nulls = spark.range(3).selectExpr("CAST(NULL AS decimal(10,2)) AS x")
    assert (
        as_text(nulls.agg(mean("x"), decimal_divide(lit(1), lit(0), 5, 2)))
        == "None None"
    )


def test_freight_means_stay_exact_over_a_trillion_lines(spark):
    line_count = 10**12 + 7
    freight_line_count = 10**12 - 10**9
    revenue = Decimal("123456789012345678.91")
    freight = Decimal("21098765432109876.54")
    totals = spark.createDataFrame(
        [(line_count, revenue, freight, freight_line_count)],
        "lines bigint, revenue decimal(20,2), freight decimal(20,2), freight_lines bigint",
    )
    avg_price = Fraction(revenue) / line_count
    avg_freight = Fraction(freight) / freight_line_count
    expected = map(
        half_away_from_zero,
        [avg_price, avg_freight, 100 * avg_freight / (avg_price + avg_freight)],
    )
    assert tuple(totals.select(*freight_means()).first()) == tuple(expected)


def test_weight_band_column_expression_matches_sql_function(spark):
    register_weight_band(spark)
    register_weight_band(spark)
    weights = spark.sql("SELECT explode(array(1999, 2000, 10000, 10001, NULL)) AS g")
    expected = "light; medium; medium; heavy; heavy"
    assert as_text(weights.select(weight_band(col("g")))) == expected
    assert as_text(weights.selectExpr("weight_band(g)")) == expected


def test_sql_weight_band_rounds_mean_instead_of_truncating(spark):
    register_weight_band(spark)
    bands = spark.sql(
        "SELECT k, weight_band(avg(g)) FROM VALUES (1, 1999), (1, 2000), (2, 10000), (2, 10001)"
        " AS t(k, g) GROUP BY k ORDER BY k"
    )
    assert as_text(bands) == "1 medium; 2 heavy"


def test_freight_diagnosis_thresholds(spark):
    shares = spark.sql(
        "SELECT explode(array(13.49, 13.50, 16.00, 16.01, NULL)) AS share"
    )
    labels = as_text(shares.select(freight_diagnosis(col("share"))))
    assert labels == "efficient; optimizable; optimizable; review; efficient"


def test_great_circle_distances(spark):
    routes = spark.sql(
        "SELECT * FROM VALUES (-23.5, -46.6, -23.5, -46.6), (0, 0, 90, 0), (0, 179.5, 0, -179.5),"
        " (12.3, 10, -12.3, -170), (1, 2, NULL, 4) AS t(a, b, c, d)"
    )
    same_point_km, *other_km, null_input_km = (
        km for (km,) in routes.select(great_circle_km(*"abcd")).collect()
    )
    assert (same_point_km, null_input_km) == (0, None)
    assert other_km == pytest.approx(
        [6371 * math.radians(angle) for angle in (90, 1, 180)]
    )


def test_timestamp_ntz_preserves_time_in_dst_gap(spark):
    dst_gap_ts = timestamp_ntz_literal(datetime(2023, 3, 12, 2, 30))
    days = calendar_days_between(timestamp_ntz_literal(date(2023, 3, 11)), dst_gap_ts)
    result = spark.range(1).select(
        dst_gap_ts, month_start(dst_gap_ts), year_month(dst_gap_ts), days
    )
    assert as_text(result) == "2023-03-12 02:30:00 2023-03-01 202303 1"
