"""Decimal division, means and percentages, rounded once with HALF_UP (half away from zero).

Spark's decimal division and `avg` already round to their own result scale, so rounding again causes
double rounding, which can change the last digit. These expressions instead truncate one digit past
the target scale, which is just enough precision for a single correct rounding.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count, nullifzero


def decimal_divide(
    dividend: Column, divisor: Column, precision: int, scale: int
) -> Column:
    """Return `dividend / divisor` as decimal(precision, scale), or null if the divisor is zero."""
    scale_factor = Decimal(10 ** (scale + 1))
    scaled = dividend * scale_factor
    divisor = nullifzero(divisor)
    # Subtracting the remainder makes the division exact. `div` would overflow at 64 bits.
    quotient = ((scaled - scaled % divisor) / divisor).cast(
        f"decimal({precision + 1},0)"
    )
    return (quotient * (1 / scale_factor)).cast(f"decimal({precision},{scale})")


def percent(part: Column, total: Column, precision: int = 5) -> Column:
    """Return `part` as a percentage of `total`, rounded to two decimal places."""
    return decimal_divide(part * 100, total, precision, 2)


def mean(column: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Return an aggregate expression for the mean of the non-null values."""
    return decimal_divide(F.sum(column), count(column), precision, scale)


def freight_share(freight: Column, revenue: Column) -> Column:
    """Return freight as a percentage of the total paid (revenue plus freight)."""
    return percent(freight, freight + revenue)
