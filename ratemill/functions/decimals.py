"""Exact decimal arithmetic for rates.

Spark's `avg` and `/` round to an implicitly derived scale, and a subsequent cast rounds again. Integer
division avoids both rounding steps.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratemill.schemas import BUSINESS_RATE, BUSINESS_SCALE


def truncated_mean(sum_expr: str, count_expr: str, scale: int) -> Column:
    """Return `sum_expr / count_expr` (both SQL expressions), truncated toward zero to `scale` decimal places."""
    unit = f"1E-{scale}BD"
    return F.expr(
        f"cast((({sum_expr}) div (({count_expr}) * {unit})) * {unit} as decimal(18,{scale}))"
    )


def fits_business_rate(rate: str) -> str:
    """Return a SQL predicate checking that a rate and its inverse fit a business rate's six integer digits.

    Avoids `abs` so that the predicate can be pushed down and evaluated against Parquet statistics.
    """
    return f"({rate} > -1000000 and {rate} < 1000000 and ({rate} = 0 or {rate} not between -0.000001 and 0.000001))"


def inverse_rate(rate: str, scale: int, result_type: str = BUSINESS_RATE) -> Column:
    """Return `1 / rate` rounded half away from zero to 12 decimal places, or null if it overflows `result_type`.

    `scale` is the decimal scale of `rate`. Rates with an absolute value below 0.000001, including zero, return null.
    """
    unscaled_rate = f"cast(abs({rate}) * {10**scale} as bigint)"
    unscaled_inverse = f"({2 * 10 ** (scale + BUSINESS_SCALE)} + {unscaled_rate}) div (2 * {unscaled_rate})"
    inverse = f"if({rate} < 0, -1, 1) * ({unscaled_inverse}) * 1E-{BUSINESS_SCALE}BD"
    return F.expr(
        f"if(abs({rate}) >= 0.000001, try_cast({inverse} as {result_type}), null)"
    )
