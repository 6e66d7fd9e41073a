"""Exact summary statistics and quantiles for groups too large for a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.operators.blocks import BlockedWindow


def describe_values(
    df: DataFrame, keys: Sequence[str], column: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute `n_values`, `n_missing`, `total`, `mean_value`, `sd_value` and each named quantile per group.

    Quantile `p` of `n` sorted values is linearly interpolated at zero-based position `(n - 1) * p`.
    The input is scanned once and reduced to value counts before sorting. Spark's built-in `percentile`
    would collect each group's distinct values in a single buffer.
    """
    value_counts = df.groupBy(*keys, column).agg(
        F.count(column).alias("_copies"),
        F.expr(f"count_if({column} is null) as _missing"),
    )
    ranked = BlockedWindow.by_size(value_counts, keys, [column]).with_sum_before(
        "_first",
        F.col("_copies"),
        totals={"n_values": F.col("_copies"), "total": F.expr(f"{column} * _copies")},
    )

    def value_at(position: str) -> str:
        return f"double(max(if({position} >= _first and {position} < _first + _copies, {column}, null)))"

    mean = "try_divide(double(total), n_values)"
    # Force zero variance when all values are equal, since their mean can carry a rounding error.
    sum_of_squares = (
        f"if(count({column}) = 1, 0, sum(_copies * pow({column} - {mean}, 2)))"
    )
    stddev = f"sqrt(try_divide({sum_of_squares}, n_values - 1))"
    agg_exprs = [
        "sum(_missing) as n_missing",
        f"{mean} as mean_value",
        f"{stddev} as sd_value",
    ]
    for name, probability in quantiles.items():
        position = f"((n_values - 1) * {probability}D)"
        lower = value_at(f"floor({position})")
        upper = value_at(f"ceil({position})")
        agg_exprs.append(f"{lower} + ({upper} - {lower}) * ({position} % 1) as {name}")
    return ranked.groupBy(*keys, "n_values", "total").agg(*map(F.expr, agg_exprs))
