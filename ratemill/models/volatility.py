"""Daily volatility per currency, with outliers removed by iterative sigma clipping.

Each iteration drops returns more than a given number of standard deviations from the mean of the remaining
returns, stopping when no outliers are found.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.functions.validity import RateRule
from ratemill.operators.source_rates import get_source_points

_VOLATILITY_SCHEMA = "n_returns bigint, n_dropped bigint, rounds int, raw_volatility double, volatility double"


def clipped_volatility(
    observations: DataFrame, n_sigma: float = 3.5, min_returns: int = 20
) -> DataFrame:
    """Compute each currency's standard deviation of log returns before and after sigma clipping.

    Returns are computed between consecutive positive rates, regardless of date gaps. A currency has at most one
    rate per calendar day, so its series fits in a single task regardless of table size.
    """

    def sigma_clip(rates: np.ndarray) -> tuple[int, int, int, float, float]:
        inliers = returns = np.log(rates[1:] / rates[:-1])
        iterations = 0
        while True:
            stddev = inliers.std(ddof=1)
            is_outlier = np.abs(inliers - inliers.mean()) > n_sigma * stddev
            if stddev == 0 or not is_outlier.any():
                return (
                    len(returns),
                    len(returns) - len(inliers),
                    iterations,
                    returns.std(ddof=1),
                    stddev,
                )
            inliers = inliers[~is_outlier]
            iterations = iterations + 1

    @F.pandas_udf(_VOLATILITY_SCHEMA)
    def sigma_clip_udf(rate_arrays: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(sigma_clip, rate_arrays))

    rate_series = F.sort_array(
        F.collect_list(F.struct("at", F.col("rate").cast("double").alias("rate")))
    )["rate"]
    series_df = (
        get_source_points(observations, RateRule.POSITIVE)
        .groupBy("currency")
        .agg(rate_series.alias("rates"))
    )
    clipped = series_df.where(F.size("rates") > min_returns).withColumn(
        "clipped", sigma_clip_udf("rates")
    )
    return clipped.select("currency", "clipped.*")
