"""Gap and outlier detection for the source series."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.functions.dates import weekdays_between
from ratemill.functions.validity import HOLIDAY_STATUS, RateRule
from ratemill.operators.relational import (
    with_columns_no_pushdown,
    union_all,
    range_join,
)
from ratemill.operators.timelines import Timeline
from ratemill.sources.scratch import materialize

_HOLIDAY_BUCKET_DAYS = 32


def find_series_gaps(observations: DataFrame) -> DataFrame:
    """Return gaps of at least one weekday in daily series, with the number of holiday rows in each gap."""
    daily_rates = observations.filter(RateRule.PRESENT.holds & (F.col("freq") == "D"))
    gap_columns = ["currency", "last_before", "first_after", "missing_weekdays"]
    gaps = materialize(
        Timeline(
            daily_rates.selectExpr("currency", "time_period as first_after"),
            ["currency"],
            "first_after",
        )
        .with_previous("last_before", "first_after")
        .withColumn("missing_weekdays", weekdays_between("last_before", "first_after"))
        .filter("missing_weekdays > 0")
        .select(*gap_columns)
    )
    holidays = range_join(
        observations.filter(F.col("obs_status") == HOLIDAY_STATUS).select(
            "currency", "time_period"
        ),
        gaps,
        ["currency"],
        at="time_period",
        after=F.col("last_before"),
        up_to=F.date_sub("first_after", 1),
        bucket_days=_HOLIDAY_BUCKET_DAYS,
    )
    gaps_and_holidays = union_all([gaps, holidays.filter("last_before is not null")])
    return gaps_and_holidays.groupBy(*gap_columns).agg(
        F.count("time_period").alias("holiday_rows")
    )


def find_rate_outliers(
    observations: DataFrame, window_size: int = 21, tolerance: Decimal = Decimal("0.2")
) -> DataFrame:
    """Return rates that are NON_POSITIVE, or a SPIKE relative to the median of the previous `window_size` positive rates.

    `window_size` must be odd so that the median is an observed rate and the comparison is exact.
    """
    if window_size % 2 == 0:
        raise ValueError("The number of recent rates must be odd")
    rates = observations.filter(RateRule.PRESENT.holds).select(
        "currency", "time_period", "obs_value"
    )
    with_recent = Timeline(rates, ["currency"], "time_period").with_values_before(
        "recent", F.when(RateRule.POSITIVE.holds, F.col("obs_value")), window_size
    )
    rolling_median = F.expr(
        f"if(size(recent) = {window_size}, sort_array(recent)[{window_size // 2}], null)"
    )
    return (
        with_columns_no_pushdown(with_recent, recent_median=rolling_median)
        .filter(
            f"obs_value <= 0 or abs(obs_value - recent_median) > {tolerance:f} * recent_median"
        )
        .selectExpr(
            *rates.columns,
            "recent_median",
            "if(obs_value > 0, 'SPIKE', 'NON_POSITIVE') as reason",
        )
    )
