"""Filters and lookups for series, currencies and observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.context import ALL_DATES, Period
from ratemill.functions.series_keys import matches_pattern
from ratemill.functions.validity import RateRule, is_tracked
from ratemill.operators.relational import last_per_group

METADATA_COLUMNS = [
    "currency",
    "time_format",
    "decimals",
    "source_agency",
    "title",
    "title_compl",
    "unit",
    "unit_mult",
]


def get_active_series(series: DataFrame) -> DataFrame:
    """Return the series enabled for download and loading."""
    return series.filter("is_active").select("series_key", "currency")


def get_tracked_currencies(currencies: DataFrame) -> DataFrame:
    """Return the currencies whose rates are kept up to date: all active ones except the base currency."""
    return currencies.filter(is_tracked()).select("currency_id", "currency")


def with_currency_ids(df: DataFrame, currencies: DataFrame) -> DataFrame:
    """Add `currency_id` by exact match on the currency code. Rows with unknown codes are dropped."""
    return df.join(currencies.select("currency", "currency_id"), "currency")


def filter_to_tracked_currencies(df: DataFrame, currencies: DataFrame) -> DataFrame:
    return df.join(get_tracked_currencies(currencies), "currency", "left_semi")


def get_series_observations(
    observations: DataFrame, pattern: str, period: Period = ALL_DATES
) -> DataFrame:
    """Return the observations in `period` whose series key matches `pattern`."""
    return observations.filter(
        period.has_day("time_period") & matches_pattern("series_key", pattern)
    )


def series_keys(observations: DataFrame, pattern: str) -> DataFrame:
    """Return the distinct stored series keys that match `pattern`."""
    return (
        get_series_observations(observations, pattern).select("series_key").distinct()
    )


def get_series_metadata(observations: DataFrame, pattern: str) -> DataFrame:
    """Return the metadata from the latest observation of each series whose key matches `pattern`."""
    order_by = ["time_period", "rate_daily_id"]
    metadata = get_series_observations(observations, pattern).select(
        "series_key", *order_by, *METADATA_COLUMNS
    )
    return last_per_group(metadata, ["series_key"], order_by).drop(*order_by)


def valid_rate_counts(
    observations: DataFrame, currencies: DataFrame, period: Period
) -> DataFrame:
    """Count the observations in `period` that pass each validity rule, per tracked currency."""
    rules = (RateRule.PRESENT, RateRule.PUBLISHED, RateRule.POSITIVE)
    counts = (
        observations.filter(period.has_day("time_period"))
        .groupBy("currency")
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(rule.holds).alias(f"{rule}_count") for rule in rules),
        )
    )
    return (
        get_tracked_currencies(currencies)
        .select("currency")
        .dropna()
        .join(counts, "currency", "left")
        .fillna(0)
    )
