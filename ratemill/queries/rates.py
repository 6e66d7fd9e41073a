"""Queries for latest rates, stable rates and tariffs in the source and business layers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratemill.context import ALL_DATES, Period
from ratemill.operators import business_rates, selection, snapshots, source_rates
from ratemill.operators.history import get_known_currency_rates
from ratemill.operators.tariffs import STANDARD_POLICY, TariffPolicy
from ratemill.plans.sql_views import RateViews
from ratemill.queries.defaults import (
    LAST_MONTH_END,
    LAST_YEAR,
    TODAY,
    create_default_run,
    create_scratch_warehouse,
)
from ratemill.schemas import (
    CURRENCIES,
    OBSERVATIONS,
    RATE_HISTORY,
    RATE_SERIES,
    SETUP_REQUESTS,
    TARIFF_SNAPSHOTS,
)
from ratemill.sources.datasets import read_dataset, read_datasets

_LAST_TWO_MONTHS = Period(date(2025, 12, 1), LAST_MONTH_END)

# Maps each SQL relation to its currency column and the column summed for its control total.
_CONTROL_TOTALS = {
    "series_last_rate": ("currency", "last_rate_value"),
    "currency_last_rate": ("currency", "last_rate_value"),
    "series_summary": ("currency", "daily_row_count"),
    "series_stable_rates": ("currency", "stable_rate_90d"),
    "currency_stable_rates": ("currency", "stable_rate_90d"),
    "series_tariff_rates": ("currency", "tariff_rate"),
    "currency_tariff_rates": ("currency", "tariff_rate"),
    "prepare_daily_rates(:first_day, :last_day)": ("source_currency", "rate"),
    "audit_history(:first_day, :last_day)": ("currency", "source_value"),
}


def series_tariff_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tariff rate used to price each source series and the window it came from."""
    return source_rates.series_tariff_rates(read_dataset(spark, folder, OBSERVATIONS))


def series_stable_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source series' mean rate over its last 30, 60 and 90 days."""
    return source_rates.series_stable_rates(read_dataset(spark, folder, OBSERVATIONS))


def series_window_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return the individual rates in each series' stable-rate windows, to trace a tariff back to its inputs."""
    return source_rates.series_window_points(read_dataset(spark, folder, OBSERVATIONS))


def series_last_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest published rate for each active series."""
    return source_rates.series_last_rate(
        *read_datasets(spark, folder, RATE_SERIES, OBSERVATIONS)
    )


def last_rate_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each stored series' latest published rate date, the watermark for incremental loads."""
    return source_rates.get_last_rate_dates(read_dataset(spark, folder, OBSERVATIONS))


def lookup_last_rate_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest published rate date for each series in the setup requests, or null if it has none."""
    return source_rates.lookup_last_rate_dates(
        *read_datasets(spark, folder, OBSERVATIONS, SETUP_REQUESTS)
    )


def series_summary(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Summarize volume, coverage and staleness for each configured series."""
    return source_rates.series_summary(
        *read_datasets(spark, folder, RATE_SERIES, OBSERVATIONS), today
    )


def latest_stored_tariffs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current price list: the latest stored tariff for each series."""
    return snapshots.get_latest_stored_tariffs(
        read_dataset(spark, folder, TARIFF_SNAPSHOTS)
    )


def rolling_tariff_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each currency's stable rates and tariff as of every date that has a rate."""
    return source_rates.rolling_tariff_rates(read_dataset(spark, folder, OBSERVATIONS))


def tariff_rule_variants(
    spark: SparkSession, folder: str, policy: TariffPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compare each currency's tariff under different source rate validity rules."""
    return source_rates.tariff_rule_variants(
        read_dataset(spark, folder, OBSERVATIONS), policy=policy
    )


def valid_rate_counts(
    spark: SparkSession, folder: str, period: Period = LAST_YEAR
) -> DataFrame:
    """Count the source rates in a period that pass each validity rule, per tracked currency."""
    return selection.valid_rate_counts(
        *read_datasets(spark, folder, OBSERVATIONS, CURRENCIES), period
    )


def tracked_currencies(spark: SparkSession, folder: str) -> DataFrame:
    """Return the business currencies whose rates are audited and published."""
    return selection.get_tracked_currencies(read_dataset(spark, folder, CURRENCIES))


def tracked_source_rates(
    spark: SparkSession, folder: str, period: Period = ALL_DATES
) -> DataFrame:
    """Return the expected history: source rates for tracked currencies, mapped to their business IDs."""
    return get_known_currency_rates(
        read_dataset(spark, folder, OBSERVATIONS),
        tracked_currencies(spark, folder),
        period,
    )


def currency_last_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest positive business rate for each tracked currency."""
    return business_rates.currency_last_rate(
        *read_datasets(spark, folder, CURRENCIES, RATE_HISTORY)
    )


def currency_stable_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each tracked currency's mean business rate over its last 30, 60 and 90 days."""
    return business_rates.currency_stable_rates(
        *read_datasets(spark, folder, CURRENCIES, RATE_HISTORY)
    )


def currency_tariff_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tariff rate used to price each tracked currency and the window it came from."""
    return business_rates.currency_tariff_rates(
        *read_datasets(spark, folder, CURRENCIES, RATE_HISTORY)
    )


def register_sql_views(
    spark: SparkSession, folder: str, period: Period = _LAST_TWO_MONTHS
) -> DataFrame:
    """Register the SQL rate views and return control totals for each one."""
    RateViews(
        create_scratch_warehouse(
            spark, folder, RATE_SERIES, OBSERVATIONS, CURRENCIES, RATE_HISTORY
        ),
        create_default_run(),
    )
    queries = (
        f"""select '{relation.partition("(")[0]}' as relation_name, count(*) as row_count,
                   count(distinct {currency_col}) as currency_count, cast(sum({value_col}) as decimal(38,12)) as value_sum
            from {relation}"""
        for relation, (currency_col, value_col) in _CONTROL_TOTALS.items()
    )
    return spark.sql(
        " union all ".join(queries),
        args={"first_day": period.start, "last_day": period.end},
    )
