"""Latest rates, coverage statistics and tariffs for source-layer series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemill.context import Period
from ratemill.functions.dates import day_bucket
from ratemill.functions.decimals import truncated_mean
from ratemill.functions.validity import RateRule
from ratemill.operators.relational import create_literal_df
from ratemill.operators.selection import get_active_series
from ratemill.operators.tariffs import (
    STANDARD_POLICY,
    TARIFF_COLUMNS,
    TariffPolicy,
    get_latest_points,
    compute_latest_tariffs,
    aggregate_window_tariffs,
    compute_rolling_tariffs,
    select_stable_rates,
)
from ratemill.schemas import SOURCE_SCALE
from ratemill.sources.scratch import materialize_with_metrics

SERIES_KEY_COLUMNS = ["currency", "series_key"]

_POINT_EXPRS = ["time_period as at", "zeroifnull(obs_value) as rate"]


def get_source_points(
    observations: DataFrame, rule: RateRule = RateRule.PRESENT
) -> DataFrame:
    """Filter observations by a validity rule and return them as (`at`, `rate`) points."""
    return observations.filter(rule.holds).selectExpr(
        *SERIES_KEY_COLUMNS, *_POINT_EXPRS
    )


def get_last_rate_dates(observations: DataFrame) -> DataFrame:
    """Return the date of each series' last published rate."""
    published = observations.filter(RateRule.PUBLISHED.holds)
    return published.groupBy("series_key").agg(
        F.max("time_period").alias("last_rate_date")
    )


def lookup_last_rate_dates(
    observations: DataFrame, series_keys: str | Sequence[str] | DataFrame
) -> DataFrame:
    """Look up `last_rate_date` for one key, several keys or a `series_key` column; null if no rate was published."""
    if not isinstance(series_keys, DataFrame):
        key_values = (
            [series_keys] if isinstance(series_keys, str) else list(series_keys)
        )
        observations = observations.filter(F.col("series_key").isin(key_values))
        series_keys = create_literal_df(
            observations.sparkSession,
            [{"series_key": key} for key in key_values],
            "series_key string",
        )
    return (
        series_keys.select("series_key")
        .dropna()
        .distinct()
        .join(get_last_rate_dates(observations), "series_key", "left")
    )


def compute_series_stats(
    observations: DataFrame, keys: Sequence[str] = tuple(SERIES_KEY_COLUMNS)
) -> DataFrame:
    """Compute each series' row count, date range, `latest` published rate and anchor `asof_date` in one pass.

    Spark prunes any aggregates that the caller does not select.
    """
    published_rate = F.when(
        RateRule.PUBLISHED.holds, F.struct("time_period", "rate_daily_id", "obs_value")
    )
    return observations.groupBy(*keys).agg(
        F.count("*").alias("daily_row_count"),
        F.min("time_period").alias("start_time_period"),
        F.max("time_period").alias("last_time_period"),
        F.max(published_rate).alias("latest"),
        F.max(F.when(RateRule.PRESENT.holds, F.col("time_period"))).alias("asof_date"),
    )


def aggregate_stats_by_key(facts: DataFrame) -> DataFrame:
    """Roll up the output of `compute_series_stats` by `series_key`, across currencies."""
    max_aggs = (
        F.max(name).alias(name) for name in ("last_time_period", "latest", "asof_date")
    )
    return facts.groupBy("series_key").agg(
        F.sum("daily_row_count").alias("daily_row_count"),
        F.min("start_time_period").alias("start_time_period"),
        *max_aggs,
    )


def series_last_rate(series: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each active series' last published rate, or null if it has none."""
    return last_rates_from_stats(
        series,
        compute_series_stats(
            observations.filter(RateRule.PUBLISHED.holds), ["series_key"]
        ),
    )


def last_rates_from_stats(series: DataFrame, stats_by_key: DataFrame) -> DataFrame:
    last_rate_exprs = [
        "latest.time_period as last_rate_date",
        "latest.obs_value as last_rate_value",
    ]
    return get_active_series(series).join(
        stats_by_key.selectExpr("series_key", *last_rate_exprs), "series_key", "left"
    )


def series_summary(
    series: DataFrame, observations: DataFrame, today: date
) -> DataFrame:
    """Return the row count, date range and staleness of every configured series; null for series with no data."""
    return summary_from_stats(
        series, compute_series_stats(observations, ["series_key"]), today
    )


def summary_from_stats(
    series: DataFrame, stats_by_key: DataFrame, today: date
) -> DataFrame:
    coverage = stats_by_key.select(
        "series_key", "daily_row_count", "start_time_period", "last_time_period"
    )
    return series.join(coverage, "series_key", "left").selectExpr(
        *series.columns,
        *coverage.columns[1:],
        "int(daily_row_count is not null) as has_daily_data",
        "int(is_active and daily_row_count is null) as is_active_but_missing_daily",
        f"datediff(date'{today}', last_time_period) as days_since_last_rate",
    )


def compute_series_totals(observations: DataFrame) -> DataFrame:
    """Compute control totals for each stored series, for reconciliation before and after a load."""
    return observations.groupBy("series_key").agg(
        F.count("*").alias("row_count"),
        F.count("obs_value").alias("value_count"),
        F.sum("obs_value").cast("decimal(38,6)").alias("value_sum"),
        F.min("time_period").alias("first_time_period"),
        F.max("time_period").alias("last_time_period"),
        F.max("source_file_id").alias("source_file_id"),
    )


def series_tariff_rates(
    observations: DataFrame,
    policy: TariffPolicy = STANDARD_POLICY,
    facts: DataFrame | None = None,
) -> DataFrame:
    """Compute each series' tariff and underlying stable rates as of its last rate.

    Windows include the currency's rates under any series key, so a renamed series keeps its history. Pass the
    materialized output of `compute_series_stats` as `facts` to avoid the full scan.
    """
    window_points = _build_series_windows(observations, policy.longest, facts)
    last_rate = F.max_by("rate", "at")
    tariffs = aggregate_window_tariffs(
        window_points,
        [*SERIES_KEY_COLUMNS, "asof_date"],
        policy,
        [last_rate.alias("last_known_rate")],
    )
    return tariffs.select(
        *SERIES_KEY_COLUMNS,
        "asof_date",
        *TARIFF_COLUMNS,
        "last_known_rate",
        *policy.stable_columns,
    )


def current_series_tariffs(
    observations: DataFrame, policy: TariffPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute only the latest series tariff for each currency, in a single scan."""
    latest_key = F.max_by("series_key", "at").alias("series_key")
    return compute_latest_tariffs(
        get_source_points(observations), ["currency"], policy, also=[latest_key]
    )


def _build_series_windows(
    observations: DataFrame, window_days: int, facts: DataFrame | None = None
) -> DataFrame:
    """Join each series' anchor to its currency's points in the trailing `window_days` days.

    One full scan finds the anchors, which are materialized with the two date buckets each window can overlap. A
    second scan reads only the date range of the windows. Spark applies the anchors to it as a broadcast or as a
    runtime Bloom filter on `slot`, so old rates are dropped before any shuffle. All recent buckets share one slot, so
    only discontinued series take up space in the filter, regardless of how many are live.
    """
    facts = (
        get_latest_points(get_source_points(observations), SERIES_KEY_COLUMNS)
        if facts is None
        else facts
    )
    anchor_bucket = day_bucket("asof_date", window_days)
    anchors, metrics = materialize_with_metrics(
        facts.select(
            *SERIES_KEY_COLUMNS,
            "asof_date",
            F.explode(F.array(anchor_bucket - 1, anchor_bucket)).alias("stretch"),
        ),
        "string(min(asof_date)) as first",
        "string(max(asof_date)) as last",
        "zeroifnull(approx_percentile(stretch, 0.5, 100)) - 1 as recent",
    )
    anchor_period = Period.parse(metrics["first"], metrics["last"])
    scan_period = Period(
        anchor_period.start
        and Period.since_days_before(anchor_period.start, window_days - 1).start,
        anchor_period.end,
    )
    points = get_source_points(observations).filter(scan_period.has_day("at"))
    points = points.select(
        "currency", "at", "rate", day_bucket("at", window_days).alias("stretch")
    )
    bloom_filter_key = F.expr(
        f"if(stretch >= {metrics['recent']}, 0, xxhash64(currency, stretch))"
    )
    # Spark only builds a runtime filter from a join side that has its own filter predicate.
    anchors = anchors.filter(scan_period.has_day("asof_date")).withColumn(
        "slot", bloom_filter_key
    )
    candidates = points.withColumn("slot", bloom_filter_key).join(
        anchors, ["slot", "currency", "stretch"]
    )
    return candidates.filter(f"at between asof_date - {window_days - 1} and asof_date")


def series_stable_rates(
    observations: DataFrame, policy: TariffPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute each series' mean rates over the trailing windows that end at its last rate."""
    return select_stable_rates(series_tariff_rates(observations, policy))


def series_window_points(
    observations: DataFrame, policy: TariffPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rates used to compute each series' stable rates, with their age in days at the anchor date."""
    return _build_series_windows(observations, policy.longest).selectExpr(
        *SERIES_KEY_COLUMNS,
        "asof_date",
        "max_by(rate, at) over (partition by currency, series_key) as last_known_rate",
        "at as time_period",
        "rate as obs_value",
        "datediff(asof_date, at) as age_days",
    )


def rolling_tariff_rates(
    observations: DataFrame, policy: TariffPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute each currency's tariff as of every date that has a rate."""
    return (
        compute_rolling_tariffs(get_source_points(observations), ["currency"], policy)
        .select(
            "currency",
            "asof_date",
            *TARIFF_COLUMNS,
            "last_known_rate",
            *policy.stable_columns,
        )
        .drop("is_tariff_rate_available")
    )


def tariff_rule_variants(
    observations: DataFrame,
    rules: Sequence[RateRule] = tuple(RateRule),
    policy: TariffPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compute each currency's tariff under each validity rule, with its `difference` from the first rule's tariff."""
    variant_keys = ["currency", "variant_name"]
    passed_rules = F.array(*(F.when(rule.holds, rule.value) for rule in rules))
    valid_observations = observations.withColumn(
        "variant_name", F.explode(passed_rules)
    ).filter("variant_name is not null")
    points = valid_observations.selectExpr(*variant_keys, *_POINT_EXPRS)
    baseline = F.expr(f"max(if(variant_name = '{rules[0]}', tariff_rate, null))").over(
        Window.partitionBy("currency")
    )
    return compute_latest_tariffs(points, variant_keys, policy).select(
        *variant_keys,
        "asof_date",
        "tariff_rate",
        "tariff_rate_window_days",
        (F.col("tariff_rate") - baseline).cast("decimal(38,6)").alias("difference"),
    )


def aggregate_rates_by_period(observations: DataFrame) -> DataFrame:
    """Compute each currency's mean, min, max, first and last rate per calendar MONTH and YEAR.

    Yearly values are rolled up from the monthly aggregates, so the observations are scanned once.
    """
    monthly_stats = (
        get_source_points(observations)
        .groupBy("currency", F.trunc("at", "month").alias("month"))
        .agg(
            F.count("*").alias("points"),
            F.sum("rate").alias("total"),
            F.min("rate").alias("lowest"),
            F.max("rate").alias("highest"),
            F.min_by("rate", "at").alias("opening"),
            F.max_by("rate", "at").alias("closing"),
        )
    )
    return (
        monthly_stats.selectExpr(
            "*",
            "stack(2, 'MONTH', month, 'YEAR', trunc(month, 'year')) as (period_type, period_start)",
        )
        .groupBy("currency", "period_type", "period_start")
        .agg(
            F.sum("points").alias("n_points"),
            truncated_mean("sum(total)", "sum(points)", SOURCE_SCALE).alias(
                "mean_rate"
            ),
            F.min("lowest").alias("min_rate"),
            F.max("highest").alias("max_rate"),
            F.min_by("opening", "month").alias("first_rate"),
            F.max_by("closing", "month").alias("last_rate"),
        )
    )
