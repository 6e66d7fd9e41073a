"""Reconciliation of the business layer against the source layer."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.context import ALL_DATES, Period
from ratemill.functions.dates import end_of_day, start_of_day
from ratemill.functions.decimals import fits_business_rate, inverse_rate
from ratemill.functions.validity import is_tracked
from ratemill.operators.history import HISTORY_KEY, get_known_currency_rates
from ratemill.operators.relational import last_per_group
from ratemill.operators.selection import get_tracked_currencies
from ratemill.schemas import SOURCE_SCALE

STATUS_MISSING = "MISSING_IN_TARGET"
STATUS_EXTRA = "EXTRA_IN_TARGET"
STATUS_MISMATCH = "VALUE_MISMATCH"

# A null target rate makes the comparison null, so the row passes as OK. `strict_audit` catches this case.
AUDIT_STATUS_EXPR = f"""case when target_id is null then '{STATUS_MISSING}'
                        when source_value is null then '{STATUS_EXTRA}'
                        when source_value <> target_value then '{STATUS_MISMATCH}'
                        else 'OK' end"""
AUDIT_COLUMNS = [
    "status",
    "currency",
    "rate_date",
    "source_value",
    "target_value",
    "target_id",
]

LAYER_TOLERANCE = Decimal("0.000001")


def get_audit_source(
    observations: DataFrame, currencies: DataFrame, period: Period = ALL_DATES
) -> DataFrame:
    """Return the expected history rows: source rates for tracked currencies, timestamped at midnight."""
    return _to_audit_source_rows(
        get_known_currency_rates(
            observations, get_tracked_currencies(currencies), period
        )
    )


def _to_audit_source_rows(rates: DataFrame) -> DataFrame:
    return rates.select(
        "currency_id",
        start_of_day("time_period").alias("rate_date"),
        F.col("obs_value").alias("source_value"),
    )


def get_audit_target(history: DataFrame, period: Period = ALL_DATES) -> DataFrame:
    """Return the actual history rows for the period."""
    return history.filter(period.has_moment("valid_from")).selectExpr(
        "currency_id",
        "valid_from as rate_date",
        "rate as target_value",
        "history_id as target_id",
    )


def audit_history(
    observations: DataFrame, currencies: DataFrame, history: DataFrame, period: Period
) -> DataFrame:
    """Classify each currency and timestamp in the period as missing, extra, mismatched or OK.

    History rows for known but untracked currencies are always extra. Rows with unknown currency IDs are ignored.
    """
    audit = _join_with_audit_status(observations, currencies, history, period).join(
        currencies, "currency_id"
    )
    return audit.select(*AUDIT_COLUMNS, "currency_id")


def count_anomalies_per_currency(
    observations: DataFrame, currencies: DataFrame, history: DataFrame, period: Period
) -> DataFrame:
    """Return the `anomaly_count` for each `currency_id` with at least one anomaly."""
    anomalies = filter_anomalies(
        _join_with_audit_status(observations, currencies, history, period)
    )
    counts = anomalies.groupBy("currency_id").agg(F.count("*").alias("anomaly_count"))
    return counts.join(currencies.select("currency_id"), "currency_id")


def _join_with_audit_status(
    observations: DataFrame, currencies: DataFrame, history: DataFrame, period: Period
) -> DataFrame:
    source = get_audit_source(observations, currencies, period)
    target = get_audit_target(history, period)
    return source.join(target, ["currency_id", "rate_date"], "full").withColumn(
        "status", F.expr(AUDIT_STATUS_EXPR)
    )


def filter_anomalies(audit: DataFrame) -> DataFrame:
    return audit.filter("status <> 'OK'")


def anomaly_summary(audit: DataFrame) -> DataFrame:
    """Count anomalies by status and currency, with first and last timestamps, sorted by descending count."""
    return (
        filter_anomalies(audit)
        .groupBy("status", "currency")
        .agg(
            F.count("*").alias("anomaly_count"),
            F.min("rate_date").alias("first_rate_date"),
            F.max("rate_date").alias("last_rate_date"),
        )
        .orderBy(F.desc("anomaly_count"), "currency", "status")
    )


def recent_anomalies(audit: DataFrame, limit: int = 50) -> DataFrame:
    """Return the `limit` most recent anomalies, with their rank in `place`."""
    # The limited result is small enough to rank in a single array. Negating the timestamp sorts newest first.
    sort_key = F.expr(
        "struct(timestamp_ntz'1970-01-01' - rate_date, currency, target_id)"
    )
    recent = (
        filter_anomalies(audit)
        .orderBy(F.desc("rate_date"), "currency", "target_id")
        .limit(limit)
    )
    ranked = F.sort_array(
        F.collect_list(F.struct(sort_key, F.struct(*AUDIT_COLUMNS).alias("row")))
    )
    return (
        recent.agg(ranked.alias("rows"))
        .select(F.posexplode("rows.row"))
        .selectExpr("pos + 1 as place", "col.*")
    )


def strict_audit(
    observations: DataFrame, currencies: DataFrame, history: DataFrame
) -> DataFrame:
    """Return history rows whose `rate`, `inverse_rate` or `valid_to` differs from the value derived from the source."""
    expected = get_known_currency_rates(
        observations, get_tracked_currencies(currencies)
    )
    expected = expected.withColumn("valid_from", start_of_day("time_period"))
    expected_inverse = inverse_rate(
        "obs_value", SOURCE_SCALE, result_type="decimal(19,12)"
    )
    return (
        expected.join(history, HISTORY_KEY)
        .select(
            "history_id",
            "currency",
            F.col("time_period").alias("rate_date"),
            F.col("obs_value").alias("source_value"),
            F.col("rate").alias("target_value"),
            F.expr("rate is distinct from obs_value as rate_differs"),
            (~expected_inverse.eqNullSafe(F.col("inverse_rate"))).alias(
                "inverse_differs"
            ),
            (F.col("valid_to") != end_of_day("time_period")).alias("valid_to_differs"),
            F.expr("rate is null or rate = obs_value as passes_plain_audit"),
        )
        .filter("rate_differs or inverse_differs or valid_to_differs")
    )


def changes_behind_watermark(
    observations: DataFrame, currencies: DataFrame, history: DataFrame, watermark: date
) -> DataFrame:
    """Count each currency's missing and mismatched rates before the watermark, which the daily sync skips."""
    audit = audit_history(observations, currencies, history, Period(end=watermark))
    return (
        filter_anomalies(
            audit.filter(f"source_value is not null and rate_date < date'{watermark}'")
        )
        .groupBy("currency")
        .agg(
            F.lit(watermark).alias("watermark"),
            F.expr(f"count_if(status = '{STATUS_MISSING}') as missing_count"),
            F.expr(f"count_if(status = '{STATUS_MISMATCH}') as mismatch_count"),
            F.expr("date(min(rate_date)) as first_date"),
            F.expr("date(max(rate_date)) as last_date"),
        )
    )


def publish_blockers(
    observations: DataFrame, currencies: DataFrame, history: DataFrame, period: Period
) -> DataFrame:
    """Summarize the anomalies that would remain after merging the period, by currency and `cause`."""
    source = _to_audit_source_rows(
        get_known_currency_rates(observations, currencies, period)
    )
    can_merge = fits_business_rate("source_value")
    cause = f"""case when {can_merge} or {AUDIT_STATUS_EXPR} = 'OK' then null
                     when source_value is not null then 'OVERFLOW'
                     when rate_date <> cast(date(rate_date) as timestamp_ntz) then 'NOT_MIDNIGHT'
                     else 'NO_SOURCE_VALUE' end as cause"""
    untracked_cause = f"if({can_merge} or target_id is not null, 'UNTRACKED_CURRENCY', null) as untracked_cause"
    # Group by both the tracked and untracked causes, so the currency flags can be joined after aggregation.
    return (
        source.join(
            get_audit_target(history, period), ["currency_id", "rate_date"], "full"
        )
        .groupBy("currency_id", F.expr(cause), F.expr(untracked_cause))
        .agg(
            F.count("*").alias("rows"),
            F.min("rate_date").alias("earliest"),
            F.max("rate_date").alias("latest"),
        )
        .join(currencies, "currency_id")
        .withColumn(
            "cause",
            F.when(is_tracked(), F.col("cause")).otherwise(F.col("untracked_cause")),
        )
        .filter("cause is not null")
        .groupBy("currency_id", "cause", "currency")
        .agg(
            F.sum("rows").alias("row_count"),
            F.expr("date(min(earliest)) as first_date"),
            F.expr("date(max(latest)) as last_date"),
        )
    )


def compare_layers(
    source_last: DataFrame,
    source_tariffs: DataFrame,
    business_tariffs: DataFrame,
    tolerance: Decimal = LAYER_TOLERANCE,
) -> DataFrame:
    """Compare last, stable and tariff rates across both layers, returning one row per currency and measure.

    If a currency has multiple source series, the one with the latest rate is used.
    """
    rate_cols = [
        *(name for name in source_tariffs.columns if name.startswith("stable_rate_")),
        "tariff_rate",
    ]
    latest_series = last_per_group(
        source_tariffs.select("currency", "asof_date", *rate_cols),
        ["currency"],
        ["asof_date"],
    )
    source = source_last.selectExpr(
        "currency", "'last_rate' as measure", "last_rate_value as source_value"
    ).union(latest_series.unpivot("currency", rate_cols, "measure", "source_value"))
    business = business_tariffs.withColumnRenamed(
        "last_known_rate", "last_rate"
    ).unpivot("currency", ["last_rate", *rate_cols], "measure", "business_value")
    return (
        source.dropna()
        .join(business.dropna(), ["currency", "measure"], "full")
        .selectExpr(
            "*",
            "cast(business_value - source_value as decimal(38,12)) as difference",
            f"""case when business_value is null then 'SOURCE_ONLY'
                     when source_value is null then 'BUSINESS_ONLY'
                     when abs(business_value - source_value) <= {tolerance:f} then 'MATCH'
                     else 'DIFFERENT' end as status""",
        )
    )
