"""Audits, constraint checks and run control values."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.context import Period
from ratemill.operators import (
    audit,
    business_rates,
    checks,
    history,
    seeding,
    snapshots,
    source_rates,
)
from ratemill.plans import reports
from ratemill.queries.defaults import (
    LAST_FIVE_YEARS,
    LAST_MONTH_END,
    THIS_YEAR,
    TODAY,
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
from ratemill.sources.catalog import get_catalog_entries, validate_catalog_lines
from ratemill.sources.codelist import get_code_entries, validate_codes
from ratemill.sources.datasets import read_dataset, read_datasets
from ratemill.sources.feed import get_valid_lines
from ratemill.sources.landing import (
    read_catalog_lines,
    read_codelist_documents,
    read_landing,
)

_AUDITED_TABLES = (OBSERVATIONS, CURRENCIES, RATE_HISTORY)
_RECENT_RUN_DATES = (date(2025, 11, 30), LAST_MONTH_END, date(2026, 2, 27), TODAY)


def audit_history(
    spark: SparkSession, folder: str, period: Period = LAST_FIVE_YEARS
) -> DataFrame:
    """Classify each currency and date in a period as missing, extra, mismatched or OK."""
    return audit.audit_history(
        *read_datasets(spark, folder, *_AUDITED_TABLES), period
    ).select(*audit.AUDIT_COLUMNS)


def anomalies_per_currency(
    spark: SparkSession, folder: str, period: Period = LAST_FIVE_YEARS
) -> DataFrame:
    """Count non-OK audit rows per currency. The jobs' quality gates use these counts."""
    return audit.count_anomalies_per_currency(
        *read_datasets(spark, folder, *_AUDITED_TABLES), period
    )


def history_difference(
    spark: SparkSession, folder: str, period: Period = THIS_YEAR
) -> DataFrame:
    """Dry-run a sync and return the rates in a period that fail the audit or that a merge would change."""
    diff_df = history.diff_history(
        *read_datasets(spark, folder, *_AUDITED_TABLES), period
    )
    return diff_df.select(
        "currency_id",
        "currency",
        "valid_from",
        "obs_value",
        "stored_rate",
        "is_anomaly",
        "action",
    )


def anomaly_summary(
    spark: SparkSession, folder: str, period: Period = LAST_FIVE_YEARS
) -> DataFrame:
    """Count audit anomalies by status and currency."""
    return audit.anomaly_summary(audit_history(spark, folder, period))


def recent_anomalies(
    spark: SparkSession, folder: str, period: Period = LAST_FIVE_YEARS, count: int = 50
) -> DataFrame:
    """Return details of the most recent audit anomalies."""
    return audit.recent_anomalies(audit_history(spark, folder, period), count)


def audit_history_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Return history rows that differ from their source in any field, even if they pass the standard audit."""
    return audit.strict_audit(*read_datasets(spark, folder, *_AUDITED_TABLES))


def publish_blockers(
    spark: SparkSession, folder: str, period: Period = THIS_YEAR
) -> DataFrame:
    """Return the anomalies that a merge cannot resolve, with reasons. These block rates from being published."""
    return audit.publish_blockers(
        *read_datasets(spark, folder, *_AUDITED_TABLES), period
    )


def sync_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Return the watermark date from which the next business job will sync the history."""
    return business_rates.compute_sync_watermark(
        *read_datasets(spark, folder, CURRENCIES, RATE_HISTORY)
    )


def changes_behind_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Return revisions and gaps older than the daily sync's watermark, with the date range to repair."""
    watermark = sync_watermark(spark, folder).first().watermark
    return audit.changes_behind_watermark(
        *read_datasets(spark, folder, *_AUDITED_TABLES), watermark
    )


def run_controls(
    spark: SparkSession, folder: str, run_dates: Sequence[date] = _RECENT_RUN_DATES
) -> DataFrame:
    """Return the snapshot-due flag, source date range, watermark and anomaly count for each run date."""
    watermark = sync_watermark(spark, folder).first().watermark
    anomalies_df = audit.filter_anomalies(
        audit_history(spark, folder, Period(watermark, max(run_dates)))
    )
    count_map_args = (
        expr
        for day in run_dates
        for expr in (F.lit(day), F.count_if(Period(end=day).has_moment("rate_date")))
    )
    date_range_df = history.get_source_date_range(
        read_dataset(spark, folder, OBSERVATIONS)
    )
    return (
        snapshots.flag_snapshots_due(
            read_dataset(spark, folder, TARIFF_SNAPSHOTS), run_dates
        )
        .withColumn("span", date_range_df.select(F.struct("*")).scalar())
        .select(
            "run_date", "snapshot_due", "span.*", F.lit(watermark).alias("watermark")
        )
        .withColumn(
            "anomaly_count",
            anomalies_df.agg(F.create_map(*count_map_args)).scalar()[F.col("run_date")],
        )
    )


def compare_layers(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the latest, stable and tariff rates between the source and business layers."""
    series_df, observations_df, currencies_df, history_df = read_datasets(
        spark, folder, RATE_SERIES, *_AUDITED_TABLES
    )
    return audit.compare_layers(
        source_rates.series_last_rate(series_df, observations_df),
        source_rates.current_series_tariffs(observations_df),
        business_rates.currency_tariff_rates(currencies_df, history_df),
    )


def quality_report_job(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Run the post-load quality checks and return the per-currency scorecard."""
    warehouse = create_scratch_warehouse(spark, folder, RATE_SERIES, *_AUDITED_TABLES)
    reports.write_quality_report(warehouse, today)
    return warehouse.read(reports.QUALITY_SCORECARD)


def check_unique_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate keys in the incoming data and dates with more than one business rate."""
    return checks.build_duplicate_key_report(
        get_valid_lines(read_landing(spark, folder).lines),
        validate_catalog_lines(read_catalog_lines(spark, folder)),
        *read_datasets(spark, folder, SETUP_REQUESTS, RATE_HISTORY),
    )


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Check referential integrity, reporting currency codes and IDs that have no parent row."""
    return checks.build_orphan_report(
        get_valid_lines(read_landing(spark, folder).lines),
        get_catalog_entries(validate_catalog_lines(read_catalog_lines(spark, folder))),
        *read_datasets(spark, folder, RATE_SERIES, TARIFF_SNAPSHOTS, *_AUDITED_TABLES),
    )


def check_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Report values that are missing, malformed, too long or out of range before they fail a load."""
    return checks.build_domain_report(
        *read_datasets(
            spark, folder, SETUP_REQUESTS, RATE_SERIES, CURRENCIES, OBSERVATIONS
        )
    )


def currency_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which datasets contain each currency code, from the codelist through to the business table."""
    return seeding.currency_coverage(
        get_code_entries(validate_codes(read_codelist_documents(spark, folder))),
        get_catalog_entries(validate_catalog_lines(read_catalog_lines(spark, folder))),
        *read_datasets(spark, folder, RATE_SERIES, OBSERVATIONS, CURRENCIES),
    )


def history_interval_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Return history rows whose validity interval is inverted or overlaps that of an earlier row."""
    return history.find_invalid_intervals(read_dataset(spark, folder, RATE_HISTORY))


def missed_snapshots(
    spark: SparkSession, folder: str, last: date = LAST_MONTH_END
) -> DataFrame:
    """Return the month ends for which a currency has rates but no snapshot."""
    return snapshots.missed_snapshots(
        *read_datasets(spark, folder, OBSERVATIONS, TARIFF_SNAPSHOTS), last
    )


def snapshot_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each stored snapshot with the tariff recomputed for its date from current observations."""
    return snapshots.restate_snapshots(
        *read_datasets(spark, folder, TARIFF_SNAPSHOTS, OBSERVATIONS)
    )
