"""Write data quality, profiling and forecast reports. These jobs do not modify any rate tables."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ratemill.context import Period
from ratemill.models.forecast import (
    RateForecaster,
    compute_forecast_errors,
    build_forecast_examples,
)
from ratemill.operators import audit, business_rates, source_rates
from ratemill.operators.relational import union_all
from ratemill.operators.tariffs import select_stable_rates
from ratemill.plans.history import read_audit_inputs
from ratemill.plans.journal import Outcome, report
from ratemill.plans.writing import run_concurrently, write_reports
from ratemill.profiling import columns, records
from ratemill.profiling.column_types import detect_datetimes
from ratemill.profiling.csv_files import CsvFiles
from ratemill.schemas import CURRENCIES, OBSERVATIONS, RATE_HISTORY, RATE_SERIES
from ratemill.sources.scratch import materialize, scratch_scope
from ratemill.sources.warehouse import Warehouse

LOOKBACK_YEARS = 5

QUALITY_SCORECARD = "quality_scorecard"
PROFILE_COLUMNS = "profile_columns"
FORECASTS = "forecasts"


def write_quality_report(
    warehouse: Warehouse, today: date, lookback_years: int = LOOKBACK_YEARS
) -> Outcome:
    """Write post-load data quality results to `quality_*` tables. Anomalies log a warning and never fail the job.

    The observations are scanned three times: for per-series statistics, for the tariff windows and for the audit.
    """
    with scratch_scope():
        total_anomalies, _ = run_concurrently(
            warehouse.spark,
            lambda: _report_anomalies(
                warehouse, Period.years_up_to(today, lookback_years)
            ),
            lambda: _report_rates(warehouse, today),
        )
    status, level = (
        ("WARNING", logging.WARNING) if total_anomalies else ("OK", logging.INFO)
    )
    summary_columns = {
        "total_anomalies": F.lit(total_anomalies).cast("bigint"),
        "verdict": F.lit(status),
    }
    warehouse.stage(
        QUALITY_SCORECARD,
        _findings_per_currency(warehouse).withColumns(summary_columns),
    ).overwrite()
    return report("quality_report", status, level, total_anomalies=total_anomalies)


def _report_rates(warehouse: Warehouse, today: date) -> None:
    series = warehouse.read(RATE_SERIES)
    observations = warehouse.read(OBSERVATIONS)

    def write_source_reports() -> None:
        series_stats = materialize(source_rates.compute_series_stats(observations))
        stats_by_key = source_rates.aggregate_stats_by_key(series_stats)
        write_reports(
            warehouse,
            {
                "quality_series_summary": lambda: source_rates.summary_from_stats(
                    series, stats_by_key, today
                ),
                "quality_source_last_rates": lambda: source_rates.last_rates_from_stats(
                    series, stats_by_key
                ),
                "quality_source_tariffs": lambda: source_rates.series_tariff_rates(
                    observations, facts=series_stats
                ),
            },
        )

    def write_business_tariffs() -> None:
        tariffs = business_rates.currency_tariff_rates(
            warehouse.read(CURRENCIES), warehouse.read(RATE_HISTORY)
        )
        warehouse.stage("quality_business_tariffs", tariffs).overwrite()

    run_concurrently(warehouse.spark, write_source_reports, write_business_tariffs)
    source_last_rates = warehouse.read("quality_source_last_rates")
    source_tariffs = warehouse.read("quality_source_tariffs")
    business_tariffs = warehouse.read("quality_business_tariffs")
    write_reports(
        warehouse,
        {
            "quality_source_stable_rates": lambda: select_stable_rates(source_tariffs),
            "quality_business_stable_rates": lambda: select_stable_rates(
                business_tariffs
            ),
            "quality_business_last_rates": lambda: business_rates.select_last_rates(
                business_tariffs
            ),
            "quality_layer_comparison": lambda: audit.compare_layers(
                source_last_rates, source_tariffs, business_tariffs
            ),
        },
    )


def _report_anomalies(warehouse: Warehouse, period: Period) -> int:
    """Write the period's anomalies and their summaries, and return the anomaly count."""
    metrics = Observation()
    detected_anomalies = audit.filter_anomalies(
        audit.audit_history(*read_audit_inputs(warehouse, period), period)
    )
    warehouse.stage(
        "quality_anomalies",
        detected_anomalies.observe(metrics, F.count("*").alias("anomalies")),
    ).overwrite()
    anomalies = warehouse.read("quality_anomalies")
    write_reports(
        warehouse,
        {
            "quality_anomaly_summary": lambda: audit.anomaly_summary(anomalies),
            "quality_recent_anomalies": lambda: audit.recent_anomalies(anomalies),
        },
    )
    return metrics.get["anomalies"]


def _findings_per_currency(warehouse: Warehouse) -> DataFrame:
    listed_currencies = union_all(
        [
            warehouse.read(CURRENCIES).select("currency"),
            warehouse.read("quality_series_summary").select(
                "currency", "daily_row_count", "days_since_last_rate"
            ),
        ]
    )
    findings = [
        listed_currencies.withColumn("is_listed", F.lit(True)),
        warehouse.read("quality_layer_comparison").selectExpr(
            "currency", "status <> 'MATCH' as differs"
        ),
        warehouse.read("quality_anomaly_summary").select(
            "currency", "status", "anomaly_count"
        ),
    ]
    statuses = {
        "missing_count": audit.STATUS_MISSING,
        "extra_count": audit.STATUS_EXTRA,
        "mismatch_count": audit.STATUS_MISMATCH,
    }
    return (
        union_all(findings)
        .groupBy("currency")
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("is_listed", "daily_row_count", "days_since_last_rate")
            ),
            F.count_if("differs").alias("differing_measures"),
            *(
                F.expr(f"sum(if(status = '{status}', anomaly_count, 0)) as {name}")
                for name, status in statuses.items()
            ),
        )
        .filter("is_listed and currency is not null")
        .drop("is_listed")
    )


def profile_folder(warehouse: Warehouse, folder: str) -> Outcome:
    """Profile every `.csv` file in a folder, regardless of its header, and write the results to `profile_*` tables."""
    files = CsvFiles.read(warehouse.spark, folder).materialized()
    column_types = materialize(detect_datetimes(files))
    write_reports(
        warehouse,
        {
            "profile_overview": lambda: records.file_overview(files),
            PROFILE_COLUMNS: lambda: columns.profile_columns(files, column_types),
            "profile_numbers": lambda: columns.profile_numbers(files, column_types),
            "profile_dates": lambda: columns.profile_dates(files, column_types),
            "profile_previews": lambda: records.preview_records(files),
        },
    )
    return report("profile_folder", "PROFILED", files=files.headers.count())


def write_forecast_report(warehouse: Warehouse, train_end_date: date) -> Outcome:
    """Fit the forecaster on rates up to `train_end_date`, then write forecasts and error metrics for later dates."""
    observations = warehouse.read(OBSERVATIONS)
    examples = materialize(build_forecast_examples(observations))
    model = RateForecaster.fit(examples, train_end_date)
    warehouse.stage(
        FORECASTS, model.predict(examples.filter(F.col("time_period") > train_end_date))
    ).overwrite()
    errors = warehouse.stage(
        "forecast_errors", compute_forecast_errors(warehouse.read(FORECASTS))
    )
    errors.overwrite()
    return report(
        "forecast", "FORECAST", **errors.rows.first().asDict(), weights=model.weights
    )
