"""Dry runs of the business layer's jobs."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.context import Period
from ratemill.operators import history as history_rows
from ratemill.operators.business_rates import CURRENT_RATE_COLUMNS
from ratemill.operators.relational import create_literal_df, union_all
from ratemill.plans import daily, history, onboarding, publishing, setup
from ratemill.plans.restart_drill import run_with_injected_failures
from ratemill.plans.writing import run_concurrently
from ratemill.queries.defaults import (
    LAST_YEAR,
    THIS_MONTH,
    THIS_YEAR,
    TODAY,
    USER,
    create_default_run,
    create_scratch_warehouse,
)
from ratemill.schemas import (
    BRANCH_CURRENCIES,
    CURRENCIES,
    OBSERVATIONS,
    RATE_HISTORY,
    RATE_SERIES,
    SETUP_REQUESTS,
    TARIFF_SNAPSHOTS,
)
from ratemill.sources.datasets import dataset_path, read_dataset, read_datasets
from ratemill.sources.warehouse import Warehouse

_SOURCE_AND_BUSINESS_TABLES = (OBSERVATIONS, CURRENCIES, RATE_HISTORY)
_SINCE_LAST_YEAR = Period(LAST_YEAR.start, TODAY)
_THIS_WORKING_WEEK = tuple(date(2026, 2, day) for day in range(23, 28))


def prepare_daily_rates(
    spark: SparkSession, folder: str, period: Period = _SINCE_LAST_YEAR
) -> DataFrame:
    """Transform a period's source rates into business history rows."""
    return history_rows.prepare_daily_rates(
        *read_datasets(spark, folder, OBSERVATIONS, CURRENCIES), period, USER
    )


def assign_history_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Assign consecutive, deterministic IDs to the rows missing from the history."""
    return history_rows.assign_consecutive_ids(
        *read_datasets(spark, folder, *_SOURCE_AND_BUSINESS_TABLES)
    )


def seed_currencies(spark: SparkSession, folder: str) -> DataFrame:
    """Insert requested currencies whose code doesn't exist yet and return the currencies table."""
    warehouse = create_scratch_warehouse(spark, folder, CURRENCIES)
    setup.seed_currencies(
        warehouse, create_default_run(), read_dataset(spark, folder, SETUP_REQUESTS)
    )
    return warehouse.read(CURRENCIES).drop("parity", "updated_at", "run_id")


def initial_history_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load all source rates into an empty history table and return it."""
    warehouse = create_scratch_warehouse(spark, folder, OBSERVATIONS, CURRENCIES)
    history.sync_history(warehouse, create_default_run(), Period())
    return warehouse.read(RATE_HISTORY).select(*RATE_HISTORY.names)


def merge_history_full(spark: SparkSession, folder: str) -> DataFrame:
    """Run a merge over all dates and return the history with the action applied to each row."""
    warehouse = create_scratch_warehouse(spark, folder, *_SOURCE_AND_BUSINESS_TABLES)
    run = create_default_run()
    history.merge_history(warehouse, run)
    return history_rows.with_run_action(warehouse.read(RATE_HISTORY), run).select(
        *RATE_HISTORY.names, "action"
    )


def sync_history_job(
    spark: SparkSession, folder: str, period: Period = THIS_YEAR
) -> DataFrame:
    """Audit a period, merge it if needed, and return the history with the action applied to each row."""
    warehouse = create_scratch_warehouse(spark, folder, *_SOURCE_AND_BUSINESS_TABLES)
    run = create_default_run()
    history.sync_history(warehouse, run, period)
    return history_rows.with_run_action(warehouse.read(RATE_HISTORY), run).select(
        *RATE_HISTORY.names, "action"
    )


def catch_up_missed_syncs(
    spark: SparkSession, folder: str, missed: Sequence[date] = _THIS_WORKING_WEEK
) -> DataFrame:
    """Backfill the history sync for each missed date in order and return the metrics of each run."""
    return create_literal_df(
        spark,
        history.backfill_missed_syncs(
            create_scratch_warehouse(spark, folder, *_SOURCE_AND_BUSINESS_TABLES),
            create_default_run(),
            missed,
        ),
        "run_date date, watermark date, anomalies_before bigint, rows_inserted bigint, rows_updated bigint, "
        "anomalies_after bigint, history_rows bigint",
    )


def refresh_current_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh current rates from the history without an audit and return the currencies."""
    warehouse = create_scratch_warehouse(spark, folder, CURRENCIES, RATE_HISTORY)
    run = create_default_run()
    publishing.refresh_current_rates(warehouse, run)
    currencies_df = warehouse.read(CURRENCIES).withColumn(
        "changed", F.col("run_id").eqNullSafe(run.run_id)
    )
    return currencies_df.select(
        "currency_id",
        "currency",
        *CURRENT_RATE_COLUMNS,
        "modified_by",
        "updated_at",
        "changed",
    )


def publish_current_rates_job(
    spark: SparkSession,
    folder: str,
    range_starts: Sequence[date] = (THIS_MONTH.start, TODAY),
) -> DataFrame:
    """Run a separate audit-gated publish for each audit start date and return the currencies from each run."""

    def run_publish(start: date) -> DataFrame:
        warehouse = create_scratch_warehouse(
            spark, folder, *_SOURCE_AND_BUSINESS_TABLES
        )
        result = publishing.publish_if_clean(
            warehouse, create_default_run(), Period(start, TODAY)
        )
        return warehouse.read(CURRENCIES).select(
            F.lit(start).alias("range_start"),
            "currency_id",
            *CURRENT_RATE_COLUMNS,
            "modified_by",
            "updated_at",
            F.lit(result["outcome"]).alias("outcome"),
            *(
                F.lit(result[name]).cast("bigint").alias(name)
                for name in ("anomaly_count", "rows_updated")
            ),
        )

    return union_all(
        run_concurrently(
            spark, *(partial(run_publish, start) for start in range_starts)
        )
    )


def publish_clean_currencies(
    spark: SparkSession, folder: str, period: Period = THIS_MONTH
) -> DataFrame:
    """Publish rates, skipping only the currencies with anomalies, and return each tracked currency."""
    return publishing.publish_clean_currencies(
        create_scratch_warehouse(spark, folder, *_SOURCE_AND_BUSINESS_TABLES),
        create_default_run(),
        period,
    )


def business_sync_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full business job and return each currency with its merge counts and remaining anomaly count."""
    return _run_business_job_and_summarize(
        create_scratch_warehouse(spark, folder, *_SOURCE_AND_BUSINESS_TABLES)
    )


def branch_sync_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run and summarize the business job for a branch with its own currencies and its own copy of the history."""
    warehouse = create_scratch_warehouse(spark, folder, OBSERVATIONS, RATE_HISTORY)
    warehouse.table(CURRENCIES).adopt(dataset_path(folder, BRANCH_CURRENCIES))
    return _run_business_job_and_summarize(warehouse)


def _run_business_job_and_summarize(warehouse: Warehouse) -> DataFrame:
    run = create_default_run()
    results = daily.sync_business(warehouse, run)
    watermark = date.fromisoformat(results["watermark"])
    merge_counts_df = (
        warehouse.read(RATE_HISTORY)
        .filter(F.col("run_id") == run.run_id)
        .groupBy("currency_id")
        .agg(*map(F.expr, history_rows.ACTION_COUNTS))
    )
    anomalies_df = warehouse.read(publishing.GATE_ANOMALIES)
    return (
        warehouse.read(CURRENCIES)
        .select("currency_id", "currency", *CURRENT_RATE_COLUMNS)
        .join(merge_counts_df, "currency_id", "left")
        .join(
            anomalies_df.withColumnRenamed("anomaly_count", "anomalies_left"),
            "currency_id",
            "left",
        )
        .fillna(0, ["rows_inserted", "rows_updated", "anomalies_left"])
        .withColumn("watermark", F.lit(watermark))
        .withColumn(
            "published", F.lit(results["publish"]["outcome"] == publishing.PUBLISHED)
        )
    )


def cold_start_to_published_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap a new installation from landed files to published rates and return a summary per currency."""
    warehouse = create_scratch_warehouse(spark, folder, RATE_SERIES, CURRENCIES)
    results = daily.cold_start(warehouse, create_default_run(), folder)
    history_stats_df = (
        warehouse.read(RATE_HISTORY)
        .groupBy("currency_id")
        .agg(
            F.count("*").alias("history_rows"),
            F.max("valid_from").alias("last_valid_from"),
        )
    )
    return (
        warehouse.read(CURRENCIES)
        .select("currency_id", "currency", *CURRENT_RATE_COLUMNS, "updated_at")
        .join(history_stats_df, "currency_id", "left")
        .fillna(0, "history_rows")
        .withColumn(
            "published", F.lit(results["publish"]["outcome"] == publishing.PUBLISHED)
        )
    )


def onboard_requested_currencies(spark: SparkSession, folder: str) -> DataFrame:
    """Set up, fully backfill, audit and publish each newly requested currency, and return the results."""
    warehouse = create_scratch_warehouse(
        spark, folder, RATE_SERIES, *_SOURCE_AND_BUSINESS_TABLES
    )
    return onboarding.onboard(
        warehouse,
        create_default_run(),
        read_dataset(spark, folder, SETUP_REQUESTS),
        folder,
    )


def resume_stopped_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run both daily jobs, restarting after two injected mid-run failures, and return control totals per currency."""
    warehouse = create_scratch_warehouse(
        spark, folder, RATE_SERIES, TARIFF_SNAPSHOTS, *_SOURCE_AND_BUSINESS_TABLES
    )
    run = create_default_run()

    def run_daily_jobs(attempt_warehouse: Warehouse) -> None:
        daily.load_rates(attempt_warehouse, run, folder, force_snapshot=True)
        daily.sync_business(attempt_warehouse, run)

    run_with_injected_failures(
        warehouse,
        run_daily_jobs,
        [("staged", OBSERVATIONS.name), ("committed", RATE_HISTORY.name)],
    )
    totals_df = warehouse.read(CURRENCIES).select(
        "currency_id", "currency", "spot_rate"
    )
    for spec, name in (
        (OBSERVATIONS, "observation_rows"),
        (TARIFF_SNAPSHOTS, "snapshot_rows"),
    ):
        totals_df = totals_df.join(
            warehouse.read(spec).groupBy("currency").agg(F.count("*").alias(name)),
            "currency",
            "left",
        )
    history_totals_df = (
        warehouse.read(RATE_HISTORY)
        .groupBy("currency_id")
        .agg(
            F.count("*").alias("history_rows"),
            F.expr(
                f"count_if(updated_at = timestamp_ntz'{run.now}') as history_rows_touched"
            ),
            F.sum("rate").cast("decimal(38,12)").alias("history_rate_sum"),
        )
    )
    count_columns = [
        "observation_rows",
        "snapshot_rows",
        "history_rows",
        "history_rows_touched",
    ]
    return (
        totals_df.join(history_totals_df, "currency_id", "left")
        .fillna(0, count_columns)
        .drop("currency")
    )
