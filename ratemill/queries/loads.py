"""Run the source layer's jobs against a scratch warehouse."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.operators.snapshots import SNAPSHOT_COLUMNS
from ratemill.operators.source_rates import get_last_rate_dates, compute_series_totals
from ratemill.plans import cycle, daily, reloads, setup, snapshots
from ratemill.queries.defaults import (
    LAST_MONTH_END,
    TODAY,
    create_default_run,
    create_scratch_warehouse,
)
from ratemill.schemas import (
    CURRENCY_CODES,
    OBSERVATIONS,
    RATE_SERIES,
    SERIES_CATALOG,
    SETUP_REQUESTS,
    TARIFF_SNAPSHOTS,
)
from ratemill.session import create_isolated_session
from ratemill.sources.datasets import read_dataset
from ratemill.sources.landing import read_landing
from ratemill.sources.warehouse import Warehouse

_RATE_COLUMNS = ["series_key", "currency", "time_period", "obs_value", "obs_status"]
_LAST_FIVE_DAYS = tuple(TODAY - timedelta(days) for days in range(5))


def load_currency_codelist(spark: SparkSession, folder: str) -> DataFrame:
    """Run an initial load of the XML codelists and return the currency name lookup table."""
    warehouse = create_scratch_warehouse(spark, folder)
    setup.load_currency_codelist(warehouse, folder)
    return warehouse.read(CURRENCY_CODES)


def load_series_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Run an initial load of the catalog CSV files and return the available series."""
    warehouse = create_scratch_warehouse(spark, folder)
    setup.load_series_catalog(warehouse, folder)
    return warehouse.read(SERIES_CATALOG)


def seed_series(spark: SparkSession, folder: str) -> DataFrame:
    """Add the requested series that exist in the catalog and return all configured series."""
    warehouse = create_scratch_warehouse(spark, folder, RATE_SERIES)
    setup.load_series_catalog(warehouse, folder)
    setup.seed_series(
        warehouse, create_default_run(), read_dataset(spark, folder, SETUP_REQUESTS)
    )
    return warehouse.read(RATE_SERIES)


def reload_active_series(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite each active series from its latest file and return the observations."""
    warehouse = create_scratch_warehouse(spark, folder, RATE_SERIES, OBSERVATIONS)
    reloads.reload_active_series(warehouse, read_landing(spark, folder))
    return warehouse.read(OBSERVATIONS).select(
        "rate_daily_id", *_RATE_COLUMNS, "obs_com", "title_compl", "source_file_id"
    )


def daily_reload_cycle(
    spark: SparkSession, folder: str, run_dates: Sequence[date] = _LAST_FIVE_DAYS
) -> DataFrame:
    """Return the SQL view results per active series and the on-disk row count after each daily reload."""
    warehouse = create_scratch_warehouse(
        create_isolated_session(spark), folder, RATE_SERIES
    )
    # Copy the data into the table, because an adopted dataset's files are never cleaned up.
    warehouse.stage(
        OBSERVATIONS, read_dataset(warehouse.spark, folder, OBSERVATIONS)
    ).overwrite()
    cycle.run_reload_cycle(warehouse, create_default_run(), folder, run_dates)
    return Warehouse(spark, warehouse.root).read(cycle.RELOAD_STATES)


def reload_single_series(
    spark: SparkSession,
    folder: str,
    series_key: str = "EXR.D.QEL.EUR.SP00.A",
    before: date = TODAY,
) -> DataFrame:
    """Roll one series back to its last valid file before a date and return control totals for all series."""
    warehouse = create_scratch_warehouse(spark, folder, RATE_SERIES, OBSERVATIONS)
    reloads.reload_series(
        warehouse, read_landing(spark, folder), series_key, F.col("file_date") < before
    )
    return compute_series_totals(warehouse.read(OBSERVATIONS))


def replay_series_period(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the downloads limited to a date range and return the observations."""
    warehouse = create_scratch_warehouse(spark, folder, RATE_SERIES, OBSERVATIONS)
    reloads.replay_periods(warehouse, read_landing(spark, folder))
    return warehouse.read(OBSERVATIONS).select(*_RATE_COLUMNS, "source_file_id")


def append_new_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Run an incremental load and return the appended rows with each series' pre-load last rate date."""
    warehouse = create_scratch_warehouse(spark, folder, RATE_SERIES, OBSERVATIONS)
    watermarks_df = get_last_rate_dates(warehouse.read(OBSERVATIONS))
    reloads.append_new_observations(warehouse, read_landing(spark, folder))
    appended_df = warehouse.read(OBSERVATIONS).filter("source_file_id is not null")
    return appended_df.join(watermarks_df, "series_key", "left").select(
        "rate_daily_id", *_RATE_COLUMNS, "last_rate_date"
    )


def rebuild_source_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild lost observations from all full and partial downloads, loading empty rates as zero."""
    warehouse = create_scratch_warehouse(spark, folder, RATE_SERIES)
    reloads.rebuild_from_archive(
        warehouse, read_landing(spark, folder, empty_as_zero=True)
    )
    return warehouse.read(OBSERVATIONS).select(
        "rate_daily_id", *_RATE_COLUMNS, "source_file_id", "was_empty"
    )


def preview_snapshot(spark: SparkSession, folder: str, asof: date = TODAY) -> DataFrame:
    """Dry-run a snapshot and return the rows that would be written for the as-of date."""
    return snapshots.take_snapshot(
        create_scratch_warehouse(spark, folder, OBSERVATIONS), asof, dry_run=True
    )


def monthly_snapshot_job(
    spark: SparkSession, folder: str, asof: date = LAST_MONTH_END
) -> DataFrame:
    """Write the current tariffs under the as-of date and return the snapshot table."""
    warehouse = create_scratch_warehouse(spark, folder, OBSERVATIONS, TARIFF_SNAPSHOTS)
    snapshots.take_snapshot(warehouse, asof)
    return warehouse.read(TARIFF_SNAPSHOTS).select(*TARIFF_SNAPSHOTS.names)


def backfill_month_end_snapshots(
    spark: SparkSession, folder: str, last: date = TODAY
) -> DataFrame:
    """Backfill an empty snapshot table for every past month end, using the rates known as of each date."""
    warehouse = create_scratch_warehouse(spark, folder, OBSERVATIONS)
    snapshots.backfill_snapshots(warehouse, last)
    return warehouse.read(TARIFF_SNAPSHOTS).select(*SNAPSHOT_COLUMNS)


def daily_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full daily ingest from empty lookup tables and return the state of each configured series."""
    warehouse = create_scratch_warehouse(
        spark, folder, RATE_SERIES, OBSERVATIONS, TARIFF_SNAPSHOTS
    )
    daily.ingest_daily(
        warehouse,
        create_default_run(),
        folder,
        read_dataset(spark, folder, SETUP_REQUESTS),
    )
    snapshot_df = warehouse.read(TARIFF_SNAPSHOTS).filter(F.col("asof_date") == TODAY)
    return (
        warehouse.read(RATE_SERIES)
        .join(compute_series_totals(warehouse.read(OBSERVATIONS)), "series_key", "left")
        .join(
            warehouse.read(CURRENCY_CODES).withColumnRenamed(
                "currency_code", "currency"
            ),
            "currency",
            "left",
        )
        .join(warehouse.read(SERIES_CATALOG).drop("series_key"), "currency", "left")
        .join(snapshot_df.drop("series_key"), "currency", "left")
        .selectExpr(
            "currency",
            "series_key",
            "is_active",
            "currency_name",
            "title",
            "zeroifnull(row_count) as observation_rows",
            "last_time_period",
            "tariff_rate",
            "tariff_rate_window_days",
        )
    )
