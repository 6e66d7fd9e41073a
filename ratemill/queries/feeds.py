"""Queries over source feed requests and the delivered data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.context import ALL_DATES, Period
from ratemill.functions.series_keys import DAILY_SPOT_PATTERN
from ratemill.operators import landed_files, selection
from ratemill.operators.relational import union_all
from ratemill.plans import reloads
from ratemill.queries.defaults import LAST_YEAR, TODAY, create_scratch_warehouse
from ratemill.schemas import OBSERVATIONS, RATE_SERIES
from ratemill.sources.datasets import read_dataset, read_datasets
from ratemill.sources.download import build_series_requests
from ratemill.sources.feed import get_valid_lines, validate_lines
from ratemill.sources.landing import read_landing
from ratemill.sources.scratch import materialize


def active_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return the series that are downloaded daily, ordered by currency."""
    return selection.get_active_series(
        read_dataset(spark, folder, RATE_SERIES)
    ).orderBy("currency")


def plan_series_requests(
    spark: SparkSession, folder: str, replay: Period = LAST_YEAR
) -> DataFrame:
    """Return the request period, URL and landing file of each active series, for both a default run and a replay."""
    series_df = read_dataset(spark, folder, RATE_SERIES)
    return union_all(
        build_series_requests(series_df, TODAY, period).select(
            F.lit(mode).alias("run_mode"), "*"
        )
        for mode, period in {"default": ALL_DATES, "replay": replay}.items()
    )


def parse_feed_lines(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Parse the valid lines of all landed files into typed rows. With `strict`, an invalid line raises an error."""
    return get_valid_lines(read_landing(spark, folder).lines, strict)


def quarantine_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine all lines that can't be loaded and return them with the rejection reason and original text."""
    warehouse = create_scratch_warehouse(spark, folder)
    reloads.quarantine_feed_lines(warehouse, read_landing(spark, folder).lines)
    return warehouse.read(reloads.REJECTED_FEED_LINES)


def check_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each landed file's validation error counts and whether it is the latest file for its series."""
    landing = read_landing(spark, folder)
    latest_files_df = landed_files.get_latest_files(
        landing.files.select("series_key", *landed_files.FILE_ORDER)
    )
    series_df, observations_df = read_datasets(spark, folder, RATE_SERIES, OBSERVATIONS)
    return (
        landed_files.validate_files(
            landing.files, validate_lines(landing.lines), series_df, observations_df
        )
        .join(
            latest_files_df.selectExpr("file_id", "true as is_newest"),
            "file_id",
            "left",
        )
        .fillna({"is_newest": False})
        .select(
            "file_id",
            "series_key",
            "file_date",
            "is_newest",
            "data_lines",
            *landed_files.ERROR_COUNT_COLUMNS,
            "is_sound"
        )
    )


def reload_change_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the observations that a reload would insert, update or delete, without loading anything."""
    landing = read_landing(spark, folder)
    series_df, observations_df = read_datasets(spark, folder, RATE_SERIES, OBSERVATIONS)
    latest = landing.only(
        landed_files.get_latest_files(
            landed_files.filter_to_active_series(landing.files, series_df)
        )
    )
    comparison_columns = [
        "file_id",
        "series_key",
        "currency",
        "time_period",
        "obs_value",
        "obs_status",
    ]
    lines_df = materialize(
        validate_lines(latest.lines).select("line_no", *comparison_columns)
    )
    valid_files_df = materialize(
        landed_files.validate_files(
            latest.files, lines_df, series_df, observations_df
        ).filter("is_sound")
    )
    return landed_files.compute_reload_changes(
        valid_files_df, lines_df, observations_df
    )


def rate_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source's revisions to each day's rate between consecutive downloads."""
    return landed_files.rate_revisions(read_landing(spark, folder))


def select_series_observations(
    spark: SparkSession,
    folder: str,
    pattern: str = "D+W..EUR.SP00.A+F",
    period: Period = LAST_YEAR,
) -> DataFrame:
    """Return the stored observations within a period for the series matching a key pattern."""
    observations_df = selection.get_series_observations(
        read_dataset(spark, folder, OBSERVATIONS), pattern, period
    )
    return observations_df.select(
        "series_key", "currency", "time_period", "obs_value", "obs_status"
    )


def select_series_metadata(
    spark: SparkSession, folder: str, pattern: str = DAILY_SPOT_PATTERN
) -> DataFrame:
    """Return the latest metadata, without rates, for the stored series matching a key pattern."""
    return selection.get_series_metadata(
        read_dataset(spark, folder, OBSERVATIONS), pattern
    )


def select_series_keys(
    spark: SparkSession, folder: str, pattern: str = DAILY_SPOT_PATTERN
) -> DataFrame:
    """Return only the keys of the stored series matching a key pattern."""
    return selection.series_keys(read_dataset(spark, folder, OBSERVATIONS), pattern)
