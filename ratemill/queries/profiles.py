"""Data profiling queries for a folder's CSV files, the stored tables and the landed rate files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.operators.relational import union_all
from ratemill.plans import reports
from ratemill.profiling import (
    column_types,
    columns,
    rate_files,
    records,
    tables,
    typed_files,
)
from ratemill.profiling.csv_files import CsvFiles
from ratemill.queries.defaults import create_scratch_warehouse
from ratemill.schemas import OBSERVATIONS, RATE_HISTORY
from ratemill.sources.datasets import read_dataset
from ratemill.sources.landing import read_landing
from ratemill.sources.scratch import materialize


def profile_folder_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the folder profiler and return its stored column profile: type, missing count and distinct count."""
    warehouse = create_scratch_warehouse(spark, folder)
    reports.profile_folder(warehouse, folder)
    return warehouse.read(reports.PROFILE_COLUMNS)


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the data type of each column in every CSV file."""
    types_df = column_types.infer_column_types(CsvFiles.read(spark, folder))
    return types_df.select(
        "file_name", "position", "column_name", "n_values", "column_type"
    )


def parse_datetime_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Parse cells of string columns with datetime-like names as timestamps if most of their values are dates."""
    files = CsvFiles.read(spark, folder)
    return column_types.parse_datetimes(
        files, materialize(column_types.detect_datetimes(files))
    )


def load_typed_records(spark: SparkSession, folder: str) -> DataFrame:
    """Cast every CSV cell to its inferred type, parsing dates and flagging duplicate records."""
    return typed_files.cast_cells(CsvFiles.read(spark, folder).materialized())


def duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records that duplicate an earlier record in the same file."""
    return records.find_duplicate_records(CsvFiles.read(spark, folder))


def profile_file_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size and the row, column and duplicate counts of each CSV file."""
    return records.file_overview(CsvFiles.read(spark, folder))


def preview_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first ten records and the first ten duplicates of each CSV file."""
    return records.preview_records(CsvFiles.read(spark, folder))


def profile_numeric_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute completeness, mean, dispersion and exact quartiles for numeric CSV columns."""
    files = CsvFiles.read(spark, folder)
    return columns.profile_numbers(
        files, materialize(column_types.infer_column_types(files))
    )


def profile_date_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Compute min, max, mean and median for date and timestamp CSV columns."""
    files = CsvFiles.read(spark, folder)
    return columns.profile_dates(
        files, materialize(column_types.detect_datetimes(files))
    )


def _profile_large_tables(
    spark: SparkSession, folder: str, profile: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_all(
        profile(read_dataset(spark, folder, spec)).select(
            F.lit(spec.name).alias("table_name"), "*"
        )
        for spec in (OBSERVATIONS, RATE_HISTORY)
    )


def profile_table_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing and distinct values per column in the observations and rate history tables."""
    return _profile_large_tables(spark, folder, tables.profile_columns)


def approx_distinct_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a cheaper table profile using approximate distinct counts."""
    return _profile_large_tables(spark, folder, tables.estimate_distinct)


def profile_table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows, columns and exact duplicate rows in the observations and rate history tables."""
    return _profile_large_tables(spark, folder, tables.table_overview)


def profile_table_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean, dispersion and exact quartiles for numeric columns in the observations and rate history."""
    return _profile_large_tables(spark, folder, tables.profile_numbers)


def profile_table_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute min, max, mean and median for date and timestamp columns in the observations and rate history."""
    return _profile_large_tables(spark, folder, tables.profile_dates)


def profile_landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Profile each landed file: date range, empty and duplicate observations, and rate magnitude."""
    return rate_files.profile_rate_files(read_landing(spark, folder).lines)


def approx_rate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate tail quantiles and quartiles of each series' rates across all its downloads."""
    return rate_files.estimate_rate_quantiles(read_landing(spark, folder).lines)
