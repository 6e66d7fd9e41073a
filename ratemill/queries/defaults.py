"""The fixed clock and scratch warehouse that make query results reproducible."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from ratemill.context import Period, Run
from ratemill.schemas import TableSpec
from ratemill.sources.scratch import create_scratch_folder
from ratemill.sources.warehouse import Warehouse

TODAY = date(2026, 2, 28)
NOW = datetime(2026, 2, 28, 18)
USER = "etl"

LAST_MONTH_END = date(2026, 1, 31)
THIS_MONTH = Period(date(2026, 2, 1), TODAY)
THIS_YEAR = Period(date(2026, 1, 1), TODAY)
LAST_YEAR = Period(date(2025, 1, 1), date(2025, 12, 31))
LAST_FIVE_YEARS = Period.years_up_to(TODAY, 5)


def create_default_run() -> Run:
    """Create a run timestamped on the evening of the reporting date."""
    return Run(TODAY, NOW, USER)


def create_scratch_warehouse(
    spark: SparkSession, folder: str, *specs: TableSpec
) -> Warehouse:
    """Create a warehouse in shared scratch space. The given tables are initialized from the folder; others start empty."""
    return Warehouse(spark, create_scratch_folder(spark)).adopt(folder, *specs)
