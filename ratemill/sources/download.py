"""Build requests to an SDMX web service and fetch them in parallel."""

from collections.abc import Iterator
from datetime import date
from http.client import HTTPException

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.context import ALL_DATES, FIRST_RATE_DATE, Period
from ratemill.functions.series_keys import DAILY_SPOT_PATTERN, DATAFLOW_PREFIX
from ratemill.operators.selection import get_active_series
from ratemill.sources.files import as_uri
from ratemill.sources.transfer import copy_to_folder, resolve_filesystem

DEFAULT_DATA_URL = "https://rates.example/data/EXR/"
TIMEOUT_SECONDS = 60

RATE_FILE_NAME_TEMPLATE = "data_%s_to_eur_daily_{:%d%m%Y}.csv"
CATALOG_FILE_NAME = "series_catalog.csv"
CODELIST_FILE_NAME = "currency_codelist.xml"


def build_series_requests(
    series: DataFrame,
    today: date,
    period: Period = ALL_DATES,
    data_url: str = DEFAULT_DATA_URL,
) -> DataFrame:
    """Build one request per active series. Open bounds of `period` default to the first rate date and `today`."""
    start = period.start or FIRST_RATE_DATE
    end = period.end or today
    query = f"?startPeriod={start}&endPeriod={end}&format=csvdata"
    dimensions = F.substr("series_key", F.lit(len(DATAFLOW_PREFIX) + 1))
    return get_active_series(series).select(
        "currency",
        "series_key",
        F.lit(start).alias("start_period"),
        F.lit(end).alias("end_period"),
        F.concat(F.lit(data_url), dimensions, F.lit(query)).alias("url"),
        F.format_string(RATE_FILE_NAME_TEMPLATE.format(today), "currency").alias(
            "file_name"
        ),
    )


def build_catalog_request(
    spark: SparkSession, data_url: str = DEFAULT_DATA_URL
) -> DataFrame:
    """Build the request for the metadata of all daily spot series."""
    return _build_single_request(
        spark,
        f"{data_url}{DAILY_SPOT_PATTERN}?detail=nodata&format=csvdata",
        CATALOG_FILE_NAME,
    )


def build_codelist_request(spark: SparkSession, codelist_url: str) -> DataFrame:
    return _build_single_request(spark, codelist_url, CODELIST_FILE_NAME)


def _build_single_request(spark: SparkSession, url: str, file_name: str) -> DataFrame:
    return spark.range(1).select(
        F.lit(url).alias("url"), F.lit(file_name).alias("file_name")
    )


def fetch(
    requests_df: DataFrame,
    folder: str,
    max_connections: int | None = None,
    timeout: float = TIMEOUT_SECONDS,
) -> DataFrame:
    """Download each request's `url` to `folder/file_name`, adding `line_count`, `byte_count` and `error`.

    A failed request is reported in its row and doesn't stop the others. `max_connections` limits concurrent
    requests and defaults to one per core. Downloads run every time the result is evaluated, so materialize it once.
    """
    spark = requests_df.sparkSession
    folder = as_uri(spark, folder)
    filesystem, path = resolve_filesystem(folder)
    filesystem.create_dir(path)
    result_schema = pa.schema(
        {"line_count": pa.int64(), "byte_count": pa.int64(), "error": pa.string()}
    )

    def try_download(request: dict) -> dict:
        try:
            line_count, byte_count = copy_to_folder(
                request["url"], folder, request["file_name"], timeout
            )
        except (OSError, HTTPException, ValueError) as error:
            return {"error": f"{type(error).__name__}: {error}"}
        return {"line_count": line_count, "byte_count": byte_count}

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = pa.RecordBatch.from_pylist(
                [try_download(row) for row in batch.to_pylist()], result_schema
            )
            yield pa.record_batch(
                batch.columns + results.columns,
                batch.schema.names + result_schema.names,
            )

    output_schema = f"{requests_df.schema.toNullable().toDDL()}, line_count bigint, byte_count bigint, error string"
    num_partitions = max_connections or spark.sparkContext.defaultParallelism
    return requests_df.repartition(num_partitions, "file_name").mapInArrow(
        fetch_batches, output_schema
    )
