"""Download source files into the landing folder."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.functions.dates import timestamp_literal
from ratemill.plans.journal import Outcome, report
from ratemill.schemas import LANDING_RECEIPTS
from ratemill.sources.datasets import dataset_path
from ratemill.sources.download import fetch
from ratemill.sources.warehouse import Warehouse

DOWNLOAD_LOG = "download_log"


class DownloadFailed(RuntimeError):
    """Raised to prevent loading when any request fails. Per-request errors are in the download log."""


def download(
    warehouse: Warehouse,
    requests: DataFrame,
    landing_folder: str,
    max_connections: int | None = None,
) -> Outcome:
    """Fetch every request and log its result. `may_load` is true only if all requests succeeded.

    File names don't include the requested period, so a receipt for each file is written to the landing folder.
    """
    results = warehouse.stage(
        DOWNLOAD_LOG, fetch(requests, landing_folder, max_connections)
    )
    results.overwrite()
    receipts = results.rows.filter("error is null").withColumn(
        "fetched_at", timestamp_literal(datetime.now(UTC))
    )
    receipts.write.mode("append").parquet(
        dataset_path(landing_folder, LANDING_RECEIPTS)
    )

    request_count, failure_count = results.rows.agg(
        F.count("*"), F.count("error")
    ).first()
    status, log_level = (
        ("FAILED", logging.ERROR) if failure_count else ("FETCHED", logging.INFO)
    )
    return report(
        "download",
        status,
        log_level,
        requested=request_count,
        failed=failure_count,
        may_load=not failure_count,
    )


def download_or_fail(
    warehouse: Warehouse,
    requests: DataFrame,
    landing_folder: str,
    max_connections: int | None = None,
) -> Outcome:
    """Run `download` and raise `DownloadFailed` if any request failed."""
    result = download(warehouse, requests, landing_folder, max_connections)
    if not result["may_load"]:
        raise DownloadFailed(
            f"{result['failed']} of {result['requested']} requests failed; see {DOWNLOAD_LOG}"
        )
    return result
