"""Daily scheduled jobs. Each job records its steps in a journal and can be resumed with the same run ID."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from ratemill.context import Run
from ratemill.operators.selection import filter_to_tracked_currencies
from ratemill.plans import setup
from ratemill.plans.downloads import download_or_fail
from ratemill.plans.history import get_sync_period, sync_history
from ratemill.plans.journal import Journal, Outcome
from ratemill.plans.publishing import publish_if_clean
from ratemill.plans.reloads import reload_active_series
from ratemill.plans.snapshots import take_snapshot_if_due
from ratemill.plans.writing import run_concurrently
from ratemill.schemas import CURRENCIES, CURRENCY_CODES, RATE_SERIES, SERIES_CATALOG
from ratemill.sources import download
from ratemill.sources.landing import (
    CATALOG_FOLDER,
    CODELIST_FOLDER,
    compact_and_read_landing,
)
from ratemill.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Service:
    """Rate and codelist URLs of a web service or mirror folder, and its limit on concurrent requests."""

    data_url: str
    codelist_url: str
    connections: int | None = None


def ingest_daily(
    warehouse: Warehouse,
    run: Run,
    landing_folder: str,
    series_requests: DataFrame | None = None,
    service: Service | None = None,
    empty_as_zero: bool = False,
) -> dict[str, Any]:
    """Run the source job: populate empty lookup tables, reload all active series and take a snapshot if due.

    Series are seeded only after the first catalog load, so a series deleted later is not recreated. If `service` is
    given, the files are downloaded first, and a failed request aborts the job before any of them are loaded.
    Uncompacted files that no earlier run has seen are compacted.
    """
    spark = warehouse.spark
    journal = Journal(warehouse, run.run_id)
    if service and warehouse.table(CURRENCY_CODES).is_empty():
        request = download.build_codelist_request(spark, service.codelist_url)
        download_or_fail(warehouse, request, f"{landing_folder}/{CODELIST_FOLDER}")
    if service and warehouse.table(SERIES_CATALOG).is_empty():
        request = download.build_catalog_request(spark, service.data_url)
        download_or_fail(warehouse, request, f"{landing_folder}/{CATALOG_FOLDER}")

    def load_codelist() -> None:
        journal.once(
            "codelist", lambda: setup.load_currency_codelist(warehouse, landing_folder)
        )

    def load_series() -> None:
        is_first_load = journal.once(
            "catalog_was_empty", warehouse.table(SERIES_CATALOG).is_empty
        )
        journal.once(
            "catalog", lambda: setup.load_series_catalog(warehouse, landing_folder)
        )
        if is_first_load:
            journal.once(
                "seed_series",
                lambda: setup.seed_series(warehouse, run, series_requests),
            )

    run_concurrently(spark, load_codelist, load_series)
    if service:
        requests = download.build_series_requests(
            warehouse.read(RATE_SERIES), run.today, data_url=service.data_url
        )
        journal.once(
            "download",
            lambda: download_or_fail(
                warehouse, requests, landing_folder, service.connections
            ),
        )
    return load_rates(warehouse, run, landing_folder, empty_as_zero=empty_as_zero)


def load_rates(
    warehouse: Warehouse,
    run: Run,
    landing_folder: str,
    force_snapshot: bool = False,
    empty_as_zero: bool = False,
) -> dict[str, Any]:
    """Run the source job on an initialized warehouse: reload the active series, then take a snapshot if due."""
    journal = Journal(warehouse, run.run_id)
    journal.once(
        "reload",
        lambda: _reload(warehouse, run, landing_folder, empty_as_zero=empty_as_zero),
    )
    journal.once(
        "snapshot", lambda: take_snapshot_if_due(warehouse, run.today, force_snapshot)
    )
    return journal.results()


def sync_business(warehouse: Warehouse, run: Run) -> dict[str, Any]:
    """Run the business job: sync history from the watermark, then publish if the synced period passes the audit."""
    journal = Journal(warehouse, run.run_id)
    period = get_sync_period(warehouse, journal, run.today)
    journal.once("sync_history", lambda: sync_history(warehouse, run, period))
    journal.once("publish", lambda: publish_if_clean(warehouse, run, period))
    return journal.results()


def cold_start(warehouse: Warehouse, run: Run, landing_folder: str) -> dict[str, Any]:
    """Bootstrap a new warehouse by loading the landed files and publishing the rates.

    Only series of tracked currencies are loaded, because history for an untracked currency would block publishing.
    """
    warehouse.create_missing_tables()
    tracked_series = filter_to_tracked_currencies(
        warehouse.read(RATE_SERIES), warehouse.read(CURRENCIES)
    )
    Journal(warehouse, run.run_id).once(
        "reload", lambda: _reload(warehouse, run, landing_folder, tracked_series)
    )
    return sync_business(warehouse, run)


def _reload(
    warehouse: Warehouse,
    run: Run,
    landing_folder: str,
    series: DataFrame | None = None,
    empty_as_zero: bool = False,
) -> Outcome:
    landing = compact_and_read_landing(
        warehouse.spark, landing_folder, warehouse.read(RATE_SERIES), empty_as_zero
    )
    return reload_active_series(
        warehouse, landing, series, Journal(warehouse, f"{run.run_id}-parsed")
    )
