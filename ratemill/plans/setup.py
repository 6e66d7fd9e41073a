"""Load the lookup tables and seed the series and currencies to track."""

from pyspark.sql import DataFrame

from ratemill.context import Run
from ratemill.operators import seeding
from ratemill.operators.ids import get_max_id
from ratemill.plans.journal import Outcome, report
from ratemill.plans.writing import append_checked, run_concurrently, quarantine
from ratemill.schemas import (
    CURRENCIES,
    CURRENCY_CODES,
    RATE_HISTORY,
    RATE_SERIES,
    SERIES_CATALOG,
    TableSpec,
)
from ratemill.sources import catalog, codelist
from ratemill.sources.landing import read_catalog_lines, read_codelist_documents
from ratemill.sources.scratch import materialize
from ratemill.sources.warehouse import Warehouse

REJECTED_CODES = "rejected_codes"
REJECTED_CATALOG_LINES = "rejected_catalog_lines"
REJECTED_SERIES_REQUESTS = "rejected_series_requests"
REJECTED_CURRENCY_REQUESTS = "rejected_currency_requests"


def load_currency_codelist(warehouse: Warehouse, landing_folder: str) -> Outcome:
    """Load the currency codes and names if the lookup table is empty."""
    if not warehouse.table(CURRENCY_CODES).is_empty():
        return report(CURRENCY_CODES.name, "ALREADY_LOADED")
    codes = materialize(
        codelist.validate_codes(
            read_codelist_documents(warehouse.spark, landing_folder)
        )
    )
    entries = codelist.get_code_entries(codes)
    rejects = codelist.get_rejected_codes(codes, entries)
    return _insert_and_quarantine(
        warehouse, CURRENCY_CODES, entries, REJECTED_CODES, rejects, "codelist_id"
    )


def load_series_catalog(warehouse: Warehouse, landing_folder: str) -> Outcome:
    """Load the catalog of available series if the catalog table is empty."""
    if not warehouse.table(SERIES_CATALOG).is_empty():
        return report(SERIES_CATALOG.name, "ALREADY_LOADED")
    lines = materialize(
        catalog.validate_catalog_lines(
            read_catalog_lines(warehouse.spark, landing_folder)
        )
    )
    entries = catalog.get_catalog_entries(lines)
    rejects = catalog.get_rejected_catalog_lines(lines, entries)
    return _insert_and_quarantine(
        warehouse,
        SERIES_CATALOG,
        entries,
        REJECTED_CATALOG_LINES,
        rejects,
        "catalog_id",
    )


def seed_series(
    warehouse: Warehouse, run: Run, requests: DataFrame | None = None
) -> Outcome:
    """Insert the requested series (or the defaults) for currencies that have no series yet."""
    if requests is None:
        requests = seeding.default_series_requests(warehouse.spark)
    series = warehouse.read(RATE_SERIES)
    validated_requests = materialize(
        seeding.validate_series_requests(
            requests, series, warehouse.read(SERIES_CATALOG)
        )
    )
    rows = seeding.build_series_rows(
        validated_requests, run, get_max_id(series, "rate_series_id")
    )
    rejects = validated_requests.filter("reason is not null")
    return _insert_and_quarantine(
        warehouse, RATE_SERIES, rows, REJECTED_SERIES_REQUESTS, rejects, "request_id"
    )


def seed_currencies(
    warehouse: Warehouse, run: Run, requests: DataFrame | None = None
) -> Outcome:
    """Insert the requested currencies (or the defaults) whose codes do not exist yet."""
    if requests is None:
        requests = seeding.default_currency_requests(warehouse.spark)
    currencies = warehouse.read(CURRENCIES)
    validated_requests = materialize(
        seeding.validate_currency_requests(requests, currencies)
    )
    # A deleted currency's history is retained, so reusing its ID would attach that history to a new currency.
    used_ids = currencies.select("currency_id").union(
        warehouse.read(RATE_HISTORY).select("currency_id")
    )
    rows = seeding.build_currency_rows(
        validated_requests, run, get_max_id(used_ids, "currency_id")
    )
    rejects = validated_requests.filter("reason is not null")
    return _insert_and_quarantine(
        warehouse, CURRENCIES, rows, REJECTED_CURRENCY_REQUESTS, rejects, "request_id"
    )


def _insert_and_quarantine(
    warehouse: Warehouse,
    spec: TableSpec,
    rows: DataFrame,
    rejects_table: str,
    rejects: DataFrame,
    rejects_key: str,
) -> Outcome:
    rows_inserted, rows_rejected = run_concurrently(
        warehouse.spark,
        lambda: append_checked(warehouse, spec, rows),
        lambda: quarantine(warehouse, rejects_table, rejects, rejects_key),
    )
    return report(
        spec.name, "LOADED", rows_inserted=rows_inserted, rows_rejected=rows_rejected
    )
