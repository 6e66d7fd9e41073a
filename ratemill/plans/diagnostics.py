"""Diagnostic queries over the warehouse tables. Rate tables are never modified."""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from ratemill.context import Period
from ratemill.operators import audit, snapshots
from ratemill.plans.history import read_audit_inputs, read_watermark
from ratemill.schemas import OBSERVATIONS, TARIFF_SNAPSHOTS
from ratemill.sources.warehouse import Warehouse


def publish_blockers(warehouse: Warehouse, period: Period) -> DataFrame:
    """Return the anomalies in a period that a merge cannot resolve, per currency and cause."""
    return audit.publish_blockers(*read_audit_inputs(warehouse, period), period)


def changes_behind_watermark(warehouse: Warehouse) -> DataFrame:
    """Find revisions and gaps that are too old for the daily sync to pick up, per currency."""
    watermark = read_watermark(warehouse)
    return audit.changes_behind_watermark(
        *read_audit_inputs(warehouse, Period(end=watermark)), watermark
    )


def missed_snapshots(warehouse: Warehouse, today: date) -> DataFrame:
    """Return the month ends before `today` where a currency had rates but no snapshot."""
    observations = warehouse.read(OBSERVATIONS)
    stored_snapshots = warehouse.read(TARIFF_SNAPSHOTS)
    return snapshots.missed_snapshots(
        observations, stored_snapshots, today - timedelta(1)
    )
