"""Publish spot, tariff and inverse rates to the currencies table."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ratemill.context import Period, Run
from ratemill.functions.validity import is_tracked
from ratemill.operators.business_rates import (
    CURRENT_RATE_COLUMNS,
    currency_tariff_rates,
    refreshed_currencies,
)
from ratemill.operators.tariffs import STANDARD_POLICY
from ratemill.plans.history import (
    count_stored_anomalies,
    read_history,
    read_watermark,
    scale_partitions_for_audit,
)
from ratemill.plans.journal import Outcome, report
from ratemill.schemas import CURRENCIES, RATE_HISTORY
from ratemill.sources.tasks import limit_task_size
from ratemill.sources.warehouse import Warehouse

PUBLISHED = "PUBLISHED"
GATE_ANOMALIES = "gate_anomalies"


def refresh_current_rates(
    warehouse: Warehouse, run: Run, eligible: DataFrame | None = None
) -> Outcome:
    """Refresh each tracked currency's current rates from its history, optionally restricted to `eligible` currencies.

    `rows_updated` counts the rows changed by this run, including earlier attempts. Only the buckets containing those
    rows are rewritten.
    """
    currencies = warehouse.read(CURRENCIES)
    # No currency's latest rate predates the watermark, so this lookback covers every tariff window.
    lookback = Period.since_days_before(
        read_watermark(warehouse), STANDARD_POLICY.longest
    )
    tariffs = currency_tariff_rates(
        currencies if eligible is None else eligible, read_history(warehouse, lookback)
    )
    updates = refreshed_currencies(currencies, tariffs, run).filter(
        F.col("run_id") == run.run_id
    )
    with limit_task_size(
        warehouse.spark, warehouse.table(RATE_HISTORY).narrow_size(lookback)
    ):
        staged = warehouse.stage(CURRENCIES, updates)
    if rows_updated := staged.rows.count():
        staged.upsert("currency_id")
    else:
        staged.discard()
    return report(
        "publish",
        PUBLISHED,
        rows_updated=rows_updated,
        user=run.user,
        updated_at=str(run.now),
    )


def run_audit_gate(warehouse: Warehouse, period: Period) -> int:
    """Return the period's anomaly count in the committed tables, writing per-currency counts to `GATE_ANOMALIES`."""
    metrics = Observation()
    total_anomalies = F.sum("anomaly_count").alias("anomaly_count")
    with scale_partitions_for_audit(warehouse, period):
        warehouse.stage(
            GATE_ANOMALIES,
            count_stored_anomalies(warehouse, period).observe(metrics, total_anomalies),
        ).overwrite()
    return metrics.get["anomaly_count"] or 0


def publish_if_clean(warehouse: Warehouse, run: Run, period: Period) -> Outcome:
    """Refresh the current rates only if no currency has anomalies in the period."""
    anomaly_count = run_audit_gate(warehouse, period)
    if anomaly_count:
        return report(
            "publish",
            "SKIPPED",
            logging.WARNING,
            rows_updated=0,
            anomaly_count=anomaly_count,
        )
    return refresh_current_rates(warehouse, run) | {"anomaly_count": 0}


def publish_clean_currencies(
    warehouse: Warehouse, run: Run, period: Period
) -> DataFrame:
    """Refresh the currencies that pass the audit, and return the `outcome` for each tracked currency."""
    run_audit_gate(warehouse, period)
    blocked = warehouse.read(GATE_ANOMALIES)
    refresh_current_rates(
        warehouse,
        run,
        warehouse.read(CURRENCIES).join(blocked, "currency_id", "left_anti"),
    )
    is_blocked = F.col("anomaly_count") > 0
    is_updated = F.col("run_id") == run.run_id
    outcome = (
        F.when(is_blocked, "BLOCKED").when(is_updated, "UPDATED").otherwise("UNCHANGED")
    )
    return (
        warehouse.read(CURRENCIES)
        .filter(is_tracked())
        .join(blocked, "currency_id", "left")
        .fillna({"anomaly_count": 0})
        .select(
            "currency_id",
            "currency",
            "anomaly_count",
            outcome.alias("outcome"),
            *CURRENT_RATE_COLUMNS,
        )
    )
