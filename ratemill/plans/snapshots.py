"""Write and backfill tariff snapshots."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.context import FIRST_RATE_DATE
from ratemill.functions.dates import month_ends
from ratemill.operators.ids import assign_ids, get_max_id
from ratemill.operators.snapshots import (
    build_current_snapshot,
    build_month_end_snapshots,
    flag_snapshots_due,
)
from ratemill.plans.journal import Outcome, report
from ratemill.schemas import OBSERVATIONS, TARIFF_SNAPSHOTS
from ratemill.sources.warehouse import Warehouse


def take_snapshot(
    warehouse: Warehouse, asof_date: date | None = None, dry_run: bool = False
) -> DataFrame:
    """Overwrite the snapshot for `asof_date` (today by default) with the current tariffs, and return its rows.

    A dry run returns the rows without IDs and writes nothing.
    """
    asof_date = asof_date or date.today()
    snapshot = build_current_snapshot(warehouse.read(OBSERVATIONS), asof_date)
    return (
        snapshot
        if dry_run
        else _replace_dates(warehouse, snapshot, F.array(F.lit(asof_date)))
    )


def take_snapshot_if_due(
    warehouse: Warehouse, today: date, force: bool = False
) -> Outcome:
    """Take a snapshot if none exists, if `today` is a month end without one, or if `force` is set."""
    if (
        not force
        and not flag_snapshots_due(warehouse.read(TARIFF_SNAPSHOTS), [today])
        .first()
        .snapshot_due
    ):
        return report("snapshot", "NOT_DUE")
    return report(
        "snapshot", "STORED", rows_inserted=take_snapshot(warehouse, today).count()
    )


def backfill_snapshots(
    warehouse: Warehouse, end_date: date, start_date: date = FIRST_RATE_DATE
) -> DataFrame:
    """Rebuild and return the month-end snapshots in a date range, using only rates dated up to each month end."""
    snapshots = build_month_end_snapshots(
        warehouse.read(OBSERVATIONS), end_date, start_date
    )
    return _replace_dates(
        warehouse, snapshots, month_ends(F.lit(start_date), F.lit(end_date))
    )


def _replace_dates(
    warehouse: Warehouse, snapshots: DataFrame, dates: Column
) -> DataFrame:
    """Replace the stored rows for every date in the `dates` array, clearing dates that have no new rows."""
    table = warehouse.table(TARIFF_SNAPSHOTS)
    last_id = get_max_id(table.read(), "rate_tariff_monthly_id")
    staged = table.stage(
        assign_ids(
            snapshots, "rate_tariff_monthly_id", ["asof_date", "currency"], last_id
        )
    )
    staged.replace(
        warehouse.spark.range(1, numPartitions=1).select(
            F.explode(dates).alias("asof_date")
        )
    )
    return staged.rows
