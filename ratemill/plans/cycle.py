"""Run the source layer for a sequence of dates in a single Spark session."""

from collections.abc import Iterable
from contextlib import closing
from datetime import date, timedelta
from functools import partial

from ratemill.context import Period, Run
from ratemill.operators.landed_files import get_latest_files, filter_to_active_series
from ratemill.plans.journal import Journal, Outcome
from ratemill.plans.reloads import (
    get_former_series_days,
    replace_series,
    parse_and_validate_files,
)
from ratemill.plans.sql_views import RateViews
from ratemill.plans.writing import run_concurrently
from ratemill.schemas import OBSERVATIONS, RATE_SERIES
from ratemill.sources.landing import Landing, compact_and_read_landing
from ratemill.sources.scratch import scratch_scope
from ratemill.sources.warehouse import Warehouse

RELOAD_STATES = "reload_states"

_VIEWS = ["series_summary", "series_last_rate", "series_tariff_rates"]
_ACTIVE_SERIES_STATE_SQL = """
    select :run_date as run_date, currency, series_key, daily_row_count, last_rate_date, last_rate_value, tariff_rate,
           tariff_rate_source, bigint(:table_rows) as table_rows, bigint(:rows_on_disk) as rows_on_disk
    from series_summary
    left join series_last_rate using (currency, series_key)
    left join series_tariff_rates using (currency, series_key)
    where is_active
"""


def run_reload_cycle(
    warehouse: Warehouse, run: Run, landing_folder: str, run_dates: Iterable[date]
) -> list[Outcome]:
    """Reload the active series for each run date in order, using the files that had landed by that date.

    After each date, the state of every active series is read from the SQL views and written to `RELOAD_STATES`, with
    the observations table's logical and on-disk row counts. Restarting the same run resumes from the first
    incomplete date.
    """
    landing = compact_and_read_landing(
        warehouse.spark, landing_folder, warehouse.read(RATE_SERIES)
    )
    outcomes, period_start = [], None
    with closing(RateViews(warehouse, run, _VIEWS)) as views:
        for run_date in sorted(set(run_dates)):
            step_id, landing_period = run.part(run_date).run_id, Period(
                period_start, run_date
            )
            journal = Journal(warehouse, step_id)
            with scratch_scope():
                outcomes.append(
                    journal.once(
                        "reload", partial(_reload, warehouse, landing, landing_period)
                    )
                )
                journal.once(
                    "state",
                    partial(_record_state, warehouse, views, landing_period, step_id),
                )
            period_start = run_date + timedelta(1)
    return outcomes


def _reload(warehouse: Warehouse, landing: Landing, landed: Period) -> Outcome:
    """Load the latest files as of `landed.end`, skipping those from before `landed.start` as already processed."""
    available_files = landing.files.filter(
        Period(end=landed.end).has_moment("landed_at")
    )
    latest_files = get_latest_files(
        filter_to_active_series(available_files, warehouse.read(RATE_SERIES))
    ).filter(landed.has_moment("landed_at"))
    parsed_files = parse_and_validate_files(
        warehouse, landing.only(latest_files), get_former_series_days(warehouse)
    )
    if parsed_files.files_sound:
        replace_series(
            warehouse, parsed_files.sound, parsed_files.observations(parsed_files.sound)
        )
    return parsed_files.report("reload", parsed_files.files_sound > 0)


def _record_state(
    warehouse: Warehouse, views: RateViews, landed: Period, step: str
) -> None:
    observations_table = warehouse.table(OBSERVATIONS)
    states_table = warehouse.table(RELOAD_STATES)
    if states_table.pointer().label == step:
        return
    table_rows, rows_on_disk = run_concurrently(
        warehouse.spark,
        observations_table.read().count,
        observations_table.rows_on_disk,
    )
    query_params = {
        "run_date": landed.end,
        "table_rows": table_rows,
        "rows_on_disk": rows_on_disk,
    }
    staged = states_table.stage(views.sql(_ACTIVE_SERIES_STATE_SQL, query_params))
    commit = staged.append if landed.start else staged.overwrite
    commit(step)
