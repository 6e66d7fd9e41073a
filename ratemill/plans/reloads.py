"""Load landed rate files into the observations table.

Each job parses its files once, validates them before changing any data, quarantines invalid files, and commits once.
"""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.context import Period
from ratemill.operators.landed_files import (
    ERROR_COUNT_COLUMNS,
    FILE_PERIOD_COLUMNS,
    IN_FILE_PERIOD,
    resolve_overlapping_files,
    validate_files,
    get_latest_files,
    filter_to_active_series,
)
from ratemill.operators.relational import create_literal_df, bloom_semi_join
from ratemill.operators.source_rates import SERIES_KEY_COLUMNS, get_last_rate_dates
from ratemill.plans.journal import Journal, Outcome, report
from ratemill.plans.writing import run_concurrently, quarantine
from ratemill.schemas import OBSERVATIONS, RATE_SERIES, TableSpec
from ratemill.sources.feed import FEED_COLUMNS, validate_lines, get_rejected_lines
from ratemill.sources.landing import Landing, join_files_salted
from ratemill.sources.scratch import materialize, materialize_with_metrics
from ratemill.sources.tasks import NARROW_ROW_BYTES, limit_task_size
from ratemill.sources.warehouse import Warehouse

REJECTED_FILES = "rejected_files"
REJECTED_FEED_LINES = "rejected_feed_lines"
FORMER_SERIES_DAYS = TableSpec(
    "former_series_days", "series_key string, currency string, time_period date"
)

# monotonically_increasing_id() stores the row index in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class ValidatedFiles:
    """File validation results: `sound` holds the valid files and `parsed` the data lines of all files."""

    sound: DataFrame
    parsed: DataFrame
    files_sound: int
    files_rejected: int

    def observations(self, files: DataFrame, *file_columns: str) -> DataFrame:
        """Return the lines of the given valid files as observations with new IDs, joined with `file_columns`."""
        return join_files_salted(
            self.parsed, files.select("file_id", *file_columns)
        ).withColumnRenamed("file_id", "source_file_id")

    def report(self, step: str, loaded: bool, **metrics: int) -> Outcome:
        outcome = "LOADED" if loaded else "NOTHING_TO_LOAD"
        return report(
            step,
            outcome,
            files_sound=self.files_sound,
            files_rejected=self.files_rejected,
            **metrics,
        )


def parse_and_validate_files(
    warehouse: Warehouse,
    landing: Landing,
    existing_days: DataFrame | None = None,
    journal: Journal | None = None,
) -> ValidatedFiles:
    """Parse and validate files, quarantining invalid ones. Dates must not conflict with stored or `existing_days`.

    With a `journal`, files parsed by an interrupted attempt are revalidated without being parsed again.
    """
    table = warehouse.table(OBSERVATIONS)
    monotonic_id = F.monotonically_increasing_id().alias("serial")
    lines = validate_lines(landing.lines).select(
        "file_id", "line_no", *FEED_COLUMNS, monotonic_id
    )
    partition_id = f"shiftright(serial, {_ROW_BITS})"
    row_number = f"(serial % {1 << _ROW_BITS} + 1)"
    min_max_exprs = [
        f"string({agg}({name})) as {agg}_{name}"
        for name in ("currency", "time_period")
        for agg in ("min", "max")
    ]
    metric_exprs = [
        *min_max_exprs,
        f"max({row_number}) as longest_task",
        "count(*) as lines",
    ]
    with limit_task_size(warehouse.spark):
        (parsed, metrics), last_id = run_concurrently(
            warehouse.spark,
            lambda: _parse_with_checkpoint(landing.files, lines, metric_exprs, journal),
            table.last_id,
        )
    period = Period.parse(metrics["min_time_period"], metrics["max_time_period"])
    is_in_range = F.col("currency").between(
        metrics["min_currency"], metrics["max_currency"]
    ) & period.has_day("time_period")
    stored_days = table.read(period) if existing_days is None else existing_days
    # Even a few lines can span most currencies and dates, so the stored data may be much larger than the input.
    with limit_task_size(
        warehouse.spark, table.narrow_size(period) if existing_days is None else 0
    ):
        valid_files, *counts = quarantine_invalid_files(
            warehouse,
            landing.files,
            parsed,
            stored_days.filter(is_in_range),
            metrics["lines"],
        )

    new_id = F.expr(
        f"{max(last_id, 0)} + {partition_id} * {metrics['longest_task'] or 0} + {row_number}"
    )
    derived_columns = {
        "rate_daily_id": new_id,
        **empty_rate_columns(landing.empty_as_zero),
    }
    return ValidatedFiles(valid_files, parsed.withColumns(derived_columns), *counts)


def _parse_with_checkpoint(
    files: DataFrame, lines: DataFrame, metric_exprs: list[str], journal: Journal | None
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the parsed lines, reusing an earlier attempt's checkpoint only if the input files are identical."""
    if journal is None:
        return materialize_with_metrics(lines, *metric_exprs)
    digest = files.agg(F.sum(F.xxhash64(*files.columns).cast("decimal(20,0)"))).first()[
        0
    ]
    return journal.materialize_once(f"lines_{digest or 0}", lines, *metric_exprs)


def quarantine_invalid_files(
    warehouse: Warehouse,
    files: DataFrame,
    validated_lines: DataFrame,
    existing_days: DataFrame,
    line_count: int = 0,
) -> tuple[DataFrame, int, int]:
    """Quarantine invalid files. Return the valid files, their count and the rejected file count.

    Nearly every line forms its own aggregation group, so `line_count` determines the number of tasks.
    """
    validated_files = validate_files(
        files, validated_lines, warehouse.read(RATE_SERIES), existing_days
    )
    with limit_task_size(validated_files.sparkSession, line_count * NARROW_ROW_BYTES):
        results, metrics = materialize_with_metrics(
            validated_files, "count_if(is_sound) as sound"
        )
    reasons_sql = ", ".join(
        f"if({column} > 0, '{column.upper()}', null)" for column in ERROR_COUNT_COLUMNS
    )
    invalid_files = results.filter("not is_sound").withColumn(
        "reason", F.expr(f"concat_ws(' ', {reasons_sql})")
    )
    files_rejected = quarantine(warehouse, REJECTED_FILES, invalid_files, "file_id")
    return (
        results.filter("is_sound").select(*files.columns),
        metrics["sound"],
        files_rejected,
    )


def empty_rate_columns(empty_as_zero: bool) -> dict[str, Column]:
    """Return column expressions that flag empty rates and optionally fill them with zero."""
    return {"was_empty": F.isnull("obs_value")} | (
        {"obs_value": F.zeroifnull("obs_value")} if empty_as_zero else {}
    )


def get_former_series_days(warehouse: Warehouse) -> DataFrame:
    """Return days stored under unconfigured series keys, the only days an otherwise valid file can conflict with.

    Loads never add such days, so the observations are rescanned only when the series configuration changes. Days are
    retained after their observations are deleted, so that validation does not depend on file arrival order.
    """
    table = warehouse.table(FORMER_SERIES_DAYS)
    config_commit = warehouse.table(RATE_SERIES).pointer().commit
    if table.pointer().label != config_commit:
        stored_days = warehouse.read(OBSERVATIONS).select(*FORMER_SERIES_DAYS.names)
        configured_keys = warehouse.read(RATE_SERIES).selectExpr(
            "series_key", "currency", "true as is_configured"
        )
        keys = (
            stored_days.select(*SERIES_KEY_COLUMNS)
            .distinct()
            .join(configured_keys, SERIES_KEY_COLUMNS, "left")
        )
        former_keys, metrics = materialize_with_metrics(
            keys.filter("is_configured is null"), "count(*) as keys"
        )
        former_days = bloom_semi_join(
            stored_days, former_keys, SERIES_KEY_COLUMNS, metrics["keys"]
        ).join(former_keys, SERIES_KEY_COLUMNS, "left_semi")
        table.stage(table.read().unionByName(former_days).distinct()).overwrite(
            config_commit
        )
    return table.read()


def replace_series(
    warehouse: Warehouse,
    files: DataFrame,
    rows: DataFrame,
    where: str = "true",
    label: str | None = None,
) -> None:
    """Replace the observations that belong to the series in `files` and match `where` with `rows`.

    Only the buckets of those series are rewritten.
    """
    table = warehouse.table(OBSERVATIONS)
    staged, retained = run_concurrently(
        warehouse.spark,
        lambda: table.stage(rows),
        lambda: table.stage_without(files, where),
    )
    table.commit(staged, retained, label)


def reload_active_series(
    warehouse: Warehouse,
    landing: Landing,
    series: DataFrame | None = None,
    journal: Journal | None = None,
) -> Outcome:
    """Reload each active series from its latest file if that file is valid, with no fallback to older files.

    `series` restricts the job to a subset of the configured series. A `journal` lets a restart skip parsing.
    """
    selected_series = warehouse.read(RATE_SERIES) if series is None else series
    files = parse_and_validate_files(
        warehouse,
        landing.only(
            get_latest_files(filter_to_active_series(landing.files, selected_series))
        ),
        journal=journal,
    )
    if files.files_sound:
        replace_series(warehouse, files.sound, files.observations(files.sound))
    return files.report("reload", files.files_sound > 0)


def reload_series(
    warehouse: Warehouse, landing: Landing, series_key: str, file_filter: int | Column
) -> Outcome:
    """Reload one series, active or not, from the latest valid file matching `file_filter` (a file ID or predicate)."""
    is_selected = (
        file_filter
        if isinstance(file_filter, Column)
        else F.col("file_id") == file_filter
    )
    files = parse_and_validate_files(
        warehouse,
        landing.only(
            landing.files.filter(is_selected & (F.col("series_key") == series_key))
        ),
    )
    if files.files_sound:
        latest_files = get_latest_files(files.sound)
        replace_series(warehouse, latest_files, files.observations(latest_files))
    return files.report("reload_series", files.files_sound > 0)


def replay_periods(warehouse: Warehouse, landing: Landing) -> Outcome:
    """Replay each active series' latest file that has a requested period, replacing only that period."""
    period_files = filter_to_active_series(
        landing.files.dropna("all", subset=FILE_PERIOD_COLUMNS),
        warehouse.read(RATE_SERIES),
    )
    files = parse_and_validate_files(
        warehouse, landing.only(get_latest_files(period_files))
    )
    if files.files_sound:
        observations = files.observations(files.sound, *FILE_PERIOD_COLUMNS).filter(
            IN_FILE_PERIOD
        )
        replace_series(warehouse, files.sound, observations, where=IN_FILE_PERIOD)
    return files.report("replay_periods", files.files_sound > 0)


def append_new_observations(warehouse: Warehouse, landing: Landing) -> Outcome:
    """Append rows from each active series' latest file dated after its last published rate. Revisions are ignored."""
    latest_files = get_latest_files(
        filter_to_active_series(landing.files, warehouse.read(RATE_SERIES))
    )
    files = parse_and_validate_files(warehouse, landing.only(latest_files))
    last_dates = get_last_rate_dates(warehouse.read(OBSERVATIONS))
    file_watermarks = materialize(
        files.sound.join(last_dates, "series_key", "left").select(
            "file_id", "last_rate_date"
        )
    )
    new_rows = materialize(
        files.observations(file_watermarks, "last_rate_date").filter(
            "last_rate_date is null or time_period > last_rate_date"
        )
    )
    period = Period(new_rows.agg(F.min("time_period")).first()[0])
    existing_rows = warehouse.read(OBSERVATIONS, period).filter(
        period.has_day("time_period")
    )
    # Force a sort-merge join: two columns of a wide table look small enough to broadcast, even with tens of millions of rows.
    staged = warehouse.stage(
        OBSERVATIONS,
        new_rows.join(
            existing_rows.hint("merge"), ["currency", "time_period"], "left_anti"
        ),
    )
    if rows_inserted := staged.rows.count():
        staged.append()
    else:
        staged.discard()
    return files.report("append", rows_inserted > 0, rows_inserted=rows_inserted)


def rebuild_from_archive(warehouse: Warehouse, landing: Landing) -> Outcome:
    """Rebuild the observations as if every valid file of every configured series had been replayed in order."""
    archived_files = landing.files.join(
        warehouse.read(RATE_SERIES), "series_key", "left_semi"
    )
    files = parse_and_validate_files(
        warehouse,
        landing.only(archived_files),
        create_literal_df(warehouse.spark, [], OBSERVATIONS.columns),
    )
    rows = resolve_overlapping_files(files.parsed, files.sound).withColumnRenamed(
        "file_id", "source_file_id"
    )
    warehouse.stage(OBSERVATIONS, rows).overwrite()
    return files.report("rebuild", loaded=True)


def quarantine_feed_lines(warehouse: Warehouse, lines: DataFrame) -> Outcome:
    """Quarantine every invalid line with its rejection reason and original text."""
    rows_rejected = quarantine(
        warehouse,
        REJECTED_FEED_LINES,
        get_rejected_lines(validate_lines(lines)),
        "file_id",
        "line_no",
    )
    return report("quarantine_feed_lines", "CHECKED", rows_rejected=rows_rejected)
