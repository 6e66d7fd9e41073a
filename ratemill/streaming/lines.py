"""Streams of feed lines. Lines are buffered until their file is listed in the landing folder."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratemill.context import Period, Run
from ratemill.functions.decimals import fits_business_rate
from ratemill.functions.validity import RateRule
from ratemill.operators.history import to_history_rows, compute_history_upserts
from ratemill.operators.relational import last_per_group, create_literal_df, union_all
from ratemill.operators.selection import with_currency_ids
from ratemill.plans.history import commit_history_changes, read_history
from ratemill.plans.journal import Outcome, report
from ratemill.plans.reloads import REJECTED_FEED_LINES
from ratemill.plans.writing import run_concurrently, quarantine
from ratemill.schemas import (
    CURRENCIES,
    LANDING_FILES,
    LANDING_LINES,
    RATE_HISTORY,
    SOURCE_RATE,
    TableSpec,
)
from ratemill.sources.datasets import dataset_path, has_dataset, read_dataset
from ratemill.sources.feed import get_valid_lines, validate_lines, get_rejected_lines
from ratemill.sources.landing import FILE_ORDER, with_file_date, join_files_salted
from ratemill.sources.scratch import materialize
from ratemill.sources.tasks import NARROW_ROW_BYTES, limit_task_size
from ratemill.sources.warehouse import Table, Warehouse
from ratemill.streaming.runner import MicroBatch, read_parquet_stream, start_stream

# Sort key that orders lines from oldest to newest delivery.
DELIVERY_ORDER = ["source_file_date", "source_file_id", "source_line_no"]

LAST_RATES = TableSpec(
    "last_rates",
    f"series_key string, last_rate_date date, last_rate_value {SOURCE_RATE}, source_file_id bigint",
    lineage="source_file_date date, source_line_no bigint",
    bucketed_by="series_key",
)
FEED_HEALTH = TableSpec(
    "feed_health",
    "hour_start timestamp_ntz, data_lines bigint, bad_lines bigint, empty_values bigint, late_lines bigint, "
    "newest_time_period date",
)


def _start_line_stream(
    warehouse: Warehouse,
    name: str,
    lines: DataFrame,
    landing_folder: str,
    process_batch: Callable[[DataFrame, MicroBatch], object],
    every: str | None,
) -> StreamingQuery:
    """Start a stream that calls `process_batch` with the file listing and each batch of lines from listed files."""
    spark = warehouse.spark
    pending_spec = TableSpec(
        f"{name}_waiting_lines", LANDING_LINES.columns, lineage="is_listed boolean"
    )

    def process_ready_lines(batch: MicroBatch) -> None:
        if has_dataset(spark, landing_folder, LANDING_FILES):
            files_df = read_dataset(spark, landing_folder, LANDING_FILES)
        else:
            files_df = create_literal_df(spark, [], LANDING_FILES.columns)
        process_batch(
            with_file_date(files_df),
            replace(
                batch,
                rows=_resolve_ready_lines(
                    warehouse.table(pending_spec), files_df, batch
                ),
            ),
        )

    # This source emits no rows, but a newly listed file triggers a batch that picks up its pending lines.
    trigger_df = read_parquet_stream(
        spark, dataset_path(landing_folder, LANDING_FILES), LANDING_LINES
    ).filter("false")
    return start_stream(
        warehouse, name, lines.unionByName(trigger_df), process_ready_lines, every
    )


def _resolve_ready_lines(
    pending_table: Table, files_df: DataFrame, batch: MicroBatch
) -> DataFrame:
    """Return the new and previously buffered lines whose files are listed, and buffer the rest in `pending_table`.

    The split is committed first and labelled with the batch name, so a replay reproduces it even if more files have
    been listed since.
    """
    if pending_table.pointer().label != batch.name:
        listed_files_df = files_df.select("file_id", F.lit(True).alias("is_listed"))
        pending_lines_df = (
            pending_table.read().filter("is_listed is null").drop("is_listed")
        )
        unlisted_files_df = (
            batch.rows.select("file_id")
            .distinct()
            .join(listed_files_df, "file_id", "left")
            .filter("is_listed is null")
        )
        if (
            pending_lines_df.select("file_id")
            .union(unlisted_files_df.select("file_id"))
            .isEmpty()
        ):
            return batch.rows
        buffered_dfs = [
            join_files_salted(pending_lines_df, listed_files_df, how="left"),
            join_files_salted(batch.rows, unlisted_files_df),
        ]
        pending_table.stage(union_all(buffered_dfs)).overwrite(batch.name)
    pending_files_df = (
        pending_table.read().filter("is_listed is null").select("file_id").distinct()
    )
    ready_lines_df = pending_table.read().filter("is_listed").drop("is_listed")
    return join_files_salted(batch.rows, pending_files_df, how="left_anti").unionByName(
        ready_lines_df
    )


def _with_delivery_order(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(
        {name.removeprefix("source_"): name for name in DELIVERY_ORDER}
    )


def update_last_rates(
    warehouse: Warehouse, files_df: DataFrame, lines: DataFrame
) -> None:
    """Upsert the latest published rate for each series, using the newest delivery to break ties on date."""
    published_df = (
        get_valid_lines(lines)
        .filter(RateRule.PUBLISHED.holds)
        .selectExpr(
            "series_key",
            "file_id",
            "line_no",
            "time_period as last_rate_date",
            "obs_value as last_rate_value",
        )
    )
    latest_per_file_df = last_per_group(
        published_df, ["series_key", "file_id"], ["last_rate_date", "line_no"]
    )
    with_file_date_df = latest_per_file_df.join(files_df.select(*FILE_ORDER), "file_id")
    sort_columns = ["last_rate_date", *DELIVERY_ORDER]
    existing_df = warehouse.read(LAST_RATES).select(
        "series_key", F.struct(*sort_columns).alias("stored")
    )
    updates_df = (
        last_per_group(
            _with_delivery_order(with_file_date_df), ["series_key"], sort_columns
        )
        .join(existing_df, "series_key", "left")
        .filter(F.isnull("stored") | (F.struct(*sort_columns) > F.col("stored")))
    )
    warehouse.stage(LAST_RATES, updates_df).upsert("series_key")


def update_feed_health(
    warehouse: Warehouse, files_df: DataFrame, batch: MicroBatch
) -> None:
    """Add a batch's line counts to the feed health metrics, grouped by the hour each file landed.

    Incrementing counts isn't idempotent, so the commit is labelled with the batch name and replays are skipped.
    """
    table = warehouse.table(FEED_HEALTH)
    if table.pointer().label == batch.name:
        return
    file_metrics_df = (
        validate_lines(batch.rows)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("data_lines"),
            F.count("reason").alias("bad_lines"),
            F.expr("count_if(reason is null and obs_value is null) as empty_values"),
            F.max("time_period").alias("newest_time_period"),
        )
        .join(files_df, "file_id")
        .selectExpr(
            "*",
            "cast(date(landed_at) as timestamp_ntz) + make_dt_interval(0, hour(landed_at)) as hour_start",
            "if(file_date < date(landed_at), data_lines, 0) as late_lines",
        )
    )
    count_columns = ["data_lines", "bad_lines", "empty_values", "late_lines"]
    hourly_updates_df = (
        union_all([file_metrics_df, table.read()])
        .groupBy("hour_start")
        .agg(
            *(F.sum(name).alias(name) for name in count_columns),
            F.max("newest_time_period").alias("newest_time_period"),
            F.count("file_id").alias("new_files"),
        )
        .filter("new_files > 0")
    )
    table.stage(hourly_updates_df).upsert("hour_start", label=batch.name)


def upsert_history(
    warehouse: Warehouse, files_df: DataFrame, lines: DataFrame, run: Run
) -> Outcome:
    """Upsert history rows for each known currency from the newest delivery of each day's rate.

    Each row records its source line, so a late-arriving line from an older file can't overwrite it.
    """
    overflow_condition = f"not {fits_business_rate('obs_value')}"
    rate_columns = ["file_id", "line_no", "currency", "time_period", "obs_value"]
    validated_df = materialize(
        validate_lines(lines).selectExpr(
            *rate_columns,
            "requested_key",
            f"if({overflow_condition} or reason is not null, line, null) as line",
            f"if({overflow_condition}, 'OVERFLOW', reason) as reason",
            f"if({overflow_condition}, 'OBS_VALUE', field_name) as field_name",
        )
    )
    rates_df = validated_df.filter("reason is null and obs_value is not null").select(
        *rate_columns
    )

    def merge_rates() -> dict[str, int]:
        rate_count, *date_range = rates_df.agg(
            F.count("*"), F.min("time_period"), F.max("time_period")
        ).first()
        period = Period(*date_range)
        history_table = warehouse.table(RATE_HISTORY)
        with_file_date_df = join_files_salted(rates_df, files_df.select(*FILE_ORDER))
        latest_df = last_per_group(
            _with_delivery_order(with_file_date_df),
            ["currency", "time_period"],
            DELIVERY_ORDER,
        )
        new_sort_key, stored_sort_key = (
            ", ".join(prefix + name for name in DELIVERY_ORDER)
            for prefix in ("", "stored_")
        )
        changes_df = compute_history_upserts(
            read_history(warehouse, period),
            to_history_rows(with_currency_ids(latest_df, warehouse.read(CURRENCIES))),
            run,
            history_table.last_id(),
            update_if=f"stored_source_file_id is null or ({new_sort_key}) > ({stored_sort_key})",
        )
        # Micro-batch queries run in the stream's own SparkSession, not the warehouse's.
        with limit_task_size(
            changes_df.sparkSession,
            rate_count * NARROW_ROW_BYTES + history_table.narrow_size(period),
        ):
            return commit_history_changes(warehouse, changes_df, run)

    def quarantine_rejected_lines() -> int:
        return quarantine(
            warehouse,
            REJECTED_FEED_LINES,
            get_rejected_lines(validated_df),
            "file_id",
            "line_no",
        )

    merge_counts, rejected_count = run_concurrently(
        warehouse.spark, merge_rates, quarantine_rejected_lines
    )
    return report(
        "stream_history_upsert", "MERGED", **merge_counts, rows_rejected=rejected_count
    )


def stream_last_rate(
    warehouse: Warehouse,
    lines: DataFrame,
    landing_folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates the `last_rates` table."""

    def process_batch(files_df: DataFrame, batch: MicroBatch) -> None:
        update_last_rates(warehouse, files_df, batch.rows)

    return _start_line_stream(
        warehouse, LAST_RATES.name, lines, landing_folder, process_batch, every
    )


def stream_feed_health(
    warehouse: Warehouse,
    lines: DataFrame,
    landing_folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates the hourly `feed_health` table."""

    def process_batch(files_df: DataFrame, batch: MicroBatch) -> None:
        update_feed_health(warehouse, files_df, batch)

    return _start_line_stream(
        warehouse, FEED_HEALTH.name, lines, landing_folder, process_batch, every
    )


def stream_history_upsert(
    warehouse: Warehouse,
    lines: DataFrame,
    landing_folder: str,
    clock: Callable[[], Run] = Run,
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts into the business history. `clock` supplies the time and user for each batch."""

    def process_batch(files_df: DataFrame, batch: MicroBatch) -> None:
        upsert_history(warehouse, files_df, batch.rows, clock())

    return _start_line_stream(
        warehouse, "history_upsert", lines, landing_folder, process_batch, every
    )
