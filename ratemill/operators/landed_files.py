"""Validate landed rate files and compute the changes that loading the valid ones would make.

A file is valid (`is_sound`) if loading it would violate no constraint: every data line is valid, belongs to the file's
configured series, and has a date that is neither duplicated in the file nor stored under another series.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemill.functions.dates import day_bucket
from ratemill.operators.blocks import BLOCK_DAYS, BlockedWindow
from ratemill.operators.relational import last_per_group, salted_join
from ratemill.operators.selection import get_active_series
from ratemill.sources.feed import get_valid_lines
from ratemill.sources.landing import FILE_ORDER, Landing, join_files_salted
from ratemill.sources.scratch import materialize

ERROR_COUNT_COLUMNS = ["bad_lines", "foreign_lines", "repeated_lines", "clashing_lines"]
FILE_PERIOD_COLUMNS = ["start_period", "end_period"]
IN_FILE_PERIOD = "(time_period between coalesce(start_period, time_period) and coalesce(end_period, time_period))"


def filter_to_active_series(files: DataFrame, series: DataFrame) -> DataFrame:
    return files.join(get_active_series(series), "series_key", "left_semi")


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest file per series, by file date rather than arrival time."""
    return last_per_group(files, ["series_key"], FILE_ORDER)


def join_series_salted(
    observations: DataFrame, series_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join observations to a lookup on `series_key`, salting the key to spread a large series across tasks."""
    salt_columns = ["currency", day_bucket("time_period", BLOCK_DAYS)]
    return salted_join(observations, series_lookup, ["series_key"], salt_columns, how)


def validate_files(
    files: DataFrame,
    inspected_lines: DataFrame,
    series: DataFrame,
    observations: DataFrame,
) -> DataFrame:
    """Add `data_lines`, the four error counts and `is_sound` to each file, based on its inspected lines.

    Lines are counted by series and by day in a single pass. Only the counts are joined, so neither a very large
    file nor a heavily duplicated line causes skew.
    """
    by_series = ["file_id", "currency", "line_key"]
    by_day = ["file_id", "currency", "time_period"]
    # Force a sort-merge join: these columns compress so well that Spark would otherwise broadcast millions of rows.
    stored = observations.selectExpr(
        "currency", "time_period", "series_key as stored_key"
    ).hint("merge")
    line_counts = (
        inspected_lines.withColumnRenamed("series_key", "line_key")
        .groupingSets([by_series, by_day], *by_series, "time_period")
        .agg(
            F.count("*").alias("lines"),
            (F.grouping("line_key") == 0).alias("by_series"),
        )
        .filter("by_series or time_period is not null")
        .join(stored, ["currency", "time_period"], "left")
        .groupBy(*by_series, "by_series", "stored_key")
        .agg(F.sum("lines").alias("lines"), F.count("*").alias("days"))
    )
    count_exprs = {
        "data_lines": "if(by_series, lines, 0)",
        "bad_lines": "if(by_series and line_key is null, lines, 0)",
        "foreign_lines": "if(line_key <> series_key or line_key <> coalesce(configured_key, ''), lines, 0)",
        "repeated_lines": "if(not by_series, lines - days, 0)",
        "clashing_lines": "if(stored_key <> series_key, lines, 0)",
    }
    return (
        line_counts.join(
            series.selectExpr("currency", "series_key as configured_key"),
            "currency",
            "left",
        )
        .join(files, "file_id", "right")
        .groupBy(*files.columns)
        .agg(*(F.expr(f"sum({expr}) as {name}") for name, expr in count_exprs.items()))
        .withColumn("is_sound", F.expr(f"{' + '.join(ERROR_COUNT_COLUMNS)} = 0"))
    )


def resolve_overlapping_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Keep only the rows from the latest file whose requested period covers their date, per series.

    Equivalent to each file overwriting its period, oldest first. Periods are split into the months that have data,
    where identical ranges are deduplicated. Each month's days are encoded as a bitmask, which avoids exploding
    periods into days or joining each row to every file of its series.
    """
    month = F.trunc("time_period", "month")
    latest_file = F.max("file").alias("file")
    distinct_months = df.select("series_key", month.alias("month")).distinct()
    months_by_series = distinct_months.groupBy("series_key").agg(
        F.collect_list("month").alias("months")
    )
    periods = (
        files.withColumn("file", F.struct(*FILE_ORDER))
        .groupBy("series_key", *FILE_PERIOD_COLUMNS)
        .agg(latest_file)
    )
    bounds = {
        "first": F.greatest("start_period", "month"),
        "last": F.least("end_period", F.last_day("month")),
    }
    day_mask = F.expr("shiftleft(2L, day(last)) - shiftleft(1L, day(first))").alias(
        "covered"
    )
    newer_files = (
        Window.partitionBy("series_key", "month")
        .orderBy(F.desc("file"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    effective_masks = (
        salted_join(periods, months_by_series, ["series_key"], FILE_PERIOD_COLUMNS)
        .withColumn("month", F.explode("months"))
        .withColumns(bounds)
        .filter("first <= last")
        .groupBy("series_key", "month", day_mask)
        .agg(latest_file)
        .withColumn("taken", F.zeroifnull(F.bit_or("covered").over(newer_files)))
        .selectExpr(
            "file.file_id as _file_id", "month as _month", "covered & ~taken as _days"
        )
        .filter("_days <> 0")
    )
    join_condition = (month == F.col("_month")) & F.expr(
        "file_id = _file_id and getbit(_days, day(time_period)) = 1"
    )
    return df.join(effective_masks.hint("shuffle_hash"), join_condition, "left_semi")


def compute_reload_changes(
    files: DataFrame, inspected_lines: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return the rows that loading the files' lines would add, revise or remove. Expects one valid file per series."""
    join_keys = ["series_key", "currency", "time_period", "file_id"]
    stored = join_series_salted(
        observations, files.select("series_key", "file_id")
    ).selectExpr(
        *join_keys,
        "obs_value as old_value",
        "obs_status as old_status",
        "true as is_stored",
    )
    landed = join_files_salted(inspected_lines, files.select("file_id")).selectExpr(
        *join_keys,
        "obs_value as new_value",
        "obs_status as new_status",
        "true as is_landed",
    )
    change_type = """case when is_stored is null then 'ADDED'
                          when is_landed is null then 'REMOVED'
                          when not (old_value <=> new_value and old_status <=> new_status) then 'REVISED' end"""
    return (
        stored.join(landed, join_keys, "full")
        .selectExpr(
            *join_keys,
            f"{change_type} as change_type",
            "old_value",
            "old_status",
            "new_value",
            "new_status",
        )
        .filter("change_type is not null")
    )


def rate_revisions(landing: Landing) -> DataFrame:
    """Return every change to a day's rate between consecutive files that contain it.

    Most rates never change and are filtered out after one aggregation. The rest use a blocked window, because
    a single day's rate may have been downloaded any number of times.
    """
    rate_key = ["series_key", "time_period"]
    file_rates = materialize(
        get_valid_lines(landing.lines)
        .groupBy(*rate_key, "file_id")
        .agg(F.max_by("obs_value", "line_no").alias("new_value"))
    )
    has_changed = (
        "min(new_value) <> max(new_value) or count(new_value) not in (0, count(*))"
    )
    revised_keys = materialize(
        file_rates.groupBy(*rate_key)
        .agg(F.expr(has_changed).alias("varies"))
        .filter("varies")
        .select(*rate_key)
    )
    versions = file_rates.join(revised_keys, rate_key).join(
        landing.files.select(*FILE_ORDER), "file_id"
    )
    revisions = (
        BlockedWindow.by_size(versions, rate_key, FILE_ORDER)
        .with_max_before("previous", F.struct(*FILE_ORDER, "new_value"))
        .filter(
            "previous is not null and previous.new_value is distinct from new_value"
        )
    )
    return (
        BlockedWindow(revisions, rate_key, FILE_ORDER)
        .with_sum_before("earlier", F.lit(1))
        .selectExpr(
            *rate_key,
            "int(earlier + 1) as revision_no",
            "file_id",
            "file_date",
            "previous.new_value as old_value",
            "new_value",
        )
    )
