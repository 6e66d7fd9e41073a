"""Profiling of downloaded rate files, based on their valid lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.operators.quantiles import describe_values
from ratemill.sources.feed import get_valid_lines
from ratemill.sources.scratch import materialize, materialize_with_metrics
from ratemill.sources.tasks import NARROW_ROW_BYTES, limit_task_size

RATE_QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def profile_rate_files(lines_df: DataFrame) -> DataFrame:
    """Compute each file's date range, null and duplicate observation counts, and rate statistics."""
    rates_df = get_valid_lines(lines_df).select(
        "file_id", "series_key", "time_period", "obs_value"
    )
    with limit_task_size(lines_df.sparkSession):
        materialized_df, metrics = materialize_with_metrics(
            rates_df, "count(*) as lines"
        )
    coverage_df = materialized_df.groupBy("file_id").agg(
        F.count("*").alias("n_rows"),
        F.min("time_period").alias("first_time_period"),
        F.max("time_period").alias("last_time_period"),
        F.expr("count_if(obs_value is null) as n_missing"),
        F.expr("count(*) - count(distinct series_key, time_period) as n_repeated"),
        F.min("obs_value").alias("min_value"),
        F.max("obs_value").alias("max_value"),
    )
    # Dates and rates are nearly unique within a file, so the aggregation state holds about one row per input line.
    with limit_task_size(lines_df.sparkSession, metrics["lines"] * NARROW_ROW_BYTES):
        stats_df = describe_values(
            materialized_df, ["file_id"], "obs_value", {"median_value": 0.5}
        )
        return materialize(
            coverage_df.join(
                stats_df.select("file_id", "mean_value", "median_value"), "file_id"
            )
        )


def estimate_rate_quantiles(lines_df: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Compute the exact count, min and max of each series' rates, plus approximate tail percentiles and quartiles.

    Each estimate is an observed rate with a relative rank error of at most 1 / `accuracy`. The sketch uses doubles,
    which can't represent every rate exactly, so each estimate is joined back to its series' distinct rates.
    """
    rates_df = materialize(
        get_valid_lines(lines_df)
        .filter("obs_value is not null")
        .select("series_key", "obs_value")
    )
    rates_df = rates_df.withColumn("guess", F.col("obs_value").cast("double"))
    exact_aggs = {
        "n_values": F.count("*"),
        "min_value": F.min("obs_value"),
        "max_value": F.max("obs_value"),
    }
    approx_quantiles = F.percentile_approx(
        "guess", list(RATE_QUANTILES.values()), accuracy
    ).alias("guesses")
    stats_df = rates_df.groupBy("series_key").agg(
        *(agg.alias(name) for name, agg in exact_aggs.items()), approx_quantiles
    )
    distinct_rates_df = rates_df.groupBy("series_key", "guess").agg(
        F.min("obs_value").alias("rate")
    )
    quantile_exprs = (
        f"min(if(place = {index}, rate, null)) as {name}"
        for index, name in enumerate(RATE_QUANTILES)
    )
    return (
        stats_df.select(
            "series_key", *exact_aggs, F.posexplode("guesses").alias("place", "guess")
        )
        .join(distinct_rates_df, ["series_key", "guess"])
        .groupBy("series_key", *exact_aggs)
        .agg(*map(F.expr, quantile_exprs))
    )
