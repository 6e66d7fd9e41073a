"""Build, backfill and validate tariff snapshots."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.context import FIRST_RATE_DATE
from ratemill.functions.dates import month_ends
from ratemill.operators.as_of import lookup_as_of
from ratemill.operators.relational import last_per_group
from ratemill.operators.source_rates import current_series_tariffs, get_source_points
from ratemill.operators.tariffs import (
    STANDARD_POLICY,
    TariffPolicy,
    compute_monthly_tariffs,
    compute_tariffs_as_of,
)
from ratemill.operators.timelines import Timeline

SNAPSHOT_COLUMNS = [
    "asof_date",
    "currency",
    "series_key",
    "anchor_date",
    "tariff_rate",
    "tariff_rate_window_days",
]


def build_current_snapshot(
    observations: DataFrame, asof_date: date, policy: TariffPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return each currency's current tariff, labelled with `asof_date`. Rates after that date are also included."""
    tariffs = current_series_tariffs(observations, policy)
    snapshot = tariffs.withColumnRenamed("asof_date", "anchor_date").withColumn(
        "asof_date", F.lit(asof_date)
    )
    return snapshot.select(*SNAPSHOT_COLUMNS)


def get_latest_stored_tariffs(snapshots: DataFrame) -> DataFrame:
    """Return the tariffs in effect: the latest stored snapshot of each series, regardless of its age or rate."""
    latest = last_per_group(
        snapshots, ["series_key"], ["asof_date", "rate_tariff_monthly_id"]
    )
    return latest.select(
        "series_key", "currency", "asof_date", "tariff_rate", "tariff_rate_window_days"
    )


def flag_snapshots_due(snapshots: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Set `snapshot_due` to 1 for each `run_date` if no snapshots exist or it is a month end without a snapshot."""
    due_flags_sql = ", ".join(
        f"""struct(date'{run_date}' as run_date, int(count(*) = 0 or
                   (last_day(date'{run_date}') = date'{run_date}' and count_if(asof_date = date'{run_date}') = 0)) as snapshot_due)"""
        for run_date in run_dates
    )
    return snapshots.selectExpr(f"array({due_flags_sql}) as verdicts").selectExpr(
        "inline(verdicts)"
    )


def build_month_end_snapshots(
    observations: DataFrame,
    end_date: date,
    start_date: date = FIRST_RATE_DATE,
    policy: TariffPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Build a snapshot for every month end from `start_date` to `end_date`, using the rates up to that month end.

    A currency's last tariff is forward-filled through months with no new rate.
    """
    points = get_source_points(observations).filter(F.col("at") <= end_date)
    monthly_tariffs = compute_monthly_tariffs(
        points,
        ["currency"],
        policy,
        also=[F.max_by("series_key", "at").alias("series_key")],
    )
    monthly_tariffs = Timeline(monthly_tariffs, ["currency"], "month").with_next(
        "next_month", "month"
    )
    snapshot_dates = month_ends(
        F.greatest("month", F.lit(start_date)),
        F.least(F.date_sub("next_month", 1), F.lit(end_date)),
    )
    snapshots = monthly_tariffs.withColumnRenamed(
        "asof_date", "anchor_date"
    ).withColumn("asof_date", F.explode(snapshot_dates))
    return snapshots.select(*SNAPSHOT_COLUMNS)


def missed_snapshots(
    observations: DataFrame, snapshots: DataFrame, end_date: date
) -> DataFrame:
    """Find month ends, from the first snapshot to `end_date`, where a currency had rates but no snapshot."""
    first_snapshot_date = snapshots.agg(F.min("asof_date")).first()[0] or date.max
    expected = (
        get_source_points(observations)
        .groupBy("currency")
        .agg(F.greatest(F.min("at"), F.lit(first_snapshot_date)).alias("due_from"))
        .select(
            "currency",
            F.explode(month_ends(F.col("due_from"), F.lit(end_date))).alias(
                "month_end"
            ),
        )
    )
    stored = snapshots.selectExpr(
        "currency", "asof_date as month_end", "asof_date as previous_asof_date"
    )
    # Safe to broadcast: at most one row per calendar day, regardless of table size.
    run_dates = F.broadcast(
        stored.select("month_end").distinct().withColumn("ran", F.lit(True))
    )
    return (
        lookup_as_of(expected, stored, ["currency"], "month_end")
        .filter("previous_asof_date is distinct from month_end")
        .join(run_dates, "month_end", "left")
        .selectExpr(
            "currency",
            "month_end",
            "ran is null as whole_run_missed",
            "previous_asof_date",
        )
    )


def restate_snapshots(
    snapshots: DataFrame,
    observations: DataFrame,
    policy: TariffPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compare each stored snapshot with the tariff recomputed for its date from the current observations."""
    stored = snapshots.selectExpr(
        "currency",
        "asof_date as snapshot_date",
        "tariff_rate as stored_rate",
        "tariff_rate_window_days as stored_window_days",
    )
    return compute_tariffs_as_of(
        stored, "snapshot_date", get_source_points(observations), ["currency"], policy
    ).selectExpr(
        "currency",
        "snapshot_date as asof_date",
        "stored_rate",
        "stored_window_days",
        "tariff_rate as restated_rate",
        "if(tariff_rate is null, null, tariff_rate_window_days) as restated_window_days",
        "cast(tariff_rate - stored_rate as decimal(38,6)) as difference",
    )


def backtest_tariffs(
    observations: DataFrame, policy: TariffPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute the relative error of the price set before each month against its daily rates, per pricing method."""
    price_columns = {"TARIFF": "tariff_rate", "LAST_KNOWN": "last_known_rate"}
    price_columns |= {
        f"STABLE_{days}D": f"stable_rate_{days}d" for days in policy.windows
    }
    error_exprs = {
        method: f"abs(double({price_col}) - double(rate)) / double(rate)"
        for method, price_col in price_columns.items()
    }

    test_month = F.expr(
        "struct(trunc(max(at), 'month') as start, collect_list(if(rate > 0, rate, null)) as rates)"
    )
    monthly_tariffs = compute_monthly_tariffs(
        get_source_points(observations),
        ["currency"],
        policy,
        also=[test_month.alias("tested")],
    )
    errors_by_currency = (
        Timeline(monthly_tariffs, ["currency"], "month")
        .with_next("tested", "tested")
        .selectExpr(
            "currency",
            *price_columns.values(),
            "tested.start as month_start",
            "explode(tested.rates) as rate",
        )
        .groupBy("currency", "month_start")
        .agg(
            F.count("*").alias("n_points"),
            F.array(
                *(
                    F.expr(
                        f"struct('{method}' as method, sum({expr}) as total, max({expr}) as worst)"
                    )
                    for method, expr in error_exprs.items()
                )
            ).alias("errors"),
        )
    )
    return (
        errors_by_currency.selectExpr("month_start", "n_points", "inline(errors)")
        .groupBy("month_start", "method")
        .agg(
            F.sum("n_points").alias("n_points"),
            F.count("*").alias("n_currencies"),
            F.expr("sum(total) / sum(n_points) as mean_error"),
            F.max("worst").alias("max_error"),
        )
    )
