"""Compute stable rates and tariffs for any rate series.

A *point* is a row with a date or timestamp `at` and a `rate`. A *stable rate* is the mean of the points in a
window of calendar days that ends at an *anchor*, normally the series' latest point. The *tariff* is the
stable rate of the longest window that has enough points, falling back to the anchor's rate.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratemill.functions.dates import to_day_number, timestamp_to_date
from ratemill.functions.decimals import truncated_mean
from ratemill.operators.blocks import BLOCK_DAYS
from ratemill.operators.relational import union_all, range_join


@dataclass(frozen=True)
class TariffPolicy:
    """Window lengths in calendar days, each with the minimum point count required to set the tariff."""

    points_needed: Mapping[int, int]

    def __post_init__(self) -> None:
        if not self.points_needed or min(self.points_needed) < 1:
            raise ValueError("A policy needs windows of at least one day")

    @property
    def windows(self) -> list[int]:
        return sorted(self.points_needed)

    @property
    def longest(self) -> int:
        return max(self.points_needed)

    @property
    def stable_columns(self) -> list[str]:
        return [
            f"{measure}_{days}d"
            for measure in ("stable_rate", "nb_points")
            for days in self.windows
        ]


# Each window requires a point on nearly all of its business days.
STANDARD_POLICY = TariffPolicy({30: 20, 60: 39, 90: 60})

ANCHOR_COLUMNS = ["asof_date", "last_known_rate"]
TARIFF_COLUMNS = [
    "tariff_rate",
    "tariff_rate_window_days",
    "tariff_rate_source",
    "is_tariff_rate_available",
]


def get_latest_points(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's latest point as an anchor (`asof_date`, `last_known_rate`)."""
    return points.groupBy(*keys).agg(
        F.max("at").alias("asof_date"), F.max_by("rate", "at").alias("last_known_rate")
    )


def join_trailing_points(
    anchors: DataFrame, points: DataFrame, join_keys: Sequence[str], window_days: int
) -> DataFrame:
    """Range-join each point to every anchor of its series whose trailing window contains it, or to nulls if none."""
    window_start = F.expr(f"asof_date - interval {window_days} days")
    points = points.drop(*(name for name in anchors.columns if name not in join_keys))
    return range_join(
        points, anchors, join_keys, "at", window_start, F.col("asof_date"), window_days
    )


def compute_tariffs_at_anchors(
    anchors: DataFrame,
    points: DataFrame,
    join_keys: Sequence[str],
    policy: TariffPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Add stable rates and the tariff to each anchor, using the points that match on `join_keys`."""
    return aggregate_window_tariffs(
        join_trailing_points(anchors, points, join_keys, policy.longest),
        anchors.columns,
        policy,
    )


def get_latest_window(
    points: DataFrame, keys: Sequence[str], window_days: int
) -> DataFrame:
    """Return the points in the `window_days` days ending at each group's latest point, with the anchor columns.

    The window spans at most `window_days + 1` dates, regardless of the number of points per date. The rank filter
    lets each task drop a group's older points before the shuffle.
    """
    rank_window = Window.partitionBy(*keys).orderBy(F.desc("_day"))
    ranked = points.withColumn("_day", timestamp_to_date("at")).withColumn(
        "_place", F.dense_rank().over(rank_window)
    )
    source_columns = {"asof_date": "at", "last_known_rate": "rate"}
    anchor_exprs = {
        name: F.max_by(source_col, "at").over(Window.partitionBy(*keys))
        for name, source_col in source_columns.items()
    }
    recent_points = ranked.filter(F.col("_place") <= window_days + 1).drop(
        "_day", "_place"
    )
    return recent_points.withColumns(anchor_exprs).filter(
        f"at > asof_date - interval {window_days} days"
    )


def compute_latest_tariffs(
    points: DataFrame,
    keys: Sequence[str],
    policy: TariffPolicy = STANDARD_POLICY,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute stable rates and the tariff at each group's latest point, in one scan and one small shuffle.

    `also` lists additional aggregates over the points of the longest window.
    """
    return aggregate_window_tariffs(
        get_latest_window(points, keys, policy.longest),
        [*keys, *ANCHOR_COLUMNS],
        policy,
        also,
    )


def compute_rolling_tariffs(
    points: DataFrame,
    keys: Sequence[str],
    policy: TariffPolicy = STANDARD_POLICY,
    block_days: int = BLOCK_DAYS,
) -> DataFrame:
    """Compute stable rates and the tariff using every daily point as an anchor.

    Each series is partitioned into calendar blocks. Points near the end of a block are replicated into the next.
    """
    block_ids_sql = f"sequence(_day div {block_days}, (_day + {policy.longest - 1}) div {block_days})"
    block_points = points.withColumn("_day", to_day_number("at")).withColumn(
        "_block", F.explode(F.expr(block_ids_sql))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_day")
    totals = (
        block_points.withColumns(_trailing_totals(block_window, policy))
        .filter(f"_block = _day div {block_days}")
        .drop("_day", "_block")
        .withColumnsRenamed({"at": "asof_date", "rate": "last_known_rate"})
    )
    return _compute_tariff_from_totals(totals, policy)


def compute_monthly_tariffs(
    points: DataFrame,
    keys: Sequence[str],
    policy: TariffPolicy = STANDARD_POLICY,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute stable rates and the tariff at each daily series' last point per `month`, in one scan and one shuffle.

    `also` lists additional aggregates over the month's points. Each window partition holds one daily series, so its
    size is bounded by the number of calendar days.
    """
    anchored = points.withColumn("_day", to_day_number("at")).withColumn(
        "_anchor", _build_anchor_struct(_window_by_day(keys), policy)
    )
    monthly_groups = anchored.groupBy(*keys, F.trunc("at", "month").alias("month"))
    monthly_anchors = monthly_groups.agg(
        F.max_by("_anchor", "at").alias("_anchor"), *also
    )
    return _compute_tariff_from_totals(
        monthly_anchors.select("*", "_anchor.*").drop("_anchor"), policy
    )


def compute_tariffs_as_of(
    lookups: DataFrame,
    date_col: str,
    points: DataFrame,
    keys: Sequence[str],
    policy: TariffPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Add to each lookup row the tariff at its daily series' latest point on or before `date_col`.

    Uses one scan and one shuffle. `lookups` must have at most one row per series and day, so window partition size is
    bounded by the number of calendar days. The anchor and rates are null if no point matches.
    """
    tagged_lookups = lookups.withColumns({"at": F.col(date_col), "_asked": F.lit(True)})
    timeline = union_all(
        [tagged_lookups, points.select(*keys, "at", "rate")]
    ).withColumn("_day", to_day_number("at"))
    anchored = timeline.withColumn(
        "_anchor",
        F.when(F.isnull("_asked"), _build_anchor_struct(_window_by_day(keys), policy)),
    )
    forward_filled = anchored.withColumn(
        "_anchor", F.last("_anchor", True).over(_window_by_day(keys))
    ).filter("_asked")
    return _compute_tariff_from_totals(
        forward_filled.select(*lookups.columns, "_anchor.*"), policy
    )


def _window_by_day(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("_day")


def _build_anchor_struct(window_spec: WindowSpec, policy: TariffPolicy) -> Column:
    """Build an anchor struct from a point and the totals of its trailing windows."""
    fields = {
        "asof_date": F.col("at"),
        "last_known_rate": F.col("rate"),
        **_trailing_totals(window_spec, policy),
    }
    return F.struct(*(column.alias(name) for name, column in fields.items()))


def _trailing_totals(
    window_spec: WindowSpec, policy: TariffPolicy
) -> dict[str, Column]:
    """Compute each window's sum and count by subtracting running totals, so cost is independent of window length."""

    def aggregate_trailing_days(aggregate: Column, days: int) -> Column:
        cumulative_frame, expired_frame = (
            window_spec.rangeBetween(Window.unboundedPreceding, end)
            for end in (0, -days)
        )
        return aggregate.over(cumulative_frame) - F.zeroifnull(
            aggregate.over(expired_frame)
        )

    totals = {
        f"total_{days}d": aggregate_trailing_days(F.sum("rate"), days)
        for days in policy.windows
    }
    return totals | {
        f"nb_points_{days}d": aggregate_trailing_days(F.count("rate"), days)
        for days in policy.windows
    }


def select_stable_rates(tariffs: DataFrame) -> DataFrame:
    """Drop the tariff columns and `last_known_rate`, keeping the stable rates and their point counts."""
    return tariffs.drop(*TARIFF_COLUMNS, "last_known_rate")


def aggregate_window_tariffs(
    window_points: DataFrame,
    anchor_keys: Sequence[str],
    policy: TariffPolicy,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Group points by `anchor_keys` and compute stable rates, the tariff and the additional aggregates in `also`.

    Decimal addition is the expensive step, so each rate is summed only in the shortest window that contains it.
    """
    shortest_window_cases = " ".join(
        f"when at > asof_date - interval {days} days then {days}"
        for days in policy.windows
    )
    agg_exprs, partial_sums = [], []
    for days in policy.windows:
        partial_sums.append(f"zeroifnull(sum(rate) filter (where _window = {days}))")
        agg_exprs += [
            f"{' + '.join(partial_sums)} as total_{days}d",
            f"count_if(_window <= {days}) as nb_points_{days}d",
        ]
    grouped = window_points.withColumn(
        "_window", F.expr(f"case {shortest_window_cases} end")
    ).groupBy(*anchor_keys)
    return _compute_tariff_from_totals(
        grouped.agg(*map(F.expr, agg_exprs), *also).filter(
            f"nb_points_{policy.longest}d > 0"
        ),
        policy,
    )


def _compute_tariff_from_totals(totals: DataFrame, policy: TariffPolicy) -> DataFrame:
    """Compute each window's mean from its sum and count, then select the tariff."""
    scale = totals.schema["last_known_rate"].dataType.scale
    mean_exprs = {
        f"stable_rate_{d}d": truncated_mean(f"total_{d}d", f"nb_points_{d}d", scale)
        for d in policy.windows
    }

    def build_case_expr(result_template: str, fallback: str) -> Column:
        when_clauses = (
            f"when nb_points_{days}d >= {policy.points_needed[days]} then {result_template.format(days=days)}"
            for days in reversed(policy.windows)
        )
        return F.expr(f"case {' '.join(when_clauses)} else {fallback} end")

    tariff_exprs = {
        "tariff_rate": build_case_expr("stable_rate_{days}d", "last_known_rate"),
        "tariff_rate_window_days": build_case_expr("{days}", "0"),
        "tariff_rate_source": build_case_expr("'STABLE_{days}D'", "'LAST_KNOWN'"),
        "is_tariff_rate_available": F.expr("int(last_known_rate is not null)"),
    }
    return (
        totals.withColumns(mean_exprs)
        .withColumns(tariff_exprs)
        .drop(*(f"total_{d}d" for d in policy.windows))
    )
