"""Streaming tariff updates that handle late and out-of-order observations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratemill.functions.validity import RateRule
from ratemill.operators.tariffs import STANDARD_POLICY, compute_latest_tariffs
from ratemill.schemas import SOURCE_RATE, TableSpec
from ratemill.sources.scratch import materialize, scratch_scope
from ratemill.sources.tasks import NARROW_ROW_BYTES, limit_task_size
from ratemill.sources.warehouse import Warehouse
from ratemill.streaming.runner import start_stream

_POINT_COUNT_COLUMN = f"nb_points_{STANDARD_POLICY.longest}d"
LIVE_TARIFFS = TableSpec(
    "live_tariffs",
    f"currency string, asof_date date, tariff_rate {SOURCE_RATE}, tariff_rate_window_days int, {_POINT_COUNT_COLUMN} bigint",
    lineage=f"points array<struct<at: date, rate: {SOURCE_RATE}, rate_daily_id: bigint>>",
    bucketed_by="currency",
)


@scratch_scope()
def update_live_tariffs(warehouse: Warehouse, observations: DataFrame) -> None:
    """Recompute and upsert the tariffs for the currencies in a batch.

    The as-of date only moves forward, so a rate that has left the longest window is never needed again. Each row
    stores that window's points, deduplicated by day. The rate with the highest id is the latest revision.
    """
    new_points_df = observations.filter(RateRule.PRESENT.holds).selectExpr(
        "currency", "time_period as at", "obs_value as rate", "rate_daily_id"
    )
    # A micro-batch's input partitions are fixed, however large. Materialize it so it can be read in smaller tasks.
    with limit_task_size(new_points_df.sparkSession):
        new_points_df = materialize(new_points_df)
    existing_df = warehouse.read(LIVE_TARIFFS)
    point_count = new_points_df.count() + (
        existing_df.agg(F.sum(_POINT_COUNT_COLUMN)).first()[0] or 0
    )
    affected_df = existing_df.join(
        new_points_df.select("currency").distinct(), "currency", "left_semi"
    )
    points_df = (
        new_points_df.unionByName(affected_df.select("currency", F.inline("points")))
        .groupBy("currency", "at")
        .agg(
            F.max_by("rate", "rate_daily_id").alias("rate"),
            F.max("rate_daily_id").alias("rate_daily_id"),
        )
    )
    points_agg = F.collect_list(F.struct("at", "rate", "rate_daily_id")).alias("points")
    with limit_task_size(points_df.sparkSession, point_count * NARROW_ROW_BYTES):
        warehouse.stage(
            LIVE_TARIFFS,
            compute_latest_tariffs(points_df, ["currency"], also=[points_agg]),
        ).upsert("currency")


def stream_tariff_rates(
    warehouse: Warehouse, observations: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates the `live_tariffs` table."""
    return start_stream(
        warehouse,
        LIVE_TARIFFS.name,
        observations,
        lambda batch: update_live_tariffs(warehouse, batch.rows),
        every,
    )
