"""Skew-resistant window aggregations over groups of any size.

A standard window processes an entire group in one task. This module splits each group into blocks of consecutive
rows, applies the window within each block, and propagates only per-block aggregates to later blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratemill.operators.relational import NUM_SALT_BUCKETS
from ratemill.sources.scratch import materialize

BLOCK_COLUMN = "_block"
BUCKET_RANGE_COLUMN = "_blocks"
BLOCK_DAYS = 4096


@dataclass(frozen=True)
class BlockedWindow:
    """Rows partitioned by `keys` and sorted by `order`, with block IDs that are non-decreasing in that order.

    `order` must be unique within a group, and `keys` must not be null.
    """

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def by_size(
        cls, df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
    ) -> BlockedWindow:
        """Split groups into blocks of roughly one shuffle partition each.

        Range boundaries are sampled, so the result is materialized to keep block assignments stable across later
        passes and task retries.
        """
        partitioned = df.repartitionByRange(*keys, *order_cols).withColumn(
            BLOCK_COLUMN, F.spark_partition_id()
        )
        return cls(materialize(partitioned), keys, order_cols)

    def with_sum_before(
        self, output_col: str, value: Column, totals: Mapping[str, Column] | None = None
    ) -> DataFrame:
        """Add the running sum of `value` over the group's preceding rows, plus group-wide sums of any `totals`."""
        totals = totals or {}
        block_sums = self.rows.groupBy(*self.keys, BLOCK_COLUMN).agg(
            *(
                F.sum(column).alias(alias)
                for alias, column in {"_carried": value, **totals}.items()
            )
        )
        group_window = self._across_blocks.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        cross_block_sums = {alias: F.sum(alias).over(group_window) for alias in totals}
        cross_block_sums["_carried"] = F.sum("_carried").over(
            _preceding_rows(self._across_blocks)
        )
        within_block_sum = F.sum(value).over(_preceding_rows(self._within_block))
        return (
            self._with_block_facts(block_sums.withColumns(cross_block_sums))
            .withColumn(
                output_col, F.zeroifnull("_carried") + F.zeroifnull(within_block_sum)
            )
            .drop("_carried")
        )

    def with_max_before(self, output_col: str, value: Column) -> DataFrame:
        """Add the running maximum of `value` over the group's preceding rows.

        If `value` is a struct that starts with the order columns, this is equivalent to `lag`.
        """
        block_maxima = self.rows.groupBy(*self.keys, BLOCK_COLUMN).agg(
            F.max(value).alias("_peak")
        )
        running_maxima = block_maxima.withColumn(
            "_carried", F.max("_peak").over(_preceding_rows(self._across_blocks))
        )
        return (
            self._with_block_facts(running_maxima)
            .withColumn(
                output_col,
                F.greatest(
                    "_carried", F.max(value).over(_preceding_rows(self._within_block))
                ),
            )
            .drop("_peak", "_carried")
        )

    def _with_block_facts(self, block_stats: DataFrame) -> DataFrame:
        # Every row has a matching block. The left join only prevents Spark from broadcasting `self.rows`.
        return self.rows.join(block_stats, [*self.keys, BLOCK_COLUMN], "left")

    @property
    def _within_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(*self.order)

    @property
    def _across_blocks(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)


def block_bucket_range() -> Column:
    """Return an aggregate of the minimum and maximum salt bucket of a group's blocks, for `join_by_block`."""
    return F.array(F.min(_lane()), F.max(_lane())).alias(BUCKET_RANGE_COLUMN)


def join_by_block(
    df: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to `groups`, salting by block and replicating each group's row across its `block_bucket_range`."""
    salt_buckets = F.sequence(
        F.col(BUCKET_RANGE_COLUMN)[0], F.col(BUCKET_RANGE_COLUMN)[1]
    )
    salted_groups = groups.withColumn("_lane", F.explode(salt_buckets)).drop(
        BUCKET_RANGE_COLUMN
    )
    return (
        df.withColumn("_lane", _lane())
        .join(salted_groups, [*keys, "_lane"], how)
        .drop("_lane")
    )


def _lane() -> Column:
    return F.pmod(BLOCK_COLUMN, F.lit(NUM_SALT_BUCKETS))


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
