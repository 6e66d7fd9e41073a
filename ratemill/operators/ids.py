"""Deterministic surrogate ids. They depend only on the rows' keys, so task retries produce the same ids."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemill.operators.blocks import BLOCK_COLUMN, BlockedWindow

NUM_BUCKETS = 1 << 16


def get_max_id(df: DataFrame, id_column: str) -> int:
    """Return the maximum id, or 0 for an empty table."""
    return df.agg(F.max(id_column)).first()[0] or 0


def assign_ids(
    df: DataFrame, id_column: str, keys: Sequence[str], after: int
) -> DataFrame:
    """Assign unique, positive ids above `after` in a single pass. The ids may have gaps.

    Rows are hashed evenly into buckets. Bucket `n` uses the id offsets equal to `n` modulo `NUM_BUCKETS`.
    """
    row_number = (
        F.row_number().over(Window.partitionBy("_lane").orderBy(*keys)).cast("bigint")
    )
    return (
        df.withColumn("_lane", F.pmod(F.xxhash64(*keys), F.lit(NUM_BUCKETS)))
        .withColumn(
            id_column,
            (row_number - 1) * NUM_BUCKETS + F.col("_lane") + (max(after, 0) + 1),
        )
        .drop("_lane")
    )


def number_rows(
    df: DataFrame, id_column: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Number rows consecutively from `after + 1`, sorted by `order_by`, without an unpartitioned window.

    Only one count per shuffle partition is collected to the driver.
    """
    blocked = BlockedWindow.by_size(df, [], order_by).rows
    block_sizes = dict(blocked.groupBy(BLOCK_COLUMN).count().collect())
    offsets = accumulate(
        (block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))),
        initial=after,
    )
    block_offset = F.split(F.lit(",".join(map(str, offsets))), ",").cast(
        "array<bigint>"
    )[F.col(BLOCK_COLUMN)]
    row_number = F.row_number().over(
        Window.partitionBy(BLOCK_COLUMN).orderBy(*order_by)
    )
    return blocked.withColumn(id_column, block_offset + row_number).drop(BLOCK_COLUMN)
