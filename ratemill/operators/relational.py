"""General-purpose relational operators that handle skewed keys."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ratemill.functions.dates import day_bucket

NUM_SALT_BUCKETS = 1024
BLOOM_EXPECTED_KEYS = 100_000
_KEYS_PER_WORD, _MOST_WORDS = 4, 1 << 21


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a small DataFrame from a query plan literal. Unlike `createDataFrame`, this starts no Python worker."""
    parsed = F.from_json(
        F.lit(json.dumps(rows, default=str)), ArrayType(StructType.fromDDL(schema))
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def with_columns_no_pushdown(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so that downstream filters don't recompute them.

    Predicate pushdown copies a projection's expressions into the filter. Producing the columns with a
    generator prevents this, as the optimizer can't push the filter below it.
    """
    passthrough_columns = [name for name in rows.columns if name not in columns]
    computed_struct = F.struct(
        *(column.alias(name) for name, column in columns.items())
    )
    return rows.select(*passthrough_columns, F.inline(F.array(computed_struct)))


def last_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's last row by `order_by`. Partial aggregation shrinks skewed groups before the shuffle."""
    return _extreme_per_group(F.max, rows, keys, order_by)


def first_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each group's first row by `order_by`."""
    return _extreme_per_group(F.min, rows, keys, order_by)


def _extreme_per_group(
    agg_func: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    other_columns = [name for name in rows.columns if name not in (*keys, *order_by)]
    return (
        rows.groupBy(*keys)
        .agg(agg_func(F.struct(*order_by, *other_columns)).alias("_row"))
        .select(*keys, "_row.*")
    )


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return each group's first `n` rows, with their 1-based row number in `place`.

    For `n` up to 1,000, Spark applies the limit in every task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= n)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[Column | str],
    how: str = "inner",
) -> DataFrame:
    """Join `rows` to `lookup` on `keys`, avoiding skew from hot keys with or without adaptive query execution.

    A lookup within Spark's broadcast threshold is joined directly. Otherwise rows are hashed on `spread_by` into
    `NUM_SALT_BUCKETS` salt buckets, and the lookup is replicated to each key's non-empty buckets. This scans the `keys`
    and `spread_by` columns twice. `how` must be an inner join or any kind of left join.
    """
    if can_broadcast(lookup):
        return rows.join(lookup, list(keys), how)
    rows = rows.withColumn(
        "_lane", F.pmod(F.xxhash64(*spread_by), F.lit(NUM_SALT_BUCKETS))
    )
    salted_lookup = rows.select(*keys, "_lane").distinct().join(lookup, list(keys))
    return rows.join(salted_lookup, [*keys, "_lane"], how).drop("_lane")


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether the planner's size estimate for `rows` is within the broadcast threshold."""
    return int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    ) <= get_broadcast_threshold(rows)


def get_broadcast_threshold(rows: DataFrame) -> int:
    """Return the session's auto-broadcast threshold in bytes; negative if disabled."""
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def bloom_semi_join(
    rows: DataFrame,
    build_side: DataFrame,
    keys: Sequence[str],
    expected_keys: int = BLOOM_EXPECTED_KEYS,
) -> DataFrame:
    """Filter `rows` at the scan with a Bloom filter of `build_side` keys. Keeps all matches and some false positives."""
    return rows.filter(build_bloom_predicate(build_side, keys, expected_keys))


def build_bloom_predicate(
    build_side: DataFrame, keys: Sequence[str], expected_keys: int = BLOOM_EXPECTED_KEYS
) -> Column:
    """Build a predicate testing whether a row's keys may be in `build_side`. It is never null and has no false negatives.

    The false positive rate is about 1% as long as `build_side` has at most `expected_keys` keys. Each key sets three
    bits of one 64-bit word. The filter uses two bytes per expected key, capped at 16 MB.
    """
    n_words = min(expected_keys // _KEYS_PER_WORD + 1, _MOST_WORDS)
    key_hash = f"xxhash64({', '.join(keys)})"
    word_index = F.expr(f"int(shiftrightunsigned({key_hash}, 18) % {n_words})")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
    )
    zero_words = build_side.sparkSession.range(n_words, numPartitions=1).selectExpr(
        "int(id) as word", "0L as bits"
    )
    words = (
        zero_words.union(build_side.select(word_index, mask))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    bitset = words.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    ).scalar()
    return F.bitwise_not(F.get(bitset, word_index)).bitwiseAND(mask) == 0


def range_join(
    points: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    at: str,
    after: Column,
    up_to: Column,
    bucket_days: int,
) -> DataFrame:
    """Left join each point to the intervals with matching `keys` where `after < at <= up_to`.

    The join also matches on a date bucket, which spreads a key with a long history across tasks and compares each
    interval only with nearby points. As the outer side, `points` can be split when skewed and is never broadcast.
    """
    buckets = F.sequence(day_bucket(after, bucket_days), day_bucket(up_to, bucket_days))
    key_aliases = {key: f"_span_{key}" for key in keys}
    intervals = intervals.withColumnsRenamed(key_aliases).withColumn(
        "_bucket", F.explode(buckets)
    )
    keys_match = F.expr(" and ".join(f"{key} = {key_aliases[key]}" for key in keys))
    in_range = (
        (day_bucket(at, bucket_days) == F.col("_bucket"))
        & (F.col(at) > after)
        & (F.col(at) <= up_to)
    )
    return points.join(intervals, keys_match & in_range, "left").drop(
        "_bucket", *key_aliases.values()
    )
