"""Profiling of arbitrary typed DataFrames."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from ratemill.operators.relational import create_literal_df, union_all
from ratemill.profiling.columns import ID_COLUMNS, describe_timestamps, describe_numbers

# Columns are aggregated in batches, which gives a wide table more tasks, each with less data to hash.
_COLUMNS_PER_SCAN = 8
# 2**14 HyperLogLog registers give a distinct count with a standard error of about 0.8%.
_SKETCH_BITS = 14


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _get_column_metadata(table: DataFrame) -> DataFrame:
    """Return the 0-based `pos`, `column_name` and `column_type` of each column, even if the table is empty."""
    columns = [
        {"pos": pos, "column_name": name, "column_type": dtype}
        for pos, (name, dtype) in enumerate(table.dtypes)
    ]
    return create_literal_df(
        table.sparkSession, columns, "pos int, column_name string, column_type string"
    )


def profile_columns(table: DataFrame) -> DataFrame:
    """Compute exact null and distinct counts per column. Null counts as a distinct value."""
    exprs_by_type = defaultdict(list)
    for position, (name, column_type) in enumerate(table.dtypes):
        exprs_by_type[column_type].append(
            f"struct({position} as pos, {_quote_identifier(name)} as value)"
        )
    value_counts_df = union_all(
        table.selectExpr(f"inline(array({', '.join(batch)}))")
        .groupBy("pos", "value")
        .count()
        .selectExpr("pos", "count as copies", "value is null as is_missing")
        for exprs in exprs_by_type.values()
        for batch in batched(exprs, _COLUMNS_PER_SCAN)
    )
    counts_df = value_counts_df.groupBy("pos").agg(
        F.sum("copies").alias("n_rows"),
        F.expr("sum(if(is_missing, copies, 0)) as n_missing"),
        F.count("*").alias("n_distinct"),
    )
    return (
        _get_column_metadata(table)
        .join(counts_df, "pos", "left")
        .fillna(0)
        .withColumn("pct_missing", F.try_divide("n_missing", "n_rows"))
        .select(
            "column_name",
            "column_type",
            "n_rows",
            "n_missing",
            "pct_missing",
            "n_distinct",
        )
    )


def estimate_distinct(table: DataFrame) -> DataFrame:
    """Compute the exact null count and approximate distinct count per column. Only sketches are shuffled."""
    column_aggs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.expr(f"count(*) - count({column}) as n_missing"),
            F.expr(
                f"hll_sketch_agg(if({column} is null, null, xxhash64({column})), {_SKETCH_BITS}) as sketch"
            ),
        )
        for name, column in zip(table.columns, map(_quote_identifier, table.columns))
    )
    # Union the sketch with itself: a merged sketch's estimate uses only its registers, so it is independent of row order.
    estimate_expr = "hll_sketch_estimate(hll_union(sketch, sketch)) + int(n_missing > 0) as approx_distinct"
    per_column_df = table.agg(F.array(*column_aggs).alias("tallies")).select(
        F.inline("tallies")
    )
    return per_column_df.selectExpr("column_name", "n_missing", estimate_expr)


def find_duplicate_rows(table: DataFrame) -> DataFrame:
    """Return each duplicated row once, with `repeats` counting its occurrences after the first."""
    return (
        table.groupBy(*map(_quote_identifier, table.columns))
        .agg(F.expr("count(*) - 1 as repeats"))
        .filter("repeats > 0")
    )


def table_overview(table: DataFrame) -> DataFrame:
    """Return a single row with the table's dimensions and its number of exact duplicate rows."""
    row_counts_df = table.groupBy(*map(_quote_identifier, table.columns)).agg(
        F.count("*").alias("_copies")
    )
    return row_counts_df.selectExpr(
        f"{len(table.columns)} as n_cols",
        "zeroifnull(sum(_copies)) as n_rows",
        "zeroifnull(sum(_copies - 1)) as n_duplicates",
        "count_if(_copies > 1) > 0 as has_duplicates",
    )


def _unpivot(table: DataFrame, names: Sequence[str], value_type: str) -> DataFrame:
    """Unpivot the named columns into `column_name` and `value` rows."""
    cast_exprs = ", ".join(
        f"cast({_quote_identifier(name)} as {value_type})" for name in names
    )
    return table.selectExpr(
        f"posexplode(cast(array({cast_exprs}) as array<{value_type}>)) as (pos, value)"
    ).select(
        F.lit(list(names)).cast("array<string>")[F.col("pos")].alias("column_name"),
        "value",
    )


def profile_numbers(table: DataFrame) -> DataFrame:
    """Compute completeness, mean, standard deviation and exact quartiles per numeric column, excluding identifiers."""
    names = [
        c.name
        for c in table.schema
        if isinstance(c.dataType, NumericType) and c.name.lower() not in ID_COLUMNS
    ]
    return describe_numbers(_unpivot(table, names, "double"), ["column_name"])


def profile_dates(table: DataFrame) -> DataFrame:
    """Compute the min, max, mean and median of each date or timestamp column, rounded down to the second."""
    names = [
        c.name
        for c in table.schema
        if isinstance(c.dataType, (DateType, TimestampType, TimestampNTZType))
    ]
    return describe_timestamps(_unpivot(table, names, "timestamp_ntz"), ["column_name"])
