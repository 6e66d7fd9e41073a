"""Column statistics for CSV files. `types_df` is the result of type inference on the same files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.functions.dates import (
    from_second_number,
    parse_flexible_timestamp,
    to_second_number,
)
from ratemill.operators.quantiles import describe_values
from ratemill.profiling.csv_files import COLUMN_KEY, CsvFiles

# Identifier column names (case-insensitive), which are excluded from numeric statistics.
ID_COLUMNS = ("id", "logid")
QUARTILES = {
    "min_value": 0,
    "p25": 0.25,
    "median_value": 0.5,
    "p75": 0.75,
    "max_value": 1,
}


def _normalize_number(cell: Column) -> Column:
    """Strip redundant zeros and signs so that equal numbers of any precision compare equal as strings."""
    trimmed = F.when(
        cell.contains("."), F.rtrim(F.rtrim(cell, F.lit("0")), F.lit("."))
    ).otherwise(cell)
    return F.regexp_replace(trimmed, r"\A-?0*\z|\A(-?)0+", "$1")


def profile_columns(files: CsvFiles, types_df: DataFrame) -> DataFrame:
    """Count null and distinct values per column. Values are normalized by type, and null counts as a distinct value."""
    cell = F.col("cell")
    column_type = F.col("column_type")
    normalized_value = (
        F.when(column_type == "number", _normalize_number(cell))
        .when(column_type == "boolean", F.lower(cell))
        .when(column_type == "timestamp", parse_flexible_timestamp(cell).cast("string"))
        .otherwise(cell)
    )
    counts_df = (
        files.cells_of(types_df)
        .withColumn("value", normalized_value)
        .groupBy(*COLUMN_KEY, "value")
        .agg(F.count("*").alias("copies"))
        .groupBy(*COLUMN_KEY)
        .agg(
            F.sum("copies").alias("n_rows"),
            F.expr("sum(if(value is null, copies, 0)) as n_missing"),
            F.count("*").alias("n_distinct"),
        )
    )
    return (
        types_df.join(counts_df, COLUMN_KEY, "left")
        .fillna(0, ["n_rows", "n_missing", "n_distinct"])
        .withColumn("pct_missing", F.try_divide("n_missing", "n_rows"))
        .select(
            *COLUMN_KEY,
            "column_name",
            "column_type",
            "n_rows",
            "n_missing",
            "pct_missing",
            "n_distinct",
        )
    )


def describe_numbers(df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute the completeness, mean, sample standard deviation and exact quartiles of `value` per group."""
    return describe_values(df, group_keys, "value", QUARTILES).selectExpr(
        *group_keys,
        "n_missing",
        "n_values / (n_values + n_missing) as complete_rate",
        "mean_value",
        "sd_value",
        *QUARTILES,
    )


def describe_timestamps(df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute the min, max, mean and median of the timestamp `value` per group, rounded down to the second."""
    seconds_df = df.select(
        *group_keys,
        to_second_number(F.col("value")).cast("decimal(18,0)").alias("value"),
    )
    stats_df = describe_values(
        seconds_df, group_keys, "value", {"earliest": 0, "middle": 0.5, "latest": 1}
    )
    stat_exprs = {
        "min_at": "earliest",
        "max_at": "latest",
        "mean_at": "total div n_values",
        "median_at": "middle",
    }
    return stats_df.select(
        *group_keys,
        "n_values",
        *(
            from_second_number(F.floor(F.expr(expr))).alias(name)
            for name, expr in stat_exprs.items()
        ),
    )


def profile_numbers(files: CsvFiles, types_df: DataFrame) -> DataFrame:
    """Compute summary statistics for each numeric column, excluding identifiers."""
    is_id = F.col("column_name").rlike(rf"(?i)\A(?:{'|'.join(ID_COLUMNS)})\z")
    columns_df = types_df.filter((F.col("column_type") == "number") & ~is_id)
    numbers_df = files.cells_of(columns_df).withColumn(
        "value", F.col("cell").try_cast("double")
    )
    return describe_numbers(numbers_df, [*COLUMN_KEY, "column_name"])


def profile_dates(files: CsvFiles, types_df: DataFrame) -> DataFrame:
    """Compute summary statistics for each date or timestamp column, ignoring unparseable cells."""
    columns_df = types_df.filter("column_type in ('date', 'timestamp')")
    timestamps_df = files.cells_of(columns_df).withColumn(
        "value", parse_flexible_timestamp(F.col("cell"))
    )
    return describe_timestamps(timestamps_df, [*COLUMN_KEY, "column_name"])
