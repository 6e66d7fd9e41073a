"""Column type inference for CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.functions.dates import ISO_DATE_PATTERN, parse_flexible_timestamp
from ratemill.operators.relational import top_n_per_group
from ratemill.profiling.csv_files import COLUMN_KEY, CsvFiles

# Text columns whose name matches this pattern are candidates for datetime parsing.
TIME_NAME_PATTERN = "date|time|hour|minute"
DATE_SAMPLE_SIZE = 200
DATE_MIN_SUCCESS = 0.8

_IS_VALID_DATE = "try_cast(left(cell, 10) as date) is not null"
_ISO_TIME = "[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Types in order of precedence, each with the predicate that every non-null cell of a column must satisfy.
_TYPE_PREDICATES = {
    "boolean": r"cell rlike r'(?i)\A(?:true|false)\z'",
    "number": r"cell rlike r'\A-?[0-9]+(?:\.[0-9]+)?\z'",
    "date": rf"cell rlike r'\A{ISO_DATE_PATTERN}\z' and {_IS_VALID_DATE}",
    "timestamp": rf"cell rlike r'\A{ISO_DATE_PATTERN}(?:{_ISO_TIME})?\z' and {_IS_VALID_DATE}",
}


def infer_column_types(files: CsvFiles) -> DataFrame:
    """Return each column's non-null count and the first type that matches all its values, defaulting to `text`."""
    mismatch_counts = (
        F.expr(f"count_if(not ({predicate})) as not_{name}")
        for name, predicate in _TYPE_PREDICATES.items()
    )
    counts_df = (
        files.cells.filter("cell is not null")
        .groupBy(*COLUMN_KEY)
        .agg(F.count("*").alias("n_values"), *mismatch_counts)
    )
    when_clauses = " ".join(
        f"when zeroifnull(not_{name}) = 0 then '{name}'" for name in _TYPE_PREDICATES
    )
    return files.columns.join(counts_df, COLUMN_KEY, "left").selectExpr(
        *files.columns.columns,
        "zeroifnull(n_values) as n_values",
        f"case {when_clauses} else 'text' end as column_type",
    )


def detect_datetimes(
    files: CsvFiles,
    sample_size: int = DATE_SAMPLE_SIZE,
    min_success_rate: float = DATE_MIN_SUCCESS,
) -> DataFrame:
    """Infer column types, promoting text columns with datetime-like names to timestamp if enough values parse.

    The parse rate is measured on a column's first `sample_size` non-null values. `converted` is null for non-candidates.
    """
    candidates_df = files.columns.filter(
        F.col("column_name").rlike(f"(?i){TIME_NAME_PATTERN}")
    )
    success_rates_df = (
        top_n_per_group(
            files.cells_of(candidates_df).filter("cell is not null"),
            COLUMN_KEY,
            ["line_no"],
            sample_size,
        )
        .groupBy(*COLUMN_KEY)
        .agg(
            (F.count(parse_flexible_timestamp(F.col("cell"))) / F.count("*")).alias(
                "success"
            )
        )
    )
    return (
        infer_column_types(files)
        .join(success_rates_df, COLUMN_KEY, "left")
        .withColumn(
            "converted",
            F.when(
                F.col("column_type") == "text", F.col("success") >= min_success_rate
            ),
        )
        .withColumn("column_type", F.expr("if(converted, 'timestamp', column_type)"))
        .drop("success")
    )


def parse_datetimes(files: CsvFiles, types_df: DataFrame) -> DataFrame:
    """Return all cells of the candidate columns, with `parsed_at` set if the column is converted and the cell parses."""
    return files.cells_of(types_df.filter("converted is not null")).select(
        *COLUMN_KEY,
        "line_no",
        "column_name",
        "converted",
        F.when(F.col("converted"), parse_flexible_timestamp(F.col("cell"))).alias(
            "parsed_at"
        ),
    )
