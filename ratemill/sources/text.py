"""Read raw text files into DataFrames of numbered lines."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratemill.sources.scratch import materialize


def decode_file_name_sql(encoded_expr: str = "_metadata.file_name") -> str:
    """Return SQL for the decoded `file_name`. Spark percent-encodes file names but leaves plus signs unescaped."""
    return f"url_decode(replace({encoded_expr}, '+', '%2B')) as file_name"


def read_documents(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Read a folder's UTF-8 files as one row per file, with `file_name` and the full text in `body`."""
    documents_df = spark.read.text(folder, wholetext=True, pathGlobFilter=f"*{suffix}")
    return documents_df.selectExpr(decode_file_name_sql(), "value as body")


def read_lines(
    spark: SparkSession,
    folder: str,
    suffix: str,
    modified_since: datetime | None = None,
) -> DataFrame:
    """Read a folder's UTF-8 files as `file_name`, `line_no` (1-based) and `line`, accepting any line ending.

    Files last modified before `modified_since` (UTC, truncated to the second) are not opened.
    """
    text_df = spark.read.text(folder, pathGlobFilter=f"*{suffix}")
    if modified_since:
        text_df = text_df.filter(
            f"_metadata.file_modification_time >= timestamp'{modified_since:%Y-%m-%d %H:%M:%S}Z'"
        )
    return number_lines(with_split_metadata(text_df))


def with_split_metadata(text_df: DataFrame) -> DataFrame:
    """Return each `line` of a text scan or stream with its source file name and input split offset."""
    return text_df.selectExpr(
        decode_file_name_sql(),
        "_metadata.file_block_start as split_start",
        "value as line",
    )


def number_lines(lines_df: DataFrame) -> DataFrame:
    """Number the output of `with_split_metadata`, returning `file_name`, `line_no` (1-based) and `line`.

    A large file is read in splits by many tasks. Each task numbers its own lines, which are then offset by the line
    counts of the preceding splits. The scan is materialized first so that both steps see the same splits.
    """
    scanned_df = materialize(
        lines_df.withColumn("read_order", F.monotonically_increasing_id())
    )
    cumulative_window = Window.partitionBy("file_name").orderBy("split_start")
    offsets_df = (
        scanned_df.groupBy("file_name", "split_start")
        .agg(F.count("*").alias("lines"), F.max("read_order").alias("last_read"))
        .withColumn(
            "shift", F.sum("lines").over(cumulative_window) - F.col("last_read")
        )
    )
    return scanned_df.join(offsets_df, ["file_name", "split_start"]).selectExpr(
        "file_name", "read_order + shift as line_no", "line"
    )
