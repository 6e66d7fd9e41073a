"""CSV files with arbitrary schemas, held in one long-format table so that all files are profiled in the same pass."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.functions.csv_text import split_csv_fields
from ratemill.operators.blocks import (
    BLOCK_COLUMN,
    BUCKET_RANGE_COLUMN,
    block_bucket_range,
    join_by_block,
)
from ratemill.operators.relational import with_columns_no_pushdown
from ratemill.schemas import EXPORT_LINES
from ratemill.sources import text
from ratemill.sources.datasets import has_dataset, read_dataset
from ratemill.sources.scratch import materialize

CSV_SUFFIX = ".csv"
NULL_MARKER = "NA"

# Columns are keyed by position because names may repeat within a file.
COLUMN_KEY = ["file_name", "position"]

# Lines are joined to file metadata by block to avoid skew, so a huge file never ends up in a single task.
BLOCK_LINES = 1 << 14


@dataclass(frozen=True)
class CsvFiles:
    """A collection of files that have a `.csv` suffix and a valid CSV header.

    `headers` holds each file's column `names`. `lines` holds every line, with `cells` set if it is a *record*: a
    valid CSV line after the header with the same number of fields as the header. Missing cells are null.
    """

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def from_lines(cls, lines: DataFrame, block_lines: int = BLOCK_LINES) -> CsvFiles:
        lines = lines.filter(F.col("file_name").endswith(CSV_SUFFIX))
        lines = lines.withColumn(BLOCK_COLUMN, F.expr(f"line_no div {block_lines}"))
        per_file_df = lines.groupBy("file_name").agg(
            F.expr("max(if(line_no = 1, line, null)) as line"), block_bucket_range()
        )
        parsed_headers_df = with_columns_no_pushdown(
            per_file_df, names=split_csv_fields("line")
        ).drop("line")
        headers_df = materialize(parsed_headers_df.filter("names is not null"))

        cells_expr = f"transform(fields, field -> if(trim(field) in ('', '{NULL_MARKER}'), null, trim(field)))"
        parsed_df = join_by_block(
            lines,
            headers_df.withColumn("n_cols", F.size("names")).drop("names"),
            ["file_name"],
        )
        parsed_df = with_columns_no_pushdown(
            parsed_df.withColumn("fields", split_csv_fields("line")),
            cells=F.expr(
                f"if(line_no > 1 and size(fields) = n_cols, {cells_expr}, null)"
            ),
        )
        return cls(headers_df, parsed_df.drop("fields"))

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> CsvFiles:
        """Read the folder's `EXPORT_LINES` dataset if it exists, otherwise its individual CSV files."""
        if has_dataset(spark, folder, EXPORT_LINES):
            return cls.from_lines(read_dataset(spark, folder, EXPORT_LINES))
        return cls.from_lines(text.read_lines(spark, folder, CSV_SUFFIX))

    def materialized(self) -> CsvFiles:
        """Return a copy with `lines` materialized to avoid reparsing on every pass."""
        return CsvFiles(self.headers, materialize(self.lines))

    @property
    def records(self) -> DataFrame:
        return self.lines.filter("cells is not null")

    @property
    def columns(self) -> DataFrame:
        """One row per column of each file, with its 1-based `position` and `column_name`."""
        exploded_df = self.headers.select("*", F.posexplode_outer("names"))
        return exploded_df.selectExpr(
            "file_name",
            "pos + 1 as position",
            "col as column_name",
            BUCKET_RANGE_COLUMN,
        )

    @property
    def cells(self) -> DataFrame:
        """One row per `cell` of each record."""
        exploded_df = self.records.select(
            "file_name", "line_no", F.posexplode_outer("cells")
        )
        return exploded_df.selectExpr(
            "file_name", "pos + 1 as position", "line_no", "col as cell"
        )

    def cells_of(self, columns_df: DataFrame) -> DataFrame:
        """Join a subset of `columns` to the records of the same file, adding each record's `line_no` and `cell`."""
        joined_df = join_by_block(
            self.records.drop("line", "n_cols"), columns_df, ["file_name"]
        )
        return joined_df.withColumn("cell", F.expr("cells[position - 1]")).drop(
            BLOCK_COLUMN, "cells"
        )
