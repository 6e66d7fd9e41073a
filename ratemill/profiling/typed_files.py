"""Casting of CSV files with unknown schemas to their inferred types."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.functions.dates import parse_flexible_timestamp
from ratemill.operators.blocks import BLOCK_COLUMN, BUCKET_RANGE_COLUMN, join_by_block
from ratemill.profiling.column_types import detect_datetimes
from ratemill.profiling.csv_files import CsvFiles
from ratemill.profiling.records import flag_duplicates

_SCHEMA_COLUMNS = ["position", "column_name", "column_type"]
_SPARK_TYPES = {
    "boolean": "boolean",
    "number": "double",
    "date": "date",
    "timestamp": None,
    "text": "string",
}


def _cast_cell(cell: Column, column_type: str) -> Column:
    return (
        parse_flexible_timestamp(cell)
        if column_type == "timestamp"
        else cell.cast(_SPARK_TYPES[column_type])
    )


def cast_cells(files: CsvFiles) -> DataFrame:
    """Cast each cell into the value column for its type. `is_duplicate` flags records that are duplicates after casting."""
    schema_agg = F.sort_array(F.collect_list(F.struct(*_SCHEMA_COLUMNS))).alias(
        "layout"
    )
    schemas_df = (
        detect_datetimes(files)
        .groupBy("file_name", BUCKET_RANGE_COLUMN)
        .agg(schema_agg)
    )

    def build_typed_cell(column: Column, cell: Column) -> Column:
        values = {
            f"{dtype}_value": F.when(
                column["column_type"] == dtype, _cast_cell(cell, dtype)
            )
            for dtype in _SPARK_TYPES
        }
        fields = {name: column[name] for name in _SCHEMA_COLUMNS} | values
        return F.struct(*(field.alias(name) for name, field in fields.items()))

    records_df = join_by_block(files.records, schemas_df, ["file_name"])
    typed_cells = F.zip_with("layout", "cells", build_typed_cell).alias("cells")
    flagged_df = flag_duplicates(
        records_df.select("file_name", "line_no", BLOCK_COLUMN, typed_cells)
    )
    return flagged_df.select("file_name", "line_no", F.inline("cells"), "is_duplicate")


def typed_records(files: CsvFiles, file_name: str) -> DataFrame:
    """Return one file as a typed DataFrame. Duplicate column names are suffixed with their position."""
    file = CsvFiles(
        *(
            df.filter(F.col("file_name") == file_name)
            for df in (files.headers, files.lines)
        )
    )
    columns = sorted(detect_datetimes(file).select(*_SCHEMA_COLUMNS).collect())
    if not columns:
        raise FileNotFoundError(f"{file_name} is not among the CSV files")
    name_counts = Counter(name.lower() for _, name, _ in columns)
    return file.records.select(
        *(
            _cast_cell(F.col("cells")[pos - 1], dtype).alias(
                name if name_counts[name.lower()] == 1 else f"{name}_{pos}"
            )
            for pos, name, dtype in columns
        )
    )


def typed_duplicates(files: CsvFiles, file_name: str) -> DataFrame:
    """Return the duplicate rows of `typed_records`, excluding the first occurrence of each."""
    typed_df = typed_records(files, file_name)
    return typed_df.exceptAll(typed_df.distinct())
