"""Record-level profiling of CSV files: duplicates, sizes and previews."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemill.operators.blocks import BLOCK_COLUMN, BlockedWindow
from ratemill.operators.relational import (
    build_bloom_predicate,
    top_n_per_group,
    union_all,
)
from ratemill.profiling.csv_files import CsvFiles
from ratemill.sources.scratch import materialize, materialize_with_metrics

BYTES_PER_MIB = 1024 * 1024


def repeats(records: DataFrame) -> DataFrame:
    """Return records that duplicate an earlier record in the same file, with the original's line as `first_line_no`."""
    record_window = Window.partitionBy("file_name", "cells")
    duplicate_groups_df = (
        records.groupBy("file_name", BLOCK_COLUMN, "cells")
        .agg(
            F.min("line_no").alias("first_in_block"),
            F.max("line_no").alias("last_in_block"),
        )
        .withColumn("first_line_no", F.min("first_in_block").over(record_window))
        .filter("last_in_block > first_line_no")
    )
    return records.join(
        materialize(duplicate_groups_df), ["file_name", BLOCK_COLUMN, "cells"]
    ).filter("line_no > first_line_no")


def flag_duplicates(records: DataFrame) -> DataFrame:
    """Add an `is_duplicate` flag that is true for every occurrence of a record after the first in its file.

    Only hashes are aggregated at first. A Bloom filter of the repeated hashes then rules out unique records at scan
    time, so only the remaining candidates are shuffled and compared cell by cell.
    """
    hashed_df = materialize(
        records.withColumn("_digest", F.xxhash64("file_name", "cells"))
    )
    dup_hashes_df, metrics = materialize_with_metrics(
        hashed_df.groupBy("_digest").count().filter("count > 1"), "count(*) as n"
    )
    is_candidate = build_bloom_predicate(dup_hashes_df, ["_digest"], metrics["n"])
    candidates_df = hashed_df.filter(is_candidate)
    duplicates_df = repeats(candidates_df).selectExpr(
        "file_name", "line_no", "true as is_duplicate"
    )
    flagged_df = union_all(
        [
            hashed_df.filter(~is_candidate),
            candidates_df.join(duplicates_df, ["file_name", "line_no"], "left"),
        ]
    )
    return flagged_df.drop("_digest").fillna({"is_duplicate": False})


def find_duplicate_records(files: CsvFiles) -> DataFrame:
    """Return each duplicate record with its `occurrence` number, starting at 2 for the first duplicate."""
    duplicates_df = materialize(
        repeats(files.records).select(
            "file_name", "line_no", "first_line_no", BLOCK_COLUMN
        )
    )
    return (
        BlockedWindow(duplicates_df, ["file_name", "first_line_no"], ["line_no"])
        .with_sum_before("earlier", F.lit(1))
        .selectExpr(
            "file_name", "line_no", "first_line_no", "earlier + 2 as occurrence"
        )
    )


def file_overview(files: CsvFiles) -> DataFrame:
    """Summarize each file's dimensions, skipped lines, duplicates and size, counting one byte per line ending."""
    return (
        files.lines.groupBy("file_name", "n_cols", "cells")
        .agg(
            F.expr("count_if(line_no > 1) as copies"),
            F.expr("sum(octet_length(line) + 1) as bytes"),
        )
        .groupBy("file_name", "n_cols")
        .agg(
            F.expr("sum(if(cells is null, 0, copies)) as n_rows"),
            F.expr("sum(if(cells is null, copies, 0)) as n_skipped"),
            F.expr("sum(if(cells is null, 0, copies - 1)) as n_duplicates"),
            F.expr("bool_or(cells is not null and copies > 1) as has_duplicates"),
            F.expr(f"sum(bytes) / {BYTES_PER_MIB} as size_mib"),
        )
    )


def preview_records(files: CsvFiles, count: int = 10) -> DataFrame:
    """Return each file's first `count` records (section `head`) and first `count` duplicates (section `duplicates`)."""
    # Only a record's first `count + 1` occurrences can appear in the preview, so drop the rest before the shuffle.
    first_occurrences_df = top_n_per_group(
        files.records, ["file_name", "cells"], ["line_no"], count + 1
    )
    sections = {
        "head": files.records,
        "duplicates": first_occurrences_df.filter("place > 1"),
    }
    return union_all(
        top_n_per_group(records, ["file_name"], ["line_no"], count).select(
            "file_name", F.lit(section).alias("section"), "place", "line_no", "line"
        )
        for section, records in sections.items()
    )
