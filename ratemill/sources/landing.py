"""Read and compact the landing folder: downloaded rate files, the series catalog and the currency codelist.

Raw rate files land in the folder's root. Compaction appends them to two Parquet datasets there, one of files and one
of lines, after which the raw files are never read again and may be archived. The checkpoint in `_discovery/` tracks
the files already seen. Lookup data is read from raw files in `catalog/` and `codelist/`, unless the folder also has
it as datasets.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratemill.functions.dates import timestamp_to_date, parse_iso_date
from ratemill.functions.series_keys import DAILY_SPOT_KEY_TEMPLATE
from ratemill.operators.ids import get_max_id, number_rows
from ratemill.operators.relational import (
    last_per_group,
    create_literal_df,
    salted_join,
    union_all,
)
from ratemill.schemas import (
    CATALOG_LINES,
    CODELIST_DOCS,
    LANDING_FILES,
    LANDING_LINES,
    LANDING_RECEIPTS,
    TableSpec,
)
from ratemill.sources import discovery, text
from ratemill.sources.datasets import dataset_path, has_dataset, read_dataset
from ratemill.sources.files import has_file_with_suffix
from ratemill.sources.scratch import materialize, materialize_with_metrics

RATE_FILE_SUFFIX = ".csv"
CATALOG_FOLDER = "catalog"
CODELIST_FOLDER = "codelist"
FILE_ORDER = ["file_date", "file_id"]

_LINE_BLOCK_EXPR = "line_no div 16384"


@dataclass(frozen=True)
class Landing:
    """Landed rate files: `files` has one row per file, with its `file_date`, and `lines` has one row per line.

    With `empty_as_zero`, jobs load an empty rate as 0 instead of null.
    """

    files: DataFrame
    lines: DataFrame
    empty_as_zero: bool = False

    def only(self, files_df: DataFrame) -> Landing:
        """Filter to the given files, so that lines from other files are never parsed."""
        files_df, id_bounds = materialize_with_metrics(
            files_df, "min(file_id) as lowest", "max(file_id) as highest"
        )
        # IDs increase in arrival order, so a range filter lets the scan skip most of the historical data.
        in_range = F.col("file_id").between(id_bounds["lowest"], id_bounds["highest"])
        lines_df = join_files_salted(
            self.lines.filter(in_range), files_df.select("file_id"), how="left_semi"
        )
        return replace(self, files=files_df, lines=lines_df)


def join_files_salted(
    lines_df: DataFrame,
    files_df: DataFrame,
    join_key: str = "file_id",
    how: str = "inner",
) -> DataFrame:
    """Join numbered lines to their files, salting by line block to avoid skew from very large files."""
    return salted_join(lines_df, files_df, [join_key], [F.expr(_LINE_BLOCK_EXPR)], how)


def with_file_date(files_df: DataFrame) -> DataFrame:
    """Add `file_date`, which orders a series' files: the file name's ddMMyyyy suffix, or else the landing date."""
    date_suffix = F.regexp_extract("file_name", r"([0-9]{8})\.csv\z", 1)
    date_from_name = parse_iso_date(
        F.regexp_replace(date_suffix, "(..)(..)(....)", "$3-$2-$1")
    )
    return files_df.withColumn(
        "file_date", F.coalesce(date_from_name, timestamp_to_date("landed_at"))
    )


def read_landing(
    spark: SparkSession,
    folder: str,
    series: DataFrame | None = None,
    empty_as_zero: bool = False,
) -> Landing:
    """Read the folder's rate files, both compacted and uncompacted.

    An uncompacted file's series and period come from its download receipt. A manually added file defaults to the
    configured `series` for the currency in its name, falling back to that currency's daily spot series.
    """
    files_df = _read_dataset_or_empty(spark, folder, LANDING_FILES)
    lines_df = _read_dataset_or_empty(spark, folder, LANDING_LINES)
    if has_file_with_suffix(spark, folder, RATE_FILE_SUFFIX):
        uncompacted_df = _find_uncompacted_files(
            discovery.list_files(spark, folder, RATE_FILE_SUFFIX), folder, series
        )
        files_df = union_all([files_df, uncompacted_df])
        lines_df = union_all(
            [
                lines_df,
                _select_file_lines(
                    _read_lines_since(uncompacted_df, folder), uncompacted_df
                ),
            ]
        )
    return Landing(with_file_date(files_df), lines_df, empty_as_zero)


def compact_and_read_landing(
    spark: SparkSession,
    folder: str,
    series: DataFrame | None = None,
    empty_as_zero: bool = False,
) -> Landing:
    """Compact new rate files, then read the folder's datasets. Nothing is written if there are no raw rate files."""
    if has_file_with_suffix(spark, folder, RATE_FILE_SUFFIX):
        start_packing(spark, folder, lambda: series).awaitTermination()
    files_df = _read_dataset_or_empty(spark, folder, LANDING_FILES)
    lines_df = _read_dataset_or_empty(spark, folder, LANDING_LINES)
    return Landing(with_file_date(files_df), lines_df, empty_as_zero)


def compact_new_files(
    spark: SparkSession, folder: str, series: DataFrame | None = None
) -> int:
    """Append new or replaced rate files to the folder's datasets, and return the number of files appended."""
    initial_count = _read_dataset_or_empty(spark, folder, LANDING_FILES).count()
    start_packing(spark, folder, lambda: series).awaitTermination()
    return _read_dataset_or_empty(spark, folder, LANDING_FILES).count() - initial_count


def start_packing(
    spark: SparkSession,
    folder: str,
    series: Callable[[], DataFrame | None],
    every: str | None = None,
) -> StreamingQuery:
    """Compact rate files as they land, resuming from the folder's checkpoint. `series` returns the configured series.

    The stream tracks files by name, so it misses in-place changes. The latest file of each series may have been
    re-downloaded or manually corrected, so those files are rechecked once at startup.
    """
    if has_dataset(spark, folder, LANDING_FILES):
        compacted_df = with_file_date(read_dataset(spark, folder, LANDING_FILES))
        latest_files_df = discovery.look_up_files(
            last_per_group(compacted_df, ["series_key"], FILE_ORDER), folder
        )
        _compact(
            _find_uncompacted_files(latest_files_df, folder, series()),
            lambda files_df: _read_lines_since(files_df, folder),
            folder,
        )

    def compact_batch(discovered_df: DataFrame, lines_df: DataFrame) -> None:
        _compact(
            _find_uncompacted_files(discovered_df, folder, series()),
            lambda _: text.number_lines(lines_df),
            folder,
        )

    return discovery.watch_files(
        spark, folder, RATE_FILE_SUFFIX, f"{folder}/_discovery", compact_batch, every
    )


def _compact(
    files_df: DataFrame, read_lines: Callable[[DataFrame], DataFrame], folder: str
) -> None:
    """Append lines before their file rows, so that a stream over the files dataset only sees fully written files."""
    if not files_df.isEmpty():
        _select_file_lines(read_lines(files_df), files_df).write.mode("append").parquet(
            dataset_path(folder, LANDING_LINES)
        )
        files_df.write.mode("append").parquet(dataset_path(folder, LANDING_FILES))


def _find_uncompacted_files(
    discovered_df: DataFrame, folder: str, series: DataFrame | None
) -> DataFrame:
    """Return the discovered files that are not yet compacted, with new file IDs and their series keys."""
    spark = discovered_df.sparkSession
    compacted_df = _read_dataset_or_empty(spark, folder, LANDING_FILES)
    files_df = discovered_df.withColumnRenamed("modified_at", "landed_at").join(
        compacted_df, ["file_name", "landed_at"], "left_anti"
    )
    max_file_id = get_max_id(compacted_df, "file_id")
    # An interrupted compaction may have left orphaned lines, whose file IDs must not be reused.
    orphaned_lines_df = _read_dataset_or_empty(spark, folder, LANDING_LINES).filter(
        F.col("file_id") > max_file_id
    )
    files_df = number_rows(
        files_df,
        "file_id",
        ["landed_at", "file_name"],
        max(max_file_id, get_max_id(orphaned_lines_df, "file_id")),
    )

    files_df = files_df.withColumn(
        "currency", F.regexp_extract("file_name", r"\Adata_(.*)_to_eur_", 1)
    )
    fallback_key = F.format_string(DAILY_SPOT_KEY_TEMPLATE, "currency")
    if series is not None:
        files_df = files_df.join(
            series.selectExpr("currency", "series_key as configured_key"),
            "currency",
            "left",
        )
        fallback_key = F.coalesce("configured_key", fallback_key)
    receipts_df = last_per_group(
        _read_dataset_or_empty(spark, folder, LANDING_RECEIPTS),
        ["file_name"],
        ["fetched_at"],
    )
    files_df = files_df.join(receipts_df, "file_name", "left").withColumn(
        "series_key", F.coalesce("series_key", fallback_key)
    )
    return materialize(files_df.select(*LANDING_FILES.names))


def _read_lines_since(files_df: DataFrame, folder: str) -> DataFrame:
    """Read the lines of the folder's rate files modified at or after the earliest `landed_at` in `files_df`."""
    return text.read_lines(
        files_df.sparkSession,
        folder,
        RATE_FILE_SUFFIX,
        files_df.agg(F.min("landed_at")).first()[0],
    )


def _select_file_lines(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    return join_files_salted(lines_df, files_df, "file_name").select(
        *LANDING_LINES.names
    )


def _read_dataset_or_empty(
    spark: SparkSession, folder: str, spec: TableSpec
) -> DataFrame:
    if has_dataset(spark, folder, spec):
        return read_dataset(spark, folder, spec)
    return create_literal_df(spark, [], spec.columns).limit(0)


def read_catalog_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of the folder's catalog files. Raw files are assigned IDs in file name order."""
    if has_dataset(spark, folder, CATALOG_LINES):
        return read_dataset(spark, folder, CATALOG_LINES)
    lines_df = text.read_lines(spark, f"{folder}/{CATALOG_FOLDER}", ".csv")
    return _assign_file_ids_by_name(lines_df, "catalog_id").select(*CATALOG_LINES.names)


def read_codelist_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the folder's codelist documents. Raw files are assigned IDs in file name order."""
    if has_dataset(spark, folder, CODELIST_DOCS):
        return read_dataset(spark, folder, CODELIST_DOCS)
    documents_df = text.read_documents(spark, f"{folder}/{CODELIST_FOLDER}", ".xml")
    return _assign_file_ids_by_name(
        documents_df.withColumn("line_no", F.lit(1)), "codelist_id"
    ).select(*CODELIST_DOCS.names)


def _assign_file_ids_by_name(df: DataFrame, id_column: str) -> DataFrame:
    file_ids_df = number_rows(
        df.select("file_name").distinct(), id_column, ["file_name"]
    )
    return join_files_salted(df, file_ids_df, "file_name")
