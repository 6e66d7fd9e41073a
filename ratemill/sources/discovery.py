"""Discover text files in a landing folder using a file stream whose checkpoint tracks the files already seen.

Scans skip empty files, but the stream's file source log records them, so file listings are read from that log.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from ratemill.operators.relational import create_literal_df
from ratemill.sources import files
from ratemill.sources.scratch import create_scratch_folder, scratch_scope
from ratemill.sources.text import decode_file_name_sql, with_split_metadata
from ratemill.sources.transfer import resolve_filesystem

_LOG_ENTRY_SCHEMA = "path string, timestamp bigint, batchId bigint"
_MODIFIED_AT_EXPR = (
    "timestamp_ntz'1970-01-01' + timestamp * interval '0.001' second as modified_at"
)


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that accepts files of any age. The one-week default would skip late-arriving files."""
    return spark.readStream.option("maxFileAge", "36500d")


def trigger(every: str | None) -> dict[str, str | bool]:
    """Return trigger options: `processingTime` if `every` is an interval such as "5 minutes", else `availableNow`."""
    return {"processingTime": every} if every else {"availableNow": True}


def watch_files(
    spark: SparkSession,
    folder: str,
    suffix: str,
    checkpoint_path: str,
    batch_handler: Callable[[DataFrame, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that calls `batch_handler` with the new files of each micro-batch and their lines.

    A file is new if its name is not yet in the checkpoint. The files DataFrame has `file_name` and `modified_at`
    (UTC), and the lines DataFrame can be passed to `number_lines`.
    """

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(
                _read_file_source_log(spark, checkpoint_path, batch_id), lines_df
            )

    lines_df = with_split_metadata(
        file_stream(spark).text(folder, pathGlobFilter=f"*{suffix}")
    )
    return (
        lines_df.writeStream.foreachBatch(process_batch)
        .trigger(**trigger(every))
        .start(checkpointLocation=checkpoint_path)
    )


def list_files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Return `file_name` and `modified_at` (UTC) of all matching files, including empty ones, without opening them."""
    checkpoint_path = create_scratch_folder(spark)
    watch_files(
        spark, folder, suffix, checkpoint_path, lambda *_: None
    ).awaitTermination()
    return _read_file_source_log(spark, checkpoint_path, 0)


def look_up_files(file_names_df: DataFrame, folder: str) -> DataFrame:
    """Look up files by name on the executors, returning `file_name` and `modified_at` (UTC) of those in `folder`."""
    folder_uri = files.as_uri(file_names_df.sparkSession, folder)

    def look_up_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = resolve_filesystem(folder_uri)
        for batch in batches:
            file_infos = filesystem.get_file_info(
                [f"{path}/{name}" for name in batch["file_name"].to_pylist()]
            )
            if existing_files := [info for info in file_infos if info.is_file]:
                mtimes_ms = [info.mtime_ns // 1_000_000 for info in existing_files]
                yield pa.record_batch(
                    {
                        "file_name": [info.base_name for info in existing_files],
                        "timestamp": mtimes_ms,
                    }
                )

    existing_df = (
        file_names_df.select("file_name")
        .distinct()
        .mapInArrow(look_up_batches, "file_name string, timestamp bigint")
    )
    return existing_df.selectExpr("file_name", _MODIFIED_AT_EXPR)


def _read_file_source_log(
    spark: SparkSession, checkpoint_path: str, batch_id: int
) -> DataFrame:
    # Spark periodically compacts the log, in which case a batch's file also contains all earlier entries.
    log_paths = (
        f"{checkpoint_path}/sources/0/{batch_id}{suffix}" for suffix in ("", ".compact")
    )
    log_globs = [
        files.as_glob(log_path)
        for log_path in log_paths
        if files.exists(spark, log_path)
    ]
    entries_df = (
        spark.read.schema(_LOG_ENTRY_SCHEMA).json(log_globs)
        if log_globs
        else create_literal_df(spark, [], _LOG_ENTRY_SCHEMA)
    )
    return entries_df.filter(f"batchId = {batch_id}").selectExpr(
        decode_file_name_sql("substring_index(path, '/', -1)"), _MODIFIED_AT_EXPR
    )
