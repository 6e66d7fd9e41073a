"""Chained streams that ingest rate files as they land.

The first stream validates each announced file and emits the valid files of active series. The second tracks the latest
such file per series in Spark's state store, and loads a file only when it becomes the latest. For raw downloads, an
upstream stream first packs the files into the landing datasets, which serves as their announcement.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratemill.context import Run
from ratemill.operators.business_rates import CURRENT_RATE_COLUMNS
from ratemill.operators.ids import assign_ids
from ratemill.operators.landed_files import filter_to_active_series
from ratemill.operators.relational import create_literal_df
from ratemill.plans.daily import sync_business
from ratemill.plans.journal import report
from ratemill.plans.publishing import PUBLISHED
from ratemill.plans.reloads import (
    get_former_series_days,
    empty_rate_columns,
    replace_series,
    quarantine_invalid_files,
)
from ratemill.plans.writing import run_concurrently
from ratemill.schemas import (
    CURRENCIES,
    LANDING_FILES,
    LANDING_LINES,
    OBSERVATIONS,
    RATE_HISTORY,
    RATE_SERIES,
    TableSpec,
)
from ratemill.sources.datasets import dataset_path, read_dataset
from ratemill.sources.feed import validate_lines, parse_validated_lines
from ratemill.sources.files import exists, written_whole
from ratemill.sources.landing import Landing, start_packing, with_file_date
from ratemill.sources.tasks import estimate_memory_bytes, limit_task_size
from ratemill.sources.warehouse import Warehouse
from ratemill.streaming.runner import (
    MicroBatch,
    StreamChain,
    read_parquet_stream,
    start_stream,
    get_stream_folder,
)

VALID_FILES = TableSpec(
    "sound_files", "series_key string, file_date date, file_id bigint, judged_in bigint"
)
PUBLISH_LOG = TableSpec(
    "publish_log",
    "batch_id bigint, watermark date, outcome string, anomaly_count bigint, rows_updated bigint",
    bucketed_by="batch_id",
)


def stream_ingest(
    warehouse: Warehouse,
    announcements: DataFrame,
    landing_folder: str,
    every: str | None = None,
    empty_as_zero: bool = False,
) -> StreamChain:
    """Reload each active series from its latest valid file, reading the lines from the packed landing dataset."""
    return StreamChain(
        _FileIngestor(warehouse, landing_folder, every, empty_as_zero).streams(
            announcements
        ),
        every,
    )


def stream_publish_rates(
    warehouse: Warehouse,
    announcements: DataFrame,
    landing_folder: str,
    clock: Callable[[], Run] = Run,
    every: str | None = None,
) -> StreamChain:
    """Load each batch of files, then run the business job and record its result in the publish log.

    `clock` supplies the date, time and user for each batch.
    """
    return StreamChain(
        _FileIngestor(warehouse, landing_folder, every, publish_at=clock).streams(
            announcements
        ),
        every,
    )


def stream_downloads(
    warehouse: Warehouse,
    landing_folder: str,
    publish_clock: Callable[[], Run] | None = None,
    every: str | None = None,
    empty_as_zero: bool = False,
) -> StreamChain:
    """Pack and load raw files from the landing folder. If `publish_clock` is given, publish after each batch."""
    spark = warehouse.spark
    start_packing_stream = partial(
        start_packing, spark, landing_folder, lambda: warehouse.read(RATE_SERIES), every
    )
    files_df = read_parquet_stream(
        spark, dataset_path(landing_folder, LANDING_FILES), LANDING_FILES, in_order=True
    )
    return StreamChain(
        [
            start_packing_stream,
            *_FileIngestor(
                warehouse, landing_folder, every, empty_as_zero, publish_clock
            ).streams(files_df),
        ],
        every,
    )


@dataclass(frozen=True)
class _FileIngestor:
    warehouse: Warehouse
    landing_folder: str
    every: str | None
    empty_as_zero: bool = False
    publish_at: Callable[[], Run] | None = None

    def streams(self, announcements: DataFrame) -> list[Callable[[], StreamingQuery]]:
        valid_files_path = get_stream_folder(self.warehouse, VALID_FILES.name)
        valid_df = read_parquet_stream(
            self.warehouse.spark, valid_files_path, VALID_FILES, in_order=True
        )
        # Negate the batch id so that a duplicate announcement of a file ranks below the first one.
        candidates_df = valid_df.selectExpr(
            "series_key", "struct(file_date, file_id, -judged_in as seniority) as file"
        )
        latest_df = candidates_df.groupBy("series_key").agg(
            F.max("file").alias("file"), F.lit(True).alias("is_newest")
        )
        combined_df = latest_df.unionByName(
            candidates_df.withColumn("is_newest", F.lit(False))
        )
        return [
            partial(
                start_stream,
                self.warehouse,
                "judge_files",
                announcements,
                self._judge,
                self.every,
            ),
            partial(
                start_stream,
                self.warehouse,
                "load_files",
                combined_df,
                self._load,
                self.every,
            ),
        ]

    def _judge(self, batch: MicroBatch) -> None:
        spark = self.warehouse.spark
        output_path = (
            f"{get_stream_folder(self.warehouse, VALID_FILES.name)}/{batch.name}"
        )
        if exists(spark, output_path):
            return
        landing, former_series_days = run_concurrently(
            spark,
            lambda: self._landed(with_file_date(batch.rows).distinct()),
            lambda: get_former_series_days(self.warehouse),
        )
        valid_df, valid_count, rejected_count = quarantine_invalid_files(
            self.warehouse,
            landing.files,
            validate_lines(landing.lines),
            former_series_days,
            landing.lines.count(),
        )
        active_df = filter_to_active_series(valid_df, self.warehouse.read(RATE_SERIES))
        with written_whole(spark, output_path) as temp_path:
            active_df.selectExpr(
                *VALID_FILES.names[:-1], f"{batch.number}L as judged_in"
            ).write.parquet(temp_path)
        report(
            "judge_files",
            "JUDGED",
            files_sound=valid_count,
            files_rejected=rejected_count,
        )

    def _load(self, batch: MicroBatch) -> None:
        # Load a file only if it is both a candidate in this batch and the latest in the state store. Reading the
        # batch also updates that state, so a replayed batch must be read too.
        flagged_df = batch.rows.groupBy("series_key", "file").agg(
            F.expr("min(is_newest) <> max(is_newest) as wins")
        )
        to_load = self._landed(
            flagged_df.filter("wins").select("series_key", "file.file_id")
        )
        table = self.warehouse.table(OBSERVATIONS)
        if table.pointer().label != batch.name and (
            series_replaced := to_load.files.count()
        ):
            data_lines_df = to_load.lines.filter("line_no > 1").withColumnRenamed(
                "file_id", "source_file_id"
            )
            with_ids_df = assign_ids(
                data_lines_df,
                "rate_daily_id",
                ["source_file_id", "line_no"],
                table.last_id(),
            )
            observations_df = parse_validated_lines(with_ids_df).withColumns(
                empty_rate_columns(self.empty_as_zero)
            )
            with limit_task_size(
                observations_df.sparkSession,
                data_lines_df.agg(estimate_memory_bytes(data_lines_df)).first()[0],
            ):
                replace_series(
                    self.warehouse, to_load.files, observations_df, label=batch.name
                )
            report("load_files", "LOADED", series_replaced=series_replaced)
        if self.publish_at:
            results = sync_business(
                self.warehouse, replace(self.publish_at(), run_id=batch.name)
            )
            log_entry = {
                "batch_id": batch.number,
                "watermark": results["watermark"],
                **results["publish"],
            }
            log_df = create_literal_df(
                self.warehouse.spark, [log_entry], PUBLISH_LOG.columns
            )
            self.warehouse.stage(PUBLISH_LOG, log_df).upsert("batch_id")

    def _landed(self, files_df: DataFrame) -> Landing:
        return Landing(
            files_df,
            read_dataset(self.warehouse.spark, self.landing_folder, LANDING_LINES),
        ).only(files_df)


def get_publishing_status(warehouse: Warehouse) -> DataFrame:
    """Return each currency's published rates and history statistics, with a summary of the batches' audit results."""
    history_stats_df = (
        warehouse.read(RATE_HISTORY)
        .groupBy("currency_id")
        .agg(
            F.count("*").alias("history_rows"),
            F.count("run_id").alias("history_rows_written"),
            F.max("valid_from").alias("last_valid_from"),
        )
    )
    audit_summary_df = warehouse.read(PUBLISH_LOG).selectExpr(
        f"""struct(count(*) as batches, count_if(outcome = '{PUBLISHED}') as batches_published,
                   max_by(watermark, batch_id) as watermark, max_by(anomaly_count, batch_id) as anomalies_left)"""
    )
    return (
        warehouse.read(CURRENCIES)
        .join(history_stats_df, "currency_id", "left")
        .fillna(0, ["history_rows", "history_rows_written"])
        .withColumn("gate", audit_summary_df.scalar())
        .select(
            "currency_id",
            "currency",
            *CURRENT_RATE_COLUMNS,
            "updated_at",
            *history_stats_df.columns[1:],
            "gate.*",
        )
    )
