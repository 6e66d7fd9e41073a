"""Helpers for running streaming queries whose micro-batches update a warehouse."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratemill.schemas import TableSpec
from ratemill.session import changed_settings
from ratemill.sources import files
from ratemill.sources.discovery import file_stream, trigger
from ratemill.sources.scratch import scratch_scope
from ratemill.sources.tasks import limit_task_size
from ratemill.sources.warehouse import Warehouse

ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Disable preallocation, which reserves megabytes of disk per state partition regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of input rows. `name` is stable across replays and unique across streams."""

    rows: DataFrame
    number: int
    name: str


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Stream Parquet files recursively from `path`, which need not exist yet.

    Set `in_order` if files appear in write order, so the stream only has to keep a week of file names in memory.
    """
    reader = spark.readStream if in_order else file_stream(spark)
    reader = reader.schema(spec.columns).option("recursiveFileLookup", True)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(files.to_stream_glob(path))


def get_stream_folder(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/_streams/{name}"


def start_stream(
    warehouse: Warehouse,
    name: str,
    arrivals: DataFrame,
    apply: Callable[[MicroBatch], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that calls `apply` on each micro-batch, resuming from the warehouse checkpoint for `name`.

    The stream stops once it has caught up, unless `every` sets a trigger interval such as "5 minutes".
    """
    checkpoint_path = get_stream_folder(warehouse, name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = files.read_json(warehouse.spark, f"{checkpoint_path}/metadata")[
            "id"
        ]
        with scratch_scope():
            apply(MicroBatch(batch_df, batch_id, f"{stream_id}-{batch_id}"))

    writer = (
        arrivals.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger(every))
    )
    with changed_settings(warehouse.spark, ROCKSDB_STATE_CONF), limit_task_size(
        warehouse.spark
    ):
        return writer.start(checkpointLocation=checkpoint_path)


class StreamChain:
    """A sequence of streams, each reading the previous one's output, that is awaited and stopped as a single query.

    If `every` sets a trigger interval, the streams run concurrently. Otherwise each catches up before the next starts.
    """

    def __init__(
        self, query_factories: Sequence[Callable[[], StreamingQuery]], every: str | None
    ):
        self.queries: list[StreamingQuery] = []
        try:
            for start_query in query_factories:
                if self.queries and not every:
                    self.queries.pop().awaitTermination()
                self.queries.append(start_query())
        except BaseException:
            self.stop()
            raise

    def processAllAvailable(self) -> None:
        """Block until every stream has processed all available input."""
        for query in self.queries:
            query.processAllAvailable()

    def awaitTermination(self) -> None:
        """Block until any stream terminates or fails, then stop the others."""
        try:
            while not any(query.awaitTermination(1) for query in self.queries):
                continue
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()
