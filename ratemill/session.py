"""Spark session setup and tuning for these jobs. None of the settings affect results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    # One series or file can hold a third of a table, so splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rates and their text compress about 10x, so on-disk size understates processing cost and memory use.
    "spark.sql.sources.fileCompressionFactor": "10",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # By default, runtime Bloom filters are small and built only from join sides that could be broadcast anyway.
    "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "256g",
    "spark.sql.optimizer.runtime.bloomFilter.expectedNumItems": "4000000",
    "spark.sql.optimizer.runtime.bloomFilter.numBits": str(1 << 26),
    # Listing a table's partitions on the driver is faster than launching a job to do it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Jobs run the same plans repeatedly, and the default codegen cache is too small to hold their compiled code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a class loader per session, every streaming query would recompile that code.
    "spark.sql.artifact.isolation.enabled": "false",
    # A task holds several off-heap copies of its Arrow batch, and the default allows 64 MB for each.
    BATCH_SETTING: str(BATCH_BYTES),
    # Capturing Python call sites triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_settings_lock = Lock()
_values_by_block: dict[tuple[str, str], dict[object, str | None]] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit `master` under spark-submit, which sets it."""
    builder = SparkSession.builder.appName("ratemill").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same settings and its own temporary views."""
    new_session = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if new_session.conf.isModifiable(name):
            new_session.conf.set(name, value)
    return new_session


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. Streaming queries started inside the block keep the overrides.

    Blocks may overlap across threads; a setting's original value is restored when the last one exits.
    """
    block_token = object()
    session_id = spark._jsparkSession.sessionUUID()
    with _settings_lock:
        for name, value in settings.items():
            _values_by_block.setdefault(
                (session_id, name), {None: spark.conf.get(name, None)}
            )[block_token] = value
            spark.conf.set(name, value)
    try:
        yield
    finally:
        with _settings_lock:
            for name in settings:
                block_values = _values_by_block[session_id, name]
                del block_values[block_token]
                *earlier_values, value = block_values.values()
                if not earlier_values:
                    del _values_by_block[session_id, name]
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
