from datetime import date, datetime

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from ratemill import Run, Warehouse, build_session

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        # Allow two attempts per task so that tests can exercise task retries.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            # DST used to skip midnight in this zone, which exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of a test."""
    original_conf = {}

    def set_conf(options: dict[str, str]) -> None:
        for name, value in options.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_blocks(settings):
    """Disable AQE partition coalescing so that groups span multiple blocks even in small shuffles."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def executed(settings, monkeypatch):
    """Capture the physical plans of a test's writes and collects, with automatic broadcast joins disabled."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )
    plans = []

    def patch_action(cls: type, method_name: str) -> None:
        action = getattr(cls, method_name)

        def wrapper(target, *args, **kwargs):
            plans.append(
                vars(target)
                .get("_df", target)
                ._jdf.queryExecution()
                .executedPlan()
                .toString()
            )
            return action(target, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    for cls, method_name in (
        (DataFrameWriter, "parquet"),
        (DataFrameWriter, "saveAsTable"),
        (DataFrame, "collect"),
    ):
        patch_action(cls, method_name)
    return plans


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def run():
    return Run(date(2026, 2, 28), datetime(2026, 2, 28, 18), "etl")
