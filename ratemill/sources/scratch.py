"""Materialize intermediate results on shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ratemill.sources.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_folders: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def get_scratch_root(spark: SparkSession) -> str:
    """Return the cluster's checkpoint directory. Only a local session may fall back to the system temp directory."""
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder, deleted when the enclosing `scratch_scope` exits or else on application exit."""
    folder = TemporaryFolder(spark, get_scratch_root(spark))
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up scratch folders created inside the block, so that they don't accumulate in long-running applications."""
    created_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to a new `path`, by default in a scratch folder.

    Unlike a checkpoint, a Parquet copy gives downstream steps column pruning and accurate sizes for join planning.
    """
    path = path or f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *metric_exprs: str, path: str | None = None
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute the given named SQL aggregates in the same pass."""
    observation = Observation()
    return (
        materialize(df.observe(observation, *map(F.expr, metric_exprs)), path),
        observation.get,
    )
