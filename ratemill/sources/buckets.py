"""Bucketed Parquet directories, which Spark can join and aggregate on the bucket column without a shuffle.

Spark reads bucketing metadata only from its catalog, so a directory is registered as an external table while it is
written or read. Dropping the external table never affects its data files.
"""

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ratemill.session import changed_settings
from ratemill.sources.files import qualify_path

# Spark's default limit.
MAX_BUCKETS = 100_000
# By default, a join uses bucketing only if the bucket column is the sole join key.
BUCKETED_JOIN_SETTINGS = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


@dataclass(frozen=True)
class BucketSpec:
    """A layout that distributes rows into `count` buckets by Spark's built-in hash of `column`."""

    column: str
    count: int

    @property
    def number(self) -> str:
        """The SQL expression for a row's bucket ID."""
        return f"pmod(hash({self.column}), {self.count})"

    def write(
        self,
        df: DataFrame,
        path: str,
        sort_cols: Sequence[str],
        partition_cols: Sequence[str] = (),
        **options: str,
    ) -> None:
        """Write `df` to a new directory. Each task writes one file per bucket that it has rows for."""
        writer = df.write.partitionBy(*partition_cols) if partition_cols else df.write
        writer = writer.bucketBy(self.count, self.column).sortBy(*sort_cols)
        with _temp_table_name(df.sparkSession) as table:
            writer.saveAsTable(
                table, "parquet", path=qualify_path(df.sparkSession, path), **options
            )

    @contextmanager
    def opened(
        self,
        spark: SparkSession,
        path: str,
        schema_ddl: str,
        partitions: Sequence[Mapping[str, str]] = (),
    ) -> Iterator[DataFrame]:
        """Yield a DataFrame over a directory or selected `partitions` of it. Queries must run inside the block."""
        partition_cols = list(partitions[0]) if partitions else []
        partitioning = (
            f"partitioned by ({', '.join(f'{name} string' for name in partition_cols)})"
            if partition_cols
            else ""
        )
        with _temp_table_name(spark) as table, changed_settings(
            spark, BUCKETED_JOIN_SETTINGS
        ):
            spark.sql(
                f"create table {table} ({schema_ddl}) using parquet {partitioning} "
                f"clustered by ({self.column}) into {self.count} buckets location {_quote_literal(qualify_path(spark, path))}"
            )
            if partitions:
                spark.sql(
                    f"alter table {table} add {' '.join(map(_partition_clause, partitions))}"
                )
            yield spark.table(table).drop(*partition_cols)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"spark_catalog.default.ratemill_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"drop table if exists {name}")


def _partition_clause(values: Mapping[str, str]) -> str:
    return f"partition ({', '.join(f'{name} = {_quote_literal(value)}' for name, value in values.items())})"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
