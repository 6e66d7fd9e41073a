"""Limit the amount of data that each Spark task processes.

Spark sizes tasks by compressed bytes. Rate rows are highly repetitive, so their in-memory size is about 20 times
their shuffle size and 70 times their Parquet size. This module only affects performance, not results.
"""

import re
from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from ratemill.session import changed_settings

# Target in-memory size per task, and the in-memory size of a row with a few key and numeric columns.
TASK_BYTES = 64 << 20
NARROW_ROW_BYTES = 128
LIMITS = {
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    # A scan can't split a row group, and a default-sized row group holds many millions of rates.
    "spark.sql.files.maxRecordsPerFile": 500_000,
}


def limit_task_size(spark: SparkSession, size: int = 0) -> AbstractContextManager[None]:
    """Cap scan partition, shuffle partition and output file sizes inside the block, keeping any lower session limits.

    If `size` gives the data's in-memory size in bytes, partition counts are also raised as needed to fit it.
    """
    overrides = {
        name: min(_get_numeric_conf(spark, name) or limit, limit)
        for name, limit in LIMITS.items()
    }
    default_partition_counts = {
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": _get_numeric_conf(
            spark, "spark.sql.shuffle.partitions"
        ),
        "spark.sql.files.minPartitionNum": spark.sparkContext.defaultParallelism,
    }
    min_partitions = estimate_task_count(size)
    overrides |= {
        name: max(min_partitions, _get_numeric_conf(spark, name))
        for name, count in default_partition_counts.items()
        if min_partitions > count
    }
    return changed_settings(
        spark, {name: str(value) for name, value in overrides.items()}
    )


def estimate_task_count(size: int) -> int:
    """Return the number of tasks needed for data that occupies `size` bytes in memory."""
    return ceil(size / TASK_BYTES)


def estimate_memory_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the rows' size in bytes in a sort or hash table."""
    return F.expr(f"zeroifnull(sum({_fields_size_sql(rows.schema)}))")


def _fields_size_sql(schema: StructType, prefix: str = "") -> str:
    return " + ".join(
        [
            "8L",
            *(
                _value_size_sql(f"{prefix}`{field.name}`", field.dataType)
                for field in schema
            ),
        ]
    )


def _value_size_sql(value: str, kind: DataType) -> str:
    match kind:
        case StringType() | BinaryType():
            return f"coalesce(12L + octet_length({value}), 8L)"
        case ArrayType():
            element_size_sql = _value_size_sql("item", kind.elementType)
            return f"coalesce(aggregate({value}, 24L, (so_far, item) -> so_far + {element_size_sql}), 8L)"
        case StructType():
            return f"(8L + {_fields_size_sql(kind, f'{value}.')})"
    return "8L"


def _get_numeric_conf(spark: SparkSession, name: str) -> int:
    """Parse a Spark config value such as `200` or `64MB` as an integer, returning 0 if it is unset."""
    digits, unit = re.match(
        r"\s*(\d*)([kmgtp]?)", (spark.conf.get(name) or "").lower()
    ).groups()
    return int(digits or 0) << 10 * " kmgtp".index(unit or " ")
