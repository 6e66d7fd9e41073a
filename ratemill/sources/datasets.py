"""Read-only datasets: a folder with one `<table name>.parquet` per table."""

from pyspark.sql import DataFrame, SparkSession

from ratemill.schemas import TableSpec
from ratemill.sources import files


def dataset_path(folder: str, spec: TableSpec) -> str:
    return f"{folder}/{spec.name}.parquet"


def has_dataset(spark: SparkSession, folder: str, spec: TableSpec) -> bool:
    return files.exists(spark, dataset_path(folder, spec))


def read_dataset(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    return spark.read.schema(spec.columns).parquet(dataset_path(folder, spec))


def read_datasets(
    spark: SparkSession, folder: str, *specs: TableSpec
) -> list[DataFrame]:
    return [read_dataset(spark, folder, spec) for spec in specs]
