"""Shared helpers for corpus operators: document text and keys, column packing, and Arrow batch processing."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ratemill.session import BATCH_BYTES, BATCH_SETTING

CHUNK_BYTES = 1 << 20


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def document_key() -> Column:
    """Build a key from `doc_id` and a hash of the text, to distinguish documents with null or duplicate ids."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def row_key() -> Column:
    """Build a key that is unique even across duplicate rows. It is only stable once materialized with the rows."""
    return F.struct("doc_id", F.monotonically_increasing_id().alias("row"))


def pack_columns(
    docs: DataFrame, keep: Sequence[Column | str] = ("*",), **working_columns: Column
) -> DataFrame:
    """Pack the caller's columns into a `doc` struct to avoid name collisions with the working columns."""
    return docs.select(
        F.struct(*keep).alias("doc"),
        *(column.alias(name) for name, column in working_columns.items()),
    )


def unpack_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Reverse `pack_columns`, keeping `result_columns`. Each replaces any packed column of the same name."""
    doc = F.col("doc")
    for name in result_columns:
        doc = doc.withField(name, F.col(name))
    return df.select(doc.alias("doc")).select("doc.*")


def get_valid_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return one `label`, 0 or 1, per `doc_id`. Drop null ids, other values and documents with conflicting labels."""
    label = F.col(label_column).cast("int")
    valid_labels = labels.where(F.col("doc_id").isNotNull() & label.isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.when(F.min(label) == F.max(label), F.min(label)).alias("label")
    )
    return doc_labels.dropna()


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Apply the Arrow batch size limit from `build_session` to an external session, unless one is already set."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Return unused memory to the OS. Workers are reused, and Arrow and NumPy would each retain their peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate whole batches into blocks of about `block_bytes`, for steps that benefit from larger inputs."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(part.nbytes for part in buffer) >= block_bytes:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[list[bytes]]:
    """Yield whole texts in chunks of about `chunk_bytes`, so memory usage doesn't depend on the Arrow batch size."""
    offsets = np.cumulative_sum(
        pc.binary_length(texts).to_numpy() + 1, dtype=np.int64, include_initial=True
    )
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + chunk_bytes))
        yield texts[start:end].to_pylist()
        start = end


def map_texts(
    func: Callable[[list[bytes]], Sequence | np.ndarray],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` to chunks of UTF-8 texts in an Arrow UDF, returning a column with one result per document."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @F.arrow_udf(result_type)
    def map_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.array(func(chunk), arrow_type)
            for chunk in iter_text_chunks(texts, chunk_bytes)
        ]
        release_memory()
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return map_batch(text_or_empty().cast("binary"))


def ragged_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges `starts[i]:ends[i]` into parallel arrays (i, index)."""
    sizes = ends - starts
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return range_ids, np.arange(len(range_ids)) + np.repeat(
        ends - np.cumsum(sizes), sizes
    )
