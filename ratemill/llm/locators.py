"""Content locators: the Parquet file path and row index of a text.

Operators shuffle locators instead of texts, then fetch only the texts they need.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratemill.llm.corpus import pack_columns, unpack_columns
from ratemill.plans.writing import run_concurrently
from ratemill.sources.files import as_glob
from ratemill.sources.scratch import materialize, create_scratch_folder

DOCUMENT_COLUMNS = "doc_id bigint, text string"
LOCATOR_TYPE = "struct<file: string, row: bigint>"
MASKS_PER_PASS = 1_000_000
MAX_CONCURRENT_PASSES = 8


def row_locator(scan: DataFrame | None = None) -> Column:
    """Return the locator of each row in a Parquet scan. Pass `scan` if it may have its own `_metadata` column."""
    metadata = F.col("_metadata") if scan is None else scan.metadataColumn("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


def write_to_scratch(df: DataFrame) -> str:
    """Write `df` to shared scratch space, which gives each row a locator, and return the path."""
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.parquet(path)
    return path


def ensure_parquet_scan(docs: DataFrame) -> DataFrame:
    """Return `docs` if it is a plain, unpartitioned Parquet scan; otherwise materialize it so rows have locators."""
    plan = docs._jdf.queryExecution().analyzed()
    relation = plan.relation() if plan.nodeName() == "LogicalRelation" else None
    is_plain_scan = (
        str(relation).lower() == "parquet" and relation.partitionSchema().isEmpty()
    )
    return docs if is_plain_scan else materialize(docs)


def filter_by_locators(
    scan: DataFrame, locators: DataFrame, masks_per_pass: int = MASKS_PER_PASS
) -> DataFrame:
    """Return the rows of `scan` that match a `locator` in `locators`, with all columns and without shuffling them.

    `scan` must come from `ensure_parquet_scan`. The last pass runs as part of the caller's query. Earlier passes are
    materialized so that their broadcasts can be released.
    """
    *earlier_passes, last_pass = _build_masked_scans(
        locators, scan.schema, masks_per_pass
    )
    return unpack_columns(
        _materialize_passes(earlier_passes, last_pass).union(last_pass)
    )


def fetch_by_locators(
    locators: DataFrame, columns: Sequence[Column], masks_per_pass: int = MASKS_PER_PASS
) -> DataFrame:
    """Materialize each distinct `locator` in `locators` with `columns` computed from that row's `doc_id` and `text`."""
    scans = _build_masked_scans(
        locators, StructType.fromDDL(DOCUMENT_COLUMNS), masks_per_pass
    )
    projections = [
        scan.select("locator", "doc.*").select("locator", *columns) for scan in scans
    ]
    return _materialize_passes(projections, projections[0])


def _build_masked_scans(
    locators: DataFrame, schema: StructType, masks_per_pass: int
) -> list[DataFrame]:
    """Build one or more scans, one per pass, that return the `locator` and `doc` of the requested rows.

    Only files containing a requested row are opened, and no text is shuffled: the locators are broadcast to the scan as
    bitmasks of 64 rows each. A pass has at most `masks_per_pass` 16-byte masks, unless it covers a single file.
    """
    row_idx = F.col("locator.row")
    block = F.xxhash64("locator.file", F.shiftright(row_idx, 6))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (row_idx % 64).cast("int")
    )
    masks = materialize(
        locators.groupBy("locator.file", block.alias("block")).agg(
            F.bit_or(bit).alias("mask")
        )
    )

    def build_scan(files: list[str]) -> DataFrame:
        scan = locators.sparkSession.read.schema(schema).parquet(
            *(as_glob(unquote(file)) for file in files)
        )
        pass_masks = masks.filter(
            F.col("file").between(min(files, default=""), max(files, default=""))
        ).drop("file")
        is_requested = (block == F.col("block")) & (F.col("mask").bitwiseAND(bit) != 0)
        return pack_columns(scan, locator=row_locator(scan)).join(
            F.broadcast(pass_masks), is_requested, "left_semi"
        )

    return list(
        map(
            build_scan,
            _group_files_into_passes(
                sorted(masks.groupBy("file").count().collect()), masks_per_pass
            ),
        )
    )


def _materialize_passes(
    passes: Sequence[DataFrame], template_df: DataFrame
) -> DataFrame:
    spark = template_df.sparkSession
    folder = create_scratch_folder(template_df.sparkSession)
    writes = (
        partial(df.write.parquet, f"{folder}/{pass_idx}")
        for pass_idx, df in enumerate(passes)
    )
    run_concurrently(spark, *writes, at_once=MAX_CONCURRENT_PASSES)
    return spark.read.schema(template_df.schema).parquet(
        folder, recursiveFileLookup=True
    )


def _group_files_into_passes(
    masks_per_file: list[tuple[str, int]], limit: int
) -> Iterator[list[str]]:
    files, total = [], 0
    for file, count in masks_per_file:
        if files and total + count > limit:
            yield files
            files, total = [], 0
        files.append(file)
        total += count
    yield files
