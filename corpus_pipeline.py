"""Build training shards from raw documents: filter toxic text, deduplicate, decontaminate, then mix and shard.

Each stage consumes the previous stage's output. `sf_dir` holds the tables `documents`, `labels` and `benchmark`. Every
stage preserves extra columns, reads the full text, treats null text as empty and returns empty output for empty input.
"""

import argparse
from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.llm import recipes
from ratemill.llm.corpus import read_table, limit_arrow_batch_size
from ratemill.llm.decontamination import drop_contaminated
from ratemill.llm.locators import ensure_parquet_scan, row_locator, filter_by_locators
from ratemill.llm.mixing import mix_documents
from ratemill.llm.sharding import assign_shards, write_shards
from ratemill.llm.simhash import drop_near_duplicates
from ratemill.llm.stages import StagedRun
from ratemill.llm.toxicity import drop_toxic, fit_toxicity
from ratemill.session import build_session
from ratemill.sources import files
from ratemill.sources.scratch import create_scratch_folder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labels and drop the documents it flags. Duplicate rows get the same result."""
    limit_arrow_batch_size(spark)
    return drop_toxic(docs, fit_toxicity(docs, read_table(spark, sf_dir, "labels")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the smallest id, nulls last. Texts with no words form one cluster."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark text. Rows that share an id are checked independently."""
    limit_arrow_batch_size(spark)
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix by token count. Null sources and languages are treated as "other".

    Low-volume sources are upsampled for up to two epochs, so the output may intentionally contain a document twice.
    """
    limit_arrow_batch_size(spark)
    scan_df = ensure_parquet_scan(docs)
    recipe = recipes.build_training_recipe(recipes.read_domains(spark, sf_dir))
    sampled_df = mix_documents(
        scan_df, recipe, keep=[row_locator(scan_df).alias("locator")]
    )
    epoch_dfs = (
        sampled_df.filter(F.col("epoch") == epoch)
        for epoch in range(ceil(recipe.max_epochs))
    )
    return reduce(
        DataFrame.union,
        (filter_by_locators(scan_df, epoch_df) for epoch_df in epoch_dfs),
    )


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the `size`, `shard` and `slot` columns. Duplicate rows each get their own slot."""
    return assign_shards(docs, recipes.shard_dimensions(), recipes.N_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each stage's output to shared storage as Parquet."""
    return StagedRun(spark, STAGES, sf_dir, create_scratch_folder(spark)).finish()


def build_shards(spark: SparkSession, corpus: str, folder: str) -> DataFrame:
    """Checkpoint each stage in `folder`, write `<folder>/shards`, and return the output counts per stage.

    Rerunning with the same folder skips completed work.
    """
    staged_run = StagedRun(spark, STAGES, corpus, folder)
    shards_path = f"{folder}/shards"
    sharded_df = staged_run.finish()
    if not files.exists(spark, shards_path):
        with files.written_whole(spark, shards_path) as staging_path:
            write_shards(sharded_df, staging_path)
    return staged_run.funnel().orderBy("step")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "corpus",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "folder",
        help="a shared folder for the results; give it again to go on after a stop",
    )
    args = parser.parse_args(argv)
    build_shards(build_session(), args.corpus, args.folder).show(truncate=False)


if __name__ == "__main__":
    main()
