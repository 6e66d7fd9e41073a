"""Phrase collocations by set-oriented mining (SETM; Houtsma and Swami, ICDE 1995).

Occurrences of the phrases of each length are stored as a relation sorted by segment and position. The relation is
grouped and counted, semi-joined with its frequent groups, and merge-joined with itself at an offset of one position to
produce the relation for the next length. Relations are stored in bucketed blocks and never shuffled. Counts are
pre-aggregated per block and assigned to hash buckets (the `lane` column), so frequent phrases cannot cause skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.llm.corpus import iter_blocks, release_memory, text_or_empty
from ratemill.llm.occurrences import (
    extend_phrases,
    from_bytes,
    filter_by_groups,
    extract_word_occurrences,
    to_bytes,
)
from ratemill.operators.relational import salted_join, top_n_per_group, union_all
from ratemill.session import changed_settings
from ratemill.sources import files
from ratemill.sources.buckets import MAX_BUCKETS, BucketSpec
from ratemill.sources.scratch import materialize, get_scratch_root

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1_000_000
# Processing a block takes roughly 40 times its text size in task memory.
BLOCK_BYTES = 3 << 20

_PHRASE_KEY = ["phrase", "lang"]
_OCCURRENCES_SCHEMA = "block bigint, occurrences binary"
_PARTIAL_COUNTS_SCHEMA = (
    "block bigint, lane int, groups binary, numbers array<int>, counts array<int>"
)
_TOTAL_COUNTS_SCHEMA = "group binary, count bigint, block bigint, numbers array<int>"
# A task holds one hash bucket at a time, covering the groups from about this many bytes of a stored relation.
_BUCKET_BYTES = 8 << 20
_TASK_GROUPS = 256
# This byte never occurs in a group key.
_GROUP_DELIMITER = b"."
# Each step materializes its output, so its shuffle files can be deleted as soon as it finishes.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class PhraseCounts:
    """The `frequent` words and phrases (`lang`, `phrase`, `n_words`, `count`) and the word `totals` (`lang`, `n`)."""

    frequent: DataFrame
    totals: DataFrame


def mine_collocations(
    docs: DataFrame, max_words: int = 3, min_count: int = 10, cover_percent: int = 50
) -> DataFrame:
    """Find and score phrases of 2 to `max_words` words that occur at least `min_count` times in a `lang`.

    Texts are never truncated, and A-Z is lowercased. Phrases may overlap but never cross `SEGMENT_DELIMITERS`. Null and
    empty texts have no words, and a null language becomes `UNKNOWN_LANGUAGE`. Duplicate rows are counted each time,
    other columns are ignored, and an empty corpus returns no rows. See `score_phrases` for the output columns.
    """
    return score_phrases(count_phrases(docs, max_words, min_count), cover_percent)


def count_phrases(
    docs: DataFrame, max_words: int, min_count: int, block_bytes: int = BLOCK_BYTES
) -> PhraseCounts:
    """Return exact counts of all words and phrases that occur at least `min_count` times in a language."""
    if max_words < 1:
        raise ValueError("max_words must be positive")
    spark = docs.sparkSession
    bucket_spec = BucketSpec(
        "block", min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_BUCKETS)
    )
    next_folder = _write_relation(
        _build_word_occurrences(docs, block_bytes), bucket_spec
    )
    counts_by_length = []
    for n_words in range(1, max_words + 1):
        current_folder = next_folder
        n_buckets = max(
            files.size(spark, next_folder.path) // _BUCKET_BYTES, bucket_spec.count
        )
        with changed_settings(spark, _SHUFFLE_CLEANUP_CONF), bucket_spec.opened(
            spark, current_folder.path, _OCCURRENCES_SCHEMA
        ) as relation:
            partial_counts = _bucket_partial_counts(
                relation, n_buckets
            ).repartitionById(bucket_spec.count, "lane")
            # Include infrequent words, since they count toward their language's total.
            counts = materialize(
                _aggregate_group_counts(
                    partial_counts,
                    min_count,
                    listed_from=min_count if n_words > 1 else 1,
                )
            )
            if n_words < max_words:
                next_folder = _write_relation(
                    _extend_frequent_phrases(
                        relation, counts.filter("block is not null")
                    ),
                    bucket_spec,
                )
        current_folder.remove()
        counts_by_length.append(
            _decode_groups(counts.filter("count is not null")).withColumn(
                "n_words", F.lit(n_words)
            )
        )
    totals = materialize(
        counts_by_length[0].groupBy("lang").agg(F.sum("count").alias("n"))
    )
    return PhraseCounts(
        materialize(union_all(counts_by_length).filter(F.col("count") >= min_count)),
        totals,
    )


def score_phrases(phrase_counts: PhraseCounts, cover_percent: int) -> DataFrame:
    """Return `lang`, `phrase`, `count`, `left_count`, `right_count`, `score` and the language's word total, `n`.

    Each two-way split of a phrase scores `SCORE_SCALE * count ** 2 // (left_count * right_count)`, in exact arithmetic.
    The lowest-scoring split is used, with ties going to the first. A phrase is dropped if a longer frequent phrase
    contains it and has at least `cover_percent` percent of its count.
    """
    frequent = phrase_counts.frequent
    # Each split has two parts: a prefix (positive `side`) and a suffix (negative `side`).
    parts = (
        frequent.filter("n_words > 1")
        .withColumn("cut", F.explode(F.expr("sequence(1, n_words - 1)")))
        .withColumn("side", F.explode(F.expr("array(cut, cut - n_words)")))
        .withColumn("part", F.expr("substring_index(phrase, ' ', side)"))
    )
    part_counts = frequent.selectExpr("lang", "phrase as part", "count as part_count")
    decimal_type = "decimal(19, 0)"
    splits = (
        salted_join(parts, part_counts, ["part", "lang"], ["phrase"])
        .repartition(*_PHRASE_KEY)
        .groupBy(*_PHRASE_KEY, "count", "cut")
        .agg(
            F.expr("max(part_count) filter (where side > 0) as left_count"),
            F.expr("max(part_count) filter (where side < 0) as right_count"),
        )
        .withColumn(
            "score",
            F.expr(
                f"count::{decimal_type} * count * {SCORE_SCALE} div (left_count::{decimal_type} * right_count)"
            ),
        )
    )
    min_splits = splits.groupBy(*_PHRASE_KEY, "count").agg(
        F.expr("min(struct(score, cut, left_count, right_count)) as cut")
    )
    # Checking prefixes and suffixes is enough: any phrase containing P has an equally or more frequent extension of P.
    longer_counts = parts.groupBy("lang", F.col("part").alias("phrase")).agg(
        F.max("count").alias("longer_count")
    )
    uncovered = (
        min_splits.join(longer_counts, _PHRASE_KEY, "left")
        .filter(f"longer_count is null or 100 * longer_count < {cover_percent} * count")
        .select(*_PHRASE_KEY, "count", "cut.left_count", "cut.right_count", "cut.score")
    )
    return salted_join(
        materialize(uncovered), phrase_counts.totals, ["lang"], ["phrase"]
    )


def top_phrases_per_language(phrases: DataFrame, top_n: int) -> DataFrame:
    """Return each language's `top_n` phrases by score, with a 1-based `rank`. Break ties by count, then by bytes."""
    order = [F.desc("score"), F.desc("count"), "phrase"]
    # Apply the per-language limit in each task before the shuffle, then per task group, before the final ranking.
    with changed_settings(
        phrases.sparkSession,
        {"spark.sql.optimizer.windowGroupLimitThreshold": max(top_n, 1000)},
    ):
        grouped = phrases.withColumn("_tasks", F.spark_partition_id() % _TASK_GROUPS)
        candidates = top_n_per_group(grouped, ["lang", "_tasks"], order, top_n).drop(
            "_tasks"
        )
        return materialize(
            top_n_per_group(candidates, ["lang"], order, top_n).withColumnRenamed(
                "place", "rank"
            )
        )


def _build_word_occurrences(docs: DataFrame, block_bytes: int) -> DataFrame:
    def tokenize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, block_bytes):
            yield pa.record_batch(
                {"occurrences": [to_bytes(extract_word_occurrences(block))]}
            )
            release_memory()

    lang_tag = F.hex(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)))
    texts = docs.select(
        lang_tag.cast("binary").alias("tag"),
        text_or_empty().cast("binary").alias("text"),
    )
    return texts.mapInArrow(tokenize_blocks, "occurrences binary").withColumn(
        "block", F.monotonically_increasing_id()
    )


def _decode_groups(groups: DataFrame) -> DataFrame:
    parts = F.split(F.col("group").cast("string"), " ", 2)
    return groups.select(
        F.unhex(parts[0]).cast("string").alias("lang"),
        parts[1].alias("phrase"),
        "count",
    )


def _bucket_partial_counts(relation: DataFrame, n_buckets: int) -> DataFrame:
    """Return one row per block and hash bucket, with its `groups`, their block-local ids (`numbers`) and `counts`."""

    def count_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in _deserialize_blocks(batches):
            groups = block["group"].dictionary
            counts = np.bincount(block["group"].indices).astype(np.int32)
            bucket_ids = (
                np.fromiter(
                    map(xxhash.xxh32_intdigest, groups.to_numpy(zero_copy_only=False)),
                    int,
                )
                % n_buckets
            )
            order = np.argsort(bucket_ids, kind="stable").astype(np.int32)
            used_buckets, starts = np.unique(
                bucket_ids[order].astype(np.int32), return_index=True
            )
            columns = groups.take(order), order, counts[order]
            group_keys, *ids_and_counts = (
                pa.ListArray.from_arrays([*starts, len(order)], column)
                for column in columns
            )
            output_columns = [
                pa.repeat(row["block"], len(used_buckets)),
                used_buckets,
                pc.binary_join(group_keys, _GROUP_DELIMITER),
                *ids_and_counts,
            ]
            yield pa.record_batch(
                output_columns, ["block", "lane", "groups", "numbers", "counts"]
            )

    return relation.mapInArrow(count_blocks, _PARTIAL_COUNTS_SCHEMA)


def _aggregate_group_counts(
    partial_counts: DataFrame, min_count: int, listed_from: int
) -> DataFrame:
    """Return two kinds of rows: a `group` with its total `count`, or a `block` with its frequent ids in `numbers`."""

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        release_memory()
        batch = bucket.combine_chunks().to_batches()[0]
        dict_encoded = (
            pc.split_pattern(batch["groups"], _GROUP_DELIMITER)
            .flatten()
            .dictionary_encode()
        )
        totals = np.bincount(dict_encoded.indices, batch["counts"].flatten()).astype(
            np.int64
        )
        group_counts = pa.table(
            {"group": dict_encoded.dictionary, "count": totals}
        ).filter(totals >= listed_from)
        is_frequent = totals[dict_encoded.indices] >= min_count
        offsets = np.cumulative_sum(is_frequent, include_initial=True)[
            batch["numbers"].offsets
        ]
        frequent_ids = pa.ListArray.from_arrays(
            offsets, batch["numbers"].flatten().filter(is_frequent)
        )
        ids_by_block = pa.table({"block": batch["block"], "numbers": frequent_ids})
        return pa.concat_tables([group_counts, ids_by_block], promote_options="default")

    return partial_counts.groupBy("lane").applyInArrow(
        aggregate_bucket, _TOTAL_COUNTS_SCHEMA
    )


def _extend_frequent_phrases(relation: DataFrame, frequent_ids: DataFrame) -> DataFrame:
    def extend_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in _deserialize_blocks(batches):
            extended = extend_phrases(
                filter_by_groups(block, row["numbers"].values.to_numpy())
            )
            yield pa.record_batch(
                {"block": [row["block"]], "occurrences": [to_bytes(extended)]}
            )

    ids_by_block = frequent_ids.groupBy("block").agg(
        F.flatten(F.collect_list("numbers")).alias("numbers")
    )
    return relation.join(ids_by_block.hint("merge"), "block").mapInArrow(
        extend_blocks, _OCCURRENCES_SCHEMA
    )


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.StructScalar, pa.RecordBatch]]:
    for row in chain.from_iterable(batch.to_struct_array() for batch in batches):
        yield row, from_bytes(row["occurrences"].as_buffer())
        release_memory()


def _write_relation(
    relation: DataFrame, bucket_spec: BucketSpec
) -> files.TemporaryFolder:
    folder = files.TemporaryFolder(
        relation.sparkSession, get_scratch_root(relation.sparkSession)
    )
    bucket_spec.write(relation, folder.path, ["block"], compression="none")
    return folder
