"""Exact deduplication with stateful streaming.

Spark's RocksDB state store maps every digest seen to the id and locator of the first document that had it. There is no
watermark, so state never expires. A document whose digest is already in the state is a duplicate only if its bytes
equal those the locator points to; a digest match alone is never enough.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratemill.llm.corpus import text_or_empty
from ratemill.llm.locators import (
    DOCUMENT_COLUMNS,
    LOCATOR_TYPE,
    fetch_by_locators,
    row_locator,
    write_to_scratch,
)
from ratemill.operators.relational import salted_join
from ratemill.schemas import TableSpec
from ratemill.session import changed_settings
from ratemill.sources import files
from ratemill.sources.scratch import materialize, create_scratch_folder, scratch_scope
from ratemill.streaming.runner import ROCKSDB_STATE_CONF, read_parquet_stream

IGNORED_CHARACTERS = " \t\n\x0b\x0c\r"
_DOCUMENTS_SPEC = TableSpec("documents", DOCUMENT_COLUMNS)
_OCCURRENCES_SCHEMA = (
    f"doc_id bigint, n_chars int, digest binary, locator {LOCATOR_TYPE}, "
    f"first_id bigint, first_locator {LOCATOR_TYPE}, other_content string"
)


def normalized_content() -> Column:
    """Return the text with ASCII whitespace removed. Documents are compared on the UTF-8 bytes of this value."""
    text = text_or_empty()
    for character in IGNORED_CHARACTERS:
        text = F.replace(text, F.lit(character))
    return text


def sha256(value: Column) -> Column:
    return F.unhex(F.sha2(value, 256))


class StreamingDeduplicator:
    """Deduplicates the Parquet files that arrive at `source`, keeping state and results in the shared `folder`.

    `source` is a file or a folder. Its files must not be moved or deleted, because the state references them. `digest`
    hashes content to binary; a weak hash function hurts performance but never changes which documents are duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self.source = source
        self.folder = folder
        self.digest = digest

    def start(
        self, trigger_interval: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint. Stop once caught up, unless a `trigger_interval` such as "1 hour" is given."""
        # Both branches below reuse this shuffle of digests, so each text is read and hashed once.
        incoming = self._arrivals(files_per_batch).repartition("sighting")
        entries = incoming.withColumn(
            "entry", F.struct(F.current_timestamp(), "sighting")
        )
        state = entries.groupBy("digest").agg(
            F.min("entry").alias("first"), F.count("*").alias("seen")
        )
        repeated_digests = state.filter("seen > 1").select(
            "digest", "first.sighting", "seen"
        )
        writer = incoming.unionByName(
            repeated_digests, allowMissingColumns=True
        ).writeStream.outputMode("update")
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with changed_settings(self.spark, ROCKSDB_STATE_CONF):
            return (
                writer.foreachBatch(self._record)
                .trigger(**trigger)
                .start(checkpointLocation=f"{self.folder}/state")
            )

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated corpus: `doc_id` and original `text`, fetched by locator and never shuffled."""
        return fetch_by_locators(
            self.verdicts().filter("kept"), [F.col("doc_id"), F.col("text")]
        ).drop("locator")

    def sightings(self) -> DataFrame:
        """Return every document processed so far, with the id and locator of the first document with its digest.

        `other_content` is null unless the document's bytes differ from that first document's (a hash collision).
        """
        batches_folder = f"{self.folder}/sightings"
        paths = [
            files.as_glob(f"{batches_folder}/{name}")
            for name in files.list_names(self.spark, batches_folder)
        ]
        return self.spark.read.schema(_OCCURRENCES_SCHEMA).parquet(*paths)

    def verdicts(self) -> DataFrame:
        """Return one row per processed document: `doc_id`, `keep_id`, `group_size`, `kept`, `digest` and `locator`.

        Each duplicate group keeps the longest original text, with ties going to the smallest id. A later document can
        therefore replace the one currently kept.
        """
        occurrences = self.sightings().withColumn(
            "group", F.struct("digest", "other_content")
        )
        sort_key = F.struct(-F.col("n_chars"), F.isnull("doc_id"), "doc_id", "locator")
        duplicate_groups = (
            occurrences.groupBy("group")
            .agg(F.min(sort_key).alias("best"), F.count("*").alias("size"))
            .filter("size > 1")
        )
        is_unique = F.isnull("size")
        return salted_join(
            occurrences, duplicate_groups, ["group"], ["locator"], "left"
        ).select(
            "doc_id",
            F.when(is_unique, F.col("doc_id"))
            .otherwise(F.col("best.doc_id"))
            .alias("keep_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            (is_unique | (F.col("locator") == F.col("best.locator"))).alias("kept"),
            "digest",
            "locator",
        )

    def _arrivals(self, files_per_batch: int | None) -> DataFrame:
        docs = read_parquet_stream(
            self.spark, self.source, _DOCUMENTS_SPEC, files_per_batch
        )
        occurrence = F.struct(
            "doc_id",
            row_locator().alias("locator"),
            F.length(text_or_empty()).alias("n_chars"),
        )
        return docs.select(
            self.digest(normalized_content()).alias("digest"),
            occurrence.alias("sighting"),
        )

    def _record(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch's occurrences atomically. A replayed batch only updates the state store."""
        output_path = f"{self.folder}/sightings/{batch_id}"
        with scratch_scope():
            batch_df = materialize(batch_df.select("digest", "sighting.*", "seen"))
            if files.exists(self.spark, output_path):
                return
            first_occurrences = batch_df.filter("seen is not null").selectExpr(
                "digest", "doc_id as first_id", "locator as first_locator"
            )
            incoming = batch_df.filter("seen is null").drop("seen")
            occurrences = materialize(
                salted_join(
                    incoming, first_occurrences, ["digest"], ["locator"], "left"
                )
            )
            is_new = F.isnull("first_locator")
            verified = self._with_other_content(
                occurrences, first_occurrences
            ).withColumns(
                {
                    "first_id": F.when(is_new, F.col("doc_id")).otherwise(
                        F.col("first_id")
                    ),
                    "first_locator": F.coalesce("first_locator", "locator"),
                }
            )
            with files.written_whole(self.spark, output_path) as staging_path:
                verified.write.parquet(staging_path)

    def _with_other_content(
        self, occurrences: DataFrame, first_occurrences: DataFrame
    ) -> DataFrame:
        """Detect hash collisions by comparing each digest match byte for byte with that digest's first document."""
        matched_locators = occurrences.filter("first_locator is not null").select(
            "locator"
        )
        locators = matched_locators.union(first_occurrences.select("first_locator"))
        texts = fetch_by_locators(
            locators, [normalized_content().alias("content")]
        ).withColumn("digest", self.digest(F.col("content")))
        # Identical texts are deduplicated map-side, so even a huge duplicate group shuffles one text per task.
        distinct_counts = (
            texts.select("digest", "content").distinct().groupBy("digest").count()
        )
        collisions = materialize(distinct_counts.filter("count > 1"))
        if collisions.isEmpty():
            return occurrences.withColumn("other_content", F.lit(None).cast("string"))
        originals = first_occurrences.join(collisions, "digest").select(
            F.col("first_locator").alias("locator")
        )
        originals = texts.join(originals, "locator").select(
            "digest", F.col("content").alias("original")
        )
        mismatches = salted_join(texts, originals, ["digest"], ["locator"]).filter(
            "content != original"
        )
        return occurrences.join(
            mismatches.select("locator", F.col("content").alias("other_content")),
            "locator",
            "left",
        )


def find_exact_duplicates(spark: SparkSession, corpus: DataFrame | str) -> DataFrame:
    """Deduplicate a whole corpus (a Parquet path or a DataFrame) with fresh state and return per-document results.

    Null, empty and blank texts are all treated as equal, and texts are never truncated. Every input row produces an
    output row, and exactly one row per group is kept, even among identical rows. Null ids sort last in ties. Other
    columns are ignored, and an empty corpus returns no rows.
    """
    if isinstance(corpus, DataFrame):
        corpus = write_to_scratch(
            corpus.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        )
    deduplicator = StreamingDeduplicator(spark, corpus, create_scratch_folder(spark))
    deduplicator.start().awaitTermination()
    return deduplicator.verdicts()
