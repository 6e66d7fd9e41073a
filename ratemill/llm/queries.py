"""Predefined corpus reports. Each applies one operator to a full table in the corpus folder, usually `documents`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.llm import bpe, recipes, toxicity
from ratemill.llm.collocations import mine_collocations, top_phrases_per_language
from ratemill.llm.corpus import (
    read_table,
    table_path,
    limit_arrow_batch_size,
    text_or_empty,
)
from ratemill.llm.decontamination import find_contamination
from ratemill.llm.exact_dedup import find_exact_duplicates
from ratemill.llm.hard_negatives import mine_hard_negatives
from ratemill.llm.mixing import mix_documents
from ratemill.llm.pii import BASE_RECOGNIZERS, detect_pii
from ratemill.llm.quality import score_quality
from ratemill.llm.secret_scans import BASE_RULES, find_secrets
from ratemill.llm.sharding import assign_shards
from ratemill.llm.simhash import find_near_duplicates
from ratemill.llm.tokens import count_tokens


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report groups of exact duplicates, ignoring whitespace, and the document kept from each group."""
    duplicates = find_exact_duplicates(spark, table_path(folder, "documents"))
    return duplicates.select(
        "doc_id",
        "keep_id",
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's SimHash fingerprint and near-duplicate cluster."""
    clusters = find_near_duplicates(_read_documents(spark, folder))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a count and digest of the matched items."""
    matches = find_contamination(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return matches.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's shard and slot, with a checksum for verifying the written shards."""
    docs = _read_documents(spark, folder)
    manifest_columns = ["doc_id", F.crc32(text_or_empty()).alias("text_crc32")]
    return assign_shards(
        docs, recipes.shard_dimensions(), recipes.N_SHARDS, keep=manifest_columns
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return the manifest of the training mix, with one row per sampled document and epoch."""
    recipe = recipes.build_training_recipe(recipes.read_domains(spark, folder))
    sampled = mix_documents(
        _read_documents(spark, folder), recipe, keep=["doc_id", "lang", "source"]
    )
    return sampled.select(
        "doc_id",
        "epoch",
        "position",
        F.col("leaf")[0].alias("domain"),
        "lang",
        "source",
        "n_tokens",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report the credential spans detected in each document."""
    limit_arrow_batch_size(spark)
    findings = find_secrets(spark, table_path(folder, "documents"))
    return _build_span_report(findings, "secrets", [rule.kind for rule in BASE_RULES])


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's probability of being high quality, holding out 25% for evaluation."""
    held_out = _is_in_fold(2, of=4)
    scored = score_quality(
        _read_documents(spark, folder),
        read_table(spark, folder, "labels").filter(~held_out),
    )
    return _build_score_report(scored, held_out, recipes.QUALITY_THRESHOLD)


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the model's context window."""
    return count_tokens(_read_documents(spark, folder)).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > recipes.CONTEXT_TOKENS).alias("over_limit"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's probability of being toxic, holding out 20% for evaluation."""
    docs = _read_documents(spark, folder)
    held_out = _is_in_fold(0, of=5)
    model = toxicity.fit_toxicity(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return _build_score_report(
        toxicity.score_toxicity(docs, model), held_out, toxicity.THRESHOLD
    )


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII spans detected in each document."""
    findings = detect_pii(_read_documents(spark, folder))
    return _build_span_report(
        findings, "pii", [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Report checksums of each document's token ids and of the bytes they decode to."""
    ranks = bpe.load_ranks()
    encoded = bpe.encode(_read_documents(spark, folder), ranks, keep=["doc_id"])
    return bpe.decode(encoded, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        bpe.token_ids_sha256("token_ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def strongest_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Report the top collocations per language, ranked by association score."""
    phrases = mine_collocations(_read_documents(spark, folder))
    return top_phrases_per_language(phrases, recipes.PHRASES_PER_LANGUAGE).selectExpr(
        "lang",
        "bigint(rank) as rank",
        "phrase",
        "count as a",
        "left_count as l",
        "right_count as r",
        "n",
        "score",
    )


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mine (anchor, positive, hard negative) training triplets for every hundredth `vec_id` in `embeddings`."""
    return mine_hard_negatives(
        read_table(spark, folder, "embeddings"), recipes.is_anchor()
    )


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return read_table(spark, folder, "documents")


def _is_in_fold(fold: int, of: int) -> Column:
    """Return whether `doc_id` hashes to `fold`, where `of` is the number of folds. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _build_score_report(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _build_span_report(
    findings: DataFrame, spans_col: str, base_kinds: Sequence[str]
) -> DataFrame:
    """Report per-kind counts and a digest of the spans in `base_kinds`, plus all spans serialized as a string."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    counts = (
        F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    )
    digest = F.sha2(serialize_spans(filter_spans(*base_kinds)), 256).alias(
        "base_sha256"
    )
    return findings.select(
        "doc_id", *counts, digest, serialize_spans(F.col(spans_col)).alias("spans")
    )
