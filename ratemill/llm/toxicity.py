"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

This is the NB-weighted linear model of Wang and Manning (ACL 2012). The ratios measure how much more frequent an n-gram
is in toxic documents. Scaling features by them regularizes discriminative n-grams weakly and all others strongly.

Each text is split into overlapping passages and gets the maximum passage score, so clean prose can't dilute a toxic
passage and spurious matches don't accumulate. Features are hashed n-gram counts over a passage's distinct words.
Negative ratios are clipped to zero; otherwise out-of-distribution text would score as toxic for lacking clean n-grams.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratemill.llm.corpus import (
    iter_text_chunks,
    get_valid_labels,
    map_texts,
    text_or_empty,
)
from ratemill.sources import files
from ratemill.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
    scratch_scope,
)

THRESHOLD = 0.5
NGRAM_SIZES = range(3, 7)
HASH_BITS = 22
# Consecutive passages overlap by 50%.
PASSAGE_WORDS = 60

_SPACE = ord(" ")
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_BYTES = 1 << 18
# Keep the task count low: the optimizer aggregates a gradient from every task on each iteration.
_EXAMPLES_PER_TASK = 5000


def hash_character_ngrams(words: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return (word index, hash) arrays for all n-grams of each word, padded with a space on both sides."""
    code_points = np.frombuffer(
        f" {' '.join(words)} ".encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    hashes = code_points * _HASH_MULTIPLIER
    is_letter = code_points != _SPACE
    is_in_word = np.ones(len(code_points), bool)
    word_ids = np.cumsum(~is_letter) - 1
    ngrams_by_size = []
    for size in range(2, NGRAM_SIZES.stop):
        hashes = (hashes[:-1] ^ code_points[size - 1 :]) * _HASH_MULTIPLIER
        is_in_word = is_in_word[:-1] & (is_letter[size - 2 : -1] if size > 2 else True)
        if size in NGRAM_SIZES:
            starts = np.flatnonzero(is_in_word)
            ngrams_by_size.append(
                (word_ids[starts], (hashes[starts] >> (64 - HASH_BITS)).view(np.int64))
            )
    return tuple(map(np.concatenate, zip(*ngrams_by_size)))


class TokenizedTexts:
    """A batch of texts split into lowercase, dictionary-encoded words.

    For each word, `owners` holds its text index, `places` its position in that text, and `numbers` its index into
    the `distinct` vocabulary. "Stretch" in attribute and method names means a passage.
    """

    def __init__(self, texts: list[bytes]):
        cleaned = [
            text.translate(_WORD_TRANSLATION_TABLE)
            .decode(errors="replace")
            .lower()
            .strip(" ")
            for text in texts
        ]
        word_lists = pc.ascii_split_whitespace(pa.array(cleaned, pa.large_string()))
        encoded = word_lists.flatten().dictionary_encode()
        offsets = word_lists.offsets.to_numpy()
        self.distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        self.numbers = encoded.indices.to_numpy()
        self.owners = np.repeat(np.arange(len(texts)), np.diff(offsets))
        self.places = np.arange(len(self.owners)) - offsets[self.owners]
        self.n_stretches = np.maximum((np.diff(offsets) - 1) // (PASSAGE_WORDS // 2), 1)
        self.first_stretches = np.cumsum(self.n_stretches) - self.n_stretches

    def in_stretches(self, word_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return deduplicated (passage index, word index) arrays for the words selected by `word_mask`."""
        positions = np.flatnonzero(word_mask[self.numbers])
        text_ids = self.owners[positions]
        stride_indices = self.places[positions] // (PASSAGE_WORDS // 2)
        local_passage_ids = np.clip(
            [stride_indices - 1, stride_indices], 0, self.n_stretches[text_ids] - 1
        )
        return _count_pairs(
            self.first_stretches[text_ids] + local_passage_ids, self.numbers[positions]
        )[:2]

    def stretch_sums(self, word_scores: np.ndarray) -> np.ndarray:
        """Sum `word_scores`, one per vocabulary entry, over the distinct words of each passage."""
        passage_ids, word_ids = self.in_stretches(word_scores != 0)
        return np.bincount(passage_ids, word_scores[word_ids], self.n_stretches.sum())


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier storing the hash, log-count ratio and weight of each n-gram with a nonzero weight."""

    grams: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        words = TokenizedTexts(texts)
        word_ids, feature_ids = _lookup_ngrams(
            self.grams, *hash_character_ngrams(words.distinct)
        )
        word_scores = np.bincount(
            word_ids, (self.weights * self.ratios)[feature_ids], len(words.distinct)
        )
        margins = self.intercept + np.maximum.reduceat(
            words.stretch_sums(word_scores), words.first_stretches
        )
        return (1 + np.tanh(margins / 2)) / 2

    def score(self) -> Column:
        """Return a column with each document's toxicity probability, based only on its text."""
        return map_texts(self.probabilities, "double", 2 * _CHUNK_BYTES)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Up to `max_examples` labeled documents are sampled by a hash of their ID.

    The L1 and L2 penalties each equal `penalty` times the square root of the toxic example count, because the signal
    from a spurious n-gram grows at that rate. A `balance` of 0 weights all examples equally, and 1 weights both
    classes equally. The optimizer runs for at most `max_steps` iterations.
    """

    max_examples: int = 20_000
    penalty: float = 0.1
    balance: float = 0.6
    max_steps: int = 40


def save_model(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Save the model to a new JSON file so later crawls can be scored consistently without labels."""
    files.create_json(
        spark,
        path,
        {name: np.asarray(value).tolist() for name, value in vars(model).items()},
    )


def load_model(spark: SparkSession, path: str) -> ToxicityModel:
    params = files.read_json(spark, path)
    arrays = (
        np.array(params["grams"], np.int64),
        np.array(params["ratios"]),
        np.array(params["weights"]),
    )
    return ToxicityModel(*arrays, params["intercept"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the highest-scoring passage of each document that `labels` marks 0 or 1 in `label_col`.

    Null labels, conflicting labels and labels with no matching document are ignored. Documents are deduplicated by
    ID, keeping the last text in byte order. If no feature separates the classes, the model always predicts the
    fraction of toxic examples, or 0 if there are no examples.
    """
    with scratch_scope():
        matched_labels = get_valid_labels(labels, label_col).join(
            docs.select("doc_id").distinct(), "doc_id"
        )
        sample = materialize(
            matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
                training.max_examples
            )
        )
        labeled_docs = docs.select("doc_id", text_or_empty().alias("text")).join(
            F.broadcast(sample), "doc_id"
        )
        deduplicated = (
            labeled_docs.groupBy("doc_id", "label")
            .agg(F.max("text").alias("text"))
            .drop("doc_id")
        )
        examples, n = materialize_with_metrics(
            deduplicated, "sum(1 - label) as clean", "sum(label) as toxic"
        )
        if not (n["clean"] and n["toxic"]):
            return _constant_model(np.inf if n["toxic"] else -np.inf)
        clean_weight = (n["toxic"] / n["clean"]) ** training.balance
        penalty = training.penalty * n["toxic"] ** 0.5
        ngrams, clean_freq, toxic_freq = _count_ngrams(examples)
        ratios = np.log(
            (toxic_freq + 1)
            / (clean_freq * (toxic_freq.sum() + 1) / (clean_freq.sum() + 1) + 1)
        ).clip(0)
        passages = materialize(
            examples.withColumn("text", _most_toxic_passage(ngrams, ratios))
        )

        # Prune only n-grams guaranteed to get zero weight because their loss gradient can't exceed the L1 penalty.
        passage_ngrams, clean_freq, toxic_freq = _count_ngrams(passages)
        ratios = ratios[np.searchsorted(ngrams, passage_ngrams)]
        is_candidate = (
            ratios * np.maximum(toxic_freq, clean_weight * clean_freq) > penalty
        )
        ngrams, ratios = passage_ngrams[is_candidate], ratios[is_candidate]
        if not len(ngrams):
            return _constant_model(np.log(n["toxic"] / n["clean"]))

        # Standardization would undo the log-count ratio scaling.
        estimator = LogisticRegression(
            standardization=False,
            weightCol="weight",
            maxIter=training.max_steps,
            tol=1e-4,
        )
        estimator.setElasticNetParam(0.5).setRegParam(
            2 * penalty / (n["toxic"] + clean_weight * n["clean"])
        )
        sample_weight = F.when(F.col("label") == 0, clean_weight).otherwise(1.0)
        training_df = _with_features(passages, ngrams, ratios).coalesce(
            ceil(sum(n.values()) / _EXAMPLES_PER_TASK)
        )
        model = estimator.fit(training_df.withColumn("weight", sample_weight))
        weights = model.coefficients.toArray()
        nonzero = np.flatnonzero(weights)
        return ToxicityModel(
            ngrams[nonzero], ratios[nonzero], weights[nonzero], model.intercept
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace the `score` column without a shuffle.

    Texts are never truncated, so toxic passages are detected at any text length. Null and empty texts score the same
    as text with no known n-grams. Other columns and duplicate rows are preserved, and empty input is supported.
    """
    return docs.withColumn("score", model.score())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that `score_toxicity` scores below `threshold`, with their columns unchanged."""
    return docs.filter(model.score() < threshold)


def _constant_model(log_odds: float) -> ToxicityModel:
    return ToxicityModel(np.empty(0, np.int64), np.empty(0), np.empty(0), log_odds)


def _count_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count occurrences of each integer pair, returning (left, right, count) arrays sorted by pair."""
    pairs, counts = np.unique(left << 32 | right, return_counts=True)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _lookup_ngrams(
    ngrams: np.ndarray, word_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (word index, index into `ngrams`) arrays for the hashes present in `ngrams`."""
    hash_to_index = np.full(1 << HASH_BITS, -1, np.int32)
    hash_to_index[ngrams] = np.arange(len(ngrams))
    feature_ids = hash_to_index[hashes]
    return word_ids[feature_ids >= 0], feature_ids[feature_ids >= 0]


def _count_ngrams(examples: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sorted n-gram hashes with their clean and toxic counts, counting each word once per text."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << HASH_BITS), np.uint32)
        for batch in batches:
            for label, class_counts in enumerate(counts):
                class_texts = (
                    batch["text"]
                    .filter(pc.equal(batch["label"], label))
                    .cast(pa.binary())
                )
                for words in map(
                    TokenizedTexts, iter_text_chunks(class_texts, _CHUNK_BYTES)
                ):
                    word_ids, hashes = hash_character_ngrams(words.distinct)
                    doc_freq = np.bincount(
                        _count_pairs(words.owners, words.numbers)[1]
                    ).astype(np.uint32)
                    np.add.at(class_counts, hashes, doc_freq[word_ids])
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [seen.astype(np.int32), *counts[:, seen].astype(np.int64)],
            ["gram", "clean", "toxic"],
        )

    totals = (
        examples.mapInArrow(count_partition, "gram int, clean bigint, toxic bigint")
        .groupBy("gram")
        .sum("clean", "toxic")
    )
    # Safe to collect to the driver: there are at most 2 ** HASH_BITS rows.
    return tuple(
        column.to_numpy() for column in totals.toArrow().sort_by("gram").columns
    )


def _most_toxic_passage(ngrams: np.ndarray, ratios: np.ndarray) -> Column:
    """Return the distinct words of each text's top passage, ranked by the sum of its cubed n-gram ratios."""
    ngrams, ngram_scores = ngrams[ratios > 0], ratios[ratios > 0] ** 3

    def select_passages(texts: list[bytes]) -> list[str]:
        words = TokenizedTexts(texts)
        word_ids, feature_ids = _lookup_ngrams(
            ngrams, *hash_character_ngrams(words.distinct)
        )
        scores = words.stretch_sums(
            np.bincount(word_ids, ngram_scores[feature_ids], len(words.distinct))
        )
        top_passages = words.first_stretches + list(
            map(np.argmax, np.split(scores, words.first_stretches[1:]))
        )
        passage_ids, passage_word_ids = words.in_stretches(
            np.ones(len(words.distinct), bool)
        )
        bounds = zip(
            np.searchsorted(passage_ids, top_passages),
            np.searchsorted(passage_ids, top_passages, "right"),
        )
        return [
            " ".join(words.distinct[passage_word_ids[start:end]])
            for start, end in bounds
        ]

    return map_texts(select_passages, "string", _CHUNK_BYTES)


def _with_features(
    examples: DataFrame, ngrams: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    """Return each example's `label` and a sparse `features` vector of `ngrams` counts scaled by `ratios`."""

    def vectorize(texts: list[bytes]) -> list[tuple]:
        words = TokenizedTexts(texts)
        positions, columns = _lookup_ngrams(
            ngrams, *hash_character_ngrams(words.distinct[words.numbers])
        )
        text_ids, columns, counts = _count_pairs(words.owners[positions], columns)
        rows = np.split(
            np.arange(len(text_ids)),
            np.searchsorted(text_ids, np.arange(1, len(texts))),
        )
        return [
            (
                0,
                len(ngrams),
                columns[idx].astype(np.int32),
                ratios[columns[idx]] * counts[idx],
            )
            for idx in rows
        ]

    # Write structs in VectorUDT's storage layout, then read them back as ML vectors.
    spark = examples.sparkSession
    path = f"{create_scratch_folder(examples.sparkSession)}/examples"
    features = map_texts(vectorize, VectorUDT.sqlType().simpleString(), _CHUNK_BYTES)
    examples.select("label", features.alias("features")).write.parquet(path)
    return spark.read.schema(
        StructType.fromDDL("label int").add("features", VectorUDT())
    ).parquet(path)
