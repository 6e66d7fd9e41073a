"""Tests for the quality and toxicity classifiers on held-out documents. Junk text and insults are synthetic."""

import math
import random
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from ratemill.llm import quality, queries, toxicity
from ratemill.llm.quality import (
    QUALITY_FEATURES,
    fit_quality,
    score_quality,
    statistics,
    extract_quality_features,
)
from ratemill.llm.toxicity import (
    NGRAM_SIZES,
    HASH_BITS,
    TrainingConfig,
    TokenizedTexts,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from ratemill.plans.writing import run_concurrently
from tests.builders import make_arrow_table, make_df, values
from tests.comparing import data_folder
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
    records,
    make_document_rows,
    count_by_columns,
)

# Covers a null id, a null label, conflicting labels, a duplicate id and a missing document.
EDGE_CASE_LABELS = [(None, 1), (900, None), (903, 0), (903, 1), (1, 0), (12345, 1)]
INSULTS = ["Grubwit", "snarfle", "dolthead"]


def junk(seed: int) -> str:
    words = generate_text(seed, 30 + seed % 200).split()
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(word for word in words[:9] for _ in words),
    ][seed % 3]


def insulting(seed: int) -> str:
    words = generate_text(seed, 30 + seed % 200).split()
    return " ".join(
        words + random.Random(seed).choices(INSULTS, k=2 + len(words) // 60)
    )


def corpus(make_bad_text) -> list[tuple]:
    """Build 400 documents, every fourth from `make_bad_text`, plus edge cases. Tests label only the first 240."""
    return (
        make_document_rows(
            [
                (
                    generate_text(seed, 30 + seed % 200)
                    if seed % 4
                    else make_bad_text(seed)
                )
                for seed in range(400)
            ]
        )
        + EDGE_CASE_ROWS
    )


def test_quality_model_generalizes_to_held_out_documents(spark):
    rows = corpus(junk)
    labels = [(seed, int(seed % 4 > 0)) for seed in range(240)] + EDGE_CASE_LABELS
    actual = records(
        score_quality(
            make_documents_df(rows), make_df("doc_id bigint, quality int", labels)
        )
    )
    assert count_by_columns(actual, "doc_id") == Counter(row[:1] for row in rows)
    assert all(0 <= row["score"] <= 1 for row in actual)
    scores = {row["doc_id"]: row["score"] for row in actual}
    assert [
        seed for seed in range(240, 400) if (scores[seed] >= 0.7) != (seed % 4 > 0)
    ] == []
    assert scores[900] == scores[901]


def test_quality_balances_skewed_join_key_without_changing_scores(
    spark, settings, many_blocks, monkeypatch
):
    rows = corpus(junk)[:40]
    docs = make_documents_df(rows + [rows[1]] * 400)
    labels = make_df(
        "doc_id bigint, quality int", [(seed, int(seed % 4 > 0)) for seed in range(40)]
    )
    broadcast_scores = values(score_quality(docs, labels), "score")
    partition_sizes = []

    def fit_quality_spy(examples):
        partition_sizes.extend(
            values(
                examples.selectExpr("spark_partition_id() as task")
                .groupBy("task")
                .count(),
                "count",
            )
        )
        return fit_quality(examples)

    monkeypatch.setattr(quality, "fit_quality", fit_quality_spy)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert values(score_quality(docs, labels), "score") == pytest.approx(
        broadcast_scores
    )
    assert sum(partition_sizes) == 440 and max(partition_sizes) < 110


def test_quality_scores_match_regularized_discriminant_analysis(spark):
    rng = np.random.default_rng(6)
    samples_by_class = [
        rng.normal(0, 1.2, (60, len(QUALITY_FEATURES))),
        rng.normal(0.3, 1, (140, len(QUALITY_FEATURES))),
    ]
    examples = [
        (label, point.tolist())
        for label, samples in enumerate(samples_by_class)
        for point in samples
    ]
    model = fit_quality(
        make_df("label int, statistics array<double>", examples),
        pooling=0.2,
        shrinkage=0.1,
    )

    points = np.concatenate(samples_by_class)
    densities = []
    pooled = sum(
        np.cov(samples.T, bias=True) * len(samples) for samples in samples_by_class
    ) / len(points)
    for samples in samples_by_class:
        covariance = 0.9 * (
            0.8 * np.cov(samples.T, bias=True) + 0.2 * pooled
        ) + 0.1 * np.diag(points.var(axis=0) + 1e-3)
        centered = points - samples.mean(axis=0)
        exponents = (
            np.einsum("ij,jk,ik->i", centered, np.linalg.inv(covariance), centered) / -2
        )
        densities.append(
            (len(samples) + 1) * np.exp(exponents) / np.sqrt(np.linalg.det(covariance))
        )
    assert model.probabilities(points) == pytest.approx(densities[1] / sum(densities))


def test_quality_falls_back_to_smoothed_prior_when_a_class_is_missing(spark):
    labels = make_df("doc_id bigint, quality int", [(903, 1), (904, 1)])
    assert values(
        score_quality(make_documents_df(EDGE_CASE_ROWS), labels), "score"
    ) == pytest.approx([0.75] * len(EDGE_CASE_ROWS))
    assert score_quality(make_documents_df([]), labels).isEmpty()


def hash_char_ngrams(word: str) -> list[int]:
    """Hash each character n-gram of a space-padded word, one character at a time."""
    padded, hashes = f" {word} ", []
    for ngram in (
        padded[i : i + n] for n in NGRAM_SIZES for i in range(len(padded) - n + 1)
    ):
        value = 0
        for character in ngram:
            value = (value ^ ord(character)) * 0x9E3779B97F4A7C15 % 2**64
        hashes.append(value >> (64 - HASH_BITS))
    return hashes


def test_quality_features_match_hand_computed_values():
    text = "No no no, 42!\nNo no no, 42!\nend end"
    entropy = -sum(
        count / 35 * math.log2(count / 35) for count in Counter(text).values()
    )
    assert len(set(pairwise(text.split()))) == 6
    ratios = [2 / 35, 4 / 35, 2 / 35, 2 / 35, 5 / 10, 1 / 10, 1 / 10, 3 / 10, 1 / 3]
    expected = [
        *map(math.log1p, (10, 3.5, 10 / 3, entropy)),
        *(math.asin(ratio**0.5) for ratio in ratios),
    ]
    assert extract_quality_features(text.encode()) == pytest.approx(expected)


def test_character_ngrams_use_padded_words():
    tokenized = TokenizedTexts(
        [text.encode() for text in ("Ab, ab-ABÉ😀 abcdefgh", "", "a")]
    )
    word_indices, hashes = toxicity.hash_character_ngrams(tokenized.distinct)
    assert list(tokenized.distinct) == ["ab", "abé😀", "abcdefgh", "", "a"]
    for word_index, word in enumerate(tokenized.distinct):
        assert sorted(hashes[word_indices == word_index]) == sorted(
            hash_char_ngrams(word)
        )


def test_toxicity_score_is_max_over_sliding_windows():
    texts = [*map(insulting, range(20, 140, 7)), "", "?!", "Grubwit " * 99]
    rng = np.random.default_rng(3)
    ngrams = np.unique(
        [
            ngram
            for word in texts[-4].lower().split()
            for ngram in hash_char_ngrams(word)
        ]
    )
    model = toxicity.ToxicityModel(ngrams, *rng.normal(0, 0.3, (2, len(ngrams))), -1.0)
    coefficients = dict(zip(ngrams, model.ratios * model.weights))
    expected = []
    for text in texts:
        words = re.findall(r"\w+", text.lower())
        windows = [
            set(words[i : i + 60]) for i in range(0, max(len(words) - 30, 1), 30)
        ]
        margin = max(
            sum(
                coefficients.get(ngram, 0)
                for word in window
                for ngram in hash_char_ngrams(word)
            )
            for window in windows
        )
        expected.append(1 / (1 + math.exp(1 - margin)))
    assert model.probabilities([text.encode() for text in texts]) == pytest.approx(
        expected
    )


def test_toxicity_predictions_are_robust_to_clean_text_padding(spark):
    docs, labels = (
        spark.read.parquet(f"{data_folder('sf0.1')}/{name}.parquet")
        for name in ("documents", "labels")
    )
    is_held_out = "crc32(string(doc_id)) % 5 = 0"
    model = fit_toxicity(docs, labels.filter(f"not {is_held_out}"))
    held_out_rows = values(
        docs.join(labels.filter(is_held_out), "doc_id"), "toxic", "text"
    )
    clean, toxic = (
        [text.encode() for label, text in held_out_rows if label == target]
        for target in (0, 1)
    )
    clean_words = b" ".join(random.Random(0).sample(clean, len(clean))).split()
    rng = random.Random(1)

    def compute_flagged_rate(texts: list[bytes], n_words: int) -> float:
        starts = rng.choices(range(len(clean_words) - n_words), k=len(texts))
        padded = [
            b" ".join([text, *clean_words[start : start + n_words]])
            for text, start in zip(texts, starts)
        ]
        return np.mean(model.probabilities(padded) >= 0.5)

    for n_words in (0, 1000, 5000, 19_000):
        assert compute_flagged_rate(toxic, n_words) >= 0.9
        assert compute_flagged_rate(clean[::3], n_words) <= 0.01


@pytest.mark.parametrize(
    ("query", "folds", "fold"),
    [(queries.quality_scores, 4, 2), (queries.toxicity_scores, 5, 0)],
)
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, query, folds, fold):
    def compute_scores(flip: bool) -> list[float]:
        (data_dir := tmp_path / str(flip)).mkdir()
        flip_mask = (
            flip and zlib.crc32(str(seed).encode()) % folds == fold
            for seed in range(240)
        )
        labels = [
            (seed, *[int((seed % 4 == 0) != is_flipped)] * 2)
            for seed, is_flipped in enumerate(flip_mask)
        ]
        pq.write_table(
            make_arrow_table(DOCUMENTS_SCHEMA, corpus(insulting)[:400]),
            data_dir / "documents.parquet",
        )
        pq.write_table(
            make_arrow_table("doc_id bigint, quality int, toxic int", labels),
            data_dir / "labels.parquet",
        )
        return [
            score for _, score in values(query(spark, str(data_dir)), "doc_id", "score")
        ]

    baseline, flipped = run_concurrently(
        spark, lambda: compute_scores(False), lambda: compute_scores(True)
    )
    assert flipped == pytest.approx(baseline) and max(baseline) - min(baseline) > 0.5


def test_toxicity_model_generalizes_to_held_out_documents(spark):
    toxic_suffix_row = (
        950,
        generate_text(1, 5000) + " " + " ".join(INSULTS),
        "en",
        "src0",
    )
    docs = make_documents_df([*corpus(insulting), toxic_suffix_row])
    labels = make_df(
        "doc_id bigint, toxic int",
        [(seed, int(seed % 4 == 0)) for seed in range(240)] + EDGE_CASE_LABELS,
    )
    model = fit_toxicity(docs, labels, training=TrainingConfig(max_examples=200))

    scored_rows = records(score_toxicity(docs, model))
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    assert {row["doc_id"] for row in scored_rows if row["score"] >= 0.5} == {
        *range(0, 400, 4),
        950,
    }
    assert_extra_columns_preserved(scored_rows, "score")
    non_toxic_rows = records(drop_toxic(docs, model))
    assert len(non_toxic_rows) == 300 + len(EDGE_CASE_ROWS)
    assert_extra_columns_preserved(non_toxic_rows)


def test_features_are_scaled_by_log_count_ratios_after_deduplicating_ids(spark):
    rows = make_document_rows(["a", "a a", "a b", "b", "b", "b"] * 10)
    labels = make_df("doc_id bigint, toxic int", enumerate([1, 1, 0, 0, 0, 0] * 10))
    model = fit_toxicity(make_documents_df(rows + rows[:1] * 500), labels)
    # Toxic texts have 20 n-grams, all " a ". Clean ones have 50, of which 10 are " a " and the rest " b ".
    assert list(model.ratios) == pytest.approx(
        [math.log((20 + 1) / (10 * 21 / 51 + 1))]
    )


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0), ([(903, 0)], 0), ([(903, 1)], 1), ([(900, 0), (901, 1)], 0.5)],
)
def test_toxicity_falls_back_to_class_prior_on_degenerate_training_data(
    spark, labels, score
):
    model = fit_toxicity(
        make_documents_df(EDGE_CASE_ROWS), make_df("doc_id bigint, toxic int", labels)
    )
    assert values(
        score_toxicity(make_documents_df(EDGE_CASE_ROWS), model), "score"
    ) == [score] * len(EDGE_CASE_ROWS)
    assert score_toxicity(make_documents_df([]), model).isEmpty()


def test_quality_model_save_load_preserves_scores(spark, tmp_path):
    docs = make_documents_df(corpus(junk))
    path = str(tmp_path / "quality.json")
    examples = docs.filter("doc_id between 0 and 239").selectExpr(
        "text", "int(doc_id % 4 > 0) as label"
    )
    model = fit_quality(examples.withColumn("statistics", statistics()))
    quality.save_model(spark, model, path)
    assert values(docs.select(quality.load_model(spark, path).score())) == values(
        docs.select(model.score())
    )
    with pytest.raises(FileExistsError):
        quality.save_model(spark, model, path)


@pytest.mark.parametrize("labels", [[], [1, 1, 0, 0]])
def test_toxicity_model_save_load_preserves_scores(spark, tmp_path, labels):
    docs = make_documents_df(make_document_rows(["a", "a", "b", "b", "a b", None]))
    path = str(tmp_path / "toxicity.json")
    model = fit_toxicity(docs, make_df("doc_id bigint, toxic int", enumerate(labels)))
    toxicity.save_model(spark, model, path)
    assert values(docs.select(toxicity.load_model(spark, path).score())) == values(
        docs.select(model.score())
    )
