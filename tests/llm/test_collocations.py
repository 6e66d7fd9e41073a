"""Tests for collocation mining against a brute-force, in-memory reference implementation."""

import random

import pytest

from ratemill.llm.collocations import (
    PhraseCounts,
    count_phrases,
    mine_collocations,
    score_phrases,
    top_phrases_per_language,
)
from tests.builders import make_df, values
from tests.comparing import count_shuffles_above
from tests.llm import plain
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, make_document_rows

COLUMNS = ("lang", "phrase", "count", "left_count", "right_count", "score", "n")
FREQUENT_PHRASES_SCHEMA = "lang string, phrase string, n_words int, count bigint"
TEXT_FRAGMENTS = [
    "New York",
    "new york city HALL",
    "a",
    "a a",
    "É",
    "é",
    "x\u00a0y",
    "\t",
    "of",
    "\x0b",
    ".",
    "b,",
    "rare",
]
_rng = random.Random(5)
ROWS = EDGE_CASE_ROWS + [
    (
        doc_id,
        " ".join(_rng.choices(TEXT_FRAGMENTS, k=doc_id % 40)),
        _rng.choice(["en", "en", "und", "", None]),
        "src0",
    )
    for doc_id in range(300)
]


@pytest.mark.parametrize("rules", [(3, 10, 50), (5, 7, 80)])
def test_collocations_match_brute_force(spark, settings, rules):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    expected = plain.collocations(ROWS, *rules)
    assert len(expected) > 200
    assert values(
        mine_collocations(make_documents_df(ROWS), *rules), *COLUMNS
    ) == sorted(expected)


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    base = 3_000_000_000_001
    counts = {
        "x y z": base,
        "x": 3 * base + 1,
        "y z": 3 * base,
        "x y": 3 * base - 1,
        "z": 3 * base + 7,
        "y": 3 * base,
    }
    frequent = make_df(
        FREQUENT_PHRASES_SCHEMA,
        [
            ("en", phrase, len(phrase.split()), count)
            for phrase, count in counts.items()
        ],
    )
    scored = score_phrases(
        PhraseCounts(frequent, make_df("lang string, n bigint", [("en", 10 * base)])),
        50,
    )
    assert values(scored, "phrase", "left_count", "score") == [
        ("x y", 3 * base + 1, 999_999),
        ("x y z", 3 * base + 1, 111_111),
        ("y z", 3 * base, 999_999),
    ]


def test_ranking_breaks_ties_by_count_then_phrase_bytes(spark):
    rows = [
        ("en", "😀 a", 5, 9),
        ("en", "\uffee a", 5, 9),
        ("en", "z z", 6, 9),
        ("en", "a a", 7, 8),
        ("de", "b", 1, 1),
    ]
    ranked = top_phrases_per_language(
        make_df("lang string, phrase string, count bigint, score bigint", rows), 3
    )
    assert values(ranked, "lang", "rank", "phrase") == [
        ("de", 1, "b"),
        ("en", 1, "z z"),
        ("en", 2, "\uffee a"),
        ("en", 3, "😀 a"),
    ]


def test_counts_phrases_across_blocks_without_shuffling_bucketed_table(
    spark, settings, executed
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    phrase_counts = count_phrases(
        make_documents_df(make_document_rows(["a b c", None, "A b. c", "."] * 10)),
        3,
        11,
        block_bytes=1,
    )
    assert values(phrase_counts.frequent, "phrase", "count") == [
        ("a", 20),
        ("a b", 20),
        ("b", 20),
        ("c", 20),
    ]
    join_plans = [plan for plan in executed if "SortMergeJoin" in plan]
    assert [
        count_shuffles_above("FileScan.*Bucketed: true", plan) for plan in join_plans
    ] == [0, 0]


def test_empty_corpus_has_no_phrases(spark):
    assert top_phrases_per_language(
        mine_collocations(make_documents_df([])), 5
    ).isEmpty()
