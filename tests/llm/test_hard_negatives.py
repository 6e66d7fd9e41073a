"""Tests for segment score bounds and hard negative mining against brute-force pairwise scoring."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratemill.llm.hard_negatives import MiningConfig, mine_hard_negatives
from ratemill.llm.segments import (
    SEGMENT_WIDTHS,
    SUMMARY_COLUMNS,
    Vectors,
    compute_segment_summaries,
)
from tests.builders import make_df
from tests.llm import plain
from tests.llm.corpora import (
    EMBEDDINGS_SCHEMA,
    EDGE_CASE_VECTORS,
    count_by_columns,
    generate_vectors,
)

TRIPLET_COLUMNS = (
    "anchor_id",
    "positive_id",
    "rank",
    "negative_id",
    "positive_score",
    "negative_score",
)


def make_vector_block(matrix: list[list[int]]) -> Vectors:
    vectors = pa.array(matrix)
    return Vectors.of(
        pa.table(
            [vectors, *compute_segment_summaries(vectors)], ["vector", *SUMMARY_COLUMNS]
        )
    )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.integers(-(2**28), 2**28), min_size=32, max_size=32),
        min_size=1,
        max_size=3,
    )
)
def test_bounds_contain_exact_score(matrix):
    block = make_vector_block(matrix)
    row_indices = np.arange(len(matrix))
    for width in SEGMENT_WIDTHS:
        for lower, upper, vector in zip(
            *block.bounds(row_indices, block, 0, width), matrix
        ):
            assert (
                float(lower)
                <= sum(a * b for a, b in zip(vector, matrix[0]))
                <= float(upper)
            )


def test_each_segment_width_prunes_more_candidates_on_clustered_data():
    rng = np.random.default_rng(2)
    centroids = np.repeat(rng.normal(0, 40, (30, 4)), 16, axis=1)
    matrix = (
        centroids[rng.integers(0, 30, 3000)] + rng.normal(0, 12, (3000, 64))
    ).astype(int)
    block = make_vector_block(matrix.tolist())
    top_10_threshold = np.sort(matrix @ matrix[0])[-10]
    candidate_counts = [
        (block.bounds(np.arange(3000), block, 0, width)[1] >= top_10_threshold).sum()
        for width in SEGMENT_WIDTHS
    ]
    assert (
        3000 > candidate_counts[0] > candidate_counts[1] > candidate_counts[2] >= 10
        and candidate_counts[2] < 300
    )


@pytest.mark.parametrize(
    ("n_rows", "every", "block_components"), [(6000, 100, 1 << 21), (300, 5, 96 * 40)]
)
def test_triplets_match_brute_force_across_block_sizes(
    spark, n_rows, every, block_components
):
    rows = generate_vectors(n_rows) + EDGE_CASE_VECTORS
    embeddings_df = make_df(EMBEDDINGS_SCHEMA, rows).selectExpr(
        "*", *(f"'x' as {name}" for name in ("row", "vector", "score"))
    )
    triplets_df = mine_hard_negatives(
        embeddings_df,
        F.col("vec_id") % every == 0,
        MiningConfig(block_components=block_components),
    )
    assert count_by_columns(triplets_df, *TRIPLET_COLUMNS) == plain.hard_negatives(
        rows, set(range(-1000, 10_000, every))
    )


def test_excludes_vectors_that_would_overflow_64_bit_scores(spark):
    rows = generate_vectors(60)
    triplets_df = mine_hard_negatives(
        make_df(EMBEDDINGS_SCHEMA, [*rows, (99, [1e30] * 40, rows[1][2])]),
        F.col("vec_id") == 1,
    )
    assert count_by_columns(triplets_df, *TRIPLET_COLUMNS) == plain.hard_negatives(
        rows, {1}
    )


@pytest.mark.parametrize("rows", [[], generate_vectors(9)[1:]])
def test_returns_no_triplets_without_anchors(spark, rows):
    assert mine_hard_negatives(
        make_df(EMBEDDINGS_SCHEMA, rows), F.col("vec_id") == 0
    ).isEmpty()


def test_rejects_inverted_score_band():
    with pytest.raises(ValueError, match="band"):
        MiningConfig(lowest_percent=91)
