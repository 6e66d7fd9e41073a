"""Tests for SimHash fingerprints, the anchor-point join and connected components against brute force."""

import random
from itertools import pairwise

import numpy as np
import pytest

from ratemill.llm import anchors
from ratemill.llm.anchors import (
    link_similar_fingerprints,
    compute_home_anchors,
    compute_syndromes,
)
from ratemill.llm.components import connected_components
from ratemill.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.builders import make_df, values
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
    records,
    make_document_rows,
    has_text_shuffle,
    count_by_columns,
)
from tests.llm.plain import signed

NEAR_DUPLICATES = [
    f"{generate_text(seed, 1500)} {generate_text(suffix_length, suffix_length)}"
    for seed in range(4)
    for suffix_length in range(6)
]
ROWS = (
    make_document_rows(
        [*NEAR_DUPLICATES, "ONE", "a b", "a  B\n", "a b c a b c", "É", "é"]
    )
    + EDGE_CASE_ROWS
)


def test_fingerprints_are_within_hamming_distance_one_of_an_anchor():
    fingerprints = np.random.default_rng(1).integers(0, 2**64, 10_000, np.uint64)
    assert not compute_syndromes(compute_home_anchors(fingerprints)).any()
    assert (
        np.bitwise_count(fingerprints ^ compute_home_anchors(fingerprints)).max() == 1
    )


@pytest.mark.parametrize(
    ("distance", "homes_per_cell"), [(1, 10_000), (2, 10_000), (2, 40), (3, 10_000)]
)
def test_anchor_join_components_match_brute_force(spark, distance, homes_per_cell):
    rng, fingerprints = random.Random(distance), set()
    for fingerprint in (
        0,
        2**64 - 1,
        *(rng.getrandbits(rng.choice([56, 64])) for _ in range(80)),
    ):
        for _ in range(6):
            fingerprints.add(fingerprint)
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(range(rng.choice([0, 54]), 64), rng.randint(1, 4))
            )
    groups = [
        set(map(signed, group))
        for group in plain.hamming_components(fingerprints, distance)
    ]
    expected = sorted(
        (fingerprint, min(group))
        for group in groups
        for fingerprint in group - {min(group)}
    )
    fingerprints_df = make_df(
        "fingerprint bigint", [(signed(fingerprint),) for fingerprint in fingerprints]
    ).coalesce(2)
    assert (
        values(
            connected_components(
                link_similar_fingerprints(fingerprints_df, distance, homes_per_cell)
            )
        )
        == expected
    )


def test_repartitions_only_fingerprints_in_dense_cluster(spark, monkeypatch):
    rng = random.Random(7)
    original_meet = anchors._meet
    row_counts_by_prefix_bits = {}

    def spy_meet(assigned_df, cell_index: anchors.AnchorCellIndex):
        row_counts_by_prefix_bits[64 - cell_index.shift] = assigned_df.count()
        return original_meet(assigned_df, cell_index)

    cluster = {
        1 << first_bit | 1 << second_bit
        for first_bit in range(58)
        for second_bit in range(58)
    }
    rows = [
        (signed(fingerprint),)
        for fingerprint in cluster
        | {rng.getrandbits(64) | 1 << 63 for _ in range(5000)}
    ]
    monkeypatch.setattr(anchors, "_meet", spy_meet)
    edges_df = link_similar_fingerprints(
        make_df("fingerprint bigint", rows), 2, homes_per_cell=1000
    )
    assert values(connected_components(edges_df)) == [
        (fingerprint, 1) for fingerprint in sorted(cluster - {1})
    ]
    assert row_counts_by_prefix_bits.pop(8) == len(rows) and 0 < max(
        row_counts_by_prefix_bits.values()
    ) <= len(cluster)


def test_connected_components_merge_across_tasks(spark):
    chain = random.Random(2).sample(range(24), 24)
    edges = [*pairwise(chain), *((200, leaf) for leaf in range(100, 120)), (300, 300)]
    expected = [(node, 0) for node in range(1, 24)] + [
        (node, 100) for node in (*range(101, 120), 200)
    ]
    assert (
        values(
            connected_components(
                make_df("node bigint, parent bigint", edges), links_per_task=12
            )
        )
        == expected
    )


def test_near_duplicate_groups_match_brute_force(spark):
    groups = records(find_near_duplicates(make_documents_df(ROWS)))
    actual = [row | {"fingerprint": row["fingerprint"] % 2**64} for row in groups]
    assert count_by_columns(
        actual, "doc_id", "fingerprint", "component_id"
    ) == plain.near_duplicate_groups(ROWS)
    assert len(count_by_columns(actual, "component_id")) + 4 < len(
        count_by_columns(actual, "fingerprint")
    )


def test_deduplication_keeps_one_row_per_group(spark, executed):
    actual = records(drop_near_duplicates(make_documents_df(ROWS)))
    assert sorted((row["doc_id"] for row in actual), key=plain.nulls_last) == sorted(
        (
            doc_id
            for doc_id, _, component_id in plain.near_duplicate_groups(ROWS)
            if doc_id == component_id
        ),
        key=plain.nulls_last,
    )
    assert_extra_columns_preserved(actual)
    assert not has_text_shuffle(executed)


def test_empty_corpus_returns_no_groups(spark):
    assert find_near_duplicates(make_documents_df([])).isEmpty()
    assert drop_near_duplicates(make_documents_df([])).isEmpty()
