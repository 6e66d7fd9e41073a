"""Tests for k-d tree sharding: balanced byte sizes, disjoint bounding boxes, contiguous slots and lossless round trips."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ratemill.llm.sharding import assign_shards, stored_size, write_shards
from tests.builders import make_df, values
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
    records,
    count_by_columns,
)

_rng = random.Random(4)
# A third of the rows share one text; every other text appears twice.
_TEXTS = [generate_text(0, 20)] * 600 + [
    f"{seed} {generate_text(seed, _rng.randint(1, 30))}" for seed in range(600)
] * 2
SKEWED_ROWS = [
    (doc_id, text, "en" if len(text) % 3 else "de", "src0")
    for doc_id, text in enumerate([*_TEXTS, generate_text(1, 90)])
]


def group_by_shard(rows: list[dict]) -> dict[int, list[dict]]:
    shards = defaultdict(list)
    for row in rows:
        shards[row["shard"]].append(row)
    assert all(
        sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def test_shards_are_balanced_and_disjoint_regardless_of_partitioning(spark):
    actual, repartitioned = (
        records(
            assign_shards(make_documents_df(SKEWED_ROWS, n), ["lang", stored_size()], 7)
        )
        for n in (1, 4)
    )
    assert count_by_columns(actual, "doc_id", "shard", "slot") == count_by_columns(
        repartitioned, "doc_id", "shard", "slot"
    )
    shards = group_by_shard(actual)
    assert sorted(shards) == list(range(7))

    sizes = [row["size"] for row in actual]
    assert all(
        abs(sum(row["size"] for row in shard_rows) - sum(sizes) / 7) <= max(sizes)
        for shard_rows in shards.values()
    )
    for left, right in combinations(shards.values(), 2):
        left_sizes, right_sizes = (
            [row["size"] for row in shard_rows] for shard_rows in (left, right)
        )
        shared_languages = {row["lang"] for row in left} & {
            row["lang"] for row in right
        }
        assert (
            max(left_sizes) <= min(right_sizes)
            or max(right_sizes) <= min(left_sizes)
            or len(shared_languages) <= 1
        )
    shard_count_by_text = Counter(
        text for text, _ in count_by_columns(actual, "text", "shard")
    )
    assert [text for text, count in shard_count_by_text.items() if count > 1] == [
        _TEXTS[0]
    ]


def test_shards_match_reference_kd_tree_and_colocate_duplicates_regardless_of_metadata(
    spark,
):
    rows = [
        (doc_id, text, [_rng.randrange(90), _rng.randrange(9)])
        for doc_id, text, *_ in SKEWED_ROWS
    ]
    rows += rows[:1] * 40 + rows[700:720]
    docs_df = make_df("doc_id bigint, text string, at array<int>", rows)
    actual = records(
        assign_shards(docs_df, [F.col("at")[0], F.col("at")[1]], 11, tolerance=0)
    )
    assert count_by_columns(actual, "doc_id", "shard") == plain.kd_shards(rows, 11)
    shard_count_by_text = Counter(
        text for text, _ in count_by_columns(actual, "text", "shard")
    )
    assert [text for text, count in shard_count_by_text.items() if count > 1] == [
        _TEXTS[0]
    ]


def test_splits_on_widest_dimension_until_target_size(spark):
    grid_df = spark.range(64).selectExpr(
        "id as doc_id", "string(10 + id) as text", "id % 8 as x", "id div 8 as y"
    )
    quadrants_df = assign_shards(grid_df, ["x", "y"], target_bytes=16 * 18).selectExpr(
        "x div 4", "y div 4", "shard"
    )
    assert values(quadrants_df.distinct()) == [
        (0, 0, 0),
        (0, 1, 1),
        (1, 0, 2),
        (1, 1, 3),
    ]


def test_round_trip_preserves_edge_case_rows(spark, tmp_path):
    doc_id_or_nan = F.when(F.col("doc_id") % 2 == 0, float("nan")).otherwise(
        F.col("doc_id")
    )
    sharded_df = assign_shards(
        make_documents_df(EDGE_CASE_ROWS), ["source", doc_id_or_nan], 3
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    actual = records(spark.read.parquet(str(tmp_path / "shards")))
    assert set(group_by_shard(actual)) <= {0, 1, 2}
    expected = Counter(
        (doc_id, text, len((text or "").encode()) + 16)
        for doc_id, text, *_ in EDGE_CASE_ROWS
    )
    assert count_by_columns(actual, "doc_id", "text", "size") == expected
    assert_extra_columns_preserved(actual, "size", "shard", "slot")
    for shard_dir in (tmp_path / "shards").glob("shard=*"):
        slots = [
            slot
            for file in sorted(shard_dir.glob("part-*"))
            for slot in pq.ParquetFile(file).read()["slot"]
        ]
        assert [slot.as_py() for slot in slots] == list(range(len(slots)))


def test_duplicate_rows_are_rarely_adjacent_within_shard(spark):
    duplicated_df = spark.range(12_000).selectExpr(
        "id div 2 as doc_id", "'' as text", "'en' as lang"
    )
    for shard_rows in group_by_shard(
        records(assign_shards(duplicated_df, ["lang"], 2))
    ).values():
        ordered_doc_ids = [
            row["doc_id"] for row in sorted(shard_rows, key=lambda row: row["slot"])
        ]
        assert set(Counter(ordered_doc_ids).values()) == {2}
        assert (
            sum(left == right for left, right in pairwise(ordered_doc_ids))
            < len(shard_rows) / 30
        )


def test_heavily_duplicated_row_is_split_across_balanced_shards(spark):
    columns = (
        "if(id % 3 = 0, null, id) as doc_id",
        "if(id % 3 = 0, 'same', string(1000 + id)) as text",
        "'en' as lang",
    )
    corpora = (spark.range(1800, numPartitions=n).selectExpr(*columns) for n in (1, 5))
    actual, repartitioned = (
        records(assign_shards(docs_df, ["lang"], 8)) for docs_df in corpora
    )
    assert count_by_columns(actual, "doc_id", "shard", "slot") == count_by_columns(
        repartitioned, "doc_id", "shard", "slot"
    )
    assert [len(shard_rows) for shard_rows in group_by_shard(actual).values()] == [
        225
    ] * 8
    assert count_by_columns(actual, "doc_id", "text")[None, "same"] == 600


def test_empty_corpus_returns_no_shards(spark):
    assert assign_shards(make_documents_df([]), ["lang"], target_bytes=100).isEmpty()


@pytest.mark.parametrize(
    "sizes", [{}, {"n_shards": 0}, {"n_shards": 2, "target_bytes": 9}]
)
def test_requires_exactly_one_positive_size_argument(spark, sizes):
    with pytest.raises(ValueError, match="n_shards or target_bytes"):
        assign_shards(make_documents_df([]), ["lang"], **sizes)
