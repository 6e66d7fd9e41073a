"""Tests for winnowing-based decontamination against an exhaustive sliding-window search."""

import random
from collections import Counter

import pytest

from ratemill.llm import decontamination
from ratemill.llm.decontamination import (
    Winnowing,
    drop_contaminated,
    find_contamination,
)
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

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = generate_text(1, 30).split()
_rng = random.Random(3)
# A two-word vocabulary produces many duplicate k-grams and ties for the minimum hash.
TWO_WORD_TEXTS = [
    " ".join(_rng.choices(["yes", "no"], [4, 1], k=length))
    for length in (14, 25, 300, 300, 9)
]
BENCHMARK_ITEMS = [
    (1, " ".join(QUESTION)),
    (10, " ".join(QUESTION[5:17])),
    (2, TWO_WORD_TEXTS[0]),
    (2, TWO_WORD_TEXTS[1]),
    (3, "One"),
    (4, "seven short words make this whole item"),
    (5, None),
    (6, "?!"),
    (None, " ".join(generate_text(908, 40).split()[:12])),
    (7, " ".join(generate_text(905, 60_000).split()[-10:])),
]
ROWS = EDGE_CASE_ROWS + make_document_rows(
    [
        *(
            f"{generate_text(offset, 5)} {' '.join(QUESTION[offset : offset + length])} end"
            for offset in range(12)
            for length in (9, 10, 11)
        ),
        "\n-- ".join(QUESTION).upper(),
        "_".join(QUESTION * 2),
        "Seven short words make this whole item, but seven short words make this whole",
        " ".join(QUESTION[:5]),
        " ".join(QUESTION[5:10]),
        *TWO_WORD_TEXTS,
    ]
)


@pytest.mark.parametrize(
    "method", [Winnowing(), Winnowing(gram_words=3, screen_bits=12)]
)
def test_contamination_matches_brute_force(spark, method):
    actual = Counter()
    for row in records(
        find_contamination(
            make_documents_df(ROWS), make_df(BENCHMARK_SCHEMA, BENCHMARK_ITEMS), method
        )
    ):
        hit_positions = frozenset(
            position
            for span in row["spans"]
            for position in range(span["start"], span["end"])
        )
        assert row["n_hit"] == len(hit_positions)
        actual[
            row["doc_id"], row["n_words"], hit_positions, frozenset(row["item_ids"])
        ] += 1
    assert actual == Counter(plain.contamination(ROWS, BENCHMARK_ITEMS))


def test_drops_only_contaminated_rows(spark):
    actual = records(
        drop_contaminated(
            make_documents_df(ROWS), make_df(BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
        )
    )
    clean_rows = [
        row[:2]
        for row, (_, _, hit_positions, _) in zip(
            ROWS, plain.contamination(ROWS, BENCHMARK_ITEMS)
        )
        if not hit_positions
    ]
    assert count_by_columns(actual, "doc_id", "text") == Counter(clean_rows)
    assert_extra_columns_preserved(actual)


def test_empty_tables(spark):
    assert values(
        find_contamination(
            make_documents_df(EDGE_CASE_ROWS), make_df(BENCHMARK_SCHEMA, [])
        ),
        "n_hit",
    ) == [0] * len(EDGE_CASE_ROWS)
    assert find_contamination(
        make_documents_df([]), make_df(BENCHMARK_SCHEMA, BENCHMARK_ITEMS)
    ).isEmpty()


@pytest.mark.parametrize("n_items", [0, 100])
def test_avoids_text_shuffle_without_broadcast(spark, executed, n_items):
    rows = [
        (1000 + seed, generate_text(1000 + seed, 20), "en", "src0")
        for seed in range(1500)
    ] + EDGE_CASE_ROWS
    benchmark_df = make_df(
        "item_id bigint, text string", [row[:2] for row in rows[:n_items]]
    )
    actual = records(drop_contaminated(make_documents_df(rows), benchmark_df))
    assert not has_text_shuffle(executed)
    assert count_by_columns(actual, "doc_id", "text") == Counter(
        row[:2] for row in rows[n_items:]
    )
    assert_extra_columns_preserved(actual)


def test_shared_benchmark_prefix_does_not_cause_join_explosion(spark, monkeypatch):
    original_join = decontamination.salted_join
    join_row_counts = []

    def spy_join(*args):
        join_row_counts.append(original_join(*args).count())
        return original_join(*args)

    items = [
        (item_id, f"{' '.join(QUESTION[:12])} {generate_text(item_id, 3)}")
        for item_id in range(300)
    ]
    texts = [
        f"{generate_text(seed, 5)} start {' '.join(QUESTION[1:10])} stop {generate_text(seed, 4)}"
        for seed in range(200)
    ]
    rows = make_document_rows([*texts, " ".join(QUESTION[:10])])
    monkeypatch.setattr(decontamination, "salted_join", spy_join)
    result_df = find_contamination(
        make_documents_df(rows), make_df(BENCHMARK_SCHEMA, items)
    ).selectExpr("doc_id", "n_hit", "size(item_ids)")
    assert values(result_df) == [
        (doc_id, len(hit_positions), len(item_ids))
        for doc_id, _, hit_positions, item_ids in plain.contamination(rows, items)
    ]
    assert len(rows) / 2 < join_row_counts[0] and max(join_row_counts) <= 2 * (
        len(rows) + len(items)
    )
