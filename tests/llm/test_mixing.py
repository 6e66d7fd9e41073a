"""Tests for token budgets against hand-computed values and per-leaf sampling against a sequential reference."""

import os
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratemill.llm import queries, recipes
from ratemill.llm.corpus import document_key, read_table
from ratemill.llm.mixing import MixLevel, MixRecipe, mix_documents, plan_budgets
from ratemill.llm.tokens import DEFAULT_VOCABULARY_FILE
from tests.builders import make_df, values
from tests.comparing import data_folder
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
    records,
    count_by_columns,
)

NESTED_RECIPE = MixRecipe(
    (MixLevel("lang", {"en": 3, "de": 1, "xx": 0}), MixLevel("source", {"b": 2}))
)
AVAILABLE_TOKENS = {
    ("en", "a"): 1000,
    ("en", "b"): 100,
    ("en", "c"): 400,
    ("de", "a"): 5000,
    ("xx", "a"): 50,
}


@pytest.mark.parametrize(
    ("settings", "budgets"),
    [
        ({"total_tokens": 160}, [30, 60, 30, 40, 0]),
        # The en/b shortfall is redistributed within en.
        ({"total_tokens": 800}, [250, 100, 250, 200, 0]),
        # de exceeds its 25% share only after en is exhausted.
        ({"total_tokens": 4000}, [1000, 100, 400, 2500, 0]),
        ({"total_tokens": 3001, "max_epochs": 2}, [1251, 200, 800, 750, 0]),
        ({"share": 9.0, "max_epochs": 1.5}, [1500, 150, 600, 7500, 0]),
    ],
)
def test_redistributes_shortfall_to_sibling_leaves_first(spark, settings, budgets):
    leaves_df = make_df("leaf array<string>, supply bigint", AVAILABLE_TOKENS.items())
    actual = records(plan_budgets(leaves_df, replace(NESTED_RECIPE, **settings)))
    assert {tuple(row["leaf"]): row["budget"] for row in actual} == dict(
        zip(AVAILABLE_TOKENS, budgets)
    )


@pytest.mark.parametrize(
    ("seed", "partitions", "broadcast"), [(1, 1, "10m"), (2, 4, "-1")]
)
def test_each_leaf_samples_full_epochs_then_seeded_partial_epoch(
    spark, settings, seed, partitions, broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    rows = [
        (
            doc_id,
            generate_text(doc_id, 1 + doc_id % 9),
            "en",
            "b" if doc_id < 20 else "a",
        )
        for doc_id in range(400)
    ]
    docs_df = make_documents_df(rows, partitions)
    expected = Counter()
    for source, budget in {"a": 130, "b": 260}.items():
        full_epochs, remaining_tokens = divmod(
            budget,
            sum(
                len(text.split())
                for _, text, _, row_source in rows
                if row_source == source
            ),
        )
        sort_key = F.xxhash64(
            F.lit(seed), F.lit(full_epochs).cast("long"), F.xxhash64(document_key())
        )
        for row in (
            docs_df.filter(F.col("source") == source).orderBy(sort_key).collect()
        ):
            expected.update(
                (row.doc_id, epoch)
                for epoch in range(full_epochs + (remaining_tokens > 0))
            )
            remaining_tokens -= len(row.text.split())
    mixed_df = mix_documents(
        docs_df,
        replace(NESTED_RECIPE, total_tokens=390, max_epochs=3, seed=seed),
        tokens=F.size(F.split("text", " ")),
    )
    assert count_by_columns(mixed_df, "doc_id", "epoch") == expected
    assert {epoch for _, epoch in expected} == {0, 1, 2}


def test_training_mix_matches_reference_using_tokenizer_counts(spark):
    folder = data_folder("sf0.1")
    recipe = recipes.build_training_recipe(recipes.read_domains(spark, folder))
    docs_df = read_table(spark, folder, "documents")
    doc_hash = F.xxhash64(document_key())
    sort_keys = F.array(
        *(
            F.xxhash64(F.lit(recipe.seed), F.lit(epoch).cast("long"), doc_hash)
            for epoch in (0, 1)
        )
    )
    rows = records(docs_df.withColumn("turns", sort_keys))
    candidates_by_leaf = defaultdict(list)
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
    )
    for row, tokens in zip(
        rows, tokenizer.encode_batch_fast([row["text"] for row in rows])
    ):
        leaf = recipe.levels[0].groups[row["source"]], row["lang"], row["source"]
        candidates_by_leaf[leaf] += [
            (epoch, sort_key, row["doc_id"], len(tokens))
            for epoch, sort_key in enumerate(row["turns"])
        ]

    def get_weight(node: tuple) -> float:
        level = recipe.levels[len(node) - 1]
        return level.weights.get(node[-1], level.default_weight)

    available_tokens = {
        leaf: sum(candidate[-1] for candidate in candidates)
        for leaf, candidates in candidates_by_leaf.items()
    }
    expected = []
    for leaf, budget in sorted(
        plain.allocate_token_budgets(
            available_tokens, get_weight, 0.8 * sum(available_tokens.values()) / 2
        ).items()
    ):
        for epoch, _, doc_id, n_tokens in sorted(candidates_by_leaf[leaf]):
            if budget >= 0.5:
                expected.append((*leaf, epoch, doc_id, n_tokens))
                budget -= n_tokens
    columns = ("domain", "lang", "source", "epoch", "position", "doc_id", "n_tokens")
    actual = values(queries.source_mixture(spark, folder), *columns)
    assert [(*row[:4], *row[5:]) for row in actual] == expected
    for depth, level in enumerate(recipe.levels[:2]):
        tokens = {
            branch: sum(row[-1] for row in actual if row[depth] == branch)
            for branch in level.weights
        }
        assert {
            b: n / sum(tokens.values()) for b, n in tokens.items()
        } == pytest.approx(level.weights, abs=0.01)


def test_reads_source_to_domain_mapping_from_corpus(spark, tmp_path):
    (tmp_path / recipes.DOMAINS_FILE).write_text('{"crawl": "web"}')
    assert recipes.read_domains(spark, str(tmp_path)) == {"crawl": "web"}


def test_full_budget_selects_all_edge_case_rows_from_leaves_with_tokens(spark):
    actual = records(
        mix_documents(
            make_documents_df(EDGE_CASE_ROWS), MixRecipe([MixLevel("source")])
        )
    )
    assert count_by_columns(actual, "doc_id", "text", "lang", "source") == Counter(
        row for row in EDGE_CASE_ROWS if row[3] != "src0"
    )
    assert {row["leaf"][0] for row in actual if row["source"] is None} == {"other"}
    assert_extra_columns_preserved(actual, "leaf", "n_tokens", "epoch", "position")


def test_empty_corpus_returns_empty_mix(spark):
    assert mix_documents(make_documents_df([]), NESTED_RECIPE).isEmpty()


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        MixLevel("source", {"a": -1})
