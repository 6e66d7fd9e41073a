"""Tests for token counts against the `tokenizers` library."""

import os
import random
import string
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ratemill.llm.tokens import DEFAULT_VOCABULARY_FILE, Vocabulary, count_tokens
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    records,
)

EDGE_CASE_FRAGMENTS = [
    *"'  \n\t\x1c\x85\u00a0\u3000aaSstremvld10²!.é中😀\u0301",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|endof",
    "the",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="module")
def expected():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
    )
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
        | st.text(),
        min_size=1,
        max_size=6,
    )
)
def test_counts_match_reference_tokenizer(vocabulary, expected, texts):
    assert vocabulary.count([text.encode() for text in texts]).tolist() == expected(
        texts
    )


def test_unicode_character_classes_match_reference_tokenizer(vocabulary, expected):
    texts = [
        f"{chr(code_point)}'s 1{chr(code_point)}"
        for code_point in range(0, sys.maxunicode // 5, 7)
        if not 0xD800 <= code_point < 0xE000
    ]
    assert vocabulary.count([text.encode() for text in texts]).tolist() == expected(
        texts
    )


@pytest.mark.parametrize(
    "alphabet",
    [string.ascii_letters, string.digits, string.punctuation, "acgt", "a", "中文é字"],
)
def test_counts_long_pre_tokens_without_truncation(vocabulary, expected, alphabet):
    text = "".join(random.Random(1).choices(alphabet, k=50_000))
    assert vocabulary.count([b"a", text.encode(), b""]).tolist() == expected(
        ["a", text, ""]
    )


def test_long_letter_sequence_needs_few_merge_rank_lookups(
    vocabulary, expected, monkeypatch
):
    calls = []
    original_ranks_at = Vocabulary._ranks_at

    def spy_ranks_at(*args):
        calls.append(None)
        return original_ranks_at(*args)

    monkeypatch.setattr(Vocabulary, "_ranks_at", spy_ranks_at)
    text = "".join(random.Random(2).choices(string.ascii_lowercase, k=500_000))
    assert vocabulary.count([text.encode()]).tolist() == expected([text])
    assert len(calls) < 100


def test_counts_tokens_in_edge_case_rows(spark, expected):
    actual = records(count_tokens(make_documents_df(EDGE_CASE_ROWS)))
    assert [row["n_tokens"] for row in actual] == expected(
        text for _, text, *_ in EDGE_CASE_ROWS
    )
    assert_extra_columns_preserved(actual, "n_tokens")
    assert count_tokens(make_documents_df([])).isEmpty()


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
