"""Tests that BPE encoding matches `tiktoken` and that decoding round-trips exactly."""

import hashlib
import os
import random
import re
import string
import struct
import sys
from collections import Counter

import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ratemill.llm import bpe, queries
from ratemill.llm.pre_tokens import (
    build_character_classes,
    kept_by_tiktoken,
    pre_tokenize,
)
from tests.builders import make_df, values
from tests.comparing import data_folder
from tests.llm import plain
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    make_documents_df,
    generate_text,
    records,
    make_document_rows,
)

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXTS = [
    "It's  they'll'LL ''d\t\n\n x \x1c\x85\u00a0\u3000y  ",
    "a<|endoftext|>b \x00\ufeff10²!.é中😀\u0301",
    "".join(random.Random(1).choices(string.ascii_letters, k=30_000)),
]


def make_reference_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "expected", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks()


@pytest.fixture(scope="module")
def assert_encoded_alike(ranks):
    char_classes = build_character_classes(kept_by_tiktoken)
    reference = make_reference_encoding(ranks)

    def assert_matches_reference(text: str) -> None:
        words = pre_tokenize([text.encode()], char_classes)[0].to_pylist()
        assert [
            token for word in words for token in bpe.encode_word(word, ranks)
        ] == reference.encode_ordinary(text)

    return assert_matches_reference


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.text(EDGE_CASE_TEXTS[0] + EDGE_CASE_TEXTS[1]) | st.text("ab ") | st.text())
def test_token_ids_match_tiktoken(assert_encoded_alike, text):
    assert_encoded_alike(text)


def test_unicode_character_classes_match_tiktoken(assert_encoded_alike):
    code_points = (
        code for code in range(0, sys.maxunicode // 5, 3) if not 0xD800 <= code < 0xE000
    )
    assert_encoded_alike("".join(f"{chr(code)}'s 1{chr(code)}" for code in code_points))


@pytest.mark.parametrize(
    ("file", "block_bytes"),
    [(bpe.DEFAULT_RANKS_FILE, 1 << 20), ("byte_bpe_multi_50k.tiktoken", 1)],
)
def test_edge_case_rows_match_tiktoken_and_round_trip(
    spark, settings, file, block_bytes
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    ranks = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], file))
    rows = (
        make_document_rows(
            [*EDGE_CASE_TEXTS, *(generate_text(seed, seed % 7) for seed in range(300))]
        )
        + EDGE_CASE_ROWS
    )
    reference = make_reference_encoding(ranks)
    actual = records(
        bpe.decode(
            bpe.encode(make_documents_df(rows), ranks, block_bytes=block_bytes), ranks
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        row[:2] for row in rows
    )
    for row in actual:
        assert row["token_ids"] == reference.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()
    assert_extra_columns_preserved(actual, "token_ids", "decoded")


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_corpus_or_texts_produce_no_tokens(spark, ranks, texts):
    actual = records(
        bpe.decode(
            bpe.encode(make_documents_df(make_document_rows(texts)), ranks), ranks
        )
    )
    assert [(row["token_ids"], row["decoded"]) for row in actual] == [([], b"")] * len(
        texts
    )


def test_decode_handles_null_arrays_and_unknown_ids(spark, ranks):
    df = make_df(
        "row_id int, token_ids array<int>",
        [(1, None), (2, [ranks[b"a"], None, -1, ranks[b"\xc3"]])],
    )
    assert values(bpe.decode(df, ranks), "decoded") == [
        b"",
        b"a" + 2 * bpe.UNKNOWN_TOKEN + b"\xc3",
    ]


def test_shuffles_only_words_and_token_ids(spark, ranks, capsys):
    bpe.decode(
        bpe.encode(make_documents_df(make_document_rows(["a b"])), ranks), ranks
    ).explain()
    shuffle_keys = re.findall(
        r"\bExchange \w+\(\W*(?:\w+\()?(\w+)", capsys.readouterr().out
    )
    assert shuffle_keys == ["block", "lane"]


def test_rejects_vocabulary_missing_single_byte_tokens(tmp_path):
    (tmp_path / "short.tiktoken").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="single byte"):
        bpe.load_ranks(str(tmp_path / "short.tiktoken"))


def test_round_trip_report_matches_reference(spark, ranks):
    data_dir = data_folder("sf0.01")
    reference = make_reference_encoding(ranks)
    expected = []
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        ids = reference.encode_ordinary(row["text"])
        checksum = hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        expected.append((row["doc_id"], len(ids), checksum, plain.sha256(row["text"])))
    assert values(queries.token_round_trip(spark, data_dir)) == sorted(expected)
