"""Tests that texts are passed to Python intact and in order, in batches of bounded byte size."""

from itertools import chain

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratemill.llm.corpus import iter_text_chunks, map_texts, limit_arrow_batch_size
from ratemill.session import BATCH_BYTES, BATCH_SETTING, changed_settings


@given(st.lists(st.binary(max_size=30), max_size=20), st.integers(1, 60))
def test_chunks_preserve_texts_and_exceed_limit_only_by_last_text(texts, limit):
    chunks = list(iter_text_chunks(pa.array(texts, pa.binary()), limit))
    assert list(chain.from_iterable(chunks)) == texts
    assert all(
        chunk and sum(len(text) + 1 for text in chunk[:-1]) < limit for chunk in chunks
    )


def test_large_partition_is_split_into_bounded_batches(spark):
    docs = spark.range(200, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) as text"
    )
    batch_bytes = map_texts(
        lambda texts: [sum(map(len, texts))] * len(texts), "bigint", chunk_bytes=1 << 30
    )
    assert (
        docs.select(batch_bytes.alias("n")).agg(F.max("n")).first()[0]
        <= BATCH_BYTES + 100_000
    )


def test_text_exceeding_batch_size_is_not_split(spark):
    docs = spark.range(3, numPartitions=1).selectExpr(
        f"repeat('x', int(id) * {BATCH_BYTES}) as text"
    )
    lengths = docs.select(
        map_texts(lambda texts: list(map(len, texts)), "bigint")
    ).collect()
    assert [length for (length,) in lengths] == [0, BATCH_BYTES, 2 * BATCH_BYTES]


def test_preserves_session_batch_size_override(spark):
    with changed_settings(spark, {BATCH_SETTING: "16m"}):
        limit_arrow_batch_size(spark)
        assert spark.conf.get(BATCH_SETTING) == "16m"
