"""Byte-level BPE: encode with a global shuffle of distinct words, and decode with a join against the vocabulary.

Texts are split into words (pre-tokens) one block at a time, and each block records the word at every position. Words
are deduplicated within the block and assigned to hash buckets (the `lane` column), so frequent words cannot cause skew.
Every distinct word in the corpus is encoded once. The token ids are then joined back to their blocks, which use
bucketed storage and are never shuffled, and are reassembled by position.
"""

import base64
import hashlib
import os
from collections.abc import Iterator, Mapping, Sequence
from functools import cache, partial
from heapq import heappop, heappush
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from ratemill.llm.corpus import (
    iter_blocks,
    iter_text_chunks,
    pack_columns,
    unpack_columns,
    text_or_empty,
)
from ratemill.llm.pre_tokens import (
    build_character_classes,
    kept_by_tiktoken,
    pre_tokenize,
)
from ratemill.sources.buckets import MAX_BUCKETS, BucketSpec
from ratemill.sources.scratch import create_scratch_folder

DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
BLOCK_BYTES = 8 << 20
UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()

# This byte never occurs in valid UTF-8.
_WORD_DELIMITER = b"\xff"


def load_ranks(path: str | None = None) -> dict[bytes, int]:
    """Load the token-to-id mapping from a `.tiktoken` file, by default `DEFAULT_RANKS_FILE` in `$TOKENIZER_DIR`."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS_FILE)
    fields = Path(path).read_bytes().split()
    ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(f"{path} lacks a token for some single byte")
    return ranks


def encode(
    docs: DataFrame,
    ranks: Mapping[bytes, int],
    keep: Sequence[Column | str] = ("*",),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Tokenize each row and return the `keep` columns plus `token_ids`, replacing any column of that name.

    Texts are never truncated, and special tokens are encoded as ordinary text. Null and empty texts produce no ids.
    Duplicate rows and rows with null ids are preserved, and an empty corpus returns no rows. There is one hash bucket
    per shuffle partition, and each task holds the distinct words of one bucket in memory.
    """
    spark = docs.sparkSession
    n_buckets = min(int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_BUCKETS)
    broadcast_classes, broadcast_ranks = map(
        spark.sparkContext.broadcast, (build_character_classes(kept_by_tiktoken), ranks)
    )

    texts = pack_columns(docs, keep, text=text_or_empty().cast("binary"))
    doc_type = texts.schema["doc"].dataType
    blocks = texts.mapInArrow(
        lambda batches: (
            _partition_block_words(block, broadcast_classes.value, n_buckets)
            for block in iter_blocks(batches, block_bytes)
        ),
        StructType.fromDDL("lanes array<binary>, positions binary, bounds binary").add(
            "docs", ArrayType(doc_type)
        ),
    ).withColumn("block", F.monotonically_increasing_id())
    bucket_spec = BucketSpec("block", n_buckets)
    path = f"{create_scratch_folder(spark)}/blocks"
    bucket_spec.write(blocks, path, ["block"])
    with bucket_spec.opened(
        spark, path, blocks.schema.toNullable().toDDL()
    ) as stored_blocks:
        words = stored_blocks.select(
            "block", F.posexplode("lanes").alias("lane", "words")
        ).repartitionById(n_buckets, "lane")
        encoded = words.mapInArrow(
            lambda batches: _encode_bucket(batches, broadcast_ranks.value),
            "block bigint, lane int, ids binary",
        )
        ids = encoded.groupBy("block").agg(
            F.sort_array(F.collect_list(F.struct("lane", "ids")))["ids"].alias("ids")
        )
        joined = stored_blocks.drop("lanes").join(ids.hint("merge"), "block")
    output_schema = (
        StructType()
        .add("doc", doc_type)
        .add(StructType.fromDDL("token_ids array<int>")[0])
    )
    return unpack_columns(
        joined.mapInArrow(_reassemble_documents, output_schema), "token_ids"
    )


def decode(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Decode each row's `token_ids` into a binary `decoded` column, replacing any column of that name.

    The vocabulary is broadcast and joined to whole batches of ids to avoid a shuffle. A null or empty list decodes to
    empty bytes, and a null or unknown id decodes to `UNKNOWN_TOKEN`. Other columns and duplicate rows are preserved,
    and empty input returns no rows.
    """
    vocab = pa.table(
        {
            "id": pa.array(ranks.values(), pa.int32()),
            "bytes": pa.array(ranks, pa.binary()),
        }
    )
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocab)

    @F.arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        vocab_indices = pc.index_in(id_lists.flatten(), broadcast_vocab.value["id"])
        token_bytes = (
            broadcast_vocab.value["bytes"]
            .take(vocab_indices)
            .fill_null(UNKNOWN_TOKEN)
            .combine_chunks()
        )
        offsets = np.cumulative_sum(
            id_lists.value_lengths().fill_null(0), include_initial=True
        )
        return pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")

    return df.withColumn("decoded", decode_batch(F.col("token_ids").cast("array<int>")))


def token_ids_sha256(token_ids: Column | str) -> Column:
    """Return the SHA-256 checksum of each id list, serialized as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("string")
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        arrays = id_lists.to_numpy(zero_copy_only=False)
        return pa.array(
            [hashlib.sha256(ids.astype("<u4")).hexdigest() for ids in arrays],
            pa.string(),
        )

    return compute_checksums(token_ids)


def encode_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a word from single bytes by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
    if word in ranks:
        return [ranks[word]]
    end_of = dict(pairwise(range(len(word) + 1)))
    start_of = dict(pairwise(range(len(word), -1, -1)))
    merge_heap = sorted(
        (ranks[pair], i, i + 2)
        for i in range(len(word) - 1)
        if (pair := word[i : i + 2]) in ranks
    )
    while merge_heap:
        _, start, end = heappop(merge_heap)
        # A heap entry is stale if either of its parts has since been merged.
        if end_of.get(end_of.get(start)) == end:
            del end_of[end_of[start]]
            end_of[start], start_of[end] = end, start
            if start and (pair := word[start_of[start] : end]) in ranks:
                heappush(merge_heap, (ranks[pair], start_of[start], end))
            if end in end_of and (pair := word[start : end_of[end]]) in ranks:
                heappush(merge_heap, (ranks[pair], start, end_of[end]))
    return [ranks[word[start:end]] for start, end in end_of.items()]


def _partition_block_words(
    block: pa.RecordBatch, char_classes: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Return one row with a block's distinct words by bucket, the word id at each position, and document offsets.

    A word's id is `index in its bucket * n_buckets + bucket`. Frequent words appear early, so most ids are small.
    """
    chunks, word_counts = [], []
    for texts in iter_text_chunks(block["text"]):
        words, offsets = pre_tokenize(texts, char_classes)
        chunks.append(words)
        word_counts.append(np.diff(offsets))
    dict_encoded = pa.concat_arrays(chunks).dictionary_encode()
    buckets = [[] for _ in range(n_buckets)]
    word_ids = []
    for word in dict_encoded.dictionary.to_numpy(zero_copy_only=False):
        bucket = xxhash.xxh3_64_intdigest(word) % n_buckets
        word_ids.append(len(buckets[bucket]) * n_buckets + bucket)
        buckets[bucket].append(word)
    return pa.record_batch(
        {
            "lanes": [
                [
                    zstandard.compress(_WORD_DELIMITER.join([*words, b""]))
                    for words in buckets
                ]
            ],
            "positions": [
                _compress_ints(
                    np.array(word_ids, np.int32)[dict_encoded.indices.to_numpy()]
                )
            ],
            "bounds": [
                _compress_ints(
                    np.cumulative_sum(np.concatenate(word_counts), include_initial=True)
                )
            ],
            "docs": pa.ListArray.from_arrays([0, len(block)], block["doc"]),
        }
    )


def _encode_bucket(
    batches: Iterator[pa.RecordBatch], ranks: Mapping[bytes, int]
) -> Iterator[pa.RecordBatch]:
    """Encode each block's words into a payload of the word count, the token count per word, and all token ids."""
    encode_cached = cache(partial(encode_word, ranks=ranks))

    def encode_words(compressed_words: bytes) -> bytes:
        ids = list(
            map(
                encode_cached,
                zstandard.decompress(compressed_words).split(_WORD_DELIMITER)[:-1],
            )
        )
        return _compress_ints(
            np.fromiter(
                chain([len(ids)], map(len, ids), chain.from_iterable(ids)), np.int32
            )
        )

    for batch in batches:
        yield batch.drop_columns("words").append_column(
            "ids", list(map(encode_words, batch["words"].to_pylist()))
        )


def _reassemble_documents(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in chain.from_iterable(batch.to_struct_array() for batch in batches):
        payloads = list(map(_decompress_ints, block["ids"].as_py()))
        n_words, n_ids, ids = map(
            np.concatenate,
            zip(*(np.split(payload, [1, 1 + payload[0]]) for payload in payloads)),
        )
        ids_by_word = pa.ListArray.from_arrays(
            np.cumulative_sum(n_ids, include_initial=True), ids
        )
        word_indices, bucket_ids = np.divmod(
            _decompress_ints(block["positions"].as_py()), len(payloads)
        )
        ordered_ids = ids_by_word.take(
            (np.cumsum(n_words) - n_words)[bucket_ids] + word_indices
        )
        token_ids = pa.ListArray.from_arrays(
            ordered_ids.offsets.take(_decompress_ints(block["bounds"].as_py())),
            ordered_ids.values,
        )
        yield pa.record_batch({"doc": block["docs"].values, "token_ids": token_ids})


def _compress_ints(values: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers: all least significant bytes first, then all second bytes, and so on."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), level=1
    )


def _decompress_ints(data: bytes) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1).T.tobytes(),
        "<i4",
    )
