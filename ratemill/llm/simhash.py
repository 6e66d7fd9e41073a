"""SimHash near-duplicate detection: documents are linked when their fingerprints are close in Hamming distance."""

from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.llm.anchors import link_similar_fingerprints
from ratemill.llm.components import connected_components
from ratemill.llm.corpus import document_key, map_texts, row_key
from ratemill.llm.locators import ensure_parquet_scan, row_locator, filter_by_locators
from ratemill.operators.relational import salted_join
from ratemill.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
HASH_SEED = 42


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash. A bit is set if it is set in more than half of the text's shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Too few words form a single shingle; no words hash to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def simhash_fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    return map_texts(
        lambda texts: [simhash(text, shingle_words) for text in texts], "bigint"
    )


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Texts are never truncated. Null, empty and blank texts have fingerprint 0 and are linked like any other. Duplicate
    rows are preserved. `component_id` is null only if every id in the component is null. Other columns are ignored, and
    empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(docs, row_key(), shingle_words)
    members = materialize(_assign_components(fingerprints, max_distance))
    labels = salted_join(
        members.drop("first"),
        _select_representatives(members),
        ["root"],
        ["fingerprint"],
    )
    labels = labels.select("fingerprint", F.col("key.doc_id").alias("component_id"))
    return salted_join(fingerprints, labels, ["fingerprint"], ["key"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_BIT_DISTANCE,
) -> DataFrame:
    """Deduplicate by keeping the row with the smallest id in each component, with all its columns.

    Edge cases are handled as in `find_near_duplicates`. Among rows with the same id and text, the first in file order
    is kept. No text is shuffled.
    """
    scan = ensure_parquet_scan(docs)
    fingerprints = _compute_fingerprints(
        scan, document_key().withField("locator", row_locator(scan)), shingle_words
    )
    return filter_by_locators(
        scan,
        _select_representatives(_assign_components(fingerprints, max_distance)).select(
            "key.locator"
        ),
    )


def _compute_fingerprints(
    docs: DataFrame, key: Column, shingle_words: int
) -> DataFrame:
    """Materialize each row's `fingerprint` with a unique `key` whose first field is `doc_id`."""
    return materialize(
        docs.select(
            key.alias("key"), simhash_fingerprint(shingle_words).alias("fingerprint")
        )
    )


def _assign_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its `first` document and the `root` fingerprint of its component."""
    nulls_last = F.struct(F.isnull("key.doc_id").alias("is_nameless"), "key")
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min(nulls_last).alias("first"))
    )
    parents = connected_components(link_similar_fingerprints(distinct, max_distance))
    with_parents = distinct.join(
        parents.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return with_parents.select(
        "fingerprint", "first", F.coalesce("parent", "fingerprint").alias("root")
    )


def _select_representatives(members: DataFrame) -> DataFrame:
    return members.groupBy("root").agg(F.min("first")["key"].alias("key"))
