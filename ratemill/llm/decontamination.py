"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Both sides keep only the minimum k-gram hash of each window of words. A shared window has the same minimum k-gram at the
same position, so joining on these fingerprints has no false negatives. Each hit is then expanded into the few windows
containing it, which are joined on their text to rule out hash collisions. Both joins are against distinct values, so a
phrase shared by many benchmark items costs no more than any other.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.llm.corpus import map_texts, row_key
from ratemill.llm.locators import ensure_parquet_scan, row_locator, filter_by_locators
from ratemill.operators.relational import salted_join
from ratemill.sources.scratch import materialize

_FINGERPRINT_TYPE = (
    "struct<hash: bigint, width: int, start: int, around: array<binary>>"
)
_WINNOWED_TYPE = f"struct<n_words: bigint, fingerprints: array<{_FINGERPRINT_TYPE}>>"
# Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Winnowing:
    """Winnowing settings. A match is `window_words` consecutive words of a benchmark item, or all of a shorter item.

    `gram_words` and `screen_bits` only affect performance. Benchmark fingerprints are stored in a bitmap filter of
    2 ** `screen_bits` bits, regardless of benchmark size, which prunes non-matching fingerprints before the join.
    """

    window_words: int = 10
    gram_words: int = 6
    screen_bits: int = 26

    def fingerprints(
        self,
        texts: list[bytes],
        widths: Sequence[int] | None = None,
        bitmap: np.ndarray | None = None,
    ) -> list[dict]:
        """Return each text's word count and fingerprints, with enough context words to rebuild their windows.

        Documents are winnowed at all the given window `widths`. If None, each text is treated as a benchmark item and
        uses its own width.
        """
        words = [text.translate(_WORD_TRANSLATION_TABLE).split() for text in texts]
        word_counts = np.array([len(text_words) for text_words in words])
        text_indices = np.repeat(np.arange(len(texts)), word_counts)
        offsets = np.cumsum(word_counts) - word_counts
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)),
            np.uint64,
            len(text_indices),
        )
        item_widths = np.minimum(word_counts, self.window_words)
        results = [
            {"n_words": len(text_words), "fingerprints": []} for text_words in words
        ]
        for width in set(item_widths.tolist()) - {0} if widths is None else widths:
            gram_size = min(self.gram_words, width)
            positions, min_hashes = _winnow(hashes, text_indices, gram_size, width)
            mask = (
                item_widths[text_indices[positions]] == width
                if widths is None
                else _bitmap_contains(bitmap, min_hashes)
            )
            for position, hash_value in zip(
                positions[mask].tolist(), min_hashes[mask].astype(np.int64).tolist()
            ):
                text_index = text_indices[position]
                word_index = position - int(offsets[text_index])
                start = max(word_index - width + gram_size, 0)
                results[text_index]["fingerprints"].append(
                    (
                        hash_value,
                        width,
                        start,
                        words[text_index][start : word_index + width],
                    )
                )
        return results


def _winnow(
    hashes: np.ndarray, text_indices: np.ndarray, gram_size: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and hash of the leftmost minimum k-gram in each window that lies within a single text."""
    n_windows = len(hashes) - width + 1
    if n_windows <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    gram_hashes = np.zeros(len(hashes) - gram_size + 1, np.uint64)
    for offset in range(gram_size):
        gram_hashes = (
            gram_hashes + hashes[offset : offset + len(gram_hashes)]
        ) * _HASH_MULTIPLIER
    min_positions = np.lib.stride_tricks.sliding_window_view(
        gram_hashes, width - gram_size + 1
    ).argmin(axis=1) + np.arange(n_windows)
    positions = min_positions[text_indices[:n_windows] == text_indices[width - 1 :]]
    positions = positions[np.diff(positions, prepend=-1) != 0]
    return positions, gram_hashes[positions]


def _bitmap_contains(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return (bitmap[(hashes >> 6) % len(bitmap)] >> (hashes & 63) & 1).astype(bool)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, `n_hit`, sorted matching `item_ids` and contaminated `spans`.

    `benchmark` has `item_id` and `text`. Spans are 0-based, end-exclusive word ranges, merged where they overlap or
    touch. Texts are never truncated; null and empty texts on either side have no words and match nothing. An item with
    a null id still flags words but isn't listed; a duplicate id is listed once. Rows with duplicate or null ids each
    get their own result. Other columns are ignored. An empty benchmark flags nothing, and an empty corpus returns
    no rows.
    """
    items = _fingerprint_benchmark(benchmark, winnowing)
    winnowed, matched_windows = _find_matching_windows(
        docs, row_key(), items, winnowing
    )
    matches = salted_join(
        matched_windows,
        _expand_to_windows(items).select("window", "item_id").distinct(),
        ["window"],
        ["key"],
    )
    spans = F.collect_set(F.struct("start", "end"))
    hit_positions = F.flatten(
        F.transform(spans, lambda span: F.sequence(span["start"], span["end"] - 1))
    )
    hits_by_doc = matches.groupBy("key").agg(
        F.sort_array(F.array_distinct(hit_positions)).alias("hit"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    result = winnowed.select("key", "n_words").join(hits_by_doc, "key", "left")
    result = result.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("hit", "item_ids")}
    )
    n_hit = F.size("hit").cast("long").alias("n_hit")
    return result.select(
        "key.doc_id",
        "n_words",
        n_hit,
        "item_ids",
        _positions_to_spans(F.col("hit")).alias("spans"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """Drop rows in which `find_contamination` flags any word. All columns are preserved, and no text is shuffled."""
    scan = ensure_parquet_scan(docs)
    winnowed, matched_windows = _find_matching_windows(
        scan, row_locator(scan), _fingerprint_benchmark(benchmark, winnowing), winnowing
    )
    clean_docs = winnowed.join(
        matched_windows.select("key").distinct(), "key", "left_anti"
    )
    return filter_by_locators(scan, clean_docs.select(F.col("key").alias("locator")))


def _fingerprint_benchmark(benchmark: DataFrame, winnowing: Winnowing) -> DataFrame:
    return materialize(
        benchmark.select(
            "item_id",
            F.inline(map_texts(winnowing.fingerprints, _WINNOWED_TYPE)["fingerprints"]),
        )
    )


def _find_matching_windows(
    docs: DataFrame, key: Column, items: DataFrame, winnowing: Winnowing
) -> tuple[DataFrame, DataFrame]:
    """Return the winnowed documents, identified by a unique `key`, and their windows that match a benchmark item."""
    widths = items.agg(F.collect_set("width")).first()[0]
    broadcast_bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_bitmap_filter(items, winnowing.screen_bits)
    )
    doc_fingerprints = map_texts(
        lambda texts: winnowing.fingerprints(texts, widths, broadcast_bitmap.value),
        _WINNOWED_TYPE,
    )
    winnowed = materialize(
        docs.select(key.alias("key"), doc_fingerprints.alias("own")).select(
            "key", "own.*"
        )
    )

    join_keys = ["hash", "width"]
    candidates = winnowed.select("key", F.inline("fingerprints"))
    hits = salted_join(
        candidates, items.select(*join_keys).distinct(), join_keys, ["key"]
    )
    matched_windows = salted_join(
        _expand_to_windows(hits),
        _expand_to_windows(items).select("window").distinct(),
        ["window"],
        ["key"],
    )
    return winnowed, materialize(
        matched_windows.select("key", "window", "start", "end")
    )


def _expand_to_windows(fingerprints: DataFrame) -> DataFrame:
    """Return one row per `window` containing a fingerprint's k-gram, with its `start` and `end` word offsets."""
    shifts = F.explode(F.sequence(F.lit(0), F.size("around") - F.col("width")))
    words = F.slice(
        F.col("around").cast("array<string>"), F.col("shift") + 1, F.col("width")
    )
    start = F.col("start") + F.col("shift")
    window_columns = {
        "window": F.array_join(words, " "),
        "start": start,
        "end": start + F.col("width"),
    }
    return (
        fingerprints.withColumn("shift", shifts)
        .withColumns(window_columns)
        .drop("around", "shift")
    )


def _build_bitmap_filter(items: DataFrame, log2_bits: int) -> np.ndarray:
    bitmap = np.zeros(max(1 << log2_bits >> 6, 1), np.int64)
    index = (F.shiftrightunsigned("hash", 6) % len(bitmap)).alias("place")
    masks = (
        items.groupBy(index)
        .agg(F.expr("bit_or(shiftleft(1L, int(hash & 63))) as mask"))
        .toArrow()
    )
    bitmap[masks["place"].to_numpy()] = masks["mask"].to_numpy()
    return bitmap.view(np.uint64)


def _positions_to_spans(positions: Column) -> Column:
    """Collapse sorted, distinct word positions into contiguous spans."""
    starts = F.filter(
        positions,
        lambda position, index: ~F.get(positions, index - 1).eqNullSafe(position - 1),
    )
    inclusive_ends = F.filter(
        positions,
        lambda position, index: ~F.get(positions, index + 1).eqNullSafe(position + 1),
    )
    return F.zip_with(
        starts,
        inclusive_ends,
        lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
    )
