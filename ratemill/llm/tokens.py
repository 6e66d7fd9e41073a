"""Count byte-level BPE tokens using vectorized, rank-ordered merges.

The distinct pre-tokens of a chunk are concatenated into one ragged symbol array, then split into sequences at byte
boundaries that no merge rule can cross. Each iteration processes all sequences at once, merging every occurrence of
each sequence's lowest-ranked pair. The remaining symbols are the tokens.
"""

import json
import os
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, count
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from ratemill.llm.corpus import map_texts
from ratemill.llm.pre_tokens import build_character_classes, pre_tokenize

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"
_NO_MERGE = np.iinfo(np.int32).max
_CHUNK_BYTES = 4 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary where each rule merges the two symbol IDs packed in `pairs[rank]` into `merged[rank]`.

    `joinable[a, b]` is true if any rule merges a symbol ending in byte a with one starting with byte b.
    """

    classes: np.ndarray
    byte_symbols: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    joinable: np.ndarray
    specials: tuple[bytes, ...]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a `tokenizers` JSON file, defaulting to `DEFAULT_VOCABULARY_FILE` in $TOKENIZER_DIR."""
        path = path or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE
        )
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        token_ids = config["model"]["vocab"]
        merges = [
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in config["model"]["merges"]
        ]
        special_tokens = (token["content"].encode() for token in config["added_tokens"])
        return cls(
            classes=build_character_classes(),
            byte_symbols=np.array(
                [token_ids[character] for character in _byte_alphabet()], np.int32
            ),
            pairs=np.array(
                [token_ids[left] << 32 | token_ids[right] for left, right in merges],
                np.int64,
            ),
            merged=np.array(
                [token_ids[left + right] for left, right in merges], np.int32
            ),
            joinable=_mergeable_byte_pairs(merges),
            specials=tuple(sorted(special_tokens, key=len, reverse=True)),
        )

    def count(self, texts: list[bytes]) -> np.ndarray:
        """Return the token count of each text. A special token counts as one, and pre-tokens never span it."""
        special_pattern = re.compile(
            b"|".join(map(re.escape, self.specials)) or b"(?!)"
        )
        segments = [special_pattern.split(text) for text in texts]
        pre_tokens, segment_offsets = pre_tokenize(
            list(chain.from_iterable(segments)), self.classes
        )
        encoded = pre_tokens.dictionary_encode()
        token_counts = self.surviving_symbols(encoded.dictionary)[
            encoded.indices.to_numpy()
        ]
        n_segments = np.array([len(text_segments) for text_segments in segments])
        text_offsets = segment_offsets[
            np.cumulative_sum(n_segments, include_initial=True)
        ]
        return (
            np.diff(np.cumulative_sum(token_counts, include_initial=True)[text_offsets])
            + n_segments
            - 1
        )

    def surviving_symbols(self, pre_tokens: pa.LargeBinaryArray) -> np.ndarray:
        """Return the number of symbols in each pre-token after all merges are applied."""
        pre_tokens = pre_tokens.to_numpy(zero_copy_only=False)
        offsets = np.cumulative_sum(
            np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens)),
            include_initial=True,
        )
        data = np.frombuffer(b"".join(pre_tokens), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        is_boundary[1:-1] |= ~self.joinable[data[:-1], data[1:]]
        boundaries = np.flatnonzero(is_boundary)
        token_counts = self._merge(self.byte_symbols[data], np.diff(boundaries))
        return np.diff(
            np.cumulative_sum(token_counts, include_initial=True)[
                np.searchsorted(boundaries, offsets)
            ]
        )

    def _merge(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply merges to concatenated sequences until no rule matches, updating `lengths` in place."""
        seq_ids = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        ranks = self._ranks_at(np.arange(len(symbols)), symbols, seq_ids)
        while len(symbols):
            starts = np.flatnonzero(np.append(True, seq_ids[1:] != seq_ids[:-1]))
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(seq_ids))
            )
            is_active = min_ranks != _NO_MERGE
            merge_positions = _drop_overlapping_merges(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[merge_positions] = self.merged[ranks[merge_positions]]
            np.subtract.at(lengths, seq_ids[merge_positions], 1)
            # Drop finished sequences and recompute ranks only for pairs that include a newly merged symbol.
            is_active[merge_positions + 1], ranks[merge_positions] = False, -1
            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            seq_ids = seq_ids[remaining]
            ranks = ranks[remaining]
            stale_positions = np.flatnonzero((ranks < 0) | np.roll(ranks < 0, -1))
            ranks[stale_positions] = self._ranks_at(stale_positions, symbols, seq_ids)
        return lengths

    @cached_property
    def _rank_of_pair(self) -> pd.Index:
        return pd.Index(self.pairs)

    def _ranks_at(
        self, positions: np.ndarray, symbols: np.ndarray, seq_ids: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each position, or `_NO_MERGE` if no rule applies."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        ranks = self._rank_of_pair.get_indexer(
            symbols[positions].astype(np.int64) << 32 | symbols[next_positions]
        )
        can_merge = (
            (ranks >= 0)
            & (seq_ids[positions] == seq_ids[next_positions])
            & (next_positions > positions)
        )
        return np.where(can_merge, ranks, _NO_MERGE).astype(np.int32)


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so input such as "aaaa" merges left to right."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


def _byte_alphabet() -> list[str]:
    """Map each byte to its Latin-1 character if visible, otherwise to the next unused code point from U+0100."""
    code_points = count(256)
    return [
        chr(byte if chr(byte).isprintable() and byte != ord(" ") else next(code_points))
        for byte in range(256)
    ]


def _mergeable_byte_pairs(merges: list[list[str]]) -> np.ndarray:
    char_to_byte = {character: byte for byte, character in enumerate(_byte_alphabet())}
    mergeable = np.zeros((256, 256), bool)
    for left, right in merges:
        mergeable[char_to_byte[left[-1]], char_to_byte[right[0]]] = True
    return mergeable


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and not any(unsupported_options)
    )


def token_count(spark: SparkSession, vocabulary_path: str | None = None) -> Column:
    """Return a token count column, without adding BOS/EOS tokens. Only the driver needs the vocabulary file."""
    broadcast_vocab = spark.sparkContext.broadcast(
        vars(Vocabulary.load(vocabulary_path))
    )
    return map_texts(
        lambda texts: Vocabulary(**broadcast_vocab.value).count(texts),
        "bigint",
        _CHUNK_BYTES,
    )


def count_tokens(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Add or replace the `n_tokens` column without a shuffle.

    Texts are never truncated, and null or empty texts have zero tokens. A sequence needs one iteration per merged
    rank, so very long sequences that can't be split are slow: 500 KB of digits takes a few seconds. Other columns
    and duplicate rows are preserved, and empty input is supported.
    """
    return docs.withColumn("n_tokens", token_count(docs.sparkSession, vocabulary_path))
