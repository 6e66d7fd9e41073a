"""Task-local operations on a block of phrase occurrences.

A block holds complete text segments. It is a table of `piece` (the segment index), `position` and `group`, sorted by
`piece` and `position`. A group is a language tag and a phrase's words, space-joined and dictionary-encoded per block.
"""

from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_DELIMITERS = ".,;:!?\n\x0b\x0c\r"

_NORMALIZATION_TABLE = bytes.maketrans(
    f"{ascii_uppercase}\t{SEGMENT_DELIMITERS}".encode(),
    f"{ascii_lowercase} {'.' * len(SEGMENT_DELIMITERS)}".encode(),
)


def extract_word_occurrences(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Extract single-word occurrences from rows with binary `tag` (language) and `text` columns."""
    segments = pc.split_pattern(
        pa.array(
            [text.translate(_NORMALIZATION_TABLE) for text in docs["text"].to_pylist()]
        ),
        ".",
    )
    tokens = pc.split_pattern(segments.flatten(), " ")
    is_word = pc.not_equal(tokens.flatten(), b"")
    segment_idx = (
        tokens.value_parent_indices().filter(is_word).to_numpy().astype(np.int32)
    )
    lengths = np.bincount(segment_idx)
    position = (
        np.arange(len(segment_idx)) - (np.cumsum(lengths) - lengths)[segment_idx]
    ).astype(np.int32)
    tags = (
        docs["tag"]
        .dictionary_encode()
        .take(segments.value_parent_indices().take(segment_idx))
    )
    groups = _concat_pairs(tags, tokens.flatten().filter(is_word).dictionary_encode())
    return pa.record_batch(
        {"piece": segment_idx, "position": position, "group": groups}
    )


def filter_by_groups(
    block: pa.RecordBatch, group_indices: np.ndarray
) -> pa.RecordBatch:
    """Keep the rows whose group's dictionary index is in `group_indices` (a semi-join)."""
    return block.filter(np.isin(block["group"].indices, group_indices, kind="table"))


def extend_phrases(block: pa.RecordBatch) -> pa.RecordBatch:
    """Extend phrases by one word by merge-joining a block with itself on the segment and adjacent positions.

    Both sides have the same sort order, so an occurrence can only match the next row.
    """
    segment_idx = block["piece"].to_numpy()
    position = block["position"].to_numpy()
    groups = block["group"]
    matches = np.flatnonzero(
        (segment_idx[:-1] == segment_idx[1:]) & (position[:-1] + 1 == position[1:])
    )
    last_words = pc.list_element(
        pc.split_pattern(groups.dictionary, " ", max_splits=1, reverse=True), 1
    )
    next_words = pa.DictionaryArray.from_arrays(
        groups.indices.take(matches + 1), last_words
    )
    return (
        block.drop_columns("group")
        .take(matches)
        .append_column("group", _concat_pairs(groups.take(matches), next_words))
    )


def to_bytes(block: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.CompressedOutputStream(sink, "zstd") as compressed, pa.ipc.new_stream(
        compressed, block.schema
    ) as writer:
        writer.write_batch(block)
    return sink.getvalue().to_pybytes()


def from_bytes(data: pa.Buffer) -> pa.RecordBatch:
    return pa.ipc.open_stream(
        pa.CompressedInputStream(pa.BufferReader(data), "zstd")
    ).read_next_batch()


def _concat_pairs(
    left: pa.DictionaryArray, right: pa.DictionaryArray
) -> pa.DictionaryArray:
    """Concatenate the two arrays element-wise with a space. Strings are only built for distinct pairs."""
    pairs = pa.array(
        left.indices.to_numpy().astype(np.int64) << 32 | right.indices.to_numpy()
    ).dictionary_encode()
    left_idx, right_idx = np.divmod(pairs.dictionary.to_numpy(), 1 << 32)
    dictionary = pc.binary_join_element_wise(
        left.dictionary.take(left_idx), right.dictionary.take(right_idx), b" "
    )
    return pa.DictionaryArray.from_arrays(pairs.indices, dictionary)
