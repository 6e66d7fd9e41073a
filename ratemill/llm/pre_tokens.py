r"""Vectorized pre-tokenization for byte-level BPE over a batch of texts. Pre-tokens are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Match boundaries depend only on a few neighbouring characters, so they can all be found with array comparisons.
"""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Regex, normalizers

_OTHER, _LETTER, _NUMBER, _BLANK = range(4)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SURROGATES = range(0xD800, 0xE000)


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def kept_by_tokenizers(members: str, characters: str) -> str:
    return normalizers.Replace(Regex(f"[^{members}]+"), "").normalize_str(characters)


def kept_by_tiktoken(members: str, characters: str) -> str:
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "bytes", pat_str=f"[{members}]", mergeable_ranks=byte_ranks, special_tokens={}
    )
    return bytes(encoding.encode_ordinary(characters)).decode()


def build_character_classes(
    filter_characters: Callable[[str, str], str] = kept_by_tokenizers,
) -> np.ndarray:
    """Classify every code point. Each tokenizer library has its own Unicode version, which may differ from Python's.

    `filter_characters(members, characters)` returns the characters that the library matches with the regex `[members]`.
    """
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    characters = (
        np.delete(np.arange(len(classes), dtype="<u4"), _SURROGATES)
        .tobytes()
        .decode("utf-32-le")
    )
    # Each pass selects a subset of the previous pass's characters.
    for char_class, members in (
        (_LETTER, r"\p{L}\p{N}\s"),
        (_NUMBER, r"\p{N}\s"),
        (_BLANK, r"\s"),
    ):
        characters = filter_characters(members, characters)
        classes[_to_code_points(characters)] = char_class
    return classes


def pre_tokenize(
    texts: list[bytes], classes: np.ndarray
) -> tuple[pa.LargeBinaryArray, np.ndarray]:
    """Return a flat array of all pre-tokens in order, and each text's start offset in it plus the final end offset."""
    decoded = [text.decode(errors="replace") for text in texts]
    text_offsets = np.cumsum([0, *map(len, decoded)])
    joined = "".join(decoded)
    starts = np.flatnonzero(
        _token_start_mask(_to_code_points(joined), text_offsets, classes)
    )
    data = np.frombuffer(joined.encode(), np.uint8)
    character_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    buffers = [None, pa.py_buffer(character_offsets[starts]), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(starts) - 1, buffers
    ), np.searchsorted(starts, text_offsets)


def _token_start_mask(
    code_points: np.ndarray, text_offsets: np.ndarray, classes: np.ndarray
) -> np.ndarray:
    """Return a mask of the characters that start a pre-token, with a trailing True for the end of the input."""
    char_classes = classes.take(code_points)
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_start = is_text_boundary.copy()
    is_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last whitespace character before non-whitespace. If it is a space, it prefixes the next pre-token.
    is_last_whitespace = (
        (char_classes[:-1] == _BLANK)
        & (char_classes[1:] != _BLANK)
        & ~is_text_boundary[1:-1]
    )
    is_start[:-2] |= is_last_whitespace
    is_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero(is_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        positions = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            positions = positions[~is_text_boundary[positions + offset]]
            positions = positions[code_points[positions + offset] == ord(letter)]
        is_start[positions + 1], is_start[positions + len(suffix) + 1] = False, True
    return is_start
