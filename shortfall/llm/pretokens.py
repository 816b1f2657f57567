"""Pre-tokenisation for byte-level BPE: splitting texts into *pretokens*, the pattern matches that are encoded separately."""

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from shortfall.llm.arrays import to_binary_array, counts_to_offsets, flatten_bytes

# The split pattern of the 50k byte-level vocabularies, and the contraction suffixes it matches after an apostrophe.
DEFAULT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_BLANK, _LETTER, _NUMBER = 1, 2, 3
# How many bytes to scan for a split point. If none is found, the current chunk is extended.
_SEARCH_WINDOW_BYTES = 1 << 12


@cache
def character_classes() -> np.ndarray:
    """Return a lookup table from code point to character class: whitespace, letter, number, or 0 for any other.

    Regex engines follow different Unicode versions, so the classes are derived from tiktoken, which defines the rank
    files' encoding. With a vocabulary of only single bytes, it returns exactly the characters that a pattern matches.
    """
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]))
    single_byte_ranks = {bytes([byte]): byte for byte in range(256)}
    class_table = np.zeros(sys.maxunicode + 1, np.uint8)
    for class_id, pattern in (
        (_BLANK, r"\s"),
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
    ):
        matcher = tiktoken.Encoding(
            "class",
            pat_str=pattern,
            mergeable_ranks=single_byte_ranks,
            special_tokens={},
        )
        class_table[_decode_code_points(bytes(matcher.encode_ordinary(all_chars)))] = (
            class_id
        )
    return class_table


def usual_pretokens(
    texts: pa.Array, class_table: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Return all matches of `DEFAULT_PATTERN` and the per-text offsets into them, without running the regex."""
    data, text_offsets = flatten_bytes(texts)
    char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
    code_points = _decode_code_points(data.tobytes())
    char_classes = class_table[code_points]
    is_text_start = np.zeros(len(char_offsets), bool)
    is_text_start[np.searchsorted(char_offsets, text_offsets)] = True
    is_pretoken_start = is_text_start.copy()
    is_pretoken_start[1:-1] |= char_classes[1:] != char_classes[:-1]

    # Split off the last character of a whitespace run if more text follows. A plain space then joins the next pretoken.
    is_last_whitespace = (
        (char_classes[:-1] == _BLANK)
        & (char_classes[1:] != _BLANK)
        & ~is_text_start[1:-1]
    )
    is_pretoken_start[:-2] |= is_last_whitespace
    is_pretoken_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_pretoken_start[:-1])
    for suffix in _CONTRACTIONS:
        match_starts = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            match_starts = match_starts[~is_text_start[match_starts + offset]]
            match_starts = match_starts[
                code_points[match_starts + offset] == ord(letter)
            ]
        (
            is_pretoken_start[match_starts + 1],
            is_pretoken_start[match_starts + 1 + len(suffix)],
        ) = (False, True)
    pretoken_offsets = char_offsets[np.flatnonzero(is_pretoken_start)]
    return to_binary_array(data, pretoken_offsets), np.searchsorted(
        pretoken_offsets, text_offsets
    )


def find_safe_split_points(
    data: np.ndarray, class_table: np.ndarray, spacing: int
) -> np.ndarray:
    """Find offsets in UTF-8 text, about `spacing` bytes apart, where splitting changes no match of `DEFAULT_PATTERN`.

    Split points are the ends of letter or number runs. A match always ends there, and no match depends on the text on
    the other side.
    """
    split_points = []
    for start in range(spacing, len(data), spacing):
        char_offsets = start + np.flatnonzero(
            data[start : start + _SEARCH_WINDOW_BYTES] & 0xC0 != 0x80
        )
        if len(char_offsets) > 2:
            char_classes = class_table[
                _decode_code_points(data[char_offsets[0] : char_offsets[-1]].tobytes())
            ]
            is_run_end = np.isin(char_classes[:-1], (_LETTER, _NUMBER)) & (
                char_classes[1:] != char_classes[:-1]
            )
            split_points.extend(char_offsets[1:-1][is_run_end][:1])
    return np.array(split_points, np.int64)


def match_pretokens(texts: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray]:
    """Return all non-empty matches of an arbitrary pattern and the per-text offsets into them."""
    matches = [
        [match[0] for match in regex.finditer(pattern, text) if match[0]]
        for text in texts.to_pylist()
    ]
    pretokens = pa.array(
        [match for text_matches in matches for match in text_matches], pa.binary()
    )
    return pretokens, counts_to_offsets([len(text_matches) for text_matches in matches])


def _decode_code_points(utf8: bytes) -> np.ndarray:
    return np.frombuffer(utf8.decode().encode("utf-32-le"), "<u4")
