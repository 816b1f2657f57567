"""Vectorized word splitting, and hashing of words and word n-grams."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shortfall.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    expand_runs,
    flatten_bytes,
    splitmix64_mix,
)

# Word separator sets: ASCII whitespace, or all non-alphanumeric ASCII characters.
WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The words of a batch of texts, stored as a flat byte buffer with offsets.

    Word i is `letters[edges[i]:edges[i + 1]]`, and text j contains words `bounds[j]` to `bounds[j + 1]` (exclusive).
    """

    letters: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spellings(self) -> pa.Array:
        return to_binary_array(self.letters, self.edges)

    def stems(self, length: int) -> np.ndarray:
        """Pack the first `length` bytes (at most 7) of each word into a uint64, with `length` in the top byte."""
        prefixes = (
            self._eight_bytes_at()[self.edges[:-1]]
            & _LOW_BYTE_MASKS[np.diff(self.edges).clip(max=length)]
        )
        return prefixes | np.uint64(length << 56)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte blocks."""
        blocks = self._eight_bytes_at()
        starts = self.edges[:-1]
        lengths = np.diff(self.edges)
        keys = splitmix64_mix(
            np.arange(lengths.max(initial=0) // 8 + 1, dtype=np.uint64)
            + np.uint64((seed + 1) << 32)
        )

        hashes = splitmix64_mix(
            (blocks[starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)]) ^ keys[0]
        )
        long_word_idx = np.flatnonzero(lengths > 8)
        run_idx, block_idx = expand_runs((lengths[long_word_idx] - 1) // 8)
        word_idx = long_word_idx[run_idx]
        byte_offset = 8 * block_idx + 8
        tail_blocks = (
            blocks[starts[word_idx] + byte_offset]
            & _LOW_BYTE_MASKS[(lengths[word_idx] - byte_offset).clip(max=8)]
        )
        np.add.at(hashes, word_idx, splitmix64_mix(tail_blocks ^ keys[block_idx + 1]))
        return splitmix64_mix(hashes + lengths.view(np.uint64))

    def _eight_bytes_at(self) -> np.ndarray:
        return np.ndarray(
            len(self.letters) + 1,
            "<u8",
            np.append(self.letters, np.zeros(8, np.uint8)),
            strides=(1,),
        )


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
) -> Words:
    """Split texts on the ASCII `separators`. With `lower`, lowercase ASCII letters only."""
    data, offsets = flatten_bytes(texts)
    raw_bytes = data.tobytes()
    in_word = np.frombuffer(
        raw_bytes.translate(bytes(code not in separators for code in range(256))), bool
    )
    prev_in_word = np.append(False, in_word)
    next_in_word = np.append(in_word, False)
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    word_bytes = raw_bytes.translate(
        bytes(range(256)).lower() if lower else None, separators
    )
    return Words(
        np.frombuffer(word_bytes, np.uint8),
        counts_to_offsets(ends - starts),
        np.searchsorted(starts, offsets),
    )


def hash_word_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a hash of each full sliding window of `ngram_size` words."""
    num_ngrams = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = np.zeros(num_ngrams, np.uint64)
    for offset in range(ngram_size):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + num_ngrams]
    return splitmix64_mix(hashes)
