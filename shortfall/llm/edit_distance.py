"""Vectorized check of whether pairs of strings are within a given edit distance.

Uses Myers' bit-vector algorithm, restricted to a band of 2 * limit + 1 diagonals that shifts down one row per column
(Hyyrö, "A bit-vector algorithm for computing Levenshtein and Damerau edit distances", 2003). Bit k represents the row
k - limit below the main diagonal. The distance is tracked along the diagonal that ends in the last cell, where it never
decreases, so most pairs are pruned after a few columns.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from shortfall.llm.arrays import iter_bounded_slices, counts_to_offsets, flatten_bytes

# The band plus a carry bit must fit in a signed 64-bit integer.
MAX_SUPPORTED_EDITS = 30

_CHARACTERS_PER_BATCH = 1 << 19
_MAX_WINDOW_WIDTH = 4096
# Below this many pairs, a scalar loop is faster than the vectorized one.
_SCALAR_PAIR_THRESHOLD = 16


class PackedStrings:
    """Strings stored as one contiguous array of code points."""

    def __init__(self, strings: pa.Array):
        self._text = flatten_bytes(strings)[0].tobytes().decode()
        self.characters = np.frombuffer(self._text.encode("utf-32-le"), "<u4")
        self._lengths = pc.utf8_length(strings).to_numpy().astype(np.int64)
        self._bounds = counts_to_offsets(self._lengths)
        self._forwards, self._backwards = (
            np.pad(self.characters[::step], (0, _MAX_WINDOW_WIDTH)) for step in (1, -1)
        )

    def parities(self) -> np.ndarray:
        """Return a 64-bit signature per string, in which each character flips one bit. An edit changes at most two bits."""
        signatures = np.zeros(len(self._lengths), np.uint64)
        for chunk in iter_bounded_slices(self._lengths, _CHARACTERS_PER_BATCH):
            bounds = self._bounds[chunk.start : chunk.stop + 1]
            char_masks = np.uint64(1) << self.characters[
                bounds[0] : bounds[-1]
            ] % np.uint32(61)
            prefix_xor = np.append(np.uint64(0), np.bitwise_xor.accumulate(char_masks))[
                bounds - bounds[0]
            ]
            signatures[chunk] = prefix_xor[1:] ^ prefix_xor[:-1]
        return signatures

    def within_edits(
        self, first: np.ndarray, second: np.ndarray, limit: int
    ) -> np.ndarray:
        """Return whether the Levenshtein distance is at most `limit` for each pair of string indices."""
        longer = np.where(self._lengths[first] >= self._lengths[second], first, second)
        shorter = first + second - longer
        is_within = np.zeros(len(first), bool)
        for chunk in iter_bounded_slices(
            self._lengths[longer] + 2 * limit, _CHARACTERS_PER_BATCH
        ):
            is_within[chunk] = self._banded(
                *self._middles(longer[chunk], shorter[chunk]), limit
            )
        return is_within

    def _middles(
        self, longer: np.ndarray, shorter: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the start and length of both strings after trimming their common prefix and suffix."""
        (long_start, long_end), (short_start, short_end) = (
            (self._bounds[idx], self._bounds[idx + 1]) for idx in (longer, shorter)
        )
        prefix_len = _common_prefix_lengths(
            self._forwards, short_start, long_start, short_end - short_start
        )
        total_len = len(self.characters)
        suffix_len = _common_prefix_lengths(
            self._backwards,
            total_len - short_end,
            total_len - long_end,
            short_end - short_start - prefix_len,
        )
        return (
            long_start + prefix_len,
            long_end - long_start - prefix_len - suffix_len,
            short_start + prefix_len,
            short_end - short_start - prefix_len - suffix_len,
        )

    def _banded(
        self,
        long_start: np.ndarray,
        long_length: np.ndarray,
        short_start: np.ndarray,
        short_length: np.ndarray,
        limit: int,
    ) -> np.ndarray:
        distance = long_length - short_length
        pairs, column, bits = (
            np.flatnonzero((distance <= limit) & (short_length > 0)),
            0,
            np.arange(2 * limit + 1)[:, None],
        )
        final_diagonal = 1 << limit + distance[pairs]
        vp, vn = (np.full(len(pairs), vector) for vector in _first_column(limit))
        while len(pairs) >= _SCALAR_PAIR_THRESHOLD:
            rows = column - limit + bits
            band_chars = self.characters.take(long_start[pairs] + rows, mode="clip")
            is_equal = band_chars == self.characters[short_start[pairs] + column]
            match_mask = (
                (is_equal & (rows >= 0) & (rows < long_length[pairs])) << bits
            ).sum(axis=0)
            d0, vp, vn = _next_column(match_mask, vp, vn, limit)
            distance[pairs] += d0 & final_diagonal == 0
            column += 1
            is_active = (distance[pairs] <= limit) & (column < short_length[pairs])
            pairs, final_diagonal, vp, vn = (
                values[is_active] for values in (pairs, final_diagonal, vp, vn)
            )
        is_within = distance <= limit
        for pair in pairs:
            longer = self._text[long_start[pair] : long_start[pair] + long_length[pair]]
            is_within[pair] = _is_pair_within_distance(
                longer,
                self._text[short_start[pair] : short_start[pair] + short_length[pair]],
                limit,
            )
        return is_within


def _common_prefix_lengths(
    padded: np.ndarray, left: np.ndarray, right: np.ndarray, max_lengths: np.ndarray
) -> np.ndarray:
    """Return the common prefix length for each pair of offsets into `padded`, capped at `max_lengths`."""
    lengths = np.zeros_like(max_lengths)
    pairs = np.arange(len(max_lengths))
    width = 32
    while len(pairs):
        windows = sliding_window_view(padded, width)
        mismatches = (
            windows[left[pairs] + lengths[pairs]]
            != windows[right[pairs] + lengths[pairs]]
        )
        first_mismatch = mismatches.argmax(axis=1)
        all_equal = ~mismatches[np.arange(len(pairs)), first_mismatch]
        lengths[pairs] += np.where(all_equal, width, first_mismatch)
        pairs = pairs[all_equal & (lengths[pairs] < max_lengths[pairs])]
        width = min(2 * width, _MAX_WINDOW_WIDTH)
    return np.minimum(lengths, max_lengths)


def _first_column(limit: int) -> tuple[int, int]:
    """Return the initial positive and negative vertical delta vectors (VP, VN).

    Virtual rows above the first row increase in distance going up, so their deltas are negative.
    """
    vn = (1 << limit) - 1
    return (2 << 2 * limit) - 1 ^ vn, vn


def _next_column(match_mask, vp, vn, limit: int) -> tuple:
    """Return the next column's zero diagonal delta vector (D0), VP and VN. Accepts scalars or arrays."""
    band_mask = (2 << 2 * limit) - 1
    d0 = ((((match_mask & vp) + vp) ^ vp) | match_mask | vn) & band_mask
    hp, hn = vn | ~(d0 | vp), d0 & vp
    return d0, (hn | ~(d0 >> 1 | hp)) & band_mask, d0 >> 1 & hp


def _is_pair_within_distance(longer: str, shorter: str, limit: int) -> bool:
    distance = len(longer) - len(shorter)
    (vp, vn), final_diagonal = _first_column(limit), 1 << limit + distance
    for column, char in enumerate(shorter):
        match_mask = 0
        row = longer.find(char, max(column - limit, 0), column + limit + 1)
        while row >= 0:
            match_mask |= 1 << row - column + limit
            row = longer.find(char, row + 1, column + limit + 1)
        d0, vp, vn = _next_column(match_mask, vp, vn, limit)
        distance += not d0 & final_diagonal
        if distance > limit:
            return False
    return True
