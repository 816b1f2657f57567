"""NumPy and Arrow helpers for vectorized processing of text batches."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text per batch. Intermediate arrays use roughly 30 times as much memory.
BATCH_BYTES = 2 << 20


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose total size is at most `limit`. An oversized item gets its own slice."""
    ends, start = np.cumsum(sizes, dtype=np.int64), 0
    while start < len(ends):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] - sizes[start] + limit, "right")),
        )
        yield slice(start, stop)
        start = stop


def iter_bounded_batches(
    batches: Iterable[pa.RecordBatch], payload: str = "text"
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_bounded_slices(
            pc.binary_length(batch[payload]).to_numpy(), BATCH_BYTES
        ):
            yield batch[row_slice]


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose element i holds the bytes of `values[offsets[i]:offsets[i + 1]]`."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flat_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array without nulls into a flat array of little-endian uint32 values and its row offsets."""
    data, byte_offsets = flatten_bytes(packed)
    return data.view("<u4"), byte_offsets // 4


def concat_binary_ranges(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate `values[offsets[i]:offsets[i + 1]]` into a single binary value for each i."""
    data, byte_offsets = flatten_bytes(values)
    return to_binary_array(data, byte_offsets[offsets])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_runs(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and its position within that run."""
    run_ids = np.repeat(np.arange(len(counts)), counts)
    return run_ids, np.arange(len(run_ids)) - counts_to_offsets(counts)[run_ids]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True for the first row and for each row that differs from the previous one."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def find(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in `sorted_values`, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(queries), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, queries), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == queries, indices, -1)


def match_run_lengths(
    left: np.ndarray,
    right: np.ndarray,
    start: np.ndarray,
    shift: np.ndarray,
    stop: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length of `left[start:stop]` and `right[start + shift:]` for each `start`.

    The comparison block doubles in size on each iteration, so even long matches take few iterations.
    """
    match_ends = start.copy()
    active = np.flatnonzero(start < stop)
    block_size = 1
    while len(active):
        block = match_ends[active] + np.arange(block_size)[:, None]
        is_equal = left.take(block, mode="clip") == right.take(
            block + shift[active], mode="clip"
        )
        match_counts = np.logical_and.accumulate(is_equal & (block < stop[active])).sum(
            axis=0
        )
        match_ends[active] += match_counts
        active = active[match_counts == block_size]
        block_size = 2 * block_size
    return match_ends - start


def range_coverage_mask(
    starts: np.ndarray, ends: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of size `length` that is True at positions covered by any of the half-open ranges."""
    deltas = np.zeros(length + 1, np.int32)
    np.add.at(deltas, starts, np.int32(1))
    np.subtract.at(deltas, ends, np.int32(1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class HashIndex:
    """Vectorized hash table over distinct 64-bit keys, with linear probing and a load factor of at most 0.25."""

    def __init__(self, keys: np.ndarray):
        self._bits = (4 * len(keys) + 1).bit_length()
        self._keys, self._slots = np.append(keys, 0), np.full(
            1 << self._bits, -1, np.int32
        )
        pending = np.arange(len(keys))
        slots = self._home(keys)
        while len(pending):
            is_free = self._slots[slots] < 0
            self._slots[slots[is_free]] = pending[is_free]
            collided = self._slots[slots] != pending
            pending = pending[collided]
            slots = (slots[collided] + 1) % len(self._slots)

    def find(self, queries: np.ndarray) -> np.ndarray:
        """Return the index of each query key, or -1 if it is not found."""
        slots = self._home(queries)
        indices = self._slots[slots]
        pending = np.flatnonzero((indices >= 0) & (self._keys[indices] != queries))
        while len(pending):
            slots[pending] += 1
            indices[pending] = candidates = self._slots.take(
                slots[pending], mode="wrap"
            )
            pending = pending[
                (candidates >= 0) & (self._keys[candidates] != queries[pending])
            ]
        return indices

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return (
            keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(64 - self._bits)
        ).view(np.int64)
