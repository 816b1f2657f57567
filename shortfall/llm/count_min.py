"""A distributed count-min sketch, too large for one machine, that merges per-block sketches and responds to each block.

Sketches are shuffled in sparse form: sorted keys plus one bit per key marking a count of at least two. The upper 32
bits of a key identify the shard that holds its counters. Sending from every block to every shard would make the row
count quadratic in the corpus size. Instead, each sketch is split into a bounded number of parts (the fan-out), and a
*relay* node merges the parts for its key range from that same number of senders before splitting them further. Each hop
therefore has a bounded number of rows per block, each node holds about one block's worth of keys, and hot keys are
pre-aggregated along the way. Responses follow the same route in reverse, with one bit per key. With a fan-out of 256,
one hop covers 4 GB of text, two cover 1 TB and three cover 268 TB.
"""

from dataclasses import dataclass, replace
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from shortfall.llm.arrays import counts_to_offsets, run_start_mask
from shortfall.llm.corpus import arrow_schema

PARTS_SCHEMA = "node bigint, sender bigint, keys binary, twice binary"
_RESPONSE_SCHEMA = "node bigint, sender bigint, repeated binary"
_ROW_MULTIPLIERS = np.array([[0x9E3779B1], [0x85EBCA77], [0xC2B2AE3D]], np.uint32)


class CountMinSketch:
    """A count-min sketch of 32-bit keys. Counters saturate at 2, which is enough to detect repeats."""

    def __init__(self, bits: int):
        self._shift = np.uint32(32 - bits)
        self._counters = np.zeros((len(_ROW_MULTIPLIERS), 1 << bits), np.uint8)

    def merge(self, keys: np.ndarray, is_repeated: np.ndarray) -> None:
        """Merge a sparse sketch, given its distinct keys and a mask of those counted more than once."""
        for counters, buckets in zip(self._counters, self._cells(keys)):
            is_saturated = is_repeated | (counters[buckets] > 0)
            counters[buckets] = 1
            counters[buckets[is_saturated]] = 2

    def estimate(self, keys: np.ndarray) -> np.ndarray:
        return np.take_along_axis(self._counters, self._cells(keys), axis=1).min(axis=0)

    def _cells(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint32, copy=False) * _ROW_MULTIPLIERS) >> self._shift


@dataclass(frozen=True)
class Route:
    """A sender's route to the shards: `hops` remaining splits with fan-out `fan`, after `taken` completed hops."""

    fan: int
    hops: int
    taken: int = 0

    @classmethod
    def to(cls, num_shards: int, fan_out: int) -> "Route":
        """Return the route with the fewest hops, then the smallest fan-out, that reaches at least `num_shards` shards."""
        hops = next(hops for hops in count(1) if fan_out**hops >= num_shards)
        return cls(next(fan for fan in count(1) if fan**hops >= num_shards), hops)

    @property
    def shards(self) -> int:
        return self.fan**self.hops

    def onward(self) -> "Route":
        return replace(self, hops=self.hops - 1, taken=self.taken + 1)

    def split(self, sender: int, keys: np.ndarray, is_repeated: np.ndarray) -> list:
        """Split a sketch by key range into `PARTS_SCHEMA` columns. A node id encodes its sender group and key range."""
        part_ids, keys = np.divmod(keys, self.onward().shards << 32)
        part_starts = np.flatnonzero(run_start_mask(part_ids))
        sender_group, key_range = divmod(sender, self.fan**self.taken)
        next_group = sender_group // self.fan if self.hops > 1 else 0
        return [
            (next_group * self.fan**self.taken + key_range) * self.fan
            + part_ids[part_starts],
            np.full(len(part_starts), sender),
            [_pack_keys(part) for part in np.split(keys, part_starts)[1:]],
            [
                np.packbits(part).tobytes()
                for part in np.split(is_repeated, part_starts)[1:]
            ],
        ]

    def gather(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Combine the responses to a split sketch into a mask of the keys that may be repeated."""
        _, part_sizes = np.unique(
            keys // (self.onward().shards << 32), return_counts=True
        )
        masks = map(
            _unpack_bits,
            responses.sort_by("sender")["repeated"].to_pylist(),
            part_sizes,
        )
        return np.concatenate([np.empty(0, bool), *masks])


def estimate_repeats(
    parts: DataFrame, route: Route, bits: int, num_tasks: int
) -> DataFrame:
    """Flag possibly repeated keys in `parts` split by `route`. Each response has the part's sender as its `node`."""
    parts = parts.repartition(num_tasks, "node")
    next_route = route.onward()
    part_schema = arrow_schema(PARTS_SCHEMA)
    response_schema = arrow_schema(_RESPONSE_SCHEMA)

    def build_responses(node_parts: pa.Table, repeat_masks) -> pa.Table:
        packed = [np.packbits(mask).tobytes() for mask in repeat_masks]
        return pa.table(
            [node_parts["sender"], node_parts["node"], packed], schema=response_schema
        )

    def respond_from_shard(node_parts: pa.Table) -> pa.Table:
        shard_sketch = CountMinSketch(bits)
        sparse_sketches = _unpack_parts(node_parts)
        for keys, is_repeated in sparse_sketches:
            shard_sketch.merge(keys, is_repeated)
        return build_responses(
            node_parts, (shard_sketch.estimate(keys) > 1 for keys, _ in sparse_sketches)
        )

    def merge_and_forward(node_parts: pa.Table) -> pa.Table:
        keys, is_repeated = map(np.concatenate, zip(*_unpack_parts(node_parts)))
        keys, counts = np.unique(np.append(keys, keys[is_repeated]), return_counts=True)
        return pa.table(
            next_route.split(node_parts["node"][0].as_py(), keys, counts > 1),
            schema=part_schema,
        )

    def respond_from_relay(node_parts: pa.Table, node_responses: pa.Table) -> pa.Table:
        keys_per_part = [keys for keys, _ in _unpack_parts(node_parts)]
        keys, inverse_indices = np.unique(
            np.concatenate(keys_per_part), return_inverse=True
        )
        offsets = counts_to_offsets([len(part_keys) for part_keys in keys_per_part])
        return build_responses(
            node_parts,
            np.split(
                next_route.gather(keys, node_responses)[inverse_indices], offsets[1:-1]
            ),
        )

    if next_route.hops:
        next_hop_responses = estimate_repeats(
            parts.groupBy("node").applyInArrow(merge_and_forward, PARTS_SCHEMA),
            next_route,
            bits,
            num_tasks,
        )
        responses = (
            parts.groupBy("node")
            .cogroup(next_hop_responses.groupBy("node"))
            .applyInArrow(respond_from_relay, _RESPONSE_SCHEMA)
        )
    else:
        responses = parts.groupBy("node").applyInArrow(
            respond_from_shard, _RESPONSE_SCHEMA
        )
    return responses.repartition(num_tasks, "node")


def _unpack_parts(parts: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    keys_per_part = map(_unpack_keys, parts["keys"].to_pylist())
    return [
        (keys, _unpack_bits(bitmap, len(keys)))
        for keys, bitmap in zip(keys_per_part, parts["twice"].to_pylist())
    ]


def _pack_keys(keys: np.ndarray) -> bytes:
    """Delta-encode sorted keys and compress each byte plane separately, which reduces the size by a third."""
    deltas = np.diff(keys, prepend=0).astype("<u8")
    byte_planes = (
        deltas.view(np.uint8)
        .reshape(-1, 8)
        .T[: max(-(-int(deltas.max()).bit_length() // 8), 1)]
    )
    return bytes([len(byte_planes)]) + b"".join(
        zstandard.compress(plane.tobytes(), 1) for plane in byte_planes
    )


def _unpack_keys(packed: bytes) -> np.ndarray:
    byte_planes = (
        zstandard.ZstdDecompressor()
        .stream_reader(packed[1:], read_across_frames=True)
        .read()
    )
    deltas = np.zeros((len(byte_planes) // packed[0], 8), np.uint8)
    deltas[:, : packed[0]] = (
        np.frombuffer(byte_planes, np.uint8).reshape(packed[0], -1).T
    )
    return deltas.view("<i8").cumsum()


def _unpack_bits(bits: bytes, length: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(bits, np.uint8), count=length).view(bool)
