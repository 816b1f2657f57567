"""Byte-level BPE encoding and decoding using the merge ranks in a `.tiktoken` file.

Texts are split into pretokens, and each distinct pretoken in a batch is encoded once. Pretokens already in the
vocabulary map directly to their id. The rest are bucketed by length into padded matrices, one pretoken per row. On each
iteration, every row merges its leftmost lowest-rank pair and shifts the remaining tokens left, so only the two new
pairs need a hash table lookup. Rows with no mergeable pair are removed from the matrix.

The cost of a row is quadratic in its length, so the rare pretoken longer than `WIDEST_ROW` bytes uses a heap instead,
which applies the same merges in the same order. Very long texts are encoded in full, in chunks, to limit memory use.

There is no shuffle, and only the vocabulary and character classes are broadcast. Rows are encoded independently,
including duplicates and rows with a null id. Null text is treated as empty and yields no tokens. Invalid UTF-8 bytes
are replaced with U+FFFD. There are no special tokens.
"""

import base64
import heapq
from array import array
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8

from shortfall.llm.arrays import (
    BATCH_BYTES,
    HashIndex,
    to_binary_array,
    iter_bounded_slices,
    counts_to_offsets,
    concat_binary_ranges,
    flatten_bytes,
)
from shortfall.llm.corpus import map_text_batches, cache_per_worker, select_texts
from shortfall.llm.pretokens import (
    DEFAULT_PATTERN,
    character_classes,
    match_pretokens,
    find_safe_split_points,
    usual_pretokens,
)
from shortfall.llm.tokenizing import read_tokenizer, ids_to_bytes

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"
WIDEST_ROW = 512

# Sentinel used both as matrix padding and as the rank of a pair that cannot be merged.
_NO_RANK = np.iinfo(np.int32).max


def encode_texts(
    docs: DataFrame, ranks_file: str | None = None, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, `n_tokens` and `ids` packed as little-endian uint32 values.

    `ranks_file` is read on the driver, by default from the directory set in TOKENIZER_DIR.
    """
    get_encoder = cache_per_worker(docs, BytePairEncoder, read_ranks(ranks_file))
    char_classes_bc = docs.sparkSession.sparkContext.broadcast(character_classes())

    def encode_batch(batch: pa.RecordBatch) -> list:
        if pattern == DEFAULT_PATTERN:
            return [
                batch["doc_id"],
                get_encoder().encode_usual(batch["text"], char_classes_bc.value),
            ]
        return [
            batch["doc_id"],
            get_encoder().encode_split(*match_pretokens(batch["text"], pattern)),
        ]

    sanitized = select_texts(docs).withColumn("text", make_valid_utf8("text"))
    encoded = map_text_batches(sanitized, encode_batch, "doc_id bigint, ids binary")
    return encoded.selectExpr("doc_id", "octet_length(ids) DIV 4 AS n_tokens", "ids")


def decode_ids(encoded: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Decode each row, returning `doc_id`, `ids` and the `decoded` bytes. Null `ids` are treated as empty.

    A complete text decodes to valid UTF-8, but a truncated id sequence may end mid-character. An out-of-vocabulary id
    raises an error.
    """
    vocab_bc = encoded.sparkSession.sparkContext.broadcast(
        _spellings(read_ranks(ranks_file))
    )

    def decode_batch(batch: pa.RecordBatch) -> list:
        return [*batch.columns, ids_to_bytes(batch["ids"], vocab_bc.value)]

    ids_df = encoded.select(
        col("doc_id").cast("bigint"), coalesce("ids", lit(b"")).alias("ids")
    )
    return map_text_batches(
        ids_df, decode_batch, "doc_id bigint, ids binary, decoded binary", payload="ids"
    )


def read_ranks(ranks_file: str | None = None) -> dict[bytes, int]:
    """Parse `<base64 token> <rank>` lines into a token-to-rank mapping. A token's rank is also its id."""
    entries = (
        line.split()
        for line in read_tokenizer(ranks_file, DEFAULT_RANKS).splitlines()
        if line
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    if not all(bytes([byte]) in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary must have a token for each of the 256 bytes"
        )
    return ranks


class BytePairEncoder:
    """Vectorized BPE encoder. Two adjacent tokens can be merged if their concatenation is in the vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self._spellings = _spellings(ranks)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = HashIndex(np.fromiter(self._merges, np.int64))
        self._pair_ranks = np.array([*self._merges.values(), _NO_RANK], np.int32)

    def encode_usual(
        self,
        texts: pa.Array,
        char_classes: np.ndarray,
        stretch_bytes: int = BATCH_BYTES,
    ) -> pa.Array:
        """Return each text's packed ids, pretokenizing with `DEFAULT_PATTERN` in chunks of about `stretch_bytes`."""
        data, offsets = flatten_bytes(texts)
        split_points = np.union1d(
            offsets, find_safe_split_points(data, char_classes, stretch_bytes)
        )
        chunks = to_binary_array(data, split_points)
        batch_slices = iter_bounded_slices(np.diff(split_points), stretch_bytes)
        encoded = [
            self.encode_split(*usual_pretokens(chunks[batch_slice], char_classes))
            for batch_slice in batch_slices
        ]
        return concat_binary_ranges(
            pa.chunked_array(encoded, pa.binary()),
            np.searchsorted(split_points, offsets),
        )

    def encode_split(self, pretokens: pa.Array, offsets: np.ndarray) -> pa.Array:
        """Return each text's packed ids, given a flat array of pretokens and each text's offsets into it."""
        dict_encoded = pretokens.dictionary_encode()
        return concat_binary_ranges(
            self.encode(dict_encoded.dictionary).take(dict_encoded.indices), offsets
        )

    def encode(self, pretokens: pa.Array) -> pa.Array:
        """Return the packed ids of each pretoken."""
        vocab_ids = pc.index_in(pretokens, self._spellings).fill_null(-1).to_numpy()
        bucket_indices = [np.flatnonzero(vocab_ids >= 0)]
        encoded = [
            to_binary_array(
                vocab_ids[bucket_indices[0]], np.arange(len(bucket_indices[0]) + 1)
            )
        ]
        lengths = pc.binary_length(pretokens).to_numpy()
        widths = 1 << np.frexp(lengths - 1)[1].astype(np.int64)
        for width in np.unique(widths[vocab_ids < 0]):
            bucket_indices.append(np.flatnonzero((widths == width) & (vocab_ids < 0)))
            bucket = pretokens.take(bucket_indices[-1])
            if width <= WIDEST_ROW:
                encoded.append(self._merge_rows(self._padded(bucket)))
            else:
                encoded.append(
                    pa.array(map(self._merge_by_heap, bucket.to_pylist()), pa.binary())
                )
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate(bucket_indices))
        )

    def _padded(self, pretokens: pa.Array) -> np.ndarray:
        """Build a matrix of byte ids, one row per pretoken, padded on both sides so every token has two neighbors."""
        data, offsets = flatten_bytes(pretokens)
        lengths = np.diff(offsets)
        tokens = np.full((len(lengths), lengths.max() + 2), _NO_RANK, np.int32)
        tokens[:, 1:-1][np.arange(lengths.max()) < lengths[:, None]] = self._byte_ids[
            data
        ]
        return tokens

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) << 32 | right
        return self._pair_ranks[self._pairs.find(pairs.ravel())].reshape(pairs.shape)

    def _merge_rows(self, tokens: np.ndarray) -> pa.Array:
        result, active_rows = np.full_like(tokens, _NO_RANK), np.arange(len(tokens))
        ranks = self._ranks_of(tokens[:, :-1], tokens[:, 1:])
        while len(active_rows):
            # argmin breaks ties in favor of the leftmost pair.
            merge_pos = ranks.argmin(axis=1)
            merged_ids = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = merged_ids != _NO_RANK
            result[active_rows[~can_merge], : tokens.shape[1]] = tokens[~can_merge]
            active_rows, tokens, ranks, merge_pos, merged_ids = (
                values[can_merge]
                for values in (active_rows, tokens, ranks, merge_pos, merged_ids)
            )

            shift_mask = np.arange(ranks.shape[1]) > merge_pos[:, None]
            rows = np.arange(len(merge_pos))
            tokens = np.where(shift_mask, tokens[:, 1:], tokens[:, :-1])
            ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
            tokens[rows, merge_pos] = merged_ids
            ranks[rows, merge_pos - 1] = self._ranks_of(
                tokens[rows, merge_pos - 1], merged_ids
            )
            ranks[rows, merge_pos] = self._ranks_of(
                merged_ids, tokens[rows, merge_pos + 1]
            )
        is_token = result != _NO_RANK
        return to_binary_array(
            result[is_token], counts_to_offsets(is_token.sum(axis=1))
        )

    def _merge_by_heap(self, pretoken: bytes) -> bytes:
        """Merge a linked list of tokens using a (rank, position) min-heap, skipping entries whose pair has changed."""
        tokens = array("i", [_NO_RANK]) + array(
            "i", self._byte_ids[np.frombuffer(pretoken, np.uint8)].tobytes()
        )
        tokens.append(_NO_RANK)
        prev_pos = array("i", range(-1, len(tokens) - 1))
        next_pos = array("i", range(1, len(tokens) + 1))

        def get_pair_rank(pos: int) -> int | None:
            return self._merges.get(tokens[pos] << 32 | tokens[next_pos[pos]])

        heap = [
            rank << 32 | pos
            for pos in range(1, len(pretoken))
            if (rank := get_pair_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            merged_id, pos = divmod(heapq.heappop(heap), 1 << 32)
            if get_pair_rank(pos) != merged_id:
                continue
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos] = merged_id, _NO_RANK
            next_pos[pos], prev_pos[next_pos[right_pos]] = next_pos[right_pos], pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_pair_rank(changed_pos)) is not None:
                    heapq.heappush(heap, rank << 32 | changed_pos)
        token_ids = np.frombuffer(tokens, np.int32)
        return token_ids[token_ids != _NO_RANK].tobytes()


def _spellings(ranks: Mapping[bytes, int]) -> pa.Array:
    """Return the token bytes indexed by id, with null for unused ids."""
    id_to_token = {rank: token for token, rank in ranks.items()}
    return pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())
