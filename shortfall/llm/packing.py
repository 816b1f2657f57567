"""Packing of tokenised documents into training sequences using first-fit decreasing.

A document is split only if it exceeds the sequence capacity. Documents are randomly partitioned into groups of a few
thousand, which is enough for first-fit decreasing to leave little padding, and each group is packed independently.
Texts are tokenised once and their token ids are shuffled once. Groups are assigned by a seeded hash, so task retries
are deterministic.

A null or empty text becomes a document containing only the end-of-text token. Every row is packed, including duplicates
and rows with a null id.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from shortfall.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    expand_runs,
    flatten_bytes,
    flat_ids,
)
from shortfall.llm.corpus import (
    arrow_schema,
    estimate_block_count,
    doc_key,
    map_text_batches,
    cache_per_worker,
    estimate_task_count,
    select_texts,
)
from shortfall.llm.tokenizing import BatchEncoder, read_tokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PIECES_SCHEMA = "group int, doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
_PACKED_SCHEMA = f"{_PIECES_SCHEMA}, sequence_id bigint, offset bigint"
_SEQUENCES_SCHEMA = "sequence_id bigint, input_ids array<int>, doc_ids array<bigint>, lengths array<bigint>"


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    end_id: int = 0,
    group_bytes: int = 8 << 20,
    seed: int = 0,
) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most `capacity` tokens.

    Returns one row per document piece: `doc_id`, `start`, `length`, `doc_tokens`, `ids`, `sequence_id` and `offset`.
    `ids` holds the piece's tokens as little-endian unsigned 32-bit integers. Sequence ids are unique but not contiguous.
    `tokenizer_file` is read on the driver, by default from the directory given by TOKENIZER_DIR.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    get_encoder = cache_per_worker(
        docs, BatchEncoder, read_tokenizer(tokenizer_file, DEFAULT_TOKENIZER).decode()
    )

    def tokenize(batch: pa.RecordBatch) -> list:
        token_ids, doc_offsets = flat_ids(get_encoder().encode(batch["text"]))
        return _split_into_pieces(
            batch,
            np.insert(token_ids, doc_offsets[1:], end_id),
            np.diff(doc_offsets) + 1,
            capacity,
        )

    num_groups = estimate_block_count(docs, group_bytes)
    texts_df = select_texts(
        docs,
        pmod(xxhash64(lit(seed), doc_key()), lit(num_groups))
        .cast("int")
        .alias("group"),
    )
    num_tasks = estimate_task_count(docs, num_groups, num_groups * group_bytes)
    pieces_df = map_text_batches(texts_df, tokenize, _PIECES_SCHEMA).repartitionById(
        num_tasks, "group"
    )
    return (
        pieces_df.groupBy("group")
        .applyInArrow(lambda group: _pack_group(group, capacity), _PACKED_SCHEMA)
        .drop("group")
    )


def build_padded_sequences(
    pieces_df: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Build one training row per sequence: `input_ids` padded to `capacity`, and its pieces' `doc_ids` and `lengths`."""
    schema = arrow_schema(_SEQUENCES_SCHEMA)

    def pad_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, byte_offsets = flatten_bytes(batch["ids"])
            padded = np.full((len(batch), capacity), pad_id, np.int32)
            padded[np.arange(capacity) < np.diff(byte_offsets)[:, None] // 4] = (
                data.view("<u4")
            )
            input_ids = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * capacity, padded.ravel()
            )
            yield pa.record_batch(
                [batch["sequence_id"], input_ids, batch["doc_id"], batch["length"]],
                schema=schema,
            )

    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)
    ).alias("ids")
    sequences_df = (
        pieces_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select("sequence_id", token_ids, "pieces.doc_id", "pieces.length")
    )
    return sequences_df.mapInArrow(pad_batches, _SEQUENCES_SCHEMA)


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the first bin with enough space. Returns each item's bin and offset within it.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space in its subtree, so
    finding the first bin and updating it both take logarithmic time.
    """
    num_leaves = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node if free_space[2 * node] >= length else 2 * node + 1
        bins.append(node - num_leaves)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _split_into_pieces(
    batch: pa.RecordBatch,
    token_ids: np.ndarray,
    token_counts: np.ndarray,
    capacity: int,
) -> list:
    doc_idx, piece_idx = expand_runs(-(-token_counts // capacity))
    starts = piece_idx * capacity
    lengths = np.minimum(token_counts[doc_idx] - starts, capacity)
    pieces = to_binary_array(
        token_ids.astype("<u4", copy=False), counts_to_offsets(lengths)
    )
    return [
        batch["group"].take(doc_idx),
        batch["doc_id"].take(doc_idx),
        starts,
        lengths,
        token_counts[doc_idx],
        pieces,
    ]


def _pack_group(group: pa.Table, capacity: int) -> pa.Table:
    tiebreakers = [
        (name, "ascending") for name in ("doc_id", "start", "doc_tokens", "ids")
    ]
    group = group.sort_by([("length", "descending"), *tiebreakers])
    bins, offsets = first_fit(group["length"].to_pylist(), capacity)
    sequence_ids = np.array(bins) + (group["group"][0].as_py() << 32)
    return group.append_column("sequence_id", [sequence_ids]).append_column(
        "offset", [np.array(offsets)]
    )
