"""Align two tokenizations of the same texts, for cross-vocabulary model distillation or transfer.

Tokenizer A is byte-level BPE and B is SentencePiece. Both encode the text with a leading space and no special tokens.
A *link* is a pair of tokens whose byte ranges overlap. Token boundaries shared by both tokenizers split the tokens into
*groups*. An alignment stores one *step* per link, in text order, indicating which of the two tokens end at that link.

Steps are computed by diagonal run skipping. Where the tokenizers agree, their end-offset arrays are equal at some index
shift. A galloping search compares blocks of doubling length at that shift until one differs, skipping the one-to-one
run. The mismatched group that follows is scanned link by link to find the next shift. Each batch is split into short
lanes that are processed together, so one very long text is no slower than many short ones.

Texts and tokens are never shuffled. Each row is a separate document, including duplicates and rows with a null id.
A text has no tokens if it is null or empty, or if it fails to round-trip through either tokenizer, as with U+2581.
"""

import hashlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    try_validate_utf8,
)

from shortfall.llm.arrays import (
    HashIndex,
    to_binary_array,
    iter_bounded_batches,
    match_run_lengths,
    expand_runs,
    flatten_bytes,
    flat_ids,
    run_start_mask,
)
from shortfall.llm.corpus import (
    map_text_batches,
    cache_per_worker,
    checkpoint_and_free_shuffle,
    select_texts,
)
from shortfall.llm.tokenizing import (
    BatchEncoder,
    SentencePieceEncoder,
    read_tokenizer,
    ids_to_bytes,
)

DEFAULT_A = "byte_bpe_50k.json"
DEFAULT_B = "piece_bpe_32k.model"
A_ENDS, B_ENDS, BOTH_END = 1, 2, 3
# The most frequent id pairs are broadcast, at 17 bytes each. The remaining pairs are looked up with a join.
BROADCAST_PAIRS = 1_000_000

_LANE_TOKENS = 128
# Two token ids and a row index within the batch are packed into one 64-bit integer.
_ID_BITS, _ROW_BITS = 20, 23
_PATH_COLUMNS = ("a_ids", "b_ids", "steps")
_ALIGNMENT_SCHEMA = """
    doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, a_ids binary, b_ids binary, steps binary
"""
_SUPPORT_SCHEMA = "n_best bigint, count_sum bigint, rare array<struct<a_id: int, b_id: int, links: bigint>>"


def align_tokens(
    docs: DataFrame, a_file: str | None = None, b_file: str | None = None
) -> DataFrame:
    """Return `doc_id`, the counts `n_a`, `n_b`, `n_groups` and `n_links`, and `a_ids`, `b_ids` and `steps` per row.

    Ids are packed as little-endian uint32 and each step is one byte. The tokenizer files are read on the driver, by
    default from TOKENIZER_DIR.
    """
    get_aligner = cache_per_worker(
        docs,
        Aligner,
        read_tokenizer(a_file, DEFAULT_A).decode(),
        read_tokenizer(b_file, DEFAULT_B),
    )
    texts_df = select_texts(docs).withColumn(
        "text", coalesce(try_validate_utf8("text"), lit(""))
    )
    return map_text_batches(
        texts_df,
        lambda batch: [batch["doc_id"], *get_aligner().align(batch["text"])],
        _ALIGNMENT_SCHEMA,
    )


def store_alignments(alignments: DataFrame, path: str) -> DataFrame:
    """Write alignments to the new directory `path` and read them back, so texts are tokenized only once."""
    # Rows are large, so use small row groups to limit memory use in both the writer and the reader.
    options = {
        "compression": "zstd",
        "parquet.compression.codec.zstd.level": 1,
        "parquet.block.size": 8 << 20,
    }
    alignments.write.options(**options).parquet(path)
    return alignments.sparkSession.read.schema(_ALIGNMENT_SCHEMA).parquet(path)


def extract_token_groups(alignments: DataFrame) -> DataFrame:
    """Return `doc_id` and the ordered `groups` for each row. Each group holds the arrays `a_ids` and `b_ids`."""

    def build_groups(batch: pa.RecordBatch) -> list:
        *id_lists, offsets = _decode_groups(batch)
        return [
            batch["doc_id"],
            pa.ListArray.from_arrays(
                offsets, pa.StructArray.from_arrays(id_lists, _PATH_COLUMNS[:2])
            ),
        ]

    schema = "doc_id bigint, groups array<struct<a_ids: array<int>, b_ids: array<int>>>"
    return map_text_batches(
        alignments.select("doc_id", *_PATH_COLUMNS),
        build_groups,
        schema,
        payload="a_ids",
    )


def groups_digest() -> Column:
    """Return the SHA-256 of an alignment's groups serialized as `a1,a2|b1;a3|b2,b3`, or "" if there are none."""

    def hash_groups(batch: pa.RecordBatch) -> pa.Array:
        *id_lists, offsets = _decode_groups(batch)
        joined_ids = (
            pc.binary_join(ids.cast(pa.list_(pa.string())), ",") for ids in id_lists
        )
        serialized = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, pc.binary_join_element_wise(*joined_ids, "|")
            ),
            ";",
        )
        buffers = (text.as_buffer() for text in serialized)
        return pa.array(
            [
                hashlib.sha256(buffer).hexdigest() if buffer.size else ""
                for buffer in buffers
            ]
        )

    return _map_alignments(hash_groups, "string")


def count_token_pairs(alignments: DataFrame) -> DataFrame:
    """Count the `documents` linking each (`a_id`, `b_id`) pair and flag the top pair per `a_id` with `is_best`.

    All tied pairs are flagged. Each task shuffles a pair only once, and the rows per `a_id` are bounded by the
    vocabulary size of B.
    """

    def count_batch(batch: pa.RecordBatch) -> list:
        pairs, _, _ = _count_distinct_links(batch)
        run_starts = np.flatnonzero(run_start_mask(pairs))
        return [
            *_unpack_id_pairs(pairs[run_starts]),
            np.diff(run_starts, append=len(pairs)),
        ]

    partial_counts = map_text_batches(
        alignments.select(*_PATH_COLUMNS),
        count_batch,
        "a_id int, b_id int, documents bigint",
        payload="a_ids",
    )
    counts = partial_counts.groupBy("a_id", "b_id").agg(
        F.sum("documents").alias("documents")
    )
    return counts.withColumn(
        "is_best",
        col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def compute_link_support(
    alignments: DataFrame, counts: DataFrame, *passthrough_cols: Column | str
) -> DataFrame:
    """Score each row's links against `counts`, the output of `count_token_pairs` for this or another corpus.

    Returns `passthrough_cols`, `n_best` (the number of links whose pair is flagged `is_best`) and `count_sum` (the sum
    of the pairs' `documents` over all links). Pairs missing from `counts` contribute zero.
    """
    counts = checkpoint_and_free_shuffle(counts)
    pair_key = (col("a_id").cast("bigint") * 2**_ID_BITS + col("b_id")).alias("pair")
    top_pairs = counts.select(pair_key, "documents", "is_best")
    if top_pairs.count() > BROADCAST_PAIRS:
        top_pairs = top_pairs.orderBy(desc("documents"), "pair").limit(BROADCAST_PAIRS)
    get_frequent_pairs = cache_per_worker(
        alignments,
        _FrequentPairs,
        *(column.to_numpy() for column in top_pairs.toArrow().columns),
    )

    support = _map_alignments(
        lambda batch: get_frequent_pairs().support(batch), _SUPPORT_SCHEMA
    ).alias("support")
    # Row ids only need to be unique, and the checkpoint keeps them stable.
    row_id = monotonically_increasing_id().alias("number")
    support_df = checkpoint_and_free_shuffle(
        alignments.select(
            struct(*passthrough_cols or ["doc_id"]).alias("row"), support
        ).select("*", row_id)
    )
    rare_pairs = support_df.select("number", inline("support.rare")).join(
        counts, ["a_id", "b_id"]
    )
    rare_support = rare_pairs.groupBy("number").agg(
        expr("sum(IF(is_best, links, 0)) AS n_best"),
        expr("sum(links * documents) AS count_sum"),
    )
    total_exprs = [
        f"support.{name} + coalesce({name}, 0) AS {name}"
        for name in ("n_best", "count_sum")
    ]
    return support_df.join(rare_support, "number", "left").selectExpr(
        "row.*", *total_exprs
    )


def compute_alignment_steps(a_ends: np.ndarray, b_ends: np.ndarray) -> np.ndarray:
    """Return an array with the step of link (i, j) at index i + j and 0 elsewhere.

    Both arrays of token end offsets must be increasing and have the same last value.
    """
    steps = np.zeros(len(a_ends) + len(b_ends), np.uint8)
    i = np.arange(0, len(a_ends), _LANE_TOKENS)
    j = np.searchsorted(b_ends, np.append(0, a_ends)[i], "right")
    stop = np.minimum(i + _LANE_TOKENS, len(a_ends))
    while len(i):
        run_lengths = match_run_lengths(a_ends, b_ends, start=i, shift=j - i, stop=stop)
        lane, position = expand_runs(run_lengths)
        steps[(i + j)[lane] + 2 * position] = BOTH_END
        i, j = i + run_lengths, j + run_lengths

        unaligned = np.flatnonzero(i < stop)
        while len(unaligned):
            a_idx, b_idx = i[unaligned], j[unaligned]
            end_diff = a_ends[a_idx] - b_ends[b_idx]
            steps[a_idx + b_idx] = A_ENDS * (end_diff <= 0) + B_ENDS * (end_diff >= 0)
            i[unaligned], j[unaligned] = a_idx + (end_diff <= 0), b_idx + (
                end_diff >= 0
            )
            unaligned = unaligned[(end_diff != 0) & (i[unaligned] < stop[unaligned])]
        is_active = i < stop
        i = i[is_active]
        j = j[is_active]
        stop = stop[is_active]
    return steps


class Aligner:
    """Encodes batches of texts with both tokenizers and aligns the results."""

    def __init__(self, a_definition: str, b_model: bytes):
        self._sides = BatchEncoder(
            a_definition, plain_specials=True
        ), SentencePieceEncoder(b_model)
        self._token_bytes = [
            pc.binary_length(encoder.spellings).to_numpy() for encoder in self._sides
        ]
        if max(map(len, self._token_bytes)) > 1 << _ID_BITS:
            raise ValueError(f"a vocabulary may have {1 << _ID_BITS} tokens at most")

    def align(self, texts: pa.Array) -> list:
        """Return the output columns of `align_tokens`, excluding `doc_id`."""
        prefixed = pc.binary_join_element_wise(b" ", texts.cast(pa.binary()), b"")
        packed_ids = [encoder.encode(prefixed) for encoder in self._sides]
        has_tokens = pc.greater(pc.binary_length(texts), 0)
        for encoder, ids in zip(self._sides, packed_ids):
            has_tokens = pc.and_(
                has_tokens, pc.equal(ids_to_bytes(ids, encoder.spellings), prefixed)
            )
        packed_ids = [pc.if_else(has_tokens, ids, b"") for ids in packed_ids]

        # The end of a text is a token boundary for both tokenizers, so the whole batch can be aligned as one text.
        (a_ids, a_offsets), (b_ids, b_offsets) = map(flat_ids, packed_ids)
        steps = compute_alignment_steps(
            *(
                np.cumsum(lengths[ids])
                for lengths, ids in zip(self._token_bytes, (a_ids, b_ids))
            )
        )
        links = np.flatnonzero(steps > 0)
        group_ends = np.flatnonzero(steps == BOTH_END)
        link_offsets, group_offsets = (
            np.searchsorted(indices, a_offsets + b_offsets)
            for indices in (links, group_ends)
        )
        counts = map(np.diff, (a_offsets, b_offsets, group_offsets, link_offsets))
        return [*counts, *packed_ids, to_binary_array(steps[links], link_offsets)]


class _FrequentPairs:
    def __init__(self, pairs: np.ndarray, documents: np.ndarray, is_best: np.ndarray):
        self._index = HashIndex(pairs)
        self._documents = np.append(documents, 0)
        self._is_best = np.append(is_best, 0)

    def support(self, batch: pa.RecordBatch) -> pa.Array:
        """Return each row's support totals over the frequent pairs, along with its unmatched (rare) pairs."""
        pairs, row_idx, link_counts = _count_distinct_links(batch)
        match_idx = self._index.find(pairs)
        totals = np.zeros((2, len(batch)), np.int64)
        for total, values in zip(totals, (self._is_best, self._documents)):
            np.add.at(total, row_idx, link_counts * values[match_idx])
        rare_idx = np.flatnonzero(match_idx < 0)
        rare_idx = rare_idx[np.argsort(row_idx[rare_idx], kind="stable")]
        rare_pairs = pa.StructArray.from_arrays(
            [*_unpack_id_pairs(pairs[rare_idx]), link_counts[rare_idx]],
            ["a_id", "b_id", "links"],
        )
        rare_by_row = pa.ListArray.from_arrays(
            np.searchsorted(row_idx[rare_idx], np.arange(len(batch) + 1)), rare_pairs
        )
        return pa.StructArray.from_arrays(
            [*totals, rare_by_row], ["n_best", "count_sum", "rare"]
        )


def _decode_links(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the flattened steps, the row offsets, and each tokenizer's token index at every step."""
    steps, offsets = flatten_bytes(batch["steps"])
    end_masks = [steps != B_ENDS, steps != A_ENDS]
    return steps, offsets, [np.cumsum(mask) - mask for mask in end_masks]


def _decode_groups(batch: pa.RecordBatch) -> tuple[pa.Array, pa.Array, np.ndarray]:
    """Return the A ids and B ids of each group, and the row offsets."""
    steps, offsets, token_indices = _decode_links(batch)
    group_ends = np.flatnonzero(steps == BOTH_END)
    a_lists, b_lists = (
        pa.ListArray.from_arrays(
            np.append(0, indices[group_ends] + 1),
            flat_ids(batch[name])[0].view(np.int32),
        )
        for name, indices in zip(_PATH_COLUMNS, token_indices)
    )
    return a_lists, b_lists, np.searchsorted(group_ends, offsets)


def _count_distinct_links(
    batch: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the packed id pair, row index and link count for each distinct (pair, row), sorted by pair."""
    _, offsets, token_indices = _decode_links(batch)
    a_ids, b_ids = (
        flat_ids(batch[name])[0][indices].astype(np.int64)
        for name, indices in zip(_PATH_COLUMNS, token_indices)
    )
    keys = np.sort(
        (a_ids << _ID_BITS | b_ids) << _ROW_BITS
        | np.repeat(np.arange(len(batch)), np.diff(offsets))
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    return (
        keys[run_starts] >> _ROW_BITS,
        keys[run_starts] & (1 << _ROW_BITS) - 1,
        np.diff(run_starts, append=len(keys)),
    )


def _unpack_id_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (pairs >> _ID_BITS).astype(np.int32), (pairs & (1 << _ID_BITS) - 1).astype(
        np.int32
    )


def _map_alignments(
    func: Callable[[pa.RecordBatch], pa.Array], return_type: str
) -> Column:
    """Apply `func` to size-bounded batches of alignments. Multiple such columns in one `select` share a single pass."""

    @arrow_udf(return_type)
    def compute(a_ids: pa.Array, b_ids: pa.Array, steps: pa.Array) -> pa.Array:
        batches = iter_bounded_batches(
            [pa.record_batch([a_ids, b_ids, steps], list(_PATH_COLUMNS))], "a_ids"
        )
        return pa.concat_arrays([func(batch) for batch in batches])

    return compute(*_PATH_COLUMNS)
