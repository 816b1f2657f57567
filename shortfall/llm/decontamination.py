"""Benchmark decontamination with a positional inverted index of the training texts.

The index is partitioned by document, as in a search engine: each row is a *segment* that stores about 2 MB of text as
a term dictionary with posting lists. Building and searching it needs no shuffle, frequent terms cannot cause skew, and
a stored index can be reused for any number of benchmarks without rereading the texts.

A phrase query starts from the phrase's rarest term in the segment. That term's positions, minus its offset in the
phrase, are the candidate starts, which are then intersected with the other posting lists from rarest to most frequent.
Terms are compared as strings.

Texts are split on non-alphanumeric ASCII characters, and A-Z is lowercased. A null text has no words, and an item
without words matches nothing. Items are identified by their id cast to a string, or the empty string for a null id.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_set,
    expr,
    greatest,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from shortfall.llm.arrays import iter_bounded_slices, counts_to_offsets, expand_runs
from shortfall.llm.corpus import (
    arrow_schema,
    estimate_block_count,
    doc_key,
    map_text_batches,
    checkpoint_and_free_shuffle,
    text_or_empty,
    select_texts,
    exclude_by_doc_key,
)
from shortfall.llm.words import NOT_ALPHANUMERIC, split_words
from shortfall.sources.storage import checkpoint

# Executors preprocess the benchmark in blocks of this many bytes of text.
QUERY_BLOCK_BYTES = 2 << 20
# Number of blocks broadcast per index scan. An encoded block is about twice the size of its text.
BLOCKS_PER_SCAN = 32

_DOCUMENT_TYPE = "struct<doc_id: bigint, doc_key: struct<id_rank: bigint, text_hash: bigint>, n_words: bigint>"
_SEGMENT_SCHEMA = (
    f"documents array<{_DOCUMENT_TYPE}>, terms binary, counts binary, positions binary"
)
_MATCH_SCHEMA = f"document {_DOCUMENT_TYPE}, item string, item_start bigint, start bigint, end bigint, exact boolean"
_BLOCK_SCHEMA = "block bigint, vocabulary binary, terms binary, starts binary, item_starts binary, items array<string>"
_STARTS_PER_BATCH = 1 << 20
_NO_TERM = -1


class _PhraseBlock(NamedTuple):
    """A block of benchmark items. Each offset in `starts` begins a phrase of `window` consecutive terms."""

    vocabulary: pa.Array
    terms: (
        np.ndarray
    )  # concatenated items as vocabulary indices; short items are padded with _NO_TERM
    starts: np.ndarray
    item_starts: np.ndarray
    items: pa.Array


def build_index(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Index the texts and write the segments as Parquet to the new directory `path`, or checkpoint them if it is None."""
    segments = map_text_batches(
        select_texts(docs, doc_key().alias("doc_key")), _build_segment, _SEGMENT_SCHEMA
    )
    if path is None:
        return checkpoint(segments)
    # Rows are megabytes in size, so the writer must check the row group size after every row.
    options = {"parquet.block.size": 32 << 20, "parquet.page.size.row.check.min": 1}
    segments.write.options(**options).parquet(path)
    return docs.sparkSession.read.schema(_SEGMENT_SCHEMA).parquet(path)


def find_phrases(
    index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Find every occurrence of `window` consecutive words of an item (`item_id`, `text`), or of a whole shorter item.

    Up to `slop` extra words may appear within the phrase. Returns `doc_id`, `doc_key`, `item`, `item_start` (the offset
    of the phrase's first occurrence in the item), the document word range from `start` to `end` (exclusive), and whether
    the match is `exact`.
    """
    if window < 1 or slop < 0:
        raise ValueError("window must be at least 1 and slop at least 0")
    item_id = coalesce(col("item_id").cast("string"), lit(""))
    items = items.select(
        item_id.alias("item"), text_or_empty().alias("text")
    ).distinct()
    num_blocks = estimate_block_count(items, QUERY_BLOCK_BYTES)
    schema = arrow_schema(_BLOCK_SCHEMA)
    grouped_items = items.withColumn(
        "block", pmod(xxhash64("item", "text"), lit(num_blocks))
    ).groupBy("block")
    blocks = checkpoint_and_free_shuffle(
        grouped_items.applyInArrow(
            lambda block: pa.table(_build_phrase_block(block, window), schema=schema),
            _BLOCK_SCHEMA,
        )
    )
    scan_results = []
    for first_block in range(0, num_blocks, BLOCKS_PER_SCAN):
        scan_blocks = blocks.filter(
            col("block").between(first_block, first_block + BLOCKS_PER_SCAN - 1)
        ).drop("block")
        broadcast_blocks = index.sparkSession.sparkContext.broadcast(
            scan_blocks.toArrow()
        )
        scan_results.append(_search_index(index, broadcast_blocks, window, slop))
        if first_block + BLOCKS_PER_SCAN < num_blocks:
            scan_results[-1] = checkpoint_and_free_shuffle(scan_results[-1])
            broadcast_blocks.destroy()
    matches = reduce(DataFrame.union, scan_results)
    return matches.select("document.doc_id", "document.doc_key", *matches.columns[1:])


def measure_contamination(
    index: DataFrame, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit` (words covered by any match) and the sorted matched `items` per indexed row."""

    def merge_span(acc, span):
        new_words = greatest(span.end - greatest(span.start, acc.end), lit(0))
        return struct(
            (acc.words + new_words).alias("words"),
            greatest(acc.end, span.end).alias("end"),
        )

    spans = sort_array(collect_set(struct("start", "end")))
    n_hit = aggregate(
        spans, expr("named_struct('words', 0L, 'end', 0L)"), merge_span
    ).words
    matches = find_phrases(index, items, window, slop)
    hits = matches.groupBy("doc_key").agg(
        n_hit.alias("n_hit"), sort_array(collect_set("item")).alias("items")
    )
    doc_stats = index.select(inline("documents")).join(hits, "doc_key", "left")
    return doc_stats.selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) AS n_hit",
        "coalesce(items, array()) AS items",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop the rows that match any benchmark phrase, preserving all columns."""
    return exclude_by_doc_key(
        docs, find_phrases(build_index(docs), items, window, slop)
    )


def _build_segment(batch: pa.RecordBatch) -> list:
    """Build one segment row. Positions are word offsets in the segment; `counts` holds each posting list's length."""
    words = split_words(batch["text"], NOT_ALPHANUMERIC, lower=True)
    encoded = words.spellings().dictionary_encode()
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions = np.sort(term_ids << 32 | np.arange(len(term_ids))).astype("<u4")
    columns = {
        "doc_id": batch["doc_id"],
        "doc_key": batch["doc_key"],
        "n_words": words.counts,
    }
    return [
        pa.ListArray.from_arrays(
            [0, len(batch)], pa.record_batch(columns).to_struct_array()
        ),
        _serialize_terms(encoded.dictionary),
        [np.bincount(term_ids).astype("<u4").tobytes()],
        [positions.tobytes()],
    ]


def _build_phrase_block(items: pa.Table, window: int) -> list:
    """Encode a block of items as one row, keeping only the first occurrence of a phrase within each item."""
    words = split_words(items["text"], NOT_ALPHANUMERIC, lower=True)
    encoded = words.spellings().dictionary_encode()
    lengths = np.where(words.counts > 0, np.maximum(words.counts, window), 0)
    item_starts = counts_to_offsets(lengths)
    terms = np.full(lengths.sum(), _NO_TERM, np.int32)
    item_idx, word_idx = expand_runs(words.counts)
    terms[item_starts[item_idx] + word_idx] = encoded.indices.to_numpy()
    item_idx, word_idx = expand_runs(np.maximum(lengths - window + 1, 0))
    starts = item_starts[item_idx] + word_idx
    phrase_keys = np.column_stack(
        [
            item_idx.astype(np.int32),
            *(terms[starts + offset] for offset in range(window)),
        ]
    )
    _, unique_idx = np.unique(
        phrase_keys.view(f"V{4 * (window + 1)}"), return_index=True
    )
    return [
        items["block"][:1],
        _serialize_terms(encoded.dictionary),
        *(
            [values.astype("<i4").tobytes()]
            for values in (terms, starts[np.sort(unique_idx)], item_starts)
        ),
        pa.ListArray.from_arrays([0, len(items)], items["item"].combine_chunks()),
    ]


def _serialize_terms(terms: pa.Array) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(terms)], terms), b" ")


def _search_index(
    index: DataFrame, blocks: Broadcast, window: int, slop: int
) -> DataFrame:
    """Scan the index once, matching each segment against all broadcast blocks."""
    schema = arrow_schema(_MATCH_SCHEMA)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrase_blocks = [
            _PhraseBlock(
                pc.split_pattern(vocabulary, b" ").values,
                *map(_numbers, packed_arrays),
                items.values,
            )
            for vocabulary, *packed_arrays, items in zip(*blocks.value.columns)
        ]
        for documents, *postings in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            doc_ends = np.cumsum(documents.values.field("n_words").to_numpy())
            for block in phrase_blocks:
                for block_offset, start, end, is_exact in _find_occurrences(
                    *postings, block, window, slop
                ):
                    doc_idx = np.searchsorted(doc_ends, start, "right")
                    item_idx = (
                        np.searchsorted(block.item_starts, block_offset, "right") - 1
                    )
                    doc_start = np.append(0, doc_ends)[doc_idx]
                    item_columns = [
                        block.items.take(item_idx),
                        block_offset - block.item_starts[item_idx],
                    ]
                    columns = [
                        documents.values.take(doc_idx),
                        *item_columns,
                        start - doc_start,
                        end - doc_start,
                        is_exact,
                    ]
                    yield pa.record_batch(columns, schema=schema).filter(
                        end <= doc_ends[doc_idx]
                    )

    return index.select("documents", "terms", "counts", "positions").mapInArrow(
        search_partition, _MATCH_SCHEMA
    )


def _numbers(packed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(packed.as_buffer(), "<i4")


def _find_occurrences(
    terms: pa.Scalar,
    counts: pa.Scalar,
    positions: pa.Scalar,
    block: _PhraseBlock,
    window: int,
    slop: int,
):
    """Yield a segment's matches as arrays of (phrase offset in the block, start, end, exact-match flag)."""
    counts = np.frombuffer(counts.as_buffer(), "<u4").astype(np.int64)
    positions = np.frombuffer(positions.as_buffer(), "<u4")
    posting_offsets = counts_to_offsets(counts)
    postings = np.append(
        np.repeat(np.arange(len(counts)) << 32, counts) + positions, 1 << 62
    )

    def find_next_position(term: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the term's first position at or after `position`, or a value far past the segment if there is none."""
        return postings[np.searchsorted(postings, (term << 32) + position)] - (
            term << 32
        )

    dictionary = pc.split_pattern(terms, b" ").values
    block_term_ids = (
        pc.index_in(dictionary, block.vocabulary).fill_null(_NO_TERM).to_numpy()
    )
    segment_term_ids = np.full(len(block.vocabulary), _NO_TERM)
    segment_term_ids[block_term_ids[block_term_ids != _NO_TERM]] = np.flatnonzero(
        block_term_ids != _NO_TERM
    )
    missing_cumsum = counts_to_offsets(
        (block.terms != _NO_TERM) & (segment_term_ids[block.terms] == _NO_TERM)
    )
    candidates = block.starts[
        missing_cumsum[block.starts + window] == missing_cumsum[block.starts]
    ]
    candidate_terms = block.terms[candidates[:, None] + np.arange(window)]
    query_terms = segment_term_ids[candidate_terms]
    is_padding = candidate_terms == _NO_TERM
    rarest_first = np.argsort(
        np.where(is_padding, len(positions) + 1, counts[query_terms]), axis=1
    )
    anchors = query_terms[np.arange(len(candidates)), rarest_first[:, 0]]

    for chunk in iter_bounded_slices(counts[anchors], _STARTS_PER_BATCH // (slop + 1)):
        phrase_idx, posting_idx = expand_runs(counts[anchors[chunk]])
        phrase_idx += chunk.start
        start = (
            positions[posting_offsets[anchors[phrase_idx]] + posting_idx]
            - rarest_first[phrase_idx, 0]
        )
        for offsets in rarest_first.T[1:]:
            offset = offsets[phrase_idx]
            within_slop = (
                find_next_position(
                    query_terms[phrase_idx, offset], start + offset - slop
                )
                <= start + offset + slop
            )
            keep_mask = within_slop | is_padding[phrase_idx, offset]
            phrase_idx = phrase_idx[keep_mask]
            start = start[keep_mask]

        # Every term is within `slop` of its expected position. Verify the term order from each possible start.
        candidate_starts = [
            np.repeat(phrase_idx, slop + 1),
            (start[:, None] - np.arange(slop + 1)).ravel(),
        ]
        phrase_idx, start = np.unique(np.stack(candidate_starts), axis=1)
        end = start
        for offset in range(query_terms.shape[1]):
            end = np.where(
                is_padding[phrase_idx, offset],
                end,
                find_next_position(query_terms[phrase_idx, offset], end) + 1,
            )
            keep_mask = end <= start + offset + 1 + (slop if offset else 0)
            phrase_idx = phrase_idx[keep_mask]
            start = start[keep_mask]
            end = end[keep_mask]
        yield candidates[phrase_idx], start, end, end - start == window - is_padding[
            phrase_idx
        ].sum(axis=1)
