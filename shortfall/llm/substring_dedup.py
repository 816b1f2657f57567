"""Duplicate passage removal, with a count-min sketch as a prefilter.

Documents are hash-partitioned into *blocks* of a few megabytes. This is the only shuffle of the texts, and three passes
read its output.

1. Each block builds a sketch of its windows. The sketches are merged, and each block is told which of its windows have
   an estimated count above one. The sketch never underestimates, so there are no false negatives.
2. Only those candidate windows are grouped, by a 128-bit hash of their words, to find the first occurrence of each.
3. Each block removes the words covered by all other occurrences.

The merged sketch is hash-partitioned into *shards* whose number grows with the corpus. Its accuracy is therefore
independent of corpus size, and no machine ever holds all of it. See `count_min` for how sketches are routed to the
shards and estimates back to the blocks.

Words are split on ASCII whitespace and compared without normalisation. A null text has no words, and a text shorter
than a window keeps all of its words. Rows with the same id and text count as one document; different texts with the
same id are ordered by hash.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, struct, xxhash64

from shortfall.llm.arrays import (
    counts_to_offsets,
    range_coverage_mask,
    expand_runs,
    run_start_mask,
)
from shortfall.llm.corpus import (
    arrow_schema,
    estimate_block_count,
    doc_key,
    estimate_task_count,
    select_texts,
)
from shortfall.llm.count_min import PARTS_SCHEMA, Route, estimate_repeats
from shortfall.llm.words import hash_word_ngrams, split_words

# At this ratio, a shard with 2**24 counters per row covers the windows of about 16 MB of text, with a false positive
# rate of about 1 in 300 unique windows.
_BLOCKS_PER_SHARD = 4

_CANDIDATE_SCHEMA = "high bigint, low bigint, id_rank bigint, place bigint"
_RESULT_SCHEMA = """
    doc_id bigint, n_words bigint, n_removed bigint, text string, removed array<struct<start: bigint, end: bigint>>
"""


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 20,
    block_bytes: int = 4 << 20,
    sketch_bits: int = 24,
    fan_out: int = 256,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also starts earlier, ordered by id and then by position.

    Returns `doc_id`, `n_words`, `n_removed`, `text` (the remaining words joined by single spaces) and the `removed`
    word index ranges for every row. The other parameters do not affect the result: `sketch_bits` is the log2 of a
    shard's width, and `fan_out` is the maximum number of parts a sketch is split into per hop.
    """
    if window < 1 or not 1 <= sketch_bits <= 31 or fan_out < 2:
        raise ValueError(
            "window must be at least 1, sketch_bits from 1 to 31, and fan_out at least 2"
        )
    num_blocks = estimate_block_count(docs, block_bytes)
    route = Route.to(-(-num_blocks // _BLOCKS_PER_SHARD), fan_out)
    num_tasks = estimate_task_count(docs, num_blocks, num_blocks * block_bytes)
    keyed_df = select_texts(
        docs,
        doc_key().alias("doc_key"),
        pmod(xxhash64(doc_key()), lit(num_blocks)).alias("block"),
    )
    partitioned_df = keyed_df.select(
        "block", "doc_id", "doc_key.*", "text"
    ).repartition(num_tasks, "block")
    part_schema, candidate_schema, result_schema = map(
        arrow_schema, (PARTS_SCHEMA, _CANDIDATE_SCHEMA, _RESULT_SCHEMA)
    )

    def build_sketch(rows: pa.Table) -> pa.Table:
        return pa.table(
            _DocumentBlock(rows, window, route).sketch(), schema=part_schema
        )

    def find_candidates(rows: pa.Table, estimates: pa.Table) -> pa.Table:
        return pa.table(
            _DocumentBlock(rows, window, route).first_suspects(estimates),
            schema=candidate_schema,
        )

    def remove_duplicates(rows: pa.Table, dedup_info: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows, window, route)
        estimates = dedup_info.filter(dedup_info["sender"].is_valid())
        first_occurrences = dedup_info["place"].drop_null().to_numpy()
        return pa.table(
            block.without_repeats(estimates, first_occurrences), schema=result_schema
        ).take(block.document_of_row)

    def cogroup_with_texts(df: DataFrame):
        return partitioned_df.groupBy("block").cogroup(
            df.repartition(num_tasks, "node").groupBy("node")
        )

    estimates_df = estimate_repeats(
        partitioned_df.groupBy("block").applyInArrow(build_sketch, PARTS_SCHEMA),
        route,
        sketch_bits,
        num_tasks,
    )
    candidates_df = cogroup_with_texts(estimates_df).applyInArrow(
        find_candidates, _CANDIDATE_SCHEMA
    )
    first_occurrences_df = candidates_df.groupBy("high", "low").agg(
        F.min(struct("id_rank", "place")).place.alias("place")
    )
    dedup_info_df = estimates_df.unionByName(
        first_occurrences_df.selectExpr("place >> 32 AS node", "place"),
        allowMissingColumns=True,
    )
    return cogroup_with_texts(dedup_info_df).applyInArrow(
        remove_duplicates, _RESULT_SCHEMA
    )


class _DocumentBlock:
    """A block's distinct documents and their word windows, in a deterministic order independent of input row order."""

    def __init__(self, rows: pa.Table, window: int, route: Route):
        rows = rows.sort_by([("id_rank", "ascending"), ("text_hash", "ascending")])
        is_new_doc = run_start_mask(
            rows["id_rank"].to_numpy(), rows["text_hash"].to_numpy()
        )
        self.document_of_row = np.cumsum(is_new_doc) - 1
        self._docs = rows.filter(is_new_doc)
        self._number = rows["block"][0].as_py()
        self._window = window
        self._words = split_words(self._docs["text"])
        self._route = route
        self._doc, offset_in_doc = expand_runs(
            np.maximum(self._words.counts - window + 1, 0)
        )
        self._starts = self._words.bounds[self._doc] + offset_in_doc
        self._hashes = self._window_hashes(seed=0)
        # The upper 32 bits of a hash select the shard and are replaced by its id. The lower 32 are the key in that shard.
        self._keys = (
            (self._hashes >> 32) % route.shards
        ) << 32 | self._hashes & 0xFFFFFFFF

    def sketch(self) -> list:
        """Return the block's sketch in sparse form, split for the first hop."""
        keys, counts = np.unique(self._keys, return_counts=True)
        return self._route.split(self._number, keys, counts > 1)

    def first_suspects(self, estimates: pa.Table) -> list:
        """Return the block's first occurrence of each candidate duplicate window."""
        candidates = self._suspects(estimates)
        hash_high = self._hashes[candidates]
        hash_low = self._window_hashes(seed=1)[candidates]
        order = np.lexsort((hash_low, hash_high))
        first_idx = np.sort(order[run_start_mask(hash_high[order], hash_low[order])])
        id_ranks = self._docs["id_rank"].to_numpy()[self._doc[candidates[first_idx]]]
        return [
            hash_high[first_idx],
            hash_low[first_idx],
            id_ranks,
            self._number << 32 | candidates[first_idx],
        ]

    def without_repeats(
        self, estimates: pa.Table, first_occurrences: np.ndarray
    ) -> list:
        """Return the result columns for each document, given where candidate windows first occur in the corpus."""
        words = self._words
        candidates = self._suspects(estimates)
        duplicate_starts = self._starts[
            candidates[~np.isin(candidates, first_occurrences & 0xFFFFFFFF)]
        ]
        is_removed = range_coverage_mask(
            duplicate_starts, duplicate_starts + self._window, words.bounds[-1]
        )
        kept_offsets = counts_to_offsets(~is_removed)[words.bounds]
        kept_words = pa.ListArray.from_arrays(
            kept_offsets, words.spellings().filter(~is_removed)
        )

        removed_positions = np.flatnonzero(is_removed)
        doc_idx = np.searchsorted(words.bounds, removed_positions, "right") - 1
        run_starts = np.flatnonzero(
            run_start_mask(
                doc_idx, removed_positions - np.arange(len(removed_positions))
            )
        )
        range_starts = removed_positions[run_starts] - words.bounds[doc_idx[run_starts]]
        removed_ranges = pa.StructArray.from_arrays(
            [
                range_starts,
                range_starts + np.diff(run_starts, append=len(removed_positions)),
            ],
            ["start", "end"],
        )
        return [
            self._docs["doc_id"],
            words.counts,
            words.counts - np.diff(kept_offsets),
            pc.binary_join(kept_words, b" ").cast(pa.string()),
            pa.ListArray.from_arrays(
                np.searchsorted(doc_idx[run_starts], np.arange(len(words.bounds))),
                removed_ranges,
            ),
        ]

    def _window_hashes(self, seed: int) -> np.ndarray:
        return hash_word_ngrams(self._words.hashes(seed), self._window)[
            self._starts
        ].view(np.int64)

    def _suspects(self, estimates: pa.Table) -> np.ndarray:
        """Return the indices of the windows whose estimated count is above one."""
        keys, inverse_idx = np.unique(self._keys, return_inverse=True)
        return np.flatnonzero(self._route.gather(keys, estimates)[inverse_idx])
