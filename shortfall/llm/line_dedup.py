"""Exact and near-duplicate line removal, based on edit distance.

This implements the segment-partition join of Li, Deng, Wang and Feng, "Pass-Join" (2011). If a line is split into
`max_edits + 1` segments, at least one segment is unaffected by the edits. Each distinct line is therefore indexed by
length, segment number and segment, and probes the indexes for its own and slightly shorter lengths with the few
substrings that could match such a segment. Candidate pairs are verified with a banded bit-parallel edit distance.

Lines generated from one template all collide on its fixed segments, which skews those buckets. The guarantee holds for
any segment boundaries, so the lines of a skewed bucket are joined again with boundaries that spread the varying
characters evenly across segments. This repeats while buckets remain skewed. The boundaries are chosen from a sample of
the bucket and affect only performance.

Lines are delimited by line feeds and compared by code point. They are ordered by document id, then by line number.
Duplicates are determined on the input, so a line is removed even if the earlier line it matches is also removed. Blank
lines are always kept. A null text is treated as empty. Rows with the same id and text count as one document; different
texts with the same id are ordered by hash.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_list,
    collect_set,
    count,
    encode,
    explode,
    expr,
    inline,
    lit,
    make_valid_utf8,
    posexplode,
    row_number,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from shortfall.llm.arrays import iter_bounded_slices, counts_to_offsets, expand_runs
from shortfall.llm.corpus import (
    doc_key,
    prepare_lookup_table,
    checkpoint_and_free_shuffle,
    select_texts,
)
from shortfall.llm.edit_distance import MAX_SUPPORTED_EDITS, PackedStrings
from shortfall.llm.tiles import tiles
from shortfall.sources.storage import resolve_output_folder

# A bucket is considered skewed if it has more indexed lines than this.
CROWDED_LINES = 128
_SAMPLE_LINES = 64
# New segment boundaries are used only if at most this fraction of a bucket's pairs is expected to still collide.
_MAX_COLLISION_RATE = 0.75

# Builds the SQL expression for a join key from the segment number, the length difference and the shift.
SegmentKey = Callable[[int, int, int], str]


def remove_repeated_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 20
) -> DataFrame:
    """Remove lines that are within `max_edits` of an earlier line.

    Returns `doc_id`, `n_lines`, `n_removed`, the zero-based `removed_lines` and the remaining `text` for every row.

    Any two very short lines are only a few edits apart, so fuzzy matching applies only to lines of at least `min_chars`
    characters. Shorter lines must match exactly.
    """
    if not 0 <= max_edits <= min(min_chars - 1, MAX_SUPPORTED_EDITS):
        raise ValueError(
            f"max_edits must be from 0 to {MAX_SUPPORTED_EDITS} and below min_chars"
        )
    texts_df = select_texts(docs, doc_key().alias("doc_key"))
    lines_df = _distinct_lines(texts_df)
    near_duplicates_df = prepare_lookup_table(
        _find_near_duplicate_lines(
            lines_df.filter(col("length") >= min_chars), max_edits
        )
    )
    kept_lines_by_doc = lines_df.join(
        near_duplicates_df, "line_id", "left_anti"
    ).groupBy("first.doc_key")
    line_numbers_sql = "sequence(0, size(lines) - 1)"
    removed_lines_sql = f"filter(array_except({line_numbers_sql}, coalesce(kept, array())), i -> {_is_non_blank_sql('lines[i]')})"
    remaining_text_sql = f"array_join(transform(array_except({line_numbers_sql}, gone), i -> lines[i]), chr(10))"
    return (
        texts_df.join(
            kept_lines_by_doc.agg(collect_list("first.number").alias("kept")),
            "doc_key",
            "left",
        )
        .withColumn("lines", split("text", "\n"))
        .withColumn("gone", expr(removed_lines_sql))
        .selectExpr(
            "doc_id",
            "bigint(size(lines)) AS n_lines",
            "bigint(size(gone)) AS n_removed",
            "gone AS removed_lines",
            f"IF(size(gone) = 0, text, {remaining_text_sql}) AS text",
        )
    )


def choose_segment_boundaries(lines: np.ndarray, num_segments: int) -> list[int] | None:
    """Choose boundaries that make all segments about equally selective.

    `lines` holds equal-length lines as rows of code points. Returns None if most pairs would still share a segment.
    """
    if len(lines) < 2:
        return None
    char_matches = np.concatenate(
        [lines == np.roll(lines, step, axis=0) for step in range(1, min(len(lines), 9))]
    )
    information = np.log((len(char_matches) + 1) / (char_matches.sum(axis=0) + 1))
    midpoints = np.cumsum(information) - information / 2
    boundaries = [
        0,
        *np.searchsorted(
            midpoints, information.sum() * np.arange(1, num_segments) / num_segments
        ).tolist(),
        len(midpoints),
    ]
    collision_rate = sum(
        char_matches[:, start:end].all(axis=1).mean()
        for start, end in zip(boundaries, boundaries[1:])
    )
    return boundaries if collision_rate <= _MAX_COLLISION_RATE else None


def _is_non_blank_sql(line_sql: str) -> str:
    """Build a SQL predicate for non-blank lines. Checking the first character nearly always avoids the regex."""
    return rf"(ascii({line_sql}) > 32 OR {line_sql} RLIKE r'\S')"


def _distinct_lines(texts_df: DataFrame) -> DataFrame:
    """Return each distinct non-blank `line` with its `length`, a `line_id` and its `first` occurrence."""
    occurrences_df = texts_df.select(
        "doc_key", posexplode(split("text", "\n")).alias("number", "line")
    )
    grouped_by_line = occurrences_df.filter(_is_non_blank_sql("line")).groupBy(
        xxhash64("line"), "line"
    )
    lines_df = grouped_by_line.agg(F.min(struct("doc_key", "number")).alias("first"))
    return checkpoint_and_free_shuffle(
        lines_df.selectExpr(
            "monotonically_increasing_id() AS line_id",
            "first",
            "line",
            "len(line) AS length",
        )
    )


def _substring_sql(start: str, end: str, shift: int) -> str:
    return (
        f"substr(utf32, int(4 * ({start} + {shift}) + 1), int(4 * ({end} - {start})))"
    )


def _uniform_segment_key(
    max_edits: int, segment: int, longer_by: int, shift: int
) -> str:
    """Build the SQL join key for `segment` of a line `longer_by` characters shorter, with the substring offset by `shift`."""
    indexed_length = f"(length - {longer_by})"
    start, end = (
        f"(bigint({indexed_length}) * {boundary} DIV {max_edits + 1})"
        for boundary in (segment, segment + 1)
    )
    return f"xxhash64({indexed_length}, {segment}, {_substring_sql(start, end, shift)})"


def _adaptive_segment_key(segment: int, longer_by: int, shift: int) -> str:
    """Build the SQL join key for `segment` using the bucket's own boundaries (`cuts`).

    The key is null unless the bucket's indexed lines are exactly `longer_by` characters shorter.
    """
    substring = _substring_sql(f"cuts[{segment}]", f"cuts[{segment + 1}]", shift)
    return f"IF(length - {longer_by} = element_at(cuts, -1), xxhash64(bucket, {segment}, {substring}), NULL)"


def _generate_probes(max_edits: int) -> Iterator[tuple[int, int, int]]:
    """Yield the segment number, length difference and shift of each probe.

    Shifts are bounded because some unedited segment has no more edits on either side than it has segments on that side.
    """
    for segment in range(max_edits + 1):
        segments_after = max_edits - segment
        for longer_by in range(max_edits + 1):
            for shift in range(
                max(-segment, longer_by - segments_after),
                min(segment, longer_by + segments_after) + 1,
            ):
                yield segment, longer_by, shift


def _find_key_collisions(
    lines_df: DataFrame, max_edits: int, key: SegmentKey
) -> DataFrame:
    """Return `key`, `line_id` and `indexed` (false for a probe) for the keys on which different lines collide."""
    # UTF-32 is fixed-width, so a substring can be located without scanning the line.
    lines_df = lines_df.withColumn("utf32", encode(make_valid_utf8("line"), "UTF-32"))
    index_keys_sql = ", ".join(key(segment, 0, 0) for segment in range(max_edits + 1))
    index_df = (
        lines_df.filter("is_indexed")
        .selectExpr(f"explode(array({index_keys_sql})) AS key", "line_id")
        .groupBy("key")
    )
    index_df = index_df.agg(
        F.min("line_id").alias("one_line"), (count("*") > 1).alias("is_shared")
    )
    probe_keys_sql = ", ".join(
        f"{key(segment, longer_by, shift)}, is_indexed AND {longer_by == shift == 0}"
        for segment, longer_by, shift in _generate_probes(max_edits)
    )
    probes_df = lines_df.selectExpr(
        f"stack({len(list(_generate_probes(max_edits)))}, {probe_keys_sql}) AS (key, indexed)",
        "line_id",
    )
    # Rebalancing separates the join from the aggregation, which lets Spark split a hot key.
    index_df = index_df.hint("rebalance").hint("shuffle_hash")
    collisions_df = checkpoint_and_free_shuffle(
        probes_df.join(index_df, "key").filter("is_shared OR line_id <> one_line")
    )
    singleton_entries_df = collisions_df.filter("NOT is_shared").selectExpr(
        "key", "one_line", "true"
    )
    return collisions_df.select("key", "line_id", "indexed").union(singleton_entries_df)


def _get_bucket_members(records_df: DataFrame, collisions_df: DataFrame) -> DataFrame:
    """Return `key`, `indexed` and `record` for each line and each key on which it collides with another line."""
    line_keys_df = collisions_df.groupBy("line_id").agg(
        collect_set(struct("key", "indexed")).alias("keys")
    )
    keyed_df = checkpoint_and_free_shuffle(
        records_df.join(
            prepare_lookup_table(line_keys_df), expr("record.line_id = line_id")
        )
    )
    return keyed_df.select(inline("keys"), "record")


def _find_near_duplicate_lines(lines_df: DataFrame, max_edits: int) -> DataFrame:
    """Return the `line_id` of every distinct line that is within `max_edits` of an earlier line."""
    records_df = lines_df.select(
        struct("first", "line_id", make_valid_utf8("line").alias("line")).alias(
            "record"
        )
    )
    collisions_df = _find_key_collisions(
        lines_df.withColumn("is_indexed", lit(True)),
        max_edits,
        partial(_uniform_segment_key, max_edits),
    )
    members, duplicates_df, final_bucket_dfs = (
        _get_bucket_members(records_df, collisions_df),
        lines_df.select("line_id").limit(0),
        [],
    )

    def drop_known_duplicates(df: DataFrame) -> DataFrame:
        return df.join(duplicates_df, expr("record.line_id = line_id"), "left_anti")

    while not (skewed_df := _find_skewed_buckets(members)).isEmpty():
        final_bucket_dfs.append(members.join(skewed_df, "key", "left_anti"))
        # Every fixed segment of a template yields a bucket with the same members, so only one of them is needed.
        members = _materialize_to_storage(
            members.join(skewed_df.filter("is_first_of_kind"), "key")
        )

        # One earlier match is enough, so comparing with the earliest line per key resolves many near-duplicates in
        # linear time. Lines that remain skewed after resegmenting, such as consecutive numbers, are so similar that
        # the earliest few match most of them.
        num_earliest = CROWDED_LINES // 4 if final_bucket_dfs else 1
        rank = row_number().over(
            Window.partitionBy("key").orderBy("record.first", "indexed")
        )
        earliest_df = checkpoint_and_free_shuffle(
            members.withColumn("rank", rank).filter(col("rank") <= num_earliest)
        )
        duplicates_df = _materialize_to_storage(
            duplicates_df.union(
                _find_duplicate_probes(
                    drop_known_duplicates(members), earliest_df, max_edits
                )
            )
        )

        unresolved_stats_df = (
            drop_known_duplicates(members)
            .groupBy("key")
            .agg(expr("count(*) open"), expr("max(record.first) last"))
        )
        bucket_plans_df = unresolved_stats_df.join(
            _new_cuts(members, max_edits), "key", "left"
        )
        bucket_plans_df = prepare_lookup_table(
            bucket_plans_df.withColumn(
                "is_recut", expr(f"open > {CROWDED_LINES} AND cuts IS NOT NULL")
            )
        )
        members = members.join(bucket_plans_df, "key").filter("record.first <= last")
        if bucket_plans_df.filter("is_recut").isEmpty():
            break
        final_bucket_dfs.append(members.filter("NOT is_recut"))
        to_resegment_df = members.filter("is_recut").selectExpr(
            "key AS bucket",
            "cuts",
            "indexed AS is_indexed",
            "record",
            "record.*",
            "len(record.line) AS length",
        )
        members = _get_bucket_members(
            to_resegment_df.select("record").distinct(),
            _find_key_collisions(to_resegment_df, max_edits, _adaptive_segment_key),
        )

    members = reduce(
        DataFrame.union,
        (df.select("key", "indexed", "record") for df in [*final_bucket_dfs, members]),
    )
    return duplicates_df.union(
        _find_duplicate_probes(drop_known_duplicates(members), members, max_edits)
    )


def _materialize_to_storage(df: DataFrame) -> DataFrame:
    """Write `df` to shared storage as Parquet and read it back.

    A checkpoint would preserve Spark's size estimate. Every join multiplies those estimates, and in a loop they soon
    have so many digits that query planning takes longer than execution.
    """
    path = resolve_output_folder(df.sparkSession, None)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _find_skewed_buckets(members: DataFrame) -> DataFrame:
    """Return each skewed bucket's `key`, its `indexed_lines` count, and whether no smaller key has the same members."""
    buckets_df = members.groupBy("key").agg(
        expr("count_if(indexed) AS indexed_lines"),
        expr("bit_xor(xxhash64(record.line_id, indexed)) AS kind"),
    )
    is_first = col("key") == F.min("key").over(
        Window.partitionBy("kind", "indexed_lines")
    )
    return prepare_lookup_table(
        buckets_df.filter(col("indexed_lines") > CROWDED_LINES).withColumn(
            "is_first_of_kind", is_first
        )
    )


def _new_cuts(members: DataFrame, max_edits: int) -> DataFrame:
    """Return `key` and new segment boundaries (`cuts`) for the skewed buckets where they would reduce collisions."""

    def choose_boundaries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            samples = (
                PackedStrings(lines.values).characters.reshape(len(lines), -1)
                for lines in batch["lines"]
            )
            boundaries = pa.array(
                [
                    choose_segment_boundaries(sample, max_edits + 1)
                    for sample in samples
                ],
                pa.list_(pa.int64()),
            )
            yield pa.record_batch({"key": batch["key"], "cuts": boundaries}).drop_null()

    sampled_df = members.filter(
        f"indexed AND xxhash64(key, record.first) % ceil(indexed_lines / {_SAMPLE_LINES}) = 0"
    )
    bucket_samples_df = sampled_df.groupBy("key").agg(
        collect_list("record.line").alias("lines")
    )
    return bucket_samples_df.mapInArrow(
        choose_boundaries, "key bigint, cuts array<bigint>"
    )


def _find_duplicate_probes(
    probes_df: DataFrame, members: DataFrame, max_edits: int
) -> DataFrame:
    """Return the `line_id` of each probe that is within `max_edits` of an earlier member of one of its buckets."""
    # Every line is compared with indexed lines, and indexed lines are also compared with non-indexed ones. Two
    # non-indexed lines are never compared.
    target_sides = explode(
        when(col("indexed"), lit([True, False])).otherwise(lit([True]))
    )
    tiles_df = tiles(
        probes_df.withColumn("indexed", target_sides), members, ["key", "indexed"]
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "line_id": _verify_tiles(
                        batch["seekers"], batch["members"], max_edits
                    )
                }
            )

    multi_line_tiles_df = tiles_df.filter(
        size(array_union("seekers.line_id", "members.line_id")) > 1
    )
    return (
        multi_line_tiles_df.select("seekers", "members")
        .mapInArrow(verify_batches, "line_id bigint")
        .distinct()
    )


def _verify_tiles(
    probes: pa.ListArray, members: pa.ListArray, max_edits: int
) -> pa.Array:
    """Verify the candidate pairs in a batch of tiles and return the `line_id` of each duplicate probe.

    Each probe is compared with its tile's members in growing batches, stopping once a match is found.
    """
    probe_counts, member_counts = (
        pc.list_value_length(side).to_numpy() for side in (probes, members)
    )
    records = pa.concat_arrays([probes.flatten(), members.flatten()])
    lines = PackedStrings(records.field("line"))
    first_occurrence = records.field("first")
    sort_keys = [
        first_occurrence.field("number"),
        *reversed(first_occurrence.field("doc_key").flatten()),
    ]
    # The sort is stable and probes come first, so no line counts as earlier than itself.
    ranks = np.argsort(np.lexsort([column.to_numpy() for column in sort_keys]))
    tile_idx = expand_runs(probe_counts)[0]
    parities = lines.parities()
    member_starts = len(tile_idx) + counts_to_offsets(member_counts)[tile_idx]
    is_duplicate = np.zeros(len(tile_idx), bool)

    for chunk in iter_bounded_slices(member_counts[tile_idx], 1 << 19):
        probe_idx, member_offset = expand_runs(member_counts[tile_idx[chunk]])
        probe_idx += chunk.start
        member_idx = member_starts[probe_idx] + member_offset
        is_candidate = (ranks[member_idx] < ranks[probe_idx]) & (
            np.bitwise_count(parities[probe_idx] ^ parities[member_idx])
            <= 2 * max_edits
        )
        probe_idx = probe_idx[is_candidate]
        member_idx = member_idx[is_candidate]
        batch_size = 1
        while len(probe_idx):
            in_batch = (
                np.arange(len(probe_idx)) - np.searchsorted(probe_idx, probe_idx)
                < batch_size
            )
            is_duplicate[
                probe_idx[in_batch][
                    lines.within_edits(
                        probe_idx[in_batch], member_idx[in_batch], max_edits
                    )
                ]
            ] = True
            is_pending = ~in_batch & ~is_duplicate[probe_idx]
            probe_idx = probe_idx[is_pending]
            member_idx = member_idx[is_pending]
            batch_size = 12 * batch_size
    return records.field("line_id")[: len(is_duplicate)].filter(is_duplicate)
