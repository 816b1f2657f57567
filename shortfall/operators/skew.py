"""Join utilities for skewed data, where one key may account for a large share of the fact rows.

Adaptive query execution (AQE) also splits skewed joins, but only for partitions over 256 MB and only if both sides
come directly from a shuffle. Salting the hottest keys works in any plan; AQE still handles the remaining skew.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from shortfall.sources.storage import checkpoint, checkpoint_bytes

# Approximate row count at which a key is hot. Below this, salting costs more time than it saves.
HOT_KEY_ROWS = 250_000
# Skip hot key detection for inputs smaller than this.
SMALL_INPUT_BYTES = 8 << 20
# Minimum input size that justifies a separate task.
MIN_PARTITION_BYTES = 1 << 20
# Maximum number of narrow rows to broadcast when the exact row count is known.
BROADCAST_ROWS = 200_000
# Target rows per task for stages that hold several copies of their rows in memory.
TASK_ROWS = 250_000

# Expected number of sampled rows for a key at the hot key threshold; determines the sampling fraction.
_HOT_KEY_SAMPLE_HITS = 50
# Any key outside this many most frequent keys accounts for less than 0.4% of the rows.
_MAX_SALTED_KEYS = 256
# The Bloom filter uses one 64-bit word per this many rows, capped at 8 MB. Past the cap, false positives increase.
_ROWS_PER_BLOOM_WORD = 4
_FILTER_WORDS = 1 << 20


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def partition_count_for_input(df: DataFrame) -> int:
    """Return an explicit partition count: the session's shuffle partitions, or fewer for small inputs.

    Without one, Spark coalesces partitions by compressed size, which puts heavily duplicated rows back into one task.
    """
    return min(
        get_shuffle_partitions(df), _estimate_input_bytes(df) // MIN_PARTITION_BYTES + 1
    )


def partition_count_for_rows(df: DataFrame, row_count: int) -> int:
    """Return a partition count that uses all cores and scales with `row_count` to bound the rows per task."""
    return max(
        df.sparkSession.sparkContext.defaultParallelism, row_count // TASK_ROWS + 1
    )


def compact_checkpoint(df: DataFrame, target_mb: int = 4) -> DataFrame:
    """Checkpoint `df` and coalesce to about `target_mb` per partition to avoid near-empty tasks downstream."""
    checkpointed_df = checkpoint(df)
    return checkpointed_df.coalesce(
        checkpoint_bytes(checkpointed_df) // (target_mb * MIN_PARTITION_BYTES) + 1
    )


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint if `row_count` is at most `BROADCAST_ROWS`; leave larger tables to a shuffle join."""
    return broadcast(df) if row_count <= BROADCAST_ROWS else df


class KeySample:
    """A small sample of a DataFrame's `columns` for hot key detection, reusable across joins on those columns.

    The sample is computed lazily in a single pass. It only affects partitioning: every row is still processed, and
    the result is the same regardless of which keys are detected.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str]):
        self._source, self._columns = df, columns

    @cached_property
    def rows(self) -> DataFrame | None:
        if (
            self._source.isStreaming
            or _estimate_input_bytes(self._source) < SMALL_INPUT_BYTES
        ):
            return None
        sample_df = self._source.select(*self._columns).sample(
            min(_HOT_KEY_SAMPLE_HITS / HOT_KEY_ROWS, 1.0), seed=1
        )
        return compact_checkpoint(sample_df)

    def row_estimate(self) -> int:
        """Estimate the source row count, or return 0 if the source is streaming or too small to sample."""
        return (
            0
            if self.rows is None
            else self.rows.count() * max(HOT_KEY_ROWS // _HOT_KEY_SAMPLE_HITS, 1)
        )

    def hot_keys(self, keys: Sequence[str], at_most: int) -> Column | None:
        """Return a predicate matching the top `at_most` hot keys (null can be one), or None if there are none."""
        if self.rows is None:
            return None
        hash_expr = f"xxhash64({', '.join(keys)})"
        key_counts_df = self.rows.groupBy(expr(hash_expr)).count()
        top_keys = (
            key_counts_df.filter(
                col("count") >= min(_HOT_KEY_SAMPLE_HITS, HOT_KEY_ROWS)
            )
            .orderBy(desc("count"))
            .take(at_most)
        )
        return (
            expr(f"{hash_expr} IN ({', '.join(f'{row[0]}L' for row in top_keys)})")
            if top_keys
            else None
        )


class JoinedKeySample(KeySample):
    """A key sample left-joined to `table`, to detect hot keys in the added columns.

    The table is scanned but not shuffled.
    """

    def __init__(self, sample: KeySample, table: DataFrame, keys: Sequence[str]):
        self._sample = sample
        self._table = table
        self._keys = list(keys)

    @cached_property
    def rows(self) -> DataFrame | None:
        sample_df = self._sample.rows
        if sample_df is None:
            return None
        matched_df = self._table.join(
            broadcast_if_small(sample_df.select(*self._keys), sample_df.count()),
            self._keys,
            "left_semi",
        )
        return checkpoint(sample_df.join(matched_df, self._keys, "left"))


class KeyBloomFilter:
    """A Bloom filter over a DataFrame's `keys`, used to drop non-matching rows before a shuffle join.

    The filter is built lazily and is small enough to broadcast at any key count. It has no false negatives; the join
    resolves the few false positives. Key types must match on both sides.
    Pass `row_count`, if known, to avoid an extra scan of the source.
    """

    def __init__(
        self, df: DataFrame, keys: Sequence[str], row_count: int | None = None
    ):
        self._source = df
        self._hash = f"xxhash64({', '.join(keys)})"
        self._row_count = row_count

    def possible(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_semi")

    def ruled_out(self, df: DataFrame) -> DataFrame:
        return self._join(df, "left_anti")

    def narrow(self, table: DataFrame) -> DataFrame:
        """Prefilter `table` to rows that may match the source, unless it is small enough to be auto-broadcast."""
        return table if _is_auto_broadcastable(table) else self.possible(table)

    @cached_property
    def _word(self) -> Column:
        row_count = self._source.count() if self._row_count is None else self._row_count
        num_words = min(row_count // _ROWS_PER_BLOOM_WORD + 1, _FILTER_WORDS)
        return expr(f"pmod(shiftright({self._hash}, 18), {num_words})")

    @cached_property
    def _bits(self) -> Column:
        bit_positions = [
            f"CAST(shiftright({self._hash}, {shift}) & 63 AS int)"
            for shift in (0, 6, 12)
        ]
        return expr(
            " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        )

    @cached_property
    def _words(self) -> DataFrame:
        return checkpoint(
            self._source.groupBy(self._word.alias("_word")).agg(
                bit_or(self._bits).alias("_bits")
            )
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        might_contain = (self._word == col("_word")) & (
            self._bits.bitwiseAND(bitwise_not("_bits")) == 0
        )
        return df.join(broadcast(self._words), might_contain, how)


def skew_join(
    facts: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: KeySample | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting hot keys to spread their fact rows across tasks.

    The salt is derived from the source partition ID, so it also splits exact duplicates and is stable across task
    retries. Hot key rows in `table` are replicated for every salt value. Key types must match on both sides.
    Chained joins should reuse one sample of `facts`, passed as `like`.
    """
    keys = list(keys)
    key_types = [[dict(side.dtypes)[key] for key in keys] for side in (facts, table)]
    should_check_skew = key_types[0] == key_types[1] and not _is_auto_broadcastable(
        table
    )
    is_hot = (
        (like or KeySample(facts, keys)).hot_keys(keys, _MAX_SALTED_KEYS)
        if should_check_skew
        else None
    )
    if is_hot is None:
        return facts.join(table, keys, how)
    num_salts = when(is_hot, get_shuffle_partitions(facts)).otherwise(1)
    salted_df = facts.withColumn("_salt", spark_partition_id() % num_salts)
    replicated_df = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def bloom_filtered_join(
    facts: DataFrame, table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a semi or anti join where few fact rows match, shuffling only those that pass a Bloom filter."""
    if how not in ("left_semi", "left_anti"):
        raise ValueError(f"expected left_semi or left_anti, not {how}")
    if _is_auto_broadcastable(table):
        return skew_join(facts, table, keys, how)
    bloom_filter = KeyBloomFilter(table, keys)
    joined_df = skew_join(bloom_filter.possible(facts), table, keys, how)
    return (
        joined_df.unionByName(bloom_filter.ruled_out(facts))
        if how == "left_anti"
        else joined_df
    )


def _is_auto_broadcastable(table: DataFrame) -> bool:
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        _estimate_plan_bytes(table._jdf.queryExecution().optimizedPlan()) <= threshold
    )


def _estimate_input_bytes(df: DataFrame) -> int:
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        _estimate_plan_bytes(leaves.apply(index)) for index in range(leaves.size())
    )


def _estimate_plan_bytes(plan) -> int:
    return int(str(plan.stats().sizeInBytes()))
