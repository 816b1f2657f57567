"""Signed change sets for tables without a primary key.

Such a table is a multiset of rows, so every change is a delta in a row's number of copies: `copies_change`. An update
is represented as a delete of the old row and an insert of the new one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    count_distinct,
    lit,
    pmod,
    xxhash64,
)

from shortfall.functions.columns import ColumnOrName, or_default
from shortfall.functions.dates import day_of
from shortfall.operators import skew
from shortfall.operators.indicator import union_movements
from shortfall.sources.schemas import COPIES

# Each day's rows are compared in hash buckets of about this size. One changed row causes its whole bucket to shuffle.
_ROWS_PER_HASH_BUCKET = 256
_MIN_HASH_BUCKETS_PER_DAY = 256
# Maximum number of copies of a row that one task generates at a time.
_MAX_COPIES_PER_CHUNK = 100_000


def to_signed_changes(df: DataFrame, copies: int = 1) -> DataFrame:
    """Convert each row to a signed change with a delta of `copies`."""
    return df.withColumn(COPIES, lit(copies).cast("bigint"))


def is_signed(df: DataFrame) -> bool:
    return COPIES in df.columns


def ensure_signed(df: DataFrame) -> DataFrame:
    """Return signed changes as is, and convert plain rows to inserts."""
    return df if is_signed(df) else to_signed_changes(df)


def replicate_rows(df: DataFrame, copies_sql: str, columns: Sequence[str]) -> DataFrame:
    """Select `columns` and repeat each row `copies_sql` times. Large counts are chunked and spread across tasks."""
    chunks_sql = f"explode(sequence({copies_sql}, 1, -{_MAX_COPIES_PER_CHUNK})) AS left"
    chunks = (
        df.filter(f"{copies_sql} > 0")
        .selectExpr(*columns, chunks_sql)
        .hint("rebalance", *columns, "left")
    )
    return chunks.selectExpr(
        *columns, f"explode(sequence(1, least(left, {_MAX_COPIES_PER_CHUNK})))"
    ).select(*columns)


def split_inserts_and_deletes(df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Split plain or signed rows into net inserts (one row per copy) and signed deletes (None if there are none)."""
    if not is_signed(df) or df.filter(col(COPIES) != 1).isEmpty():
        return df.drop(COPIES), None
    changes = skew.compact_checkpoint(consolidate_changes(df))
    deletes = changes.filter(col(COPIES) < 0)
    return replicate_rows(changes, COPIES, changes.drop(COPIES).columns), (
        None if deletes.isEmpty() else deletes
    )


def consolidate_changes(changes: DataFrame) -> DataFrame:
    """Sum the deltas of each distinct row and drop rows that net to zero."""
    grouped = changes.groupBy(*changes.drop(COPIES).columns)
    return grouped.agg(F.sum(COPIES).alias(COPIES)).filter(col(COPIES) != 0)


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash that is sensitive to null positions, as a decimal so that sums do not overflow."""
    return xxhash64(*columns, *(col(name).isNull() for name in columns)).cast(
        "decimal(19,0)"
    )


def fingerprint(columns: Sequence[str]) -> Column:
    """Aggregate rows into an order-independent checksum string, with a collision probability of 1 in 2^64."""
    return concat_ws(":", count("*"), F.sum(row_hash(columns)))


def compute_row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff the facts `old` and `new`, returning one change per row whose count differs. Comparison is null-safe."""
    return compute_net_changes(
        to_signed_changes(new).unionByName(to_signed_changes(old, -1))
    )


def compute_net_changes(changes: DataFrame) -> DataFrame:
    """Sum the deltas of identical rows and drop those that net to zero. Requires a `ts` column.

    Nearly all changes usually cancel out, so a first pass sums only hashes by day and hash bucket, using map-side
    aggregation. Only rows in buckets with a non-zero checksum are shuffled. The bucket count scales with the row count,
    because larger buckets would nearly all contain a change.
    """
    columns = [name for name in changes.columns if name != COPIES]
    row_count, day_count = changes.agg(count("*"), count_distinct(day_of())).first()
    buckets_per_day = max(
        row_count // (max(day_count, 1) * _ROWS_PER_HASH_BUCKET),
        _MIN_HASH_BUCKETS_PER_DAY,
    )
    bucketed = changes.withColumn(
        "_cell", xxhash64(day_of(), pmod(xxhash64(*columns), lit(buckets_per_day)))
    )
    checksums = bucketed.groupBy("_cell").agg(
        count("*").alias("size"),
        F.sum(COPIES).alias("rows"),
        F.sum(row_hash(columns) * col(COPIES).cast("decimal(18,0)")).alias("hashes"),
    )
    changed_buckets = skew.compact_checkpoint(
        checksums.filter("rows != 0 OR hashes != 0").select("_cell", "size")
    )
    bucket_count, candidate_count, max_bucket_size = changed_buckets.agg(
        count("*"), or_default(F.sum("size")), or_default(F.max("size"))
    ).first()
    if bucket_count <= skew.BROADCAST_ROWS:
        changes = bucketed.join(broadcast(changed_buckets), "_cell", "left_semi").drop(
            "_cell"
        )
    else:
        changes = (
            skew.KeyBloomFilter(changed_buckets, ["_cell"])
            .possible(bucketed)
            .drop("_cell")
        )
    if max_bucket_size < skew.HOT_KEY_ROWS <= candidate_count:
        # Without heavily duplicated rows, map-side aggregation saves nothing and holds a task's whole input in memory.
        changes = changes.repartition(
            skew.partition_count_for_rows(changes, candidate_count), *columns
        )
    return consolidate_changes(changes)


def weight_cuts_by_copies(cuts: DataFrame) -> DataFrame:
    """Return plain or signed cuts as signed changes, with `qty` (and hence value) multiplied by the row's delta."""
    return (
        cuts.withColumn("qty", _weight_by_copies("qty").cast("decimal(23,3)"))
        if is_signed(cuts)
        else to_signed_changes(cuts)
    )


def build_signed_movements(
    cuts: DataFrame, invoice_lines: DataFrame, *extra_columns: str
) -> DataFrame:
    """Apply `union_movements` to changes from both fact tables, weighting each value by its row's delta."""
    return union_movements(
        weight_cuts_by_copies(cuts),
        invoice_lines.withColumn("amount", _weight_by_copies("amount")),
        COPIES,
        *extra_columns,
    )


def aggregate_signed_totals(movements: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Sum signed movements into unrounded `cut_value` and `revenue`, plus `counted_rows` (0 if all are deleted)."""
    sums = [F.sum(name).alias(name) for name in ("cut_value", "revenue")]
    return movements.groupBy(*keys).agg(*sums, F.sum(COPIES).alias("counted_rows"))


def _weight_by_copies(column_name: str) -> Column:
    # With a wider decimal type, Spark would reduce the scale of the product to fit its maximum precision.
    return col(column_name) * col(COPIES).cast("decimal(19,0)")
