"""Sharding by Hilbert curve clustering on several metadata columns.

Rows that are adjacent on the curve are close in every dimension, so each shard, and each file in it, covers a narrow
range of values and a filter on any of the columns can skip most files. Each dimension is quantised by exact rank, which
works for both strings and numbers and is robust to outliers. Nulls sort first.

The ordering is computed on a narrow projection, and the texts are then shuffled once. Rows within a curve cell are
ordered by hashes of text and id, so identical texts stay adjacent while a cell of any size can still be split across
tasks. Every row gets a unique slot, including duplicates and rows with a null id or text.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    expr,
    lit,
    octet_length,
    pmod,
    row_number,
    shiftleft,
    struct,
    xxhash64,
)

from shortfall.llm.arrays import counts_to_offsets
from shortfall.llm.corpus import TASK_BYTES, doc_key, text_or_empty
from shortfall.operators.skew import partition_count_for_input
from shortfall.operators.slices import with_running_totals
from shortfall.session import run_concurrently
from shortfall.sources.storage import checkpoint

_KEY_BITS = 62
_MIN_TIEBREAK_BITS = 26


def assign_shards(
    docs: DataFrame,
    shards: int = 8,
    dimensions: Sequence[str] = ("lang", "source", "n_chars"),
    bits: int = 8,
    balance: str = "rows",
) -> DataFrame:
    """Assign every row to a shard in Hilbert curve order.

    Returns `shard`, `slot` (contiguous from 0 within the shard), `curve_index`, `size`, and the input row as `row`.
    `size` is the text's length in UTF-8 bytes plus 1. With `balance="rows"` the shards' row counts differ by at most
    one. With `"bytes"` each shard's size is within one document of the mean.
    """
    tiebreak_bits = _KEY_BITS - bits * len(dimensions)
    if shards < 1 or balance not in ("rows", "bytes"):
        raise ValueError("shards must be at least 1, and balance 'rows' or 'bytes'")
    if not _MIN_TIEBREAK_BITS <= tiebreak_bits < _KEY_BITS:
        raise ValueError(
            f"the dimensions must have 1 to {_KEY_BITS - _MIN_TIEBREAK_BITS} bits in all"
        )
    spark = docs.sparkSession
    quantile_boundaries = run_concurrently(
        spark,
        lambda name: _compute_quantile_boundaries(docs, name, 2**bits - 1),
        dimensions,
    )

    size = octet_length(text_or_empty()).cast("bigint") + 1
    indexed_df = docs.select(
        struct("*").alias("row"),
        doc_key().alias("doc_key"),
        size.alias("size"),
        (size if balance == "bytes" else lit(1).cast("bigint")).alias("weight"),
        _hilbert_index_column(dimensions, quantile_boundaries, bits).alias(
            "curve_index"
        ),
    )
    id_bits = tiebreak_bits // 2
    text_tiebreaker = (
        pmod("doc_key.text_hash", lit(2 ** (tiebreak_bits - id_bits))) * 2**id_bits
    )
    id_tiebreaker = pmod(xxhash64("doc_key"), lit(2**id_bits))
    keyed_df = indexed_df.withColumn(
        "key", shiftleft("curve_index", tiebreak_bits) + text_tiebreaker + id_tiebreaker
    )
    return _assign_shard_slots(
        keyed_df, shards, partition_count_for_input(docs)
    ).select("shard", "slot", "curve_index", "size", "row")


def write_shards(
    assigned_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the result of `assign_shards` to the new directory `path` as Parquet, partitioned by shard and sorted by slot.

    Document columns named `shard` or `slot` get a trailing underscore to avoid a name collision.
    """
    used_names = {"shard", "slot"}
    columns = []
    for name in assigned_df.schema["row"].dataType.names:
        alias = name
        while alias.lower() in used_names:
            alias += "_"
        used_names.add(alias.lower())
        columns.append(col("row")[name].alias(alias))
    sorted_df = assigned_df.sortWithinPartitions("shard", "slot").select(
        "shard", "slot", *columns
    )
    sorted_df.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
        "shard"
    ).parquet(path)


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each column of `coordinates`, per Skilling, "Programming the Hilbert curve" (2004)."""
    axes = coordinates.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            should_reflect = (axis >> level) & 1
            swap_mask = (axes[0] ^ axis) & low_bits_mask * (1 - should_reflect)
            axis ^= swap_mask
            axes[0] ^= swap_mask ^ low_bits_mask * should_reflect
    gray_code = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            gray_code = (gray_code << 1) | (axis >> level) & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray_code ^= gray_code >> shift
    return gray_code


def _compute_quantile_boundaries(
    docs: DataFrame, name: str, num_bins: int
) -> np.ndarray:
    """Return the lower bounds of at most `num_bins` bins with equal row counts, as far as ties allow."""
    values_df = docs.select(col(name).alias("value")).filter(col("value").isNotNull())
    counts_df = values_df.groupBy("value").count().withColumn("dimension", lit(name))
    ranked_df = with_running_totals(counts_df, ["dimension"], ["value"], "count")
    lower_bounds_df = ranked_df.groupBy(
        expr(f"(running_total - count) * {num_bins} DIV group_total")
    ).agg(F.min("value"))
    return np.sort(lower_bounds_df.toArrow().column(1).to_numpy())


def _hilbert_index_column(
    dimensions: Sequence[str], quantile_boundaries: list[np.ndarray], bits: int
) -> Column:
    @arrow_udf("bigint")
    def compute_curve_index(*columns: pa.Array) -> pa.Array:
        coordinates = np.zeros((len(columns), len(columns[0])), np.int64)
        for axis, column, boundaries in zip(coordinates, columns, quantile_boundaries):
            rank = np.searchsorted(
                boundaries, column.drop_null().to_numpy(False), "right"
            )
            axis[column.is_valid().to_numpy(False)] = (rank << bits) // (
                len(boundaries) + 1
            )
        return pa.array(hilbert_index(coordinates, bits))

    return compute_curve_index(*dimensions)


def _assign_shard_slots(keyed_df: DataFrame, shards: int, min_slices: int) -> DataFrame:
    """Add `shard` and `slot` columns in `key` order.

    Keys are range-partitioned into slices at approximate quantiles. Each slice's weight is then summed exactly, so the
    approximation affects task balance but not the result.
    """
    spark = keyed_df.sparkSession
    narrow_df = checkpoint(keyed_df.select("key", "doc_key", "weight", "size"))
    num_slices = max(
        min_slices, (narrow_df.agg(F.sum("size")).first()[0] or 0) // TASK_BYTES + 1
    )
    probabilities_sql = ", ".join(
        f"{slice_id / num_slices}D" for slice_id in range(num_slices)
    )
    quantiles = expr(
        f"percentile_approx(key, array({probabilities_sql}), {max(10_000, 10 * num_slices)})"
    )
    slice_boundaries = np.array(
        (narrow_df.agg(quantiles).first()[0] or [])[1:], np.int64
    )

    @arrow_udf("int")
    def get_slice_id(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(slice_boundaries, keys.to_numpy()), pa.int32())

    narrow_df = narrow_df.withColumn("slice", get_slice_id("key"))
    slice_weights = dict(narrow_df.groupBy("slice").sum("weight").collect())
    *slice_offsets, total_weight = counts_to_offsets(
        [slice_weights.get(slice_id, 0) for slice_id in range(num_slices)]
    ).tolist()
    offsets_df = spark.createDataFrame(
        pa.table(
            {"slice": pa.array(range(num_slices), pa.int32()), "before": slice_offsets}
        )
    )

    def with_shard_and_position(df: DataFrame) -> DataFrame:
        running_window = (
            Window.partitionBy("slice")
            .orderBy("key", "doc_key")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        df = df.repartitionById(num_slices, "slice").join(
            broadcast(offsets_df), "slice", "left"
        )
        start_offset = (
            col("before") + F.sum("weight").over(running_window) - col("weight")
        ).cast("decimal(20, 0)")
        df = df.withColumns(
            {"begins": start_offset, "place": row_number().over(running_window)}
        )
        return df.withColumn(
            "shard", expr(f"int(begins * {shards} DIV {max(total_weight, 1)})")
        )

    # Slices and shards are both contiguous key ranges, so there are fewer than `num_slices + shards` overlaps.
    overlaps_df = (
        with_shard_and_position(narrow_df)
        .groupBy("slice", "shard")
        .agg(count("*").alias("rows"), F.max("place").alias("last"))
    )
    slot_offset = (
        F.sum("rows").over(Window.partitionBy("shard").orderBy("slice"))
        - col("last")
        - 1
    )
    slot_offsets_df = broadcast(
        checkpoint(overlaps_df.select("slice", "shard", slot_offset.alias("shift")))
    )
    assigned_df = with_shard_and_position(
        keyed_df.withColumn("slice", get_slice_id("key"))
    ).join(slot_offsets_df, ["slice", "shard"], "left")
    return assigned_df.withColumn("slot", col("place") + col("shift"))
