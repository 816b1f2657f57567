"""Skew-resistant ranks, running totals and forward fills over groups of any size.

A window function processes each group in a single task, which fails when one product has a third of all rows or when
the window is unpartitioned. This module range-partitions rows into evenly sized, sorted slices, splitting large groups.
Windows run within each slice, and a small carry-over table supplies the state from the group's earlier slices. Only
the first and last group of a slice can span other slices, so that table has a few rows per slice regardless of the
data and is safe to broadcast.

Slices are assigned to partitions with `repartitionById`. Hash partitioning would cause collisions and lose their order.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    last,
    monotonically_increasing_id,
    rank,
    row_number,
    spark_partition_id,
    struct,
)

from shortfall.functions.columns import ColumnOrName, or_default
from shortfall.operators.skew import (
    KeySample,
    partition_count_for_input,
    get_shuffle_partitions,
)
from shortfall.sources.storage import checkpoint

SLICE = "_slice"
POSITION = "_position"

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def sort_into_slices(
    df: DataFrame, order_by: Sequence[ColumnOrName], num_slices: int
) -> DataFrame:
    """Range-partition and sort by `order_by`, adding a zero-based slice ID and position within the slice.

    The source partition ID breaks ties, so even heavily duplicated rows are split across slices. Unlike a random
    salt, it is stable across task retries. The checkpoint ensures all consumers see the same sampled range boundaries.
    """
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(num_slices, *order_by, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*order_by)
    )
    position = monotonically_increasing_id() % 2**33
    return checkpoint(
        sorted_df.withColumns({SLICE: spark_partition_id(), POSITION: position})
    )


def with_global_rank(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], rank_col: str
) -> DataFrame:
    """Sort by `order_by`, an ordering on the `keys` columns, and prepend the global SQL RANK as `rank_col`."""
    num_slices = partition_count_for_input(df)
    sliced_df = sort_into_slices(df, order_by, num_slices)
    sort_key = struct(*keys)

    # A run of tied rows can span slices. Any such run includes the first row of some slice.
    boundary_keys_df = (
        sliced_df.filter(f"{POSITION} = 0").select(sort_key.alias("_run")).distinct()
    )
    segments_df = (
        sliced_df.join(broadcast(boundary_keys_df), sort_key == col("_run"), "left")
        .groupBy(SLICE, "_run")
        .agg(count("*").alias("_rows"), F.min(POSITION).alias("_starts"))
    )
    # Each slice has at most three segments, so this unpartitioned window is small.
    offsets_df = (
        segments_df.withColumn(
            "_offset",
            or_default(
                F.sum("_rows").over(
                    Window.orderBy(SLICE).rangeBetween(*_PRECEDING_FRAME)
                )
            ),
        )
        .withColumn(
            "_first_rank", F.expr("min(_offset + _starts) OVER (PARTITION BY _run) + 1")
        )
        .filter("_starts = 0")
        .select(SLICE, "_offset", "_first_rank")
    )
    return (
        sliced_df.repartitionById(num_slices, SLICE)
        .withColumn("_rank", rank().over(Window.partitionBy(SLICE).orderBy(*order_by)))
        .join(broadcast(offsets_df), SLICE)
        .sortWithinPartitions(SLICE, *order_by)
        .select(
            F.expr("IF(_rank = 1, _first_rank, _offset + _rank)").alias(rank_col),
            *df.columns,
        )
    )


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], value_col: str
) -> DataFrame:
    """Add `place` (row number) and the `running_total` and `group_total` of `value_col` per group of non-null `keys`."""
    num_slices = partition_count_for_input(df)
    sliced_df = sort_into_slices(df, [*keys, *order_by], num_slices)
    segment_key = [SLICE, *keys]
    slice_window = Window.partitionBy(*keys, SLICE).orderBy(POSITION)
    carry_window = Window.partitionBy(*keys).orderBy(SLICE)
    segments_df = _group_boundary_rows(sliced_df, sliced_df, keys).agg(
        count("*").alias("_rows"), F.sum(value_col).alias("_sum")
    )
    carry_df = segments_df.select(
        *segment_key,
        F.sum("_rows").over(carry_window.rowsBetween(*_PRECEDING_FRAME)).alias("_rows"),
        F.sum("_sum")
        .over(carry_window.rowsBetween(*_PRECEDING_FRAME))
        .alias("_before"),
        F.sum("_sum").over(carry_window.rowsBetween(*_UNBOUNDED_FRAME)).alias("_total"),
    )
    joined_df = sliced_df.repartitionById(num_slices, SLICE).join(
        broadcast(carry_df), segment_key, "left"
    )
    return joined_df.select(
        *df.columns,
        (row_number().over(slice_window) + or_default("_rows")).alias("place"),
        (
            F.sum(value_col).over(slice_window.rowsBetween(*_CUMULATIVE_FRAME))
            + or_default("_before")
        ).alias("running_total"),
        coalesce(
            "_total", F.sum(value_col).over(slice_window.rowsBetween(*_UNBOUNDED_FRAME))
        ).alias("group_total"),
    )


def with_previous_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    fill_exprs: Mapping[str, Column],
) -> DataFrame:
    """For each of `fill_exprs`, add its last non-null value over the preceding rows, per group of non-null `keys`.

    An expression may reference columns added before it. Only hot groups are sliced; the rest use a regular window, as
    none of them is larger than an average partition.
    """
    is_hot = KeySample(df, keys).hot_keys(keys, at_most=get_shuffle_partitions(df))
    non_hot_df = df if is_hot is None else df.filter(~is_hot)
    preceding_window = (
        Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(*_PRECEDING_FRAME)
    )
    for name, expr in fill_exprs.items():
        non_hot_df = non_hot_df.withColumn(
            name, last(expr, ignorenulls=True).over(preceding_window)
        )
    if is_hot is None:
        return non_hot_df
    return non_hot_df.unionByName(
        _previous_non_null_by_slice(df.filter(is_hot), keys, order_by, fill_exprs)
    )


def _previous_non_null_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    fill_exprs: Mapping[str, Column],
) -> DataFrame:
    num_slices = partition_count_for_input(df)
    sliced_df = sort_into_slices(df, [*keys, *order_by], num_slices)
    segment_key = [SLICE, *keys]
    slice_window = (
        Window.partitionBy(*keys, SLICE)
        .orderBy(POSITION)
        .rowsBetween(*_PRECEDING_FRAME)
    )
    carry_window = (
        Window.partitionBy(*keys).orderBy(SLICE).rowsBetween(*_PRECEDING_FRAME)
    )
    df = sliced_df
    for index, (name, expr) in enumerate(fill_exprs.items()):
        df = df.withColumn(name, expr)
        last_value = F.expr(
            f"max_by({name}, IF({name} IS NULL, NULL, {POSITION})) AS _carried"
        )
        segments_df = _group_boundary_rows(df, sliced_df, keys).agg(last_value)
        carry_df = segments_df.withColumn(
            "_carried", last("_carried", ignorenulls=True).over(carry_window)
        )
        if index == 0:
            df = df.repartitionById(num_slices, SLICE)
        df = (
            df.withColumn(name, last(name, ignorenulls=True).over(slice_window))
            .join(broadcast(carry_df), segment_key, "left")
            .withColumn(name, coalesce(name, "_carried"))
            .drop("_carried")
        )
    return df.drop(SLICE, POSITION)


def _group_boundary_rows(
    df: DataFrame, sliced_df: DataFrame, keys: Sequence[str]
) -> GroupedData:
    """Filter to groups that may span a slice boundary, and group their rows by `keys` and slice."""
    boundary_keys_df = sliced_df.filter(f"{POSITION} = 0 AND {SLICE} > 0").select(*keys)
    return df.join(broadcast(boundary_keys_df), list(keys), "left_semi").groupBy(
        *keys, SLICE
    )
