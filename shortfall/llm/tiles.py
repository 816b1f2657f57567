"""Tiling of pairwise comparisons within a bucket into units of work of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, expr, least, lit, pmod

from shortfall.llm.corpus import checkpoint_and_free_shuffle, estimate_task_count
from shortfall.operators.skew import broadcast_if_small

# Upper bound on the average number of rows on each side of a tile.
TILE_SIDE = 128
# Tiles are small but compute-heavy, so tasks are sized by the bytes of text that would take as long to process.
_BYTES_PER_RECORD = 256
_BYTES_PER_PAIR = 4
_LEAST_TASK_BYTES = 1 << 18


def tiles(
    probes_df: DataFrame,
    members_df: DataFrame,
    bucket_cols: Sequence[str],
    tile_side: Column | None = None,
) -> DataFrame:
    """Split each bucket's cross product of probes and members into a grid of tiles.

    Returns one row per tile: the bucket columns, a `tile` number, and the arrays `seekers` (the probes) and `members`.
    Every probe shares a tile with every member of its bucket.

    Both inputs must have `bucket_cols` and a `record` column. Tiles are assigned to tasks round-robin, however large
    the bucket. `tile_side` can reduce the tile size per bucket. Buckets without probes or without members are dropped,
    and pairs are never materialised as rows.
    """
    entries_df = probes_df.select(*bucket_cols, "record", lit(True).alias("seeks"))
    entries_df = entries_df.union(members_df.select(*bucket_cols, "record", lit(False)))
    tile_side = (
        lit(TILE_SIDE) if tile_side is None else least(tile_side, lit(TILE_SIDE))
    )
    num_probes = count_if("seeks").cast("double")
    num_members = count_if(~col("seeks")).cast("double")
    grid_rows = ceil(num_probes / tile_side)
    grid_columns = ceil(num_members / tile_side)
    cost = (
        num_probes * grid_columns + num_members * grid_rows
    ) * _BYTES_PER_RECORD + num_probes * num_members * _BYTES_PER_PAIR
    grids_df = entries_df.groupBy(*bucket_cols).agg(
        grid_rows.alias("rows"), grid_columns.alias("columns"), cost.alias("cost")
    )
    grids_df = checkpoint_and_free_shuffle(grids_df.filter("cost > 0"))
    num_buckets, total_cost = grids_df.selectExpr(
        "count(*)", "coalesce(bigint(sum(cost)), 0)"
    ).first()
    num_tasks = estimate_task_count(
        entries_df, total_cost // _LEAST_TASK_BYTES + 1, total_cost
    )
    return (
        entries_df.join(broadcast_if_small(grids_df, num_buckets), list(bucket_cols))
        .withColumn("own", expr("pmod(xxhash64(record), IF(seeks, rows, columns))"))
        .withColumn(
            "across", expr("explode(sequence(0, IF(seeks, columns, rows) - 1))")
        )
        .withColumn(
            "tile", expr("IF(seeks, own * columns + across, across * columns + own)")
        )
        .withColumn(
            "task", pmod(F.hash(*bucket_cols) + col("tile"), lit(num_tasks)).cast("int")
        )
        .repartitionById(num_tasks, "task")
        .groupBy("task", *bucket_cols, "tile")
        .agg(
            expr("collect_list(IF(seeks, record, NULL)) AS seekers"),
            expr("collect_list(IF(seeks, NULL, record)) AS members"),
        )
        .drop("task")
    )
