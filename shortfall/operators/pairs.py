"""Find products that are cut from the same orders.

Pair generation is quadratic in order size. That is fine for typical orders, but a single blanket order may contain
the whole catalogue. Two techniques handle large orders exactly, without generating all their pairs:

* Prefix filtering, as in set-similarity joins: if a product's pairs must share n orders, they still co-occur in at
  least one after its n - 1 largest orders are deferred. With a minimum overlap, n grows with the product's order
  count. Deferred orders are then checked only for the resulting candidate pairs.
* Blocking: the remaining lines of a large order are hashed into blocks, and each block pair is processed separately.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    pmod,
    row_number,
    sort_array,
    xxhash64,
)

from shortfall.functions.columns import all_not_null
from shortfall.operators.components import connected_components
from shortfall.operators.skew import broadcast_if_small, get_shuffle_partitions
from shortfall.sources.storage import checkpoint

BLOCK_SIZE = 256
_ORDER_LINE_KEY = ["order_id", "product_id"]
_PAIR_KEY = ["product_a", "product_b"]


def find_co_cut_product_pairs(
    cuts: DataFrame,
    min_orders: int = 3,
    block_size: int = BLOCK_SIZE,
    min_overlap: Fraction = Fraction(0),
) -> DataFrame:
    """Return product pairs cut together in at least `min_orders` orders, with Jaccard similarity >= `min_overlap`."""
    lines = checkpoint(
        cuts.filter(all_not_null(*_ORDER_LINE_KEY)).select(*_ORDER_LINE_KEY).distinct()
    )
    order_sizes = lines.groupBy("order_id").agg(count("*").alias("order_size"))
    large_orders = checkpoint(order_sizes.filter(col("order_size") > block_size))
    # The checkpoint forces a new shuffle on both sides of the joins, which lets Spark split skewed product partitions.
    order_counts = checkpoint(
        lines.groupBy("product_id").count().filter(col("count") >= min_orders)
    )
    numerator, denominator = min_overlap.as_integer_ratio()
    if large_order_count := large_orders.count():
        lines_with_size = lines.join(
            broadcast_if_small(large_orders, large_order_count), "order_id", "left"
        )
        threshold_expr = f"greatest({int(min_orders)}, (count * {numerator} + {denominator - 1}) DIV {denominator}) AS needed"
        pair_counts = _count_with_large_orders(
            lines_with_size,
            order_counts.selectExpr("product_id", threshold_expr),
            block_size,
        )
    else:
        pair_counts = _count(
            _generate_basket_pairs(_collect_baskets(lines, "order_id"))
        )

    return (
        pair_counts.filter(col("shared_orders") >= min_orders)
        .join(order_counts.toDF("product_a", "orders_a"), "product_a")
        .join(order_counts.toDF("product_b", "orders_b"), "product_b")
        .select(*_PAIR_KEY, "shared_orders", "orders_a", "orders_b")
        .filter(
            f"shared_orders * {denominator} >= (orders_a + orders_b - shared_orders) * {numerator}"
        )
        .withColumn(
            "overlap", expr("shared_orders / (orders_a + orders_b - shared_orders)")
        )
    )


def shortage_clusters(
    cuts: DataFrame, min_orders: int = 3, min_overlap: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Cluster products into connected components of co-cut pairs, each labelled with its smallest product ID."""
    edges = checkpoint(
        find_co_cut_product_pairs(cuts, min_orders, min_overlap=min_overlap).select(
            *_PAIR_KEY
        )
    )
    members = connected_components(edges).toDF("product_id", "cluster_id")
    cluster_sizes = checkpoint(
        members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    )
    endpoints = edges.select(explode(array(*_PAIR_KEY)).alias("product_id"))
    degrees = endpoints.groupBy("product_id").agg(count("*").alias("link_count"))
    clustered = members.join(degrees, "product_id").join(cluster_sizes, "cluster_id")
    return clustered.select("product_id", "cluster_id", "cluster_size", "link_count")


def _count_with_large_orders(
    lines: DataFrame, thresholds: DataFrame, block_size: int
) -> DataFrame:
    """Count shared orders for every pair that could meet both products' thresholds.

    `order_size` is non-null only on lines of large orders.
    """
    lines = checkpoint(lines)
    large_order_lines = lines.filter(all_not_null("order_size"))
    size_rank = row_number().over(
        Window.partitionBy("product_id").orderBy(desc("order_size"), "order_id")
    )
    flagged_lines = checkpoint(
        large_order_lines.join(thresholds, "product_id").withColumn(
            "is_aside", size_rank < col("needed")
        )
    )
    deferred_lines = flagged_lines.filter("is_aside")

    small_order_pairs = _generate_basket_pairs(
        _collect_baskets(lines.filter("order_size IS NULL"), "order_id")
    )
    large_order_pairs = _generate_pairs_by_block(
        flagged_lines.filter("NOT is_aside"), block_size
    )
    candidates = checkpoint(_count(small_order_pairs.union(large_order_pairs)))

    def select_line_keys(df: DataFrame, product_col: str) -> DataFrame:
        return df.select(*_ORDER_LINE_KEY).toDF("order_id", product_col)

    deferred_a, deferred_b = (
        candidates.select(*_PAIR_KEY).join(
            select_line_keys(deferred_lines, product_col), product_col
        )
        for product_col in _PAIR_KEY
    )
    deferred_pairs = deferred_a.unionByName(deferred_b).distinct()
    for product_col in _PAIR_KEY:
        deferred_pairs = deferred_pairs.join(
            select_line_keys(large_order_lines, product_col),
            ["order_id", product_col],
            "left_semi",
        )
    partial_counts = candidates.unionByName(
        deferred_pairs.selectExpr(*_PAIR_KEY, "1L AS shared_orders")
    )
    return partial_counts.groupBy(*_PAIR_KEY).agg(
        F.sum("shared_orders").alias("shared_orders")
    )


def _generate_pairs_by_block(lines: DataFrame, block_size: int) -> DataFrame:
    """Generate the product pairs of large orders, one block pair at a time."""
    with_block_count = lines.withColumn("blocks", ceil(col("order_size") / block_size))
    with_block_id = with_block_count.withColumn(
        "block", pmod(xxhash64("product_id"), "blocks")
    )
    blocks = _collect_baskets(with_block_id, "order_id", "blocks", "block")
    lower_blocks = blocks.filter("block < blocks - 1").selectExpr(
        "order_id",
        "block AS low",
        "explode(sequence(block + 1, blocks - 1)) AS high",
        "products AS these",
    )
    upper_blocks = blocks.filter("block > 0").selectExpr(
        "order_id",
        "explode(sequence(0, block - 1)) AS low",
        "block AS high",
        "products AS those",
    )
    # Block pairs are small but grow about 100x when exploded. A fixed partition count stops AQE from coalescing them.
    join_keys = ["order_id", "low", "high"]
    num_partitions = get_shuffle_partitions(lines)
    block_pairs = lower_blocks.repartition(num_partitions, *join_keys).join(
        upper_blocks.repartition(num_partitions, *join_keys), join_keys
    )
    cross_block_pairs = (
        block_pairs.selectExpr("explode(these) AS this", "those")
        .selectExpr("this", "explode(those) AS that")
        .selectExpr(
            "least(this, that) AS product_a", "greatest(this, that) AS product_b"
        )
    )
    return _generate_basket_pairs(blocks).union(cross_block_pairs)


def _collect_baskets(lines: DataFrame, *keys: str) -> DataFrame:
    return lines.groupBy(*keys).agg(
        sort_array(collect_list("product_id")).alias("products")
    )


def _generate_basket_pairs(baskets: DataFrame) -> DataFrame:
    """Generate all product pairs within each basket. Baskets should be no larger than about one block."""
    exploded = baskets.filter("size(products) > 1").selectExpr(
        "posexplode(products) AS (index, product_a)", "products"
    )
    return exploded.selectExpr(
        "product_a", "explode(slice(products, index + 2, size(products))) AS product_b"
    )


def _count(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_KEY).agg(count("*").alias("shared_orders"))
