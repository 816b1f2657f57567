"""Approximate aggregations using fixed-size, mergeable sketches. Tasks pre-aggregate, so raw rows are not shuffled."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
)

from shortfall.functions.columns import all_not_null
from shortfall.functions.dates import day_of, month_start
from shortfall.functions.money import line_value, round_money
from shortfall.operators.indicator import with_month_key
from shortfall.operators.periods import join_periods, expand_to_whole_days


def build_daily_order_sketches(cuts: DataFrame, precision: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of cut orders per day and branch (by default up to 16 KB, 0.8% standard error)."""
    return (
        cuts.filter(all_not_null("ts", "branch_id", "order_id"))
        .groupBy(day_of().alias("report_day"), "branch_id")
        .agg(
            count("*").alias("cut_rows"),
            hll_sketch_agg("order_id", precision).alias("orders"),
        )
    )


def estimate_distinct_orders(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """Estimate distinct orders per branch over the whole days of each period by merging daily sketches."""
    return (
        join_periods(sketches, expand_to_whole_days(periods))
        .groupBy("period_id", "branch_id")
        .agg(
            F.sum("cut_rows").alias("cut_rows"),
            hll_sketch_estimate(hll_union_agg("orders")).alias("order_estimate"),
        )
    )


def estimate_cut_value_quantiles(cuts: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 of individual cut values by month and branch, with rank error up to 1/`accuracy`."""
    quantiles_df = (
        cuts.filter(all_not_null("ts", "branch_id", "qty", "unit_price"))
        .groupBy(month_start().alias("month_start"), "branch_id")
        .agg(
            count("*").alias("cut_rows"),
            percentile_approx(
                round_money(line_value()), [0.5, 0.9, 0.99], accuracy
            ).alias("q"),
        )
    )
    return with_month_key(
        quantiles_df.selectExpr(
            "* EXCEPT (q)", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
        )
    )


def find_frequent_products(cuts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return every product with at least `min_share` of a branch's cuts, and none with less than half that share.

    A frequent-items sketch with k counters has an error of at most 3.5 / k of the row count. It is sized for an error
    of `min_share` / 8, and the filter threshold is midway between the two bounds.
    """
    top_items = expr(
        f"approx_top_k(product_id, {math.ceil(2 / min_share)}, {math.ceil(28 / min_share)})"
    )
    return (
        cuts.filter(all_not_null("branch_id", "product_id"))
        .groupBy("branch_id")
        .agg(count("*").alias("branch_rows"), top_items.alias("items"))
        .selectExpr(
            "branch_id", "branch_rows", "inline(items) AS (product_id, cut_estimate)"
        )
        .filter(col("cut_estimate") >= col("branch_rows") * (0.75 * min_share))
        .select("branch_id", "product_id", "branch_rows", "cut_estimate")
    )
