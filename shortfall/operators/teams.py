"""Aggregate cuts by order and by sales team."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bool_or,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    sequence,
    shiftright,
)

from shortfall.defaults import TOP_N
from shortfall.functions.columns import all_not_null
from shortfall.functions.dates import month_start
from shortfall.functions.money import line_value, money_sum
from shortfall.functions.rates import rate_pct
from shortfall.operators.detail import ORDER_KEY, with_order_header, with_team_labels
from shortfall.operators.indicator import (
    aggregate_exact_totals,
    union_movements,
    aggregate_rounded_totals,
    with_month_key,
)
from shortfall.operators.ranking import top_n_per_group
from shortfall.operators.skew import partition_count_for_rows

# Maps each drill-down dimension to the bit set in `level_code` when that dimension is rolled up.
_DIMENSION_BITS = {
    "month_start": 8,
    "branch_id": 4,
    "supervisor_id": 2,
    "order_status": 1,
}


def compute_team_indicator(
    cuts: DataFrame, invoice_lines: DataFrame, order_headers: DataFrame
) -> DataFrame:
    """Compute monthly cut rates per rep, per supervisor and in total. Higher levels sum the rounded rep totals."""
    group_cols = ["month_start", "supervisor_id", "rep_id"]
    order_totals = aggregate_exact_totals(
        union_movements(cuts, invoice_lines, "order_id"),
        month_start().alias("month_start"),
        *ORDER_KEY,
    )
    rep_totals = aggregate_rounded_totals(
        order_totals.join(order_headers, ORDER_KEY, "left"), *group_cols
    )
    level_totals = rep_totals.groupingSets(
        [group_cols, group_cols[:2], group_cols[:1]], *group_cols
    ).agg(
        expr(
            "CASE grouping_id() WHEN 0 THEN 'rep' WHEN 1 THEN 'supervisor' ELSE 'total' END AS team_level"
        ),
        money_sum("cut_value").alias("cut_value"),
        money_sum("revenue").alias("revenue"),
    )
    metric_cols = ["cut_value", "revenue", rate_pct().alias("rate_pct")]
    return with_month_key(
        level_totals.select(
            "month_start", "team_level", "supervisor_id", "rep_id", *metric_cols
        )
    )


def rank_top_reps(
    cuts: DataFrame,
    order_headers: DataFrame,
    supervisors: DataFrame,
    reps: DataFrame,
    n: int = TOP_N,
) -> DataFrame:
    """Return the top `n` reps by cut value for each supervisor and month."""
    group_cols = ["month_start", "supervisor_id"]
    rep_totals = (
        _aggregate_by_order_month(cuts)
        .join(order_headers.filter(all_not_null("supervisor_id", "rep_id")), ORDER_KEY)
        .groupBy(*group_cols, "rep_id")
        .agg(
            count_distinct("order_id").alias("order_count"),
            money_sum("cut_value").alias("cut_value"),
        )
    )
    top_reps = with_team_labels(
        top_n_per_group(rep_totals, group_cols, "rep_id", n), supervisors, reps
    )
    return with_month_key(
        top_reps.select(
            *group_cols,
            "top_rank",
            "rep_id",
            "supervisor",
            "rep",
            "order_count",
            "cut_value",
        )
    )


def order_shortfall(
    cuts: DataFrame, invoice_lines: DataFrame, order_headers: DataFrame
) -> DataFrame:
    """Compute cut value, revenue and counts of products cut and of those never invoiced, for each order with cuts."""
    line_key = [*ORDER_KEY, "product_id"]
    cut_lines = cuts.select(
        *line_key, line_value().alias("cut_value"), lit(True).alias("was_cut")
    )
    revenue_lines = invoice_lines.selectExpr(
        *line_key, "amount AS revenue", "amount > 0 AS was_delivered"
    )
    line_totals = (
        cut_lines.unionByName(revenue_lines, allowMissingColumns=True)
        .filter(all_not_null(*ORDER_KEY))
        .groupBy(*line_key)
        .agg(
            *(F.sum(name).alias(name) for name in ("cut_value", "revenue")),
            *(bool_or(name).alias(name) for name in ("was_cut", "was_delivered")),
        )
    )
    order_totals = line_totals.groupBy(*ORDER_KEY).agg(
        bool_or("was_cut").alias("was_cut"),
        money_sum("cut_value").alias("cut_value"),
        money_sum("revenue").alias("revenue"),
        expr("count(product_id) FILTER (WHERE was_cut) AS products_cut"),
        expr(
            "count(product_id) FILTER (WHERE was_cut AND was_delivered IS NOT TRUE) AS products_lost"
        ),
    )
    metric_cols = [
        "cut_value",
        "revenue",
        "products_cut",
        "products_lost",
        rate_pct().alias("rate_pct"),
    ]
    return (
        order_totals.filter("was_cut")
        .join(order_headers, ORDER_KEY, "left")
        .select(*ORDER_KEY, "order_status", *metric_cols)
    )


def compute_drilldown_totals(cuts: DataFrame, order_headers: DataFrame) -> DataFrame:
    """Compute exact totals for all 16 grouping sets of month, branch, supervisor and order status.

    A plain cube with two distinct counts would expand every cut into 48 rows, so this pre-aggregates to the finest
    grain and rolls up those cells. Nearly every order falls in a single cell, so its count is additive. The remaining
    orders and all products are counted with bitmaps, stored as 64-bit words and merged with bitwise OR.
    """
    cuts = cuts.filter(all_not_null("ts", *ORDER_KEY))
    # Each window partition holds at most one row per month and branch.
    in_one_cell = count("*").over(Window.partitionBy("order_id")) == 1
    order_months = _aggregate_by_order_month(cuts).withColumn(
        "in_one_cell", in_one_cell
    )
    orders = order_months.join(order_headers, ORDER_KEY, "left").selectExpr(
        *_DIMENSION_BITS,
        "true AS is_order",
        "IF(in_one_cell, NULL, order_id) AS member",
        "CAST(in_one_cell AS bigint) AS plain_orders",
        "cut_rows",
        "cut_value",
    )
    products = with_order_header(
        cuts.withColumn("month_start", month_start()), order_headers
    ).selectExpr(*_DIMENSION_BITS, "false AS is_order", "product_id AS member")
    bitmap_rows = orders.unionByName(products, allowMissingColumns=True).withColumns(
        {
            "word": shiftright("member", 6),
            "bits": expr("shiftleft(1L, CAST(member & 63 AS int))"),
        }
    )

    bitmap_key = ["word", "is_order"]
    sum_exprs = [
        F.sum(name).alias(name) for name in ("plain_orders", "cut_rows", "cut_value")
    ]
    agg_exprs = [bit_or("bits").alias("bits"), *sum_exprs]
    base_cells = bitmap_rows.groupBy(*bitmap_key, *_DIMENSION_BITS).agg(*agg_exprs)
    # Each bitmap word has at most one row per cell. Partitioning by word lets all levels roll up without another shuffle.
    # Set the partition count explicitly: Spark would size tasks by shuffle bytes, ignoring the 16x explode in memory.
    level_bitmaps = (
        base_cells.repartition(
            partition_count_for_rows(cuts, cuts.count()), *bitmap_key
        )
        .withColumn("level_code", explode(sequence(lit(0), lit(15))))
        .withColumns(
            {
                name: expr(f"IF(level_code & {bit} = 0, {name}, NULL)")
                for name, bit in _DIMENSION_BITS.items()
            }
        )
        .groupBy(*bitmap_key, "level_code", *_DIMENSION_BITS)
        .agg(*agg_exprs)
    )
    totals = level_bitmaps.groupBy("level_code", *_DIMENSION_BITS).agg(
        F.sum("cut_rows").alias("cut_rows"),
        expr(
            "sum(plain_orders) + coalesce(sum(bit_count(bits)) FILTER (WHERE is_order), 0) AS order_count"
        ),
        expr(
            "coalesce(sum(bit_count(bits)) FILTER (WHERE NOT is_order), 0) AS product_count"
        ),
        money_sum("cut_value").alias("cut_value"),
    )
    return with_month_key(totals)


def _aggregate_by_order_month(cuts: DataFrame) -> DataFrame:
    """Pre-aggregate cuts to one row per order, branch and month, so that large orders cannot skew the header join."""
    return (
        cuts.filter(all_not_null("ts", *ORDER_KEY))
        .groupBy(month_start().alias("month_start"), *ORDER_KEY)
        .agg(count("*").alias("cut_rows"), F.sum(line_value()).alias("cut_value"))
    )
