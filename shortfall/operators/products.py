"""Analyse cuts by product: rates, Pareto classes, contribution to the target gap, and trends."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, datediff, desc, expr, lit, when

from shortfall.defaults import TARGET_PCT
from shortfall.functions.columns import all_not_null
from shortfall.functions.dates import day_of, month_start
from shortfall.functions.money import (
    MONEY,
    line_value,
    money_sum,
    quantity_sum,
    round_money,
)
from shortfall.functions.rates import target_literal
from shortfall.operators.indicator import (
    aggregate_by_branch_month,
    union_movements,
    aggregate_rounded_totals,
    with_month_key,
    with_rate,
)
from shortfall.operators.periods import period_filter
from shortfall.operators.slices import with_running_totals
from shortfall.periods import Period


def compute_product_rates(
    cuts: DataFrame,
    invoice_lines: DataFrame,
    products: DataFrame,
    target: Decimal = TARGET_PCT,
) -> DataFrame:
    """Compute each product's monthly cut value as a share of its own revenue, across all branches."""
    facts = union_movements(cuts, invoice_lines, "product_id").filter(
        all_not_null("product_id")
    )
    totals = aggregate_rounded_totals(
        facts, month_start().alias("month_start"), "product_id"
    ).join(products, "product_id", "left")
    product_totals = totals.select(
        "month_start", "product_id", "description", "cut_value", "revenue"
    )
    return with_rate(with_month_key(product_totals), target)


def assign_pareto_classes(
    cuts: DataFrame, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Classify products by cumulative share of monthly cut value: A until `a_pct` is reached, B until `b_pct`, then C."""
    preceding_total_x100 = expr("100 * (running_total - cut_value)")
    total = col("group_total")
    abc_class = (
        when(preceding_total_x100 < total * a_pct, "A")
        .when(preceding_total_x100 < total * b_pct, "B")
        .otherwise("C")
    )
    classified = _with_cumulative_value(
        _aggregate_by_product_month(cuts), "month_start"
    ).select(
        "month_start",
        "product_id",
        "cut_value",
        col("place").alias("value_rank"),
        (col("running_total").cast("double") / total).alias("running_share"),
        abc_class.alias("abc_class"),
    )
    return with_month_key(classified)


def target_gap_products(
    cuts: DataFrame, invoice_lines: DataFrame, target: Decimal = TARGET_PCT
) -> DataFrame:
    """For each branch and month above target, return the smallest set of products whose cuts cover the excess."""
    group_keys = ["month_start", "branch_id"]
    excess = round_money(
        col("cut_value") - col("revenue") * target_literal(target) * Decimal("0.01")
    )
    branch_excess = (
        aggregate_by_branch_month(cuts, invoice_lines)
        .filter("revenue > 0")
        .select(*group_keys, excess.alias("excess_value"))
    )
    candidates = _aggregate_by_product_month(cuts, "branch_id").join(
        branch_excess.filter("excess_value > 0"), group_keys
    )
    gap_products = _with_cumulative_value(candidates, *group_keys).filter(
        "running_total - cut_value < excess_value"
    )
    return with_month_key(
        gap_products.selectExpr(
            *group_keys,
            "CAST(place AS int) AS gap_rank",
            "product_id",
            "cut_value",
            f"CAST(running_total AS {MONEY}) AS running_value",
            "excess_value",
        )
    )


def compute_quantity_trends(cuts: DataFrame, period: Period) -> DataFrame:
    """Fit a least-squares line to each product's daily cut quantity, treating days without cuts as 0.

    For days 0 to n - 1 the fit has a closed form in two exact sums, so missing days never need to be generated.
    """
    n = period.day_count
    if n < 2:
        raise ValueError("a trend needs a period of at least two days")
    daily_quantities = (
        period_filter(cuts, period)
        .filter(all_not_null("product_id"))
        .groupBy("product_id", datediff(day_of(), lit(period.first_day)).alias("x"))
        .agg(quantity_sum("qty").alias("y"))
    )
    return daily_quantities.groupBy("product_id").agg(
        count("*").cast("int").alias("cut_days"),
        (
            expr(f"sum(y * (2 * x - {n - 1}))").cast("double") / (n * (n * n - 1) / 6)
        ).alias("slope"),
        (
            expr(f"sum(y * ({2 * n - 1} - 3 * x))").cast("double") / (n * (n + 1) / 2)
        ).alias("intercept"),
    )


def _aggregate_by_product_month(cuts: DataFrame, *by: str) -> DataFrame:
    """Sum cut value by month, `by` and product, keeping only positive totals."""
    return (
        cuts.filter(all_not_null("ts", "branch_id", "product_id"))
        .groupBy(month_start().alias("month_start"), *by, "product_id")
        .agg(money_sum(line_value()).alias("cut_value"))
        .filter("cut_value > 0")
    )


def _with_cumulative_value(product_totals: DataFrame, *group_keys: str) -> DataFrame:
    """Add running totals by descending cut value. Avoids a plain window because a group can span the whole catalogue."""
    return with_running_totals(
        product_totals, group_keys, [desc("cut_value"), "product_id"], "cut_value"
    )
