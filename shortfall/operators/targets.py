"""Compare the cut rate indicator with effective-dated, branch-specific targets."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, grouping, lead, lit, when

from shortfall.defaults import TARGET_PCT
from shortfall.functions.columns import all_not_null
from shortfall.functions.money import MONEY
from shortfall.functions.rates import (
    decimal_rate,
    rate_pct,
    status_from_gap,
    target_literal,
)
from shortfall.operators.indicator import (
    TOTAL,
    aggregate_exact_totals,
    union_movements,
    aggregate_rounded_totals,
)

PERIOD_KEY = ["period_kind", "first_day"]


def aggregate_by_day_and_month(cuts: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Aggregate rounded daily and monthly totals per branch, scanning each fact table once."""
    daily_totals = aggregate_exact_totals(
        union_movements(cuts, invoice_lines), "report_day", "branch_id"
    )
    stack_expr = "stack(2, 'day', report_day, 'month', trunc(report_day, 'month')) AS (period_kind, first_day)"
    return aggregate_rounded_totals(
        daily_totals.selectExpr("*", stack_expr), *PERIOD_KEY, "branch_id"
    )


def with_branch_targets(
    branch_totals: DataFrame, targets: DataFrame, default_target: Decimal = TARGET_PCT
) -> DataFrame:
    """Add the branch's `target_pct` in effect on `first_day`, falling back to `default_target`.

    Target rows with a null branch, date or value are ignored. If a branch has several targets with the same
    `valid_from`, the lowest applies.
    """
    valid_targets = targets.filter(
        all_not_null("branch_id", "valid_from", "target_pct")
    )
    deduplicated = valid_targets.groupBy(
        col("branch_id").alias("owner"), "valid_from"
    ).agg(F.min("target_pct").alias("own"))
    intervals = deduplicated.withColumn(
        "replaced",
        lead("valid_from").over(Window.partitionBy("owner").orderBy("valid_from")),
    )
    join_condition = expr(
        "branch_id = owner AND valid_from <= first_day AND (replaced IS NULL OR first_day < replaced)"
    )
    target = coalesce("own", target_literal(default_target)).alias("target_pct")
    return branch_totals.join(intervals, join_condition, "left").select(
        *branch_totals.columns, target
    )


def compare_with_branch_targets(
    branch_totals: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compare each branch with its `target_pct`, and add a TOTAL row per group that is compared with the mean target.

    As with a single target, branch status uses the exact rate and TOTAL status uses the rounded rate. The mean can be
    a non-terminating decimal, so both sides of each comparison are multiplied by the branch count to avoid dividing.
    """
    totals = branch_totals.groupingSets(
        [[*group_cols, "branch_id"], [*group_cols]], *group_cols, "branch_id"
    ).agg(
        grouping("branch_id").cast("boolean").alias("is_total"),
        *(F.sum(name).cast(MONEY).alias(name) for name in ("cut_value", "revenue")),
        F.sum("target_pct").cast("decimal(15,6)").alias("targets"),
        count("*").cast("decimal(6,0)").alias("branches"),
    )
    excess = expr("(cut_value * 100 * branches - targets * revenue)")
    excess = when(col("revenue") > 0, excess).when(col("revenue") < 0, -excess)
    deviation_bps_expr = "(abs(excess) + abs(revenue) * branches * 0.005) DIV nullif(abs(revenue) * branches * 0.01, 0)"
    rounded_excess = F.round(decimal_rate(), 2) * col("branches") - col("targets")
    return totals.withColumn("excess", excess).select(
        *group_cols,
        coalesce("branch_id", lit(TOTAL)).alias("branch_id"),
        *("is_total", "cut_value", "revenue"),
        expr("double(CAST(targets AS decimal(30,21)) / branches) AS target_pct"),
        rate_pct().alias("rate_pct"),
        expr(f"IF(excess < 0, -0.01, 0.01) * ({deviation_bps_expr})")
        .cast(MONEY)
        .alias("deviation_pp"),
        status_from_gap(
            when(col("is_total"), rounded_excess).otherwise(col("excess"))
        ).alias("status"),
    )
