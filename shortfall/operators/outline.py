"""Build a report outline: headings, line counts per table, and placeholder text for empty rankings."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_set,
    count_distinct,
    expr,
    inline,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from shortfall.defaults import TARGET_PCT, TOP_N
from shortfall.functions.columns import or_default
from shortfall.functions.dates import day_of, month_start
from shortfall.operators.display import REPORT_BLOCK_KEY, indicator_title, ranking_title
from shortfall.operators.indicator import union_movements
from shortfall.operators.periods import join_periods, derive_run_periods
from shortfall.operators.stock import STOCK_KEY, count_stock_rows
from shortfall.operators.summary import filter_order_linked_cuts

NO_DATA_TEXT = "Sem dados."


def build_report_outline(
    run_dates: DataFrame,
    cuts: DataFrame,
    invoice_lines: DataFrame,
    products: DataFrame,
    stock: DataFrame,
    target: Decimal = TARGET_PCT,
    n: int = TOP_N,
) -> DataFrame:
    """Return five sections per `run_date`: the title, both indicators and both rankings.

    Line counts are derived without computing the rankings.
    """
    periods = derive_run_periods(run_dates)
    active_branches = join_periods(
        union_movements(cuts, invoice_lines)
        .select("report_day", "branch_id")
        .distinct(),
        periods,
    )
    branch_counts = active_branches.groupBy(*REPORT_BLOCK_KEY).agg(
        count_distinct("branch_id").alias("branches")
    )
    period_counts = periods.join(branch_counts, REPORT_BLOCK_KEY, "left").join(
        _count_ranking_lines(cuts, products, stock, periods, n),
        REPORT_BLOCK_KEY,
        "left",
    )

    def build_section(
        base_number: int, heading, line_count, notice=lit(None).cast("string")
    ):
        section_no = expr(f"{base_number} + int(period_kind = 'month')").alias(
            "section_no"
        )
        return struct(
            section_no,
            heading.alias("heading"),
            line_count.alias("line_count"),
            notice.alias("notice"),
        )

    title = lit(f"Indicadores de Corte (Meta fixa {_format_target(target)}%)")
    sections = array(
        when(
            col("period_kind") == "day", build_section(1, title, lit(0).cast("bigint"))
        ),
        build_section(2, indicator_title(), or_default("branches") + 1),
        build_section(
            4,
            ranking_title(n),
            or_default("ranked"),
            when(isnull("ranked"), NO_DATA_TEXT),
        ),
    )
    return period_counts.select("run_date", inline(array_compact(sections))).orderBy(
        "run_date", "section_no"
    )


def _count_ranking_lines(
    cuts: DataFrame, products: DataFrame, stock: DataFrame, periods: DataFrame, n: int
) -> DataFrame:
    """Count the ranking lines for each period that has reportable cuts."""
    cut_days = (
        filter_order_linked_cuts(cuts)
        .groupBy(*STOCK_KEY, month_start())
        .agg(sort_array(collect_set(day_of())).alias("days"))
        .join(count_stock_rows(stock), STOCK_KEY, "left_semi")
        .join(
            products.selectExpr("product_id", "description IS NOT NULL AS described"),
            "product_id",
        )
        .selectExpr(
            "branch_id", "described", "posexplode(days) AS (earlier_days, report_day)"
        )
    )
    # Count a product on every day it was cut, but only once toward the month, on its first cut day.
    daily_counts = cut_days.groupBy("report_day", "branch_id").agg(
        expr("count_if(described) AS of_day"),
        expr("count_if(described AND earlier_days = 0) AS new_in_month"),
    )
    candidate_count = expr(
        "sum(IF(period_kind = 'day', of_day, new_in_month)) AS candidates"
    )
    candidates_per_branch = (
        join_periods(daily_counts, periods)
        .groupBy(*REPORT_BLOCK_KEY, "branch_id")
        .agg(candidate_count)
    )
    return candidates_per_branch.groupBy(*REPORT_BLOCK_KEY).agg(
        F.sum(least("candidates", lit(n))).alias("ranked")
    )


def _format_target(target: Decimal) -> str:
    """Format the target with a decimal comma and at least two decimal places, without rounding (e.g. '0,03')."""
    normalized = Decimal(str(target)).normalize()
    return f"{normalized:.{max(2, -normalized.as_tuple().exponent)}f}".replace(".", ",")
