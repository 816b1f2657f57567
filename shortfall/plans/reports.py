"""Jobs that build the individual datasets of the cut report."""

from datetime import date
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession

from shortfall.defaults import CLOSING_DATE, RUN_DATE, STOCK_MODE, TARGET_PCT, TOP_N
from shortfall.operators import (
    bundle,
    detail,
    display,
    indicator,
    ranking,
    stock,
    summary,
)
from shortfall.operators.periods import period_filter
from shortfall.periods import Period, day_period, month_period
from shortfall.sources.schemas import DETAIL_MASTER_TABLES, FACT_TABLES
from shortfall.sources.tables import read_table, read_tables


def cut_indicator_day(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    target: Decimal = TARGET_PCT,
) -> DataFrame:
    """Return the previous day's cut value, revenue, rate and deviation from target by branch, with a weighted TOTAL."""
    return indicator.indicator_report(
        _build_indicator(spark, source, day_period(run_date), target)
    )


def cut_indicator_month(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    target: Decimal = TARGET_PCT,
) -> DataFrame:
    """Return the month-to-date branch indicator, or the previous month's when run on the first of a month."""
    return indicator.indicator_report(
        _build_indicator(spark, source, month_period(run_date), target)
    )


def cut_indicator(
    spark: SparkSession,
    source: str,
    period: Period = month_period(CLOSING_DATE),
    target: Decimal = TARGET_PCT,
) -> DataFrame:
    """Return the branch indicator for any date range, including unformatted rate, deviation and status columns."""
    raw_columns = ["rate_pct", "deviation_pp", "status"]
    return indicator.indicator_report(
        _build_indicator(spark, source, period, target), extra=raw_columns
    )


def product_summary_day(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    stock_mode: str = STOCK_MODE,
) -> DataFrame:
    """Return the previous day's cut quantity, value and order count by branch and product, with four stock metrics."""
    return _build_product_summary(spark, source, day_period(run_date), stock_mode)


def product_summary_month(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    stock_mode: str = STOCK_MODE,
) -> DataFrame:
    """Return the month-to-date product summary, or the previous month's when run on the first of a month."""
    return _build_product_summary(spark, source, month_period(run_date), stock_mode)


def order_detail(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the month's order-linked cut lines, latest first, with order status, supervisor and sales rep."""
    cuts, *master_tables = read_tables(spark, source, "cuts", *DETAIL_MASTER_TABLES)
    return detail.detail_report(
        detail.build_detail_lines(
            period_filter(cuts, month_period(run_date)), *master_tables
        )
    )


def top_products(
    spark: SparkSession, source: str, run_date: date = RUN_DATE, n: int = TOP_N
) -> DataFrame:
    """Return the top `n` products by cut value per branch, for the previous day and for the month."""
    sort_columns = ["period_kind", "branch_id", "top_rank"]
    value_columns = ["product_id", "description", "cut_qty", "order_count", "cut_value"]
    return (
        _build_rankings(spark, source, run_date, n)
        .select(*sort_columns, *value_columns)
        .orderBy(*sort_columns)
    )


def indicator_display(
    spark: SparkSession,
    source: str,
    run_date: date = RUN_DATE,
    target: Decimal = TARGET_PCT,
) -> DataFrame:
    """Format the day and month indicators with branch names, currency and percent strings, highlights and line numbers."""
    cuts, invoice_lines, labels = read_tables(
        spark, source, *FACT_TABLES, "branch_labels"
    )
    indicators = bundle.compute_run_indicators(cuts, invoice_lines, [run_date], target)
    return display.indicator_display(indicators, labels).drop("run_date")


def top_products_display(
    spark: SparkSession, source: str, run_date: date = RUN_DATE, n: int = TOP_N
) -> DataFrame:
    """Format the day and month rankings with branch names, whole units, order counts and currency strings."""
    labels = read_table(spark, source, "branch_labels")
    return display.top_products_display(
        _build_rankings(spark, source, run_date, n), labels, n
    ).drop("run_date")


def summary_order(spark: SparkSession, source: str) -> DataFrame:
    """Return the full-history product summary in report order, with row positions for pagination."""
    return summary.build_ranked_summary(
        *read_tables(spark, source, "cuts", "products", "stock")
    )


def detail_order(spark: SparkSession, source: str) -> DataFrame:
    """Return the full-history order detail in report order, with row positions for pagination."""
    return detail.build_ranked_detail(
        *read_tables(spark, source, "cuts", "products", "stock")
    )


def stock_positions(
    spark: SparkSession,
    source: str,
    run_date: date = CLOSING_DATE,
    stock_mode: str = STOCK_MODE,
) -> DataFrame:
    """Return stock metrics and the month's cuts for each branch's stocked products, including those with no cuts."""
    cuts, *master_tables = read_tables(
        spark, source, "cuts", "products", "stock", "availability"
    )
    return summary.build_stock_positions(
        period_filter(cuts, month_period(run_date)), *master_tables, stock_mode
    )


def available_stock_rule(
    spark: SparkSession,
    source: str,
    rule: Column | str = stock.UNBLOCKED_STOCK_EXPR,
    stock_mode: str = STOCK_MODE,
) -> DataFrame:
    """Compute available stock by applying `rule` to each stock row, and its difference from the source system's value."""
    return stock.compare_stock_rule(
        *read_tables(spark, source, "stock", "availability"), rule, stock_mode
    )


def _build_indicator(
    spark: SparkSession, source: str, period: Period, target: Decimal
) -> DataFrame:
    return indicator.cut_indicator(
        *read_tables(spark, source, *FACT_TABLES), period, target
    )


def _build_product_summary(
    spark: SparkSession, source: str, period: Period, stock_mode: str
) -> DataFrame:
    cuts, *master_tables = read_tables(
        spark, source, "cuts", "products", "stock", "availability"
    )
    totals = summary.product_cut_totals(period_filter(cuts, period))
    return summary.summary_report(
        summary.product_summary(totals, *master_tables, stock_mode)
    )


def _build_rankings(
    spark: SparkSession, source: str, run_date: date, n: int
) -> DataFrame:
    cuts, *master_tables = read_tables(spark, source, "cuts", "products", "stock")
    candidates = ranking.candidates_from_totals(
        bundle.compute_run_product_totals(cuts, [run_date]), *master_tables
    )
    return ranking.rank_top_products(candidates, display.REPORT_BLOCK_KEY, n)
