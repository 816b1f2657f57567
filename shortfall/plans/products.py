"""Analyses of products and shortages, for buyers."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shortfall.defaults import (
    CLOSING_DATE,
    FIRST_DAY,
    LAST_DAY,
    STOCK_MODE,
    TARGET_PCT,
    TOP_N,
)
from shortfall.operators import pairs, products, ranking, shortages, stock
from shortfall.operators.periods import period_filter
from shortfall.periods import Period, month_period
from shortfall.sources.schemas import FACT_TABLES
from shortfall.sources.tables import read_table, read_tables


def product_cut_rate(
    spark: SparkSession, source: str, target: Decimal = TARGET_PCT
) -> DataFrame:
    """Compute each product's monthly cut rate relative to its revenue across all branches."""
    return products.compute_product_rates(
        *read_tables(spark, source, *FACT_TABLES, "products"), target
    )


def cut_pareto(
    spark: SparkSession, source: str, a_pct: int = 80, b_pct: int = 95
) -> DataFrame:
    """Products in classes A, B and C by their share of each month's cut value."""
    return products.assign_pareto_classes(
        read_table(spark, source, "cuts"), a_pct, b_pct
    )


def target_gap_products(
    spark: SparkSession, source: str, target: Decimal = TARGET_PCT
) -> DataFrame:
    """Find the smallest set of products whose cuts account for the excess, for each branch and month above target."""
    return products.target_gap_products(
        *read_tables(spark, source, *FACT_TABLES), target
    )


def top_products_turnover(
    spark: SparkSession, source: str, n: int = TOP_N
) -> DataFrame:
    """Identify the products that entered, stayed in or left each branch's top `n` month over month."""
    return ranking.top_products_turnover(
        *read_tables(spark, source, "cuts", "products", "stock"), n
    )


def product_cut_trend(
    spark: SparkSession, source: str, period: Period = Period(FIRST_DAY, LAST_DAY)
) -> DataFrame:
    """Fit a trend line to each product's daily cut quantity to identify growing shortages."""
    return products.compute_quantity_trends(read_table(spark, source, "cuts"), period)


def shortage_episodes(
    spark: SparkSession, source: str, max_gap_days: int = 3
) -> DataFrame:
    """Sessionize the days with cuts for each branch and product into episodes, with their duration and cost."""
    return shortages.find_shortage_episodes(
        read_table(spark, source, "cuts"), max_gap_days
    )


def time_to_next_invoice(spark: SparkSession, source: str) -> DataFrame:
    """Compute the time from each cut until the branch next invoiced that product on a different order."""
    return shortages.time_to_next_invoice(*read_tables(spark, source, *FACT_TABLES))


def cut_stock_cover(
    spark: SparkSession,
    source: str,
    run_date: date = CLOSING_DATE,
    stock_mode: str = STOCK_MODE,
) -> DataFrame:
    """Determine whether each product's current stock would cover the month's cuts, or is blocked or insufficient."""
    cuts, *master_tables = read_tables(spark, source, "cuts", "stock", "availability")
    return stock.compute_stock_coverage(
        period_filter(cuts, month_period(run_date)), *master_tables, stock_mode
    )


def stock_transfer_plan(
    spark: SparkSession,
    source: str,
    run_date: date = CLOSING_DATE,
    stock_mode: str = STOCK_MODE,
) -> DataFrame:
    """Plan transfers from branches with surplus stock to branches whose stock would not cover the month's cuts."""
    cuts, availability = read_tables(spark, source, "cuts", "availability")
    return stock.plan_stock_transfers(
        period_filter(cuts, month_period(run_date)), availability, stock_mode
    )


def products_cut_together(
    spark: SparkSession, source: str, min_orders: int = 3
) -> DataFrame:
    """Find pairs of products cut from the same orders, which suggests a shared supply problem."""
    return pairs.find_co_cut_product_pairs(
        read_table(spark, source, "cuts"), min_orders
    )


def shortage_clusters(
    spark: SparkSession, source: str, min_orders: int = 3
) -> DataFrame:
    """Find connected components of products that are cut together, so that buyers can investigate a shared root cause."""
    return pairs.shortage_clusters(read_table(spark, source, "cuts"), min_orders)
