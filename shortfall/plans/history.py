"""Backfill jobs that compute report metrics for every day, month or requested period in one pass over the facts."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shortfall.defaults import FIRST_RUN_DATE, LAST_RUN_DATE, TARGET_PCT, TOP_N
from shortfall.functions.dates import day_of, month_key
from shortfall.operators import detail, indicator, ranking, summary, trends
from shortfall.operators.periods import period_filter, run_dates_between
from shortfall.operators.stock import STOCK_KEY, count_known_product_stock_rows
from shortfall.periods import Period, month_period
from shortfall.sources.claims import claimed
from shortfall.sources.partitioned import PartitionedTable
from shortfall.sources.schemas import DETAIL_MASTER_TABLES, FACT_TABLES
from shortfall.sources.storage import resolve_output_folder
from shortfall.sources.tables import read_table, read_tables


def daily_indicator_backfill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    months: Period | None = None,
    target: Decimal = TARGET_PCT,
) -> DataFrame:
    """Backfill the daily branch indicator, including a TOTAL row per day."""
    daily_totals = indicator.aggregate_by_branch_day(
        *(_read_backfill_facts(spark, source, name, months) for name in FACT_TABLES)
    )
    result = indicator.compare_with_target(
        indicator.append_total(daily_totals, ["report_day"]), target
    )
    return _overwrite_months(
        result,
        f"{resolve_output_folder(spark, output)}/daily_indicator_history",
        months,
    )


def closing_indicator_backfill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    months: Period | None = None,
    target: Decimal = TARGET_PCT,
) -> DataFrame:
    """Backfill the monthly branch indicator, including a TOTAL row per month."""
    monthly_totals = indicator.with_month_key(
        indicator.aggregate_by_branch_month(
            *(_read_backfill_facts(spark, source, name, months) for name in FACT_TABLES)
        )
    )
    result = indicator.compare_with_target(
        indicator.append_total(monthly_totals, ["report_month"]), target
    )
    return _overwrite_months(
        result,
        f"{resolve_output_folder(spark, output)}/closing_indicator_history",
        months,
    )


def product_summary_backfill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    months: Period | None = None,
) -> DataFrame:
    """Backfill daily and month-to-date product totals, with exact distinct order counts."""
    daily_totals = summary.aggregate_daily_product_totals(
        _read_backfill_facts(spark, source, "cuts", months)
    ).drop("next_cut_day")
    stock_row_counts = count_known_product_stock_rows(
        *read_tables(spark, source, "products", "stock")
    )
    result = daily_totals.join(stock_row_counts, STOCK_KEY, "left_semi").select(
        *daily_totals.columns
    )
    return _overwrite_months(
        result,
        f"{resolve_output_folder(spark, output)}/product_summary_history",
        months,
    )


def order_detail_backfill(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    months: Period | None = None,
) -> DataFrame:
    """Backfill the line-level order detail for each month."""
    detail_lines = detail.build_detail_lines(
        _read_backfill_facts(spark, source, "cuts", months),
        *read_tables(spark, source, *DETAIL_MASTER_TABLES),
    )
    result = detail_lines.select(
        month_key("report_day").alias("report_month"),
        "date_text",
        *detail.DETAIL_LINE_COLUMNS,
    )
    return _overwrite_months(
        result, f"{resolve_output_folder(spark, output)}/order_detail_history", months
    )


def month_to_date_backfill(
    spark: SparkSession,
    source: str,
    first_date: date = FIRST_RUN_DATE,
    last_date: date = LAST_RUN_DATE,
    target: Decimal = TARGET_PCT,
) -> DataFrame:
    """Compute each branch's month-to-date totals and rate as of every run date in the range."""
    period = Period(month_period(first_date).first_day, last_date)
    facts = indicator.union_movements(
        *(period_filter(df, period) for df in read_tables(spark, source, *FACT_TABLES))
    )
    daily_totals = indicator.aggregate_exact_totals(facts, "report_day", "branch_id")
    return trends.compute_month_totals_by_run(
        daily_totals, run_dates_between(spark, first_date, last_date), target
    )


def indicator_for_periods(spark: SparkSession, source: str) -> DataFrame:
    """Compute branch rates and the weighted TOTAL for every row of `report_periods`. Periods may overlap."""
    return indicator.indicator_for_periods(
        *read_tables(spark, source, *FACT_TABLES, "report_periods")
    )


def top_products_backfill(
    spark: SparkSession, source: str, n: int = TOP_N
) -> DataFrame:
    """Return the top `n` products by cut value for each branch and day."""
    cuts, products, stock = read_tables(spark, source, "cuts", "products", "stock")
    totals = summary.product_cut_totals(cuts, day_of().alias("report_day"))
    ranked = ranking.rank_top_products(
        ranking.candidates_from_totals(totals, products, stock), ["report_day"], n
    )
    return ranked.select(
        "report_day", "branch_id", "top_rank", "product_id", "description", "cut_value"
    )


def _read_backfill_facts(
    spark: SparkSession, source: str, name: str, months: Period | None
) -> DataFrame:
    """Read a fact table for the full calendar months that overlap `months`, or its entire history if None."""
    facts = read_table(spark, source, name)
    return period_filter(facts, months.whole_months()) if months else facts


def _overwrite_months(df: DataFrame, path: str, months: Period | None) -> DataFrame:
    """Overwrite only the month partitions covered by the backfill, and return their rows read back from storage."""
    table = PartitionedTable(df.sparkSession, path, "report_month")
    df_with_month = (
        df
        if "report_month" in df.columns
        else df.withColumn("report_month", month_key("report_day"))
    )
    with claimed(df.sparkSession, path):
        replaced_partitions = table.replace(
            df_with_month, months.month_keys() if months else ()
        )
    return table.read(df.schema, replaced_partitions)
