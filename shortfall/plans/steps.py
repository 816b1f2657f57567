"""Jobs that expose each intermediate step of the report as its own table, over the full history.

Reports contain only final results. To audit a metric or reconcile it with another system, use these jobs to inspect
the rows behind each filter, join, aggregation and formatted value. Most call the same operators as the reports.
Where a report combines several steps, such as the union of both fact tables or the inner join of stock and cuts, the
job implements the individual step with the same column functions.
"""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from shortfall import periods
from shortfall.defaults import RUN_DATE, STOCK_MODE, TARGET_PCT, TOP_N
from shortfall.functions import dates, money, rates, text
from shortfall.functions.columns import or_default, all_not_null
from shortfall.operators import (
    detail,
    display,
    extracts,
    indicator,
    ranking,
    run_calendar,
    stock,
    summary,
)
from shortfall.operators import periods as period_operators
from shortfall.operators.detail import ORDER_KEY
from shortfall.operators.skew import JoinedKeySample, KeySample, skew_join
from shortfall.operators.stock import BRANCH_PRODUCT_KEY
from shortfall.sources import tables
from shortfall.sources.schemas import DAY_PARTITION, FACT_TABLES
from shortfall.sources.tables import read_table, read_tables

_CUT_COLUMNS = ["branch_id", "product_id", "order_id", "ts"]
_BRANCH_DAY_KEY = ["report_day", "branch_id"]


# Source rows


def table_scan(spark: SparkSession, source: str, name: str = "cuts") -> DataFrame:
    """Return a source table exactly as the reports read it."""
    return read_table(spark, source, name).drop(DAY_PARTITION)


def normalize_columns(
    spark: SparkSession, source: str, name: str = "invoice_lines"
) -> DataFrame:
    """Return a source table with trimmed, upper-case column names, as database tools expect."""
    return tables.normalize_columns(table_scan(spark, source, name), str.upper)


def period_filter(
    spark: SparkSession, source: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the cuts within a run's month period."""
    return period_operators.period_filter(
        _read_cuts(spark, source), periods.month_period(run_date)
    ).drop(DAY_PARTITION)


def order_linked_filter(spark: SparkSession, source: str) -> DataFrame:
    """Return the cuts that have a timestamp and an order, which are the input to the summary and detail."""
    return summary.filter_order_linked_cuts(table_scan(spark, source))


def line_value(spark: SparkSession, source: str) -> DataFrame:
    """Return each cut's unrounded value."""
    return _read_cuts(spark, source).select(
        *_CUT_COLUMNS, money.line_value().alias("line_value")
    )


def round_money(spark: SparkSession, source: str) -> DataFrame:
    """Return each cut's value rounded to cents, as shown in the order detail."""
    return _read_cuts(spark, source).select(
        *_CUT_COLUMNS, money.round_money(money.line_value()).alias("cut_value")
    )


def null_default(spark: SparkSession, source: str) -> DataFrame:
    """Return each cut's quantity and price with nulls replaced by 0, as used in aggregations."""
    return _read_cuts(spark, source).select(
        *_CUT_COLUMNS, *(or_default(name).alias(name) for name in ("qty", "unit_price"))
    )


def coerce_numeric(spark: SparkSession, source: str) -> DataFrame:
    """Return the parsed amount of each schemaless revenue record, or 0 if it cannot be parsed."""
    return extracts.parse_records(read_table(spark, source, "revenue_extract")).select(
        "record_id", "amount"
    )


# Cut indicator steps


def active_branches(spark: SparkSession, source: str) -> DataFrame:
    """Return the branches in each month's indicator: those with at least one cut or invoice line."""
    return _load_branch_months(spark, source).select("report_month", "branch_id")


def branch_cut_value(spark: SparkSession, source: str) -> DataFrame:
    """Sum cut value by day and branch, including cuts without an order."""
    return _group_by_branch_day(_read_cuts(spark, source)).agg(
        money.money_sum(money.line_value()).alias("cut_value")
    )


def branch_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Sum invoice line revenue, net of returns, by day and branch."""
    return _group_by_branch_day(read_table(spark, source, "invoice_lines")).agg(
        money.money_sum("amount").alias("revenue")
    )


def correlated_branch_sum(spark: SparkSession, source: str) -> DataFrame:
    """Return each active branch's monthly cut value, or 0 if it has only invoice lines."""
    return _load_branch_months(spark, source).drop("revenue")


def branch_target(
    spark: SparkSession, source: str, target: Decimal = TARGET_PCT
) -> DataFrame:
    """Return the target rate for each active branch and month."""
    return indicator_join(spark, source, target).drop("cut_value", "revenue")


def indicator_join(
    spark: SparkSession, source: str, target: Decimal = TARGET_PCT
) -> DataFrame:
    """Return the three inputs of each monthly indicator row: cut value, revenue and target."""
    return _load_branch_months(spark, source).withColumn(
        "target_pct", rates.target_literal(target).cast("decimal(12,6)")
    )


def cut_rate(spark: SparkSession, source: str) -> DataFrame:
    """Return each branch's daily cut rate, computed from its rounded cut value and revenue."""
    return _load_branch_days(spark, source).withColumn("rate_pct", rates.rate_pct())


def safe_divide(spark: SparkSession, source: str) -> DataFrame:
    """Return the average price of priced cuts by branch and product; null if there are none or quantities sum to 0."""
    priced_qty = F.sum(when(all_not_null("unit_price"), col("qty")))
    average_price = try_divide(F.sum(money.line_value()).cast("double"), priced_qty)
    return (
        _read_cuts(spark, source)
        .groupBy(*BRANCH_PRODUCT_KEY)
        .agg(average_price.alias("average_price"))
    )


def append_total(spark: SparkSession, source: str) -> DataFrame:
    """Return the daily branch metrics with a TOTAL row for each day."""
    return indicator.append_total(_load_branch_days(spark, source), ["report_day"])


def weighted_total(spark: SparkSession, source: str) -> DataFrame:
    """Return each day's TOTAL row. Its rate is the ratio of the sums, not the mean of the branch rates."""
    return (
        _build_indicators(spark, source)
        .filter("is_total")
        .select("report_day", "cut_value", "revenue", "rate_pct")
    )


def branch_deviation(
    spark: SparkSession, source: str, target: Decimal = TARGET_PCT
) -> DataFrame:
    """Return each branch's daily deviation text, based on its unrounded rate."""
    return (
        _build_indicators(spark, source, target)
        .filter("NOT is_total")
        .select(*_BRANCH_DAY_KEY, "deviation_text")
    )


def total_deviation(
    spark: SparkSession, source: str, target: Decimal = TARGET_PCT
) -> DataFrame:
    """Return the deviation text of each day's TOTAL row, based on its rounded rate."""
    return (
        _build_indicators(spark, source, target)
        .filter("is_total")
        .select("report_day", "deviation_text")
    )


def indicator_order(
    spark: SparkSession, source: str, target: Decimal = TARGET_PCT
) -> DataFrame:
    """Return all daily indicator reports sorted by day, with branches in lexicographic order and TOTAL last."""
    return indicator.indicator_report(
        _build_indicators(spark, source, target), ["report_day"]
    )


def period_join(spark: SparkSession, source: str) -> DataFrame:
    """Return the daily branch metrics for the days that overlap each requested period."""
    periods_df = period_operators.expand_to_whole_days(
        read_table(spark, source, "report_periods")
    )
    facts = period_operators.filter_to_period_span(
        periods_df, *read_tables(spark, source, *FACT_TABLES)
    )
    joined = period_operators.join_periods(
        indicator.aggregate_by_branch_day(*facts), periods_df
    )
    return joined.select("period_id", *_BRANCH_DAY_KEY, "cut_value", "revenue")


# Product summary and ranking steps


def product_cut_totals(spark: SparkSession, source: str) -> DataFrame:
    """Sum the quantity and value of order-linked cuts by branch and product."""
    return summary.product_cut_totals(_read_cuts(spark, source)).select(
        *BRANCH_PRODUCT_KEY, "cut_qty", "cut_value"
    )


def distinct_orders(spark: SparkSession, source: str) -> DataFrame:
    """Count distinct orders with cuts by branch and product."""
    return summary.product_cut_totals(_read_cuts(spark, source)).select(
        *BRANCH_PRODUCT_KEY, "order_count"
    )


def product_stock_join(spark: SparkSession, source: str) -> DataFrame:
    """Return the stock rows that match a known product. Only these can appear in a report."""
    return stock.join_stock_with_products(
        *read_tables(spark, source, "products", "stock")
    )


def available_stock(
    spark: SparkSession, source: str, stock_mode: str = STOCK_MODE
) -> DataFrame:
    """Return every stock row with the source system's available quantity."""
    stock_df, availability = read_tables(spark, source, "stock", "availability")
    return stock.with_available_stock(stock_df, availability, stock_mode).select(
        *stock_df.columns, "available_qty"
    )


def stock_cut_left_join(spark: SparkSession, source: str) -> DataFrame:
    """Left join stock rows to their cut totals, which are null for products with no cuts at that branch."""
    stock_keys = read_table(spark, source, "stock").select(*BRANCH_PRODUCT_KEY)
    return skew_join(
        stock_keys,
        summary.product_cut_totals(_read_cuts(spark, source)),
        BRANCH_PRODUCT_KEY,
        "left",
    )


def has_orders_filter(spark: SparkSession, source: str) -> DataFrame:
    """Return the stock rows included in the summary: known products cut from at least one order."""
    return _build_summary(spark, source).select(*BRANCH_PRODUCT_KEY, "order_count")


def distinct_branches(spark: SparkSession, source: str) -> DataFrame:
    """Return the distinct branches in the summary."""
    return _build_summary(spark, source).select("branch_id").distinct()


def regroup_products(spark: SparkSession, source: str) -> DataFrame:
    """Return the ranking candidates: summary rows aggregated by branch, product and description."""
    return ranking.candidates_from_summary(_build_summary(spark, source))


def top_n_per_group(spark: SparkSession, source: str, n: int = TOP_N) -> DataFrame:
    """Return the top `n` ranking candidates per branch over the full history."""
    return ranking.top_n_per_group(
        regroup_products(spark, source), ["branch_id"], "product_id", n
    )


def ranking_order(spark: SparkSession, source: str, n: int = TOP_N) -> DataFrame:
    """Return the rankings in display order: lexicographically by branch, then by rank."""
    sort_columns = ["branch_id", "top_rank"]
    return (
        top_n_per_group(spark, source, n)
        .select(*sort_columns, "product_id")
        .orderBy(*sort_columns)
    )


# Order detail steps


def stocked_cuts_join(spark: SparkSession, source: str) -> DataFrame:
    """Return the cuts included in the order detail, one row per matching stock row."""
    cuts, *master_tables = read_tables(spark, source, "cuts", "products", "stock")
    return detail.join_cuts_with_stock(
        summary.filter_order_linked_cuts(cuts), *master_tables
    ).select(*_CUT_COLUMNS, "description")


def order_header_join(spark: SparkSession, source: str) -> DataFrame:
    """Left join cuts to their order headers on branch and order."""
    lines = detail.with_order_header(
        *read_tables(spark, source, "cuts", "order_headers")
    )
    return lines.select(*_CUT_COLUMNS, "order_status", "supervisor_id", "rep_id")


def sales_team_join(spark: SparkSession, source: str) -> DataFrame:
    """Return every cut with the supervisor and sales rep it is attributed to."""
    cuts, headers, *team_tables = read_tables(
        spark, source, "cuts", "order_headers", "supervisors", "reps"
    )
    sample = KeySample(cuts, ORDER_KEY)
    cuts_with_headers = detail.with_order_header(cuts, headers, sample)
    lines = detail.with_team_labels(
        cuts_with_headers, *team_tables, JoinedKeySample(sample, headers, ORDER_KEY)
    )
    return lines.select(*_CUT_COLUMNS, "supervisor", "rep")


# Display formatting


def code_name_label(spark: SparkSession, source: str) -> DataFrame:
    """Return the supervisor and sales rep labels for every order."""
    labelled_orders = detail.with_team_labels(
        *read_tables(spark, source, "order_headers", "supervisors", "reps")
    )
    return labelled_orders.select(*ORDER_KEY, "supervisor", "rep")


def branch_label_join(spark: SparkSession, source: str) -> DataFrame:
    """Return the display names of each month's active branches."""
    return display.with_branch_text(
        active_branches(spark, source), read_table(spark, source, "branch_labels")
    )


def percent_text(spark: SparkSession, source: str) -> DataFrame:
    """Format each branch's daily rate as a percentage."""
    return _load_branch_days(spark, source).select(
        *_BRANCH_DAY_KEY, text.percent_text(rates.decimal_rate()).alias("rate_text")
    )


def currency_text(spark: SparkSession, source: str) -> DataFrame:
    """Format each branch's daily cut value and revenue as currency."""
    text_columns = [
        text.currency_text("cut_value").alias("cut_text"),
        text.currency_text("revenue").alias("revenue_text"),
    ]
    return _load_branch_days(spark, source).select(*_BRANCH_DAY_KEY, *text_columns)


def round_units(spark: SparkSession, source: str) -> DataFrame:
    """Return each product's cut quantity along with the rounded whole units shown in rankings."""
    return (
        product_cut_totals(spark, source)
        .drop("cut_value")
        .withColumn("units", money.round_units("cut_qty"))
    )


def date_text(spark: SparkSession, source: str) -> DataFrame:
    """Format each cut's date for display."""
    return _read_cuts(spark, source).select(
        *_CUT_COLUMNS, text.date_text(dates.day_of()).alias("date_text")
    )


def row_flags(
    spark: SparkSession, source: str, target: Decimal = TARGET_PCT
) -> DataFrame:
    """Return the highlight flags for each daily indicator row."""
    return _build_indicators(spark, source, target).select(
        *_BRANCH_DAY_KEY, display.is_above_target(), "is_total"
    )


# Run calendar, for run dates that follow a day with cuts


def revenue_gate(spark: SparkSession, source: str) -> DataFrame:
    """Return each day's net revenue and whether it triggers a report on the next day."""
    return run_calendar.revenue_gate(read_table(spark, source, "invoice_lines"))


def day_period(spark: SparkSession, source: str) -> DataFrame:
    """Return the reported day for each run date."""
    return _load_run_dates(spark, source).withColumn(
        "report_day", dates.reported_day("run_date")
    )


def month_period(spark: SparkSession, source: str) -> DataFrame:
    """Return the bounds of each run's month period and whether the run is a month-end closing."""
    column_fns = {
        "first_day": dates.month_first_day,
        "last_day": dates.month_last_day,
        "is_closing": dates.is_closing,
    }
    return _load_run_dates(spark, source).withColumns(
        {name: fn("run_date") for name, fn in column_fns.items()}
    )


def closing_key(spark: SparkSession, source: str) -> DataFrame:
    """Return the month that each run closes, if any."""
    return _load_run_dates(spark, source).withColumn(
        "closing_key", dates.closing_key("run_date")
    )


def month_label(spark: SparkSession, source: str) -> DataFrame:
    """Return the Portuguese month label for each run."""
    return display.run_titles(_load_run_dates(spark, source)).select(
        "run_date", "month_label"
    )


def period_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return the heading for each run's month period."""
    return display.run_titles(_load_run_dates(spark, source)).select(
        "run_date", "is_closing", "period_label"
    )


def _read_cuts(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "cuts")


def _build_summary(spark: SparkSession, source: str) -> DataFrame:
    cuts, *master_tables = read_tables(spark, source, "cuts", "products", "stock")
    return summary.join_totals_with_stock(
        summary.product_cut_totals(cuts), *master_tables
    )


def _load_run_dates(spark: SparkSession, source: str) -> DataFrame:
    return period_operators.run_dates_from_facts(_read_cuts(spark, source))


def _group_by_branch_day(facts: DataFrame) -> GroupedData:
    return facts.filter(all_not_null("ts", "branch_id")).groupBy(
        dates.day_of().alias("report_day"), "branch_id"
    )


def _load_branch_days(spark: SparkSession, source: str) -> DataFrame:
    return indicator.aggregate_by_branch_day(*read_tables(spark, source, *FACT_TABLES))


def _load_branch_months(spark: SparkSession, source: str) -> DataFrame:
    return indicator.with_month_key(
        indicator.aggregate_by_branch_month(*read_tables(spark, source, *FACT_TABLES))
    )


def _build_indicators(
    spark: SparkSession, source: str, target: Decimal = TARGET_PCT
) -> DataFrame:
    return indicator.with_formatted_rates(append_total(spark, source), target)
