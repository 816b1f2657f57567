"""Display-ready tables and titles for report pages and messages, as plain columns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    expr,
    format_string,
    lit,
    row_number,
    when,
)

from shortfall.defaults import DUE_HOUR, TITLE_PREFIX, TOP_N
from shortfall.functions.dates import is_closing, reported_day
from shortfall.functions.money import round_units
from shortfall.functions.text import currency_text, date_text, month_label, period_label

# Columns that uniquely identify a report block.
REPORT_BLOCK_KEY = ["run_date", "period_kind"]
# Time shown in the title of a scheduled run.
DUE_TIME_TEXT = f"{DUE_HOUR:02}:00"


def with_branch_text(df: DataFrame, branch_labels: DataFrame) -> DataFrame:
    """Add `branch_text`: the branch's label, falling back to its ID."""
    labelled = df.join(branch_labels, "branch_id", "left")
    return labelled.withColumn(
        "branch_text", coalesce("branch_label", "branch_id")
    ).drop("branch_label")


def is_above_target() -> Column:
    """Return the `is_above` flag used to highlight indicator lines above the target."""
    return expr("status = 'above' AS is_above")


def indicator_title() -> Column:
    return _select_by_period_kind("Ontem", period_label("run_date"))


def ranking_title(n: int = TOP_N) -> Column:
    return concat(
        lit(f"Top {n} por Filial - "),
        _select_by_period_kind("Ontem", month_label(reported_day("run_date"))),
    )


def indicator_display(indicators: DataFrame, branch_labels: DataFrame) -> DataFrame:
    """Convert indicators with formatted rates to ordered display lines: one per branch plus a TOTAL in each block."""
    return _with_line_numbers(
        with_branch_text(indicators, branch_labels), "is_total", "branch_id"
    ).select(
        "run_date",
        indicator_title().alias("block_title"),
        "line_no",
        "branch_id",
        expr("IF(is_total, branch_id, branch_text) AS branch_text"),
        currency_text("cut_value").alias("cut_text"),
        "rate_text",
        "deviation_text",
        currency_text("revenue").alias("revenue_text"),
        is_above_target(),
        "is_total",
    )


def top_products_display(
    rankings: DataFrame, branch_labels: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Convert product rankings to ordered display lines. Each block has at most `n` lines per branch."""
    return _with_line_numbers(
        with_branch_text(rankings, branch_labels), "branch_id", "top_rank"
    ).select(
        "run_date",
        ranking_title(n).alias("block_title"),
        "line_no",
        "branch_id",
        "branch_text",
        "product_id",
        "description",
        round_units("cut_qty").alias("units"),
        "order_count",
        currency_text("cut_value").alias("value_text"),
    )


def run_titles(
    run_dates: DataFrame, prefix: str = TITLE_PREFIX, time_text: str = DUE_TIME_TEXT
) -> DataFrame:
    """Build the labels, titles and export name for each `run_date`. `time_text` is the time shown in daily titles."""
    yesterday = reported_day("run_date")
    is_closing_run = is_closing("run_date")
    prefix_col = lit(prefix)
    period_text = period_label("run_date")
    daily_title = format_string(
        "%s - %s %s", prefix_col, date_text("run_date"), lit(time_text)
    )
    closing_label = when(
        is_closing_run, format_string("Fechamento %s", month_label(yesterday, " "))
    )
    return run_dates.select(
        "run_date",
        is_closing_run.alias("is_closing"),
        month_label(yesterday).alias("month_label"),
        period_text.alias("period_label"),
        when(is_closing_run, concat_ws(" · ", prefix_col, period_text))
        .otherwise(daily_title)
        .alias("run_title"),
        concat_ws(
            " ", prefix_col, closing_label, date_text("run_date", "ddMMyyyy")
        ).alias("export_name"),
        format_string("Sintético (Ontem %s)", date_text(yesterday)).alias(
            "day_summary_title"
        ),
        format_string("Sintético %s", period_text).alias("month_summary_title"),
        format_string("Analítico Corte %s", period_text).alias("detail_title"),
    )


def _with_line_numbers(lines: DataFrame, *order_by: str) -> DataFrame:
    """Add `line_no` within each block. A run has few lines, so they are kept sorted in a single partition."""
    line_no = row_number().over(
        Window.partitionBy(*REPORT_BLOCK_KEY).orderBy(*order_by)
    )
    return (
        lines.repartition("run_date")
        .withColumn("line_no", line_no)
        .sortWithinPartitions(*REPORT_BLOCK_KEY, "line_no")
    )


def _select_by_period_kind(day_text: str, month_text: Column) -> Column:
    return when(expr("period_kind = 'day'"), day_text).otherwise(month_text)
