"""Scheduling rules for the daily monitor: when to close a month, report a day or skip the run."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, when

from shortfall.functions.columns import or_default, all_not_null
from shortfall.functions.dates import (
    closing_key,
    day_of,
    due_at,
    is_closing,
    month_first_day,
    month_last_day,
    reported_day,
)
from shortfall.functions.money import money_sum


def revenue_gate(invoice_lines: DataFrame) -> DataFrame:
    """Compute daily net revenue, matching the indicator's TOTAL row, and flag whether it is positive."""
    branch_revenue_df = (
        invoice_lines.filter(all_not_null("ts", "branch_id"))
        .groupBy(day_of().alias("report_day"), "branch_id")
        .agg(money_sum("amount").alias("revenue"))
    )
    daily_revenue_df = branch_revenue_df.groupBy("report_day").agg(
        money_sum("revenue").alias("day_revenue")
    )
    return daily_revenue_df.withColumn("had_revenue", expr("day_revenue > 0"))


def report_calendar(run_dates: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Build the schedule for each `run_date`.

    The action is 'closing' on the first of the month, otherwise 'daily' if the previous day had revenue, else 'skip'.
    """
    return _with_run_action(run_dates, invoice_lines).select(
        "run_date",
        due_at("run_date").alias("due_at"),
        *("report_day", "day_revenue", "had_revenue", "run_action"),
        month_first_day("run_date").alias("month_first_day"),
        month_last_day("run_date").alias("month_last_day"),
        closing_key("run_date").alias("closing_key"),
    )


def pending_runs(run_dates: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the run dates missing from the ledger.

    `already_closed` flags a first-of-month run whose month was closed on another date.
    """
    pending_df = run_dates.join(ledger, "run_date", "left_anti").withColumn(
        "closing_key", closing_key("run_date")
    )
    closed_months_df = ledger.select(
        "closing_key", lit(True).alias("already_closed")
    ).distinct()
    return pending_df.join(closed_months_df, "closing_key", "left").select(
        "run_date",
        "closing_key",
        or_default("already_closed", False).alias("already_closed"),
    )


def decide_run_actions(pending_runs: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Assign each pending date its scheduled `run_action`, or 'already_closed' if its month has been closed."""
    action_expr = "IF(already_closed, 'already_closed', run_action) AS run_action"
    return _with_run_action(pending_runs, invoice_lines).selectExpr(
        "run_date", action_expr, "closing_key"
    )


def _with_run_action(run_dates: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    had_revenue = or_default("had_revenue", False)
    action = (
        when(is_closing("run_date"), "closing")
        .when(had_revenue, "daily")
        .otherwise("skip")
    )
    runs_df = run_dates.withColumn("report_day", reported_day("run_date"))
    return runs_df.join(revenue_gate(invoice_lines), "report_day", "left").withColumns(
        {
            "day_revenue": or_default("day_revenue"),
            "had_revenue": had_revenue,
            "run_action": action,
        }
    )
