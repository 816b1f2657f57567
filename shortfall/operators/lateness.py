"""Detect rows that arrive after their day's report cutoff and measure their impact on reports."""

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    date_add,
    expr,
    lit,
    when,
)

from shortfall.defaults import TARGET_PCT
from shortfall.functions.columns import or_default, all_not_null
from shortfall.functions.dates import (
    report_cutoff,
    day_of,
    is_closing,
    is_late,
    seconds_between,
    first_visible_run_date,
)
from shortfall.functions.money import line_value, money_sum, round_money
from shortfall.functions.rates import target_status
from shortfall.operators.bundle import filter_facts_for_runs
from shortfall.operators.display import REPORT_BLOCK_KEY
from shortfall.operators.indicator import union_movements
from shortfall.operators.periods import join_periods, create_run_periods
from shortfall.operators.run_calendar import pending_runs
from shortfall.operators.skew import skew_join
from shortfall.operators.stock import STOCK_KEY, count_known_product_stock_rows


def find_late_rows(cuts: DataFrame, invoice_lines: DataFrame, *extra: str) -> DataFrame:
    """Return late rows from both fact tables with their delay and any `extra` columns. Supports streaming inputs."""

    def select_late_rows(
        table_name: str, facts: DataFrame, value: Column | str
    ) -> DataFrame:
        return facts.filter(is_late()).select(
            lit(table_name).alias("table_name"),
            *("branch_id", "order_id", "product_id", "ts", "loaded_at"),
            round_money(value).alias("row_value"),
            seconds_between(report_cutoff(), "loaded_at").alias("late_seconds"),
            *extra,
        )

    return select_late_rows("cuts", cuts, line_value()).unionByName(
        select_late_rows("invoice_lines", invoice_lines, "amount")
    )


def compute_restatements(
    cuts: DataFrame, invoice_lines: DataFrame, target: Decimal = TARGET_PCT
) -> DataFrame:
    """Return the reported and final totals and status for each day and branch with late rows."""
    daily_totals = (
        union_movements(cuts, invoice_lines, "loaded_at")
        .withColumn("is_late", is_late())
        .groupBy("report_day", "branch_id")
        .agg(
            count_if("is_late").alias("late_rows"),
            money_sum(expr("IF(is_late, NULL, cut_value)")).alias("reported_cut"),
            money_sum(expr("IF(is_late, NULL, revenue)")).alias("reported_revenue"),
            money_sum("cut_value").alias("final_cut"),
            money_sum("revenue").alias("final_revenue"),
        )
    )
    return daily_totals.filter("late_rows > 0").withColumns(
        {
            "reported_status": target_status(
                "reported_cut", "reported_revenue", target
            ),
            "final_status": target_status("final_cut", "final_revenue", target),
        }
    )


def compute_report_changes(
    cuts: DataFrame,
    invoice_lines: DataFrame,
    products: DataFrame,
    stock: DataFrame,
    run_dates: Sequence[date],
) -> DataFrame:
    """Return old and new totals for each period and branch changed by late rows, for published runs only.

    Facts are pre-aggregated by day and first visible run date, and only those aggregates are joined to the runs.
    """
    group_keys = ["report_day", "seen_from", "branch_id"]

    def prepare_facts(facts: DataFrame) -> DataFrame:
        filtered = filter_facts_for_runs(facts, run_dates).filter(
            all_not_null("branch_id")
        )
        return filtered.withColumns(
            {"report_day": day_of(), "seen_from": first_visible_run_date()}
        )

    cut_sums = (
        prepare_facts(cuts)
        .groupBy(*group_keys)
        .agg(count("*").alias("cuts"), F.sum(line_value()).alias("value"))
    )
    cuts_with_stock = skew_join(
        prepare_facts(cuts).filter(all_not_null("order_id")),
        count_known_product_stock_rows(products, stock),
        STOCK_KEY,
    )
    line_sums = cuts_with_stock.groupBy(*group_keys).agg(
        F.sum("stock_rows").alias("lines")
    )
    revenue_sums = (
        prepare_facts(invoice_lines)
        .groupBy(*group_keys)
        .agg(F.sum("amount").alias("amount"))
    )
    partial_sums = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        [cut_sums, line_sums, revenue_sums],
    )

    def as_of_run_date(column: str) -> Column:
        return expr(f"IF(seen_from <= run_date, {column}, NULL)")

    period_totals = (
        join_periods(
            partial_sums, broadcast(create_run_periods(cuts.sparkSession, run_dates))
        )
        .filter("seen_from <= run_date OR report_day < run_date")
        .groupBy(*REPORT_BLOCK_KEY, "branch_id")
        .agg(
            or_default(expr("sum(cuts) FILTER (WHERE seen_from > run_date)")).alias(
                "late_cuts"
            ),
            money_sum(as_of_run_date("value")).alias("old_cut"),
            money_sum("value").alias("new_cut"),
            money_sum(as_of_run_date("amount")).alias("old_revenue"),
            money_sum("amount").alias("new_revenue"),
            or_default(F.sum(as_of_run_date("lines"))).alias("old_lines"),
            or_default(F.sum("lines")).alias("new_lines"),
        )
    )
    reported_day_revenue = F.sum(expr("IF(period_kind = 'day', old_revenue, 0)")).over(
        Window.partitionBy("run_date")
    )
    flagged = period_totals.withColumn(
        "was_published", is_closing("run_date") | (reported_day_revenue > 0)
    )
    return flagged.filter(
        "was_published AND (late_cuts > 0 OR old_revenue != new_revenue)"
    ).drop("was_published")


def audit_skipped_days(invoice_lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Flag runs in the ledger's date range that were missed, or wrongly skipped or reported due to late invoices."""
    run_dates = (
        ledger.selectExpr(
            "min(run_date) AS first_run",
            "datediff(max(run_date), min(run_date)) AS span",
        )
        .selectExpr("first_run", "explode(sequence(0, span)) AS step")
        .selectExpr("date_add(first_run, step) AS run_date")
    )
    missed_runs = pending_runs(run_dates, ledger).selectExpr(
        "run_date", "NOT already_closed AS was_missed"
    )
    revenue = (
        invoice_lines.filter(all_not_null("ts", "branch_id"))
        .groupBy(date_add(day_of(), 1).alias("run_date"), "branch_id")
        .agg(
            money_sum(when(~is_late(), col("amount"))).alias("known"),
            money_sum("amount").alias("final"),
        )
        .groupBy("run_date")
        .agg(money_sum("known").alias("known"), money_sum("final").alias("final"))
    )
    finding = expr("""
        CASE WHEN was_missed THEN 'missed'
             WHEN day(run_date) = 1 THEN 'ok'
             WHEN final > 0 AND known <= 0 THEN 'wrongly_skipped'
             WHEN known > 0 AND final <= 0 THEN 'wrongly_reported'
             ELSE 'ok' END AS finding
    """)
    joined = run_dates.join(missed_runs, "run_date", "left").join(
        revenue, "run_date", "left"
    )
    return joined.select(
        "run_date",
        or_default("known").alias("known_revenue"),
        or_default("final").alias("final_revenue"),
        finding,
    )
