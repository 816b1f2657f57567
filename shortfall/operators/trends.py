"""Trends in each branch's cut rate over time.

All functions take daily or monthly branch totals rather than raw fact rows. Per-branch window partitions therefore hold
at most one row per calendar day, regardless of the branch's transaction volume.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    lag,
    lead,
    lit,
    rank,
    struct,
    unix_date,
    when,
)

from shortfall.defaults import TARGET_PCT
from shortfall.functions.columns import or_default
from shortfall.functions.dates import (
    is_closing,
    month_first_day,
    month_last_day,
    month_start,
)
from shortfall.functions.money import money_sum, round_money
from shortfall.functions.rates import breaches_target, decimal_rate, rate_pct
from shortfall.operators.indicator import (
    aggregate_rounded_totals,
    with_month_key,
    with_rate,
)
from shortfall.operators.periods import join_periods


def compute_month_totals_by_run(
    exact_daily_totals: DataFrame, run_dates: DataFrame, target: Decimal = TARGET_PCT
) -> DataFrame:
    """Compute each branch's totals and rate for the month reported on each `run_date`."""
    run_periods = run_dates.withColumns(
        {
            "first_day": month_first_day("run_date"),
            "last_day": month_last_day("run_date"),
        }
    )
    period_days = join_periods(exact_daily_totals, run_periods)
    totals = aggregate_rounded_totals(
        period_days, "run_date", "branch_id", is_closing("run_date").alias("is_closing")
    )
    return with_rate(totals, target)


def compute_month_to_date(exact_daily_totals: DataFrame) -> DataFrame:
    """Compute rounded month-to-date totals for each branch and day in the input."""
    return exact_daily_totals.select(
        "branch_id", "report_day", *_rounded_window_sums(_month_to_date_window())
    )


def detect_target_alerts(
    exact_daily_totals: DataFrame, target: Decimal = TARGET_PCT
) -> DataFrame:
    """Return the days when a branch's month-to-date rate went above the target ('raised') or recovered ('cleared')."""
    return (
        compute_month_to_date(exact_daily_totals)
        .withColumn("is_above", breaches_target(target=target))
        .withColumn(
            "was_above", lag("is_above", 1, False).over(_month_to_date_window())
        )
        .filter("is_above != was_above")
        .selectExpr(
            "branch_id",
            "report_day",
            "IF(is_above, 'raised', 'cleared') AS alert",
            "cut_value",
            "revenue",
        )
    )


def compute_rolling_rates(
    exact_daily_totals: DataFrame,
    spans: Sequence[int] = (7, 28),
    target: Decimal = TARGET_PCT,
) -> DataFrame:
    """Compute trailing rates for each branch and active day, one per window length in `spans` (in calendar days)."""
    branch_window = Window.partitionBy("branch_id").orderBy("day_number")
    span_structs = [
        struct(
            lit(n).alias("span_days"),
            *_rounded_window_sums(branch_window.rangeBetween(1 - n, 0))
        )
        for n in spans
    ]
    rolling_totals = exact_daily_totals.withColumn(
        "day_number", unix_date("report_day")
    ).withColumn("spans", array(*span_structs))
    return with_rate(
        rolling_totals.select("branch_id", "report_day", inline("spans")), target
    )


def above_target_streaks(
    daily_totals: DataFrame, target: Decimal = TARGET_PCT
) -> DataFrame:
    """Find streaks of trading days above the target. Days without positive revenue neither extend nor break a streak."""
    branch_window = Window.partitionBy("branch_id").orderBy("report_day")
    trading_days = daily_totals.filter("revenue > 0").withColumn(
        "is_above", breaches_target(target=target)
    )
    days_with_streak_key = trading_days.withColumns(
        {
            "good_days_before": count_if(~col("is_above")).over(branch_window),
            "is_latest": lead("report_day").over(branch_window).isNull(),
        }
    )
    streaks = days_with_streak_key.filter("is_above").groupBy(
        "branch_id", "good_days_before"
    )
    return streaks.agg(
        F.min("report_day").alias("first_day"),
        F.max("report_day").alias("last_day"),
        count("*").cast("int").alias("day_count"),
        money_sum("cut_value").alias("cut_value"),
        money_sum("revenue").alias("revenue"),
        bool_or("is_latest").alias("is_open"),
    ).drop("good_days_before")


def rank_branches_by_month(monthly_totals: DataFrame) -> DataFrame:
    """Rank branches with positive revenue by ascending monthly rate, adding the prior calendar month's rate and rank."""
    rank_window = Window.partitionBy("month_start").orderBy(F.round(decimal_rate(), 8))
    branch_window = Window.partitionBy("branch_id").orderBy("month_start")
    is_consecutive_month = lag("month_start").over(branch_window) == add_months(
        "month_start", -1
    )
    ranked = monthly_totals.filter("revenue > 0").withColumns(
        {"rate_pct": rate_pct(), "branch_rank": rank().over(rank_window)}
    )
    previous_month_cols = {
        "previous_rate_pct": when(
            is_consecutive_month, lag("rate_pct").over(branch_window)
        ),
        "previous_rank": when(
            is_consecutive_month, lag("branch_rank").over(branch_window)
        ),
    }
    return with_month_key(ranked.withColumns(previous_month_cols))


def _month_to_date_window() -> WindowSpec:
    return Window.partitionBy("branch_id", month_start("report_day")).orderBy(
        "report_day"
    )


def _rounded_window_sums(window: WindowSpec) -> list[Column]:
    return [
        round_money(or_default(F.sum(name).over(window))).alias(name)
        for name in ("cut_value", "revenue")
    ]
