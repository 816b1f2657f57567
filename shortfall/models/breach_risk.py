"""Predict, for each day of a month, the probability that a branch closes the month above the target."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date

from shortfall.defaults import TARGET_PCT
from shortfall.functions.columns import or_default
from shortfall.functions.dates import month_start
from shortfall.functions.money import round_money
from shortfall.functions.rates import breaches_target
from shortfall.models.classifier import fit_probability_column
from shortfall.operators.indicator import aggregate_exact_totals, union_movements
from shortfall.periods import Period
from shortfall.sources.storage import checkpoint

# The `progress` interaction terms shift weight from the branch's history to month-to-date figures over the month.
_FEATURES = (
    "month_gap",
    "month_gap * progress",
    "tanh(3 * month_gap) * progress",
    "past_gap * (1 - progress)",
    "without_revenue",
)
# Synthetic examples for the cold-start prior: a month that runs well above the target closes above it.
_PRIOR_SQL = """
    SELECT month_gap, progress, 0 AS past_gap, 0 AS without_revenue, month_gap > 0 AS closed_above
    FROM VALUES (2.3, 0.1), (2.3, 0.5), (0.7, 0.9), (-2.3, 0.1), (-2.3, 0.5), (-0.7, 0.9) AS days(month_gap, progress)
"""


def predict_breach_risk(
    cuts: DataFrame,
    invoice_lines: DataFrame,
    month: Period,
    target: Decimal = TARGET_PCT,
) -> DataFrame:
    """Return the predicted `risk` and actual outcome `closed_above` for each active branch and day of `month`.

    To avoid leakage, the model is trained on earlier months only and each day's features use no later data.
    """
    movements = union_movements(cuts, invoice_lines).filter(
        f"ts < TIMESTAMP_NTZ '{month.end}'"
    )
    features_df = checkpoint(
        _build_daily_features(
            aggregate_exact_totals(movements, "branch_id", "report_day"), target
        )
    )
    in_month = col("report_day") >= month.first_day
    risk = fit_probability_column(
        features_df.filter(~in_month), _FEATURES, "closed_above", _PRIOR_SQL
    )
    return features_df.filter(in_month).select(
        "branch_id", "report_day", "closed_above", risk.alias("risk")
    )


def _build_daily_features(daily_totals: DataFrame, target: Decimal) -> DataFrame:
    month_window = Window.partitionBy("branch_id", "month_number")
    windows = {
        "final": month_window,
        "month": month_window.orderBy("report_day"),
        "past": Window.partitionBy("branch_id")
        .orderBy("month_number")
        .rangeBetween(Window.unboundedPreceding, -1),
    }
    window_sums = {
        f"{prefix}_{metric}": round_money(or_default(F.sum(metric).over(window)))
        for prefix, window in windows.items()
        for metric in ("cut_value", "revenue")
    }

    def build_gap_expr(prefix: str) -> str:
        """Return SQL for ln(rate / target), with the ratio clamped to [0.1, 10]."""
        ratio = f"double({prefix}_cut_value) * 100 / {prefix}_revenue / greatest({float(target)!r}D, 1e-9)"
        return f"IF({prefix}_revenue > 0, ln(least(greatest({ratio}, 0.1), 10)), 0) AS {prefix}_gap"

    windowed_df = daily_totals.withColumn(
        "month_number", unix_date(month_start("report_day"))
    ).withColumns(window_sums)
    return windowed_df.withColumn(
        "closed_above", breaches_target("final_cut_value", "final_revenue", target)
    ).selectExpr(
        "branch_id",
        "report_day",
        "closed_above",
        build_gap_expr("month"),
        build_gap_expr("past"),
        "day(report_day) / day(last_day(report_day)) AS progress",
        "int(month_revenue <= 0 AND past_revenue <= 0) AS without_revenue",
    )
