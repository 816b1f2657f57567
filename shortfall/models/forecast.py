"""Forecast of daily cut value per branch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    datediff,
    dayofweek,
    explode,
    expr,
    lit,
)

from shortfall.functions.columns import or_default, all_not_null
from shortfall.functions.dates import day_of
from shortfall.functions.money import line_value, money_sum
from shortfall.operators.periods import period_date_sequence, period_filter
from shortfall.periods import Period
from shortfall.sources.storage import checkpoint


def forecast_cut_values(
    cuts: DataFrame, training: Period, horizon: Period, half_life_days: float = 45.0
) -> DataFrame:
    """Return `forecast_value` and `actual_value` for each day of `horizon` and each branch with cuts in `training`.

    The forecast is the company-wide weekday baseline times the branch's share. Both are medians, which minimise
    absolute error and are robust to holidays and mistyped prices. The share gives more weight to recent days.
    """
    daily_actuals = checkpoint(
        period_filter(cuts, training, horizon)
        .filter(all_not_null("branch_id"))
        .groupBy("branch_id", day_of().alias("report_day"))
        .agg(money_sum(line_value()).alias("actual_value"))
    )
    branches = daily_actuals.filter(
        col("report_day").between(training.first_day, training.last_day)
    ).select("branch_id")

    def build_daily_series(period: Period) -> DataFrame:
        date_spine = branches.distinct().withColumn(
            "report_day", explode(period_date_sequence(period))
        )
        derived_columns = {
            "actual_value": or_default("actual_value"),
            "weekday": dayofweek("report_day"),
        }
        return date_spine.join(
            daily_actuals, ["branch_id", "report_day"], "left"
        ).withColumns(derived_columns)

    history = build_daily_series(training)
    company_totals = history.groupBy("weekday", "report_day").agg(
        F.sum("actual_value").alias("total")
    )
    weekday_baseline = company_totals.groupBy("weekday").agg(
        expr("greatest(median(total), 0) AS usual_total")
    )
    shares = _weighted_median_shares(
        history.join(broadcast(weekday_baseline), "weekday"), training, half_life_days
    )
    return (
        build_daily_series(horizon)
        .join(broadcast(weekday_baseline), "weekday", "left")
        .join(shares, "branch_id", "left")
        .selectExpr(
            "branch_id",
            "report_day",
            "actual_value",
            "greatest(usual_total * share, 0) AS forecast_value",
        )
    )


def _weighted_median_shares(
    history: DataFrame, training: Period, half_life_days: float
) -> DataFrame:
    """Return each branch's weighted median share of the company-wide weekday baseline."""
    recency_weight = F.pow(
        lit(0.5), datediff(lit(training.last_day), "report_day") / half_life_days
    )
    weighted = history.filter("usual_total > 0").withColumns(
        {
            "share": expr("actual_value / usual_total"),
            "weight": col("usual_total") * recency_weight,
        }
    )
    branch_window = Window.partitionBy("branch_id")
    reaches_half_weight = F.sum("weight").over(
        branch_window.orderBy("share", "report_day")
    ) * 2 >= F.sum("weight").over(branch_window)
    upper_half = weighted.withColumn("past_half", reaches_half_weight).filter(
        "past_half"
    )
    return upper_half.groupBy("branch_id").agg(F.min("share").alias("share"))
