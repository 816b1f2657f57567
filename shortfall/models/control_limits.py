"""Per-branch control limits for the daily cut rate, computed by iterative sigma clipping."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from shortfall.functions.rates import rate_pct

# Tolerance at the limit, in percentage points, so that floating-point error cannot turn a day into an outlier.
_TOLERANCE = 1e-9


def compute_control_limits(
    daily_totals: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Return the cut rate, the branch's control limits and an outlier flag for each branch and day with revenue.

    A branch has at most one rate per calendar day, so its rates fit in one array. This lets each branch iterate to
    convergence within a single Spark stage instead of requiring one job per iteration.
    """

    def fit_limits(inliers: Column) -> Column:
        def build_state(mean: Column) -> Column:
            margin = (
                sqrt(_array_mean(transform(inliers, lambda rate: (rate - mean) ** 2)))
                * num_stddevs
            )
            return struct(
                inliers.alias("kept"),
                mean.alias("mean"),
                margin.alias("reach"),
                lit(False).alias("settled"),
            )

        return _evaluate_once(_array_mean(inliers), build_state)

    def clip_outliers(state: Column, _: Column) -> Column:
        def next_state(inliers: Column) -> Column:
            converged = size(inliers) == size(state["kept"])
            return when(converged, state.withField("settled", lit(True))).otherwise(
                fit_limits(inliers)
            )

        inliers = F.filter(
            state["kept"],
            lambda rate: F.abs(rate - state["mean"]) <= state["reach"] + _TOLERANCE,
        )
        return when(state["settled"], state).otherwise(
            _evaluate_once(inliers, next_state)
        )

    daily_rate = struct("report_day", rate_pct().alias("rate_pct"))
    branch_rates = (
        daily_totals.filter("revenue > 0")
        .groupBy("branch_id")
        .agg(sort_array(collect_list(daily_rate)).alias("days"))
    )
    # Every iteration except the last removes at least one day, so the number of days bounds the iteration count.
    rates = col("days.rate_pct")
    fitted = branch_rates.withColumn(
        "fit", aggregate(rates, fit_limits(rates), clip_outliers)
    )
    return fitted.selectExpr("branch_id", "inline(days)", "fit").selectExpr(
        "branch_id",
        "report_day",
        "rate_pct",
        "fit.mean AS usual_rate_pct",
        "fit.mean + fit.reach AS upper_limit_pct",
        "NOT array_contains(fit.kept, rate_pct) AS is_outlier",
    )


def _array_mean(values: Column) -> Column:
    return try_divide(aggregate(values, lit(0.0), lambda acc, x: acc + x), size(values))


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once no matter how often `func` references it."""
    return transform(array(value), func)[0]
