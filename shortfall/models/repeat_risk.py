"""Probability that a product will be cut again at a branch within a week."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, explode, expr, lit, sequence

from shortfall.functions.columns import all_not_null
from shortfall.functions.dates import day_of
from shortfall.models.classifier import fit_probability_column
from shortfall.operators.stock import BRANCH_PRODUCT_KEY, STOCK_KEY
from shortfall.sources.storage import checkpoint

_FEATURES = (
    "ln(days_since_cut)",
    "log1p(days_in_week)",
    "log1p(days_in_four_weeks)",
    "ln(days_ever)",
    "log1p(product_days_in_week)",
    "ln(product_days_ever)",
)
# Pseudo-observations used as a prior: a product cut on most days is cut again, and one cut once long ago is not.
_PRIOR_SQL = """
    VALUES (1, 5, 20, 30, 5, 30, true), (30, 0, 0, 1, 0, 1, false) AS pairs(
        days_since_cut, days_in_week, days_in_four_weeks, days_ever, product_days_in_week, product_days_ever, cut_again
    )
"""


def predict_repeat_risk(
    cuts: DataFrame, week_start: date, training_weeks: int = 3
) -> DataFrame:
    """Return the predicted `risk` and the observed `cut_again` label for the week starting on `week_start`.

    Every branch-product pair cut before that date is scored. The model is trained on equivalent snapshots taken at the
    start of each of the preceding `training_weeks` weeks.
    """
    snapshots = checkpoint(_build_weekly_snapshots(cuts, week_start, training_weeks))
    risk = fit_probability_column(
        snapshots.filter("weeks_back > 0"), _FEATURES, "cut_again", _PRIOR_SQL
    )
    return snapshots.filter("weeks_back = 0").select(
        *BRANCH_PRODUCT_KEY, "cut_again", risk.alias("risk")
    )


def _build_weekly_snapshots(
    cuts: DataFrame, week_start: date, training_weeks: int
) -> DataFrame:
    """Build point-in-time features, based on days with cuts, and the label for each branch-product pair and week."""
    cut_days = (
        cuts.filter(all_not_null(*STOCK_KEY))
        .filter(f"ts < TIMESTAMP_NTZ '{week_start + timedelta(weeks=1)}'")
        .select(*STOCK_KEY, datediff(lit(week_start), day_of()).alias("days_ago"))
        .distinct()
    )
    # Deduplication leaves at most one row per product, branch and day, which bounds skew. A single shuffle by product
    # can therefore serve both the aggregation and the window below.
    snapshot_days = (
        cut_days.repartition("product_id")
        .withColumn("weeks_back", explode(sequence(lit(0), lit(training_weeks))))
        .withColumn("age", expr("days_ago - 7 * weeks_back"))
    )
    pair_features = snapshot_days.groupBy("weeks_back", *STOCK_KEY).agg(
        expr("bool_or(age BETWEEN -6 AND 0) AS cut_again"),
        expr("min(age) FILTER (WHERE age > 0) AS days_since_cut"),
        expr("count_if(age BETWEEN 1 AND 7) AS days_in_week"),
        expr("count_if(age BETWEEN 1 AND 28) AS days_in_four_weeks"),
        expr("count_if(age > 0) AS days_ever"),
    )
    product_window = Window.partitionBy("product_id", "weeks_back")
    product_features = {
        f"product_{name}": F.sum(name).over(product_window)
        for name in ("days_in_week", "days_ever")
    }
    return pair_features.filter("days_ever > 0").withColumns(product_features)
