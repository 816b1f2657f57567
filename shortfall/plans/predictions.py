"""Forecasting, risk scoring and clustering jobs. Predictions are returned alongside actuals to allow backtesting."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shortfall.defaults import CLOSING_DATE, FIRST_DAY, RISK_WEEK_START, TARGET_PCT
from shortfall.models.breach_risk import predict_breach_risk
from shortfall.models.forecast import forecast_cut_values
from shortfall.models.repeat_risk import predict_repeat_risk
from shortfall.models.segments import cluster_products
from shortfall.models.unusual import detect_anomalous_days
from shortfall.periods import ONE_DAY, Period, month_period
from shortfall.sources.schemas import FACT_TABLES
from shortfall.sources.tables import read_table, read_tables

_CLOSING_MONTH = month_period(CLOSING_DATE)


def branch_cut_forecast(
    spark: SparkSession,
    source: str,
    horizon: Period = _CLOSING_MONTH,
    training_start: date = FIRST_DAY,
) -> DataFrame:
    """Forecast each branch's daily cut value over `horizon`, training on the preceding days from `training_start`."""
    training_period = Period(training_start, horizon.first_day - ONE_DAY)
    return forecast_cut_values(
        read_table(spark, source, "cuts"), training_period, horizon
    )


def month_end_breach_risk(
    spark: SparkSession,
    source: str,
    month: Period = _CLOSING_MONTH,
    target: Decimal = TARGET_PCT,
) -> DataFrame:
    """Predict, for each day of a month, the probability that a branch will close the month above the target."""
    return predict_breach_risk(
        *read_tables(spark, source, *FACT_TABLES), month.whole_months(), target
    )


def repeat_cut_risk(
    spark: SparkSession,
    source: str,
    week_start: date = RISK_WEEK_START,
    training_weeks: int = 3,
) -> DataFrame:
    """Predict the probability that each product will be cut again at a branch in the week starting on `week_start`.

    Training labels come from the preceding `training_weeks` weeks; features are computed over the full history.
    """
    return predict_repeat_risk(
        read_table(spark, source, "cuts"), week_start, training_weeks
    )


def product_cut_segments(
    spark: SparkSession, source: str, segments: int = 5
) -> DataFrame:
    """Cluster products by the frequency, duration and spread of their cuts, from one-off to chronic."""
    return cluster_products(read_table(spark, source, "cuts"), segments)


def unusual_cut_detection(
    spark: SparkSession, source: str, threshold: float = 3.5
) -> DataFrame:
    """Detect days on which the cuts of a branch, product or rep were anomalously high relative to its own baseline."""
    return detect_anomalous_days(
        *read_tables(spark, source, *FACT_TABLES, "order_headers"), threshold
    )
