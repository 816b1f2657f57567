"""Filter facts by period and join them to period tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    date_add,
    explode,
    expr,
    lit,
    sequence,
    shiftright,
    stack,
    unix_date,
)

from shortfall.functions.columns import all_not_null
from shortfall.functions.dates import (
    day_of,
    month_first_day,
    month_last_day,
    reported_day,
)
from shortfall.periods import Period, day_period, month_period
from shortfall.sources.schemas import DAY_PARTITION

PERIOD_KINDS = {"day": day_period, "month": month_period}


def period_filter(facts: DataFrame, *periods: Period) -> DataFrame:
    """Keep facts whose `ts` falls in any of the periods, allowing predicate pushdown and day partition pruning."""

    def build_predicate(column: str, sql_type: str) -> str:
        ranges = [
            f"{column} >= {sql_type} '{p.first_day}' AND {column} < {sql_type} '{p.end}'"
            for p in periods
        ]
        return " OR ".join(ranges) or "false"

    if DAY_PARTITION in facts.columns:
        facts = facts.filter(build_predicate(DAY_PARTITION, "DATE"))
    return facts.filter(build_predicate("ts", "TIMESTAMP_NTZ"))


def filter_to_period_span(
    periods: DataFrame, *fact_tables: DataFrame
) -> list[DataFrame]:
    """Filter each fact table to the range from the earliest `first_day` to the latest `last_day` of the periods."""
    first_day, last_day = periods.agg(F.min("first_day"), F.max("last_day")).first()
    if last_day == date.max:
        return [df.filter(f"ts >= TIMESTAMP_NTZ '{first_day}'") for df in fact_tables]
    return [
        period_filter(df, *([Period(first_day, last_day)] if first_day else []))
        for df in fact_tables
    ]


def join_periods(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Join each row to every period where `report_day` is between `first_day` and `last_day`, inclusive.

    Periods are exploded into the 16-day bins they overlap. This turns the range join into an equi-join, so each row
    is compared only with the periods in its bin.
    """

    def bin_id(date_col: str) -> Column:
        return shiftright(unix_date(date_col), 4)

    binned_periods = periods.filter("first_day <= last_day").withColumn(
        "_block", explode(sequence(bin_id("first_day"), bin_id("last_day")))
    )
    candidates = df.withColumn("_block", bin_id("report_day")).join(
        binned_periods, "_block"
    )
    return candidates.filter("report_day BETWEEN first_day AND last_day").drop("_block")


def expand_to_whole_days(periods: DataFrame) -> DataFrame:
    """Expand periods to whole days (`first_day`, `last_day`), dropping those with inverted or null bounds."""
    bounds = [day_of("start_ts").alias("first_day"), day_of("end_ts").alias("last_day")]
    return periods.filter("start_ts <= end_ts").select("period_id", *bounds)


def period_date_sequence(period: Period) -> Column:
    """Return an array column of all dates in the period."""
    if period.day_count == 0:
        return array().cast("array<date>")
    return expr(
        f"transform(sequence(0, {period.day_count - 1}), n -> date_add(DATE '{period.first_day}', n))"
    )


def run_dates_between(
    spark: SparkSession, start_date: date, end_date: date
) -> DataFrame:
    """Return one `run_date` row per date from `start_date` to `end_date`, inclusive."""
    return spark.range(1, numPartitions=1).select(
        explode(period_date_sequence(Period(start_date, end_date))).alias("run_date")
    )


def run_dates_from_facts(facts: DataFrame) -> DataFrame:
    """Return one `run_date` row for the day after each distinct fact date."""
    return (
        facts.filter(all_not_null("ts"))
        .select(date_add(day_of(), 1).alias("run_date"))
        .distinct()
    )


def derive_run_periods(run_dates: DataFrame) -> DataFrame:
    """Return the `period_kind`, `first_day` and `last_day` of the day and month periods for each `run_date`."""
    day_row = [lit("day"), reported_day("run_date"), reported_day("run_date")]
    month_row = [lit("month"), month_first_day("run_date"), month_last_day("run_date")]
    return run_dates.select(
        "run_date",
        stack(lit(2), *day_row, *month_row).alias(
            "period_kind", "first_day", "last_day"
        ),
    )


def create_run_periods(
    spark: SparkSession,
    run_dates: Sequence[date],
    kinds: Sequence[str] = ("day", "month"),
) -> DataFrame:
    """Create a table of each run's reporting periods. At two rows per date, it is always small enough to broadcast."""
    if not run_dates:
        raise ValueError("at least one run date is needed")
    periods = [
        (run_date, kind, PERIOD_KINDS[kind](run_date))
        for run_date in sorted(set(run_dates))
        for kind in kinds
    ]
    values = ", ".join(
        f"(DATE '{d}', '{kind}', DATE '{p.first_day}', DATE '{p.last_day}')"
        for d, kind, p in periods
    )
    return spark.sql(
        f"VALUES {values} AS periods(run_date, period_kind, first_day, last_day)"
    )
