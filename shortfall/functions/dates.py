"""Date and time expressions on wall-clock timestamps.

Business timestamps have no time zone and are never converted to instants here, so the session time zone and its
daylight-saving transitions cannot shift a row to a different day.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    date_sub,
    dayofmonth,
    expr,
    to_date,
    trunc,
    when,
)

from shortfall.defaults import DUE_HOUR
from shortfall.functions.columns import ColumnOrName, as_column


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. A date is interpreted as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def day_of(ts: ColumnOrName = "ts") -> Column:
    return to_date(ts)


def month_start(ts: ColumnOrName = "ts") -> Column:
    """Truncate to the first day of the month. Group by this, then format the few aggregated rows with `month_key`."""
    return trunc(ts, "month")


def month_key(day: ColumnOrName) -> Column:
    """Format a date as a month key, e.g. '2024-03'."""
    return date_format(day, "yyyy-MM")


def due_at(run_date: ColumnOrName) -> Column:
    """Return the timestamp at which the run for `run_date` becomes due."""
    return as_column(run_date).cast("timestamp_ntz") + expr(
        f"INTERVAL {DUE_HOUR} HOURS"
    )


def report_cutoff(ts: ColumnOrName = "ts") -> Column:
    """Return the cutoff of the report covering `ts`, which is the next day's due time."""
    return due_at(date_add(day_of(ts), 1))


def first_visible_run_date() -> Column:
    """Return the first run date that becomes due after the row's `loaded_at`."""
    return date_add(day_of(expr(f"loaded_at - INTERVAL {DUE_HOUR} HOURS")), 1)


def is_late() -> Column:
    """Return true if the row was loaded at or after its report cutoff, or null if a timestamp is missing."""
    return col("loaded_at") >= report_cutoff()


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole wall-clock seconds from `start` to `end`."""
    return (as_column(end) - as_column(start)).cast("bigint")


def is_closing(run_date: ColumnOrName) -> Column:
    """Return true for a run on the first of the month, which closes the previous month."""
    return dayofmonth(run_date) == 1


def reported_day(run_date: ColumnOrName) -> Column:
    """Return the calendar day before the run, with no adjustment for weekends or holidays."""
    return date_sub(run_date, 1)


def month_first_day(run_date: ColumnOrName) -> Column:
    """Return the first day of the run's reporting month."""
    return month_start(reported_day(run_date))


def month_last_day(run_date: ColumnOrName) -> Column:
    """Return the last day of the closed month for a closing run, otherwise the run date."""
    return when(is_closing(run_date), reported_day(run_date)).otherwise(
        as_column(run_date)
    )


def closing_key(run_date: ColumnOrName) -> Column:
    """Return the key of the month that the run closes, e.g. '2024-02', or null if it is not a closing run."""
    return when(is_closing(run_date), month_key(reported_day(run_date)))
