"""Reporting periods, defined as ranges of whole calendar days."""

from calendar import monthrange
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import groupby

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """A date range from `first_day` to `last_day`, both inclusive."""

    first_day: date
    last_day: date

    @property
    def end(self) -> date:
        """The day after `last_day`, used as an exclusive timestamp bound so that 23:59:59.5 is still included."""
        return self.last_day + ONE_DAY

    @property
    def day_count(self) -> int:
        return max((self.end - self.first_day).days, 0)

    def whole_months(self) -> "Period":
        """Return the period expanded to full calendar months."""
        days_in_month = monthrange(self.last_day.year, self.last_day.month)[1]
        return Period(
            self.first_day.replace(day=1), self.last_day.replace(day=days_in_month)
        )

    def days(self) -> list[date]:
        return [self.first_day + ONE_DAY * offset for offset in range(self.day_count)]

    def month_keys(self) -> list[str]:
        """Return the sorted keys of the months that overlap the period, e.g. '2024-03'."""
        return sorted({day.isoformat()[:7] for day in self.days()})


def day_period(run_date: date) -> Period:
    """Return the daily reporting period: the calendar day before `run_date`."""
    return Period(run_date - ONE_DAY, run_date - ONE_DAY)


def month_period(run_date: date) -> Period:
    """Return the monthly reporting period: month to date including `run_date`, or the full previous month on the 1st."""
    yesterday = run_date - ONE_DAY
    return Period(
        yesterday.replace(day=1), yesterday if run_date.day == 1 else run_date
    )


def group_by_reported_month(run_dates: Iterable[date]) -> list[list[date]]:
    """Sort the run dates and group them by reporting month."""
    return [
        list(dates)
        for _, dates in groupby(
            sorted(run_dates), lambda run_date: month_period(run_date).first_day
        )
    ]


def merge_periods(periods: Iterable[Period]) -> list[Period]:
    """Merge overlapping or adjacent periods and return them in chronological order."""
    merged: list[Period] = []
    for period in sorted(periods, key=lambda period: period.first_day):
        if merged and period.first_day <= merged[-1].end:
            previous = merged.pop()
            period = Period(previous.first_day, max(previous.last_day, period.last_day))
        merged.append(period)
    return merged
