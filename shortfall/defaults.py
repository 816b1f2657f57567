"""Default business settings for jobs. Callers can override them."""

from datetime import date, datetime
from decimal import Decimal

# Maximum acceptable cut value, as a percentage of revenue.
TARGET_PCT = Decimal("0.03")
# Number of entries in a ranking.
TOP_N = 5
# Type of available stock shown in reports.
STOCK_MODE = "V"
# Hour at which a run becomes due. Previous-day rows that arrive at or after this hour are late.
DUE_HOUR = 8
# Prefix for run titles and export names.
TITLE_PREFIX = "Cut Report"

# Jobs never read the system clock, so every run is reproducible. These dates are used when none is given.
RUN_DATE = date(2024, 3, 20)
RUN_AT = datetime(2024, 3, 20, DUE_HOUR)
CLOSING_DATE = date(2024, 4, 1)
CLOSING_AT = datetime(2024, 4, 1, DUE_HOUR)
EXPORT_DATE = date(2024, 3, 1)
FIRST_DAY = date(2023, 11, 1)
LAST_DAY = date(2024, 4, 4)
FIRST_RUN_DATE = date(2023, 11, 2)
LAST_RUN_DATE = date(2024, 4, 5)
CALENDAR_END = date(2024, 4, 7)
RISK_WEEK_START = date(2024, 3, 25)
