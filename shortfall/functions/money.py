"""Exact decimal arithmetic on quantities, prices and amounts. Monetary values are never cast to floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, expr

from shortfall.functions.columns import ColumnOrName, or_default

MONEY = "decimal(18,2)"
QUANTITY = "decimal(24,3)"


def line_value() -> Column:
    """Return the unrounded value of a cut, or null if its quantity or price is null."""
    return expr("qty * unit_price")


def round_money(value: ColumnOrName) -> Column:
    """Round to cents, half away from zero."""
    return F.round(value, 2).cast(MONEY)


def money_sum(value: ColumnOrName) -> Column:
    """Sum amounts exactly and round only the total. Returns 0 if there are no non-null values."""
    return round_money(or_default(F.sum(value)))


def quantity_sum(value: ColumnOrName) -> Column:
    """Sum quantities. Returns 0 if there are no non-null values."""
    return or_default(F.sum(value)).cast(QUANTITY)


def round_units(quantity: ColumnOrName) -> Column:
    """Round to whole units for display, half to even. Null becomes 0."""
    return bround(or_default(quantity), 0).cast("bigint")
