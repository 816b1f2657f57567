"""Expressions for the cut rate, as a percentage of revenue, and its comparison with the target.

All functions expect amounts already rounded to cents. The rate is undefined when revenue is zero or null.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import lit, try_divide, when

from shortfall.defaults import TARGET_PCT
from shortfall.functions.columns import ColumnOrName, as_column


def target_literal(target: Decimal) -> Column:
    """Return the target as an exact decimal literal, even if it is passed as a float."""
    return lit(Decimal(str(target)))


def decimal_rate(
    cut_value: ColumnOrName = "cut_value", revenue: ColumnOrName = "revenue"
) -> Column:
    """Return the rate to 16 decimal places, for the caller to round. Multiplying before dividing preserves the scale."""
    return try_divide(as_column(cut_value) * 100, revenue)


def rate_pct(
    cut_value: ColumnOrName = "cut_value", revenue: ColumnOrName = "revenue"
) -> Column:
    """Return the rate as a double. Adding zero normalizes the -0.0 produced by a branch with only returns."""
    return try_divide((as_column(cut_value) * 100).cast("double"), revenue) + 0.0


def target_status(
    cut_value: ColumnOrName = "cut_value",
    revenue: ColumnOrName = "revenue",
    target: Decimal = TARGET_PCT,
) -> Column:
    """Return 'above', 'below', 'on_target' or 'undefined'. Cross-multiplying keeps the comparison exact at any size."""
    revenue = as_column(revenue)
    excess = as_column(cut_value) * 100 - revenue * target_literal(target)
    return status_from_gap(when(revenue > 0, excess).when(revenue < 0, -excess))


def status_from_gap(gap: Column) -> Column:
    """Map a signed deviation from the target to a status. Null maps to 'undefined'."""
    return (
        when(gap > 0, "above")
        .when(gap < 0, "below")
        .when(gap == 0, "on_target")
        .otherwise("undefined")
    )


def breaches_target(
    cut_value: ColumnOrName = "cut_value",
    revenue: ColumnOrName = "revenue",
    target: Decimal = TARGET_PCT,
) -> Column:
    """Return true if revenue is positive and the cut rate exceeds the target."""
    revenue = as_column(revenue)
    return (revenue > 0) & (
        as_column(cut_value) * 100 > revenue * target_literal(target)
    )
