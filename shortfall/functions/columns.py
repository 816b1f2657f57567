"""Small helpers for writing column expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def all_not_null(*column_names: str) -> Column:
    """Return true where all columns are non-null. Unlike `dropna`, this predicate is pushed down to the file scan."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in column_names))


def or_default(value: ColumnOrName, default: object = 0) -> Column:
    """Replace nulls with `default`."""
    return coalesce(value, lit(default))
