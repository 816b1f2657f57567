"""Strict parsing of strings into typed values. Malformed input returns null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_replace, when

from shortfall.functions.columns import ColumnOrName, as_column

# The lookbehind ensures each run of inner whitespace is tried only once, so long strings are trimmed in linear time.
_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s+|(?<!\s)\s++\z"
_NUMBER_PATTERN = r"\A[+-]?([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
)


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace, including tabs, line breaks and non-breaking spaces."""
    return regexp_replace(text, _OUTER_WHITESPACE_PATTERN, "")


def parse_amount(text: ColumnOrName) -> Column:
    """Parse plain or scientific notation to six decimal places. Returns null if malformed or of magnitude >= 10^12."""
    text = as_column(text)
    # Check the magnitude as a double first, because a decimal cast would fully expand an exponent like 1e-999999999.
    magnitude = F.abs(text.try_cast("double"))
    amount = when(magnitude < 1e-7, 0).when(
        magnitude <= 1e12, text.try_cast("decimal(18,6)")
    )
    return when(text.rlike(_NUMBER_PATTERN), amount)


def parse_timestamp(text: ColumnOrName) -> Column:
    """A real date and time written exactly like '2024-03-19 14:05:00'; else null."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
