"""Brazilian Portuguese text formatting for reports, independent of the system locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_format,
    element_at,
    format_number,
    format_string,
    lit,
    month,
    replace,
    split,
    translate,
    upper,
    when,
    year,
)

from shortfall.functions.columns import ColumnOrName, as_column, or_default
from shortfall.functions.dates import is_closing, reported_day
from shortfall.functions.money import round_money

# Month names as displayed in reports.
MONTH_NAMES = "Janeiro Fevereiro Março Abril Maio Junho Julho Agosto Setembro Outubro Novembro Dezembro"


def percent_text(percent: ColumnOrName) -> Column:
    """Format a percentage, e.g. '0,04%' or '-1234,50%'. Null is rendered as '%'."""
    return concat_ws(
        "",
        translate(F.round(percent, 2).cast("decimal(30,2)").cast("string"), ".", ","),
        lit("%"),
    )


def deviation_text(status: ColumnOrName, gap: ColumnOrName) -> Column:
    """Format a deviation, e.g. '+0,01% ACIMA' or '-0,01% ABAIXO'. An undefined rate is rendered as on target."""
    status = as_column(status)
    formatted_gap = percent_text(F.abs(gap))
    return (
        when(status == "above", format_string("+%s ACIMA", formatted_gap))
        .when(status == "below", format_string("-%s ABAIXO", formatted_gap))
        .otherwise("0% (NA META)")
    )


def currency_text(amount: ColumnOrName) -> Column:
    """Format an amount as currency, e.g. 'R$ 1.234,56' or 'R$ -1,00'. Null is rendered as zero."""
    return concat(
        lit("R$ "),
        translate(format_number(round_money(or_default(amount)), 2), ",.", ".,"),
    )


def upper_case(text: ColumnOrName) -> Column:
    """Convert to Unicode uppercase. Spark's `upper` alone maps i to İ under a Turkish system locale."""
    return upper(replace(text, lit("i"), lit("I")))


def code_name_label(code: ColumnOrName, name: ColumnOrName) -> Column:
    """Format a code and name, e.g. '70 - Ana'. A null part is left empty and the separator is kept."""
    return concat_ws("", as_column(code).cast("string"), lit(" - "), name)


def date_text(day: ColumnOrName, pattern: str = "dd/MM/yyyy") -> Column:
    """Format a date, day first by default."""
    return date_format(day, pattern)


def month_label(day: ColumnOrName, separator: str = "/") -> Column:
    """Format a date as month name and year, e.g. 'Março/2024'."""
    month_name = element_at(split(lit(MONTH_NAMES), " "), month(day))
    return concat_ws(separator, month_name, year(day).cast("string"))


def period_label(run_date: ColumnOrName) -> Column:
    """The heading of a run's month figures: 'Fechamento - Março/2024' or 'Mês Atual - Março/2024'."""
    prefix = when(is_closing(run_date), "Fechamento").otherwise("Mês Atual")
    return concat_ws(" - ", prefix, month_label(reported_day(run_date)))
