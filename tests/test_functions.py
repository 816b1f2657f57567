from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shortfall.functions import dates, money, parsing, rates, text
from shortfall.operators.periods import run_dates_between
from shortfall.periods import Period, day_period, month_period
from tests.support import rows

MONEY_STRATEGY = st.decimals(Decimal("-1e15"), Decimal("1e15"), places=2)


def assert_function_results(spark, function, input_type: str, expected: dict) -> None:
    input_df = spark.createDataFrame([(value,) for value in expected], "value string")
    results = rows(input_df.select(function(col("value").cast(input_type))))
    assert {value: result for value, (result,) in zip(expected, results)} == expected


def test_money_rounds_half_away_from_zero(spark):
    expected = {"1.005": "1.01", "-1.005": "-1.01", "0.124999": "0.12", None: None}
    assert_function_results(spark, money.round_money, "decimal(18,6)", expected)


def test_units_round_half_to_even(spark):
    assert_function_results(
        spark,
        money.round_units,
        "decimal(14,3)",
        {"2.5": 2, "3.5": 4, "-2.5": -2, "2.501": 3, None: 0},
    )


def test_percent_text(spark):
    expected = {
        "0.035": "0,04%",
        "-1234.5": "-1234,50%",
        "0": "0,00%",
        "-0.001": "0,00%",
        None: "%",
    }
    assert_function_results(spark, text.percent_text, "decimal(18,6)", expected)


def test_currency_text(spark):
    expected = {
        "1234.565": "R$ 1.234,57",
        "-1": "R$ -1,00",
        "9999999999999999.99": "R$ 9.999.999.999.999.999,99",
    }
    assert_function_results(
        spark,
        text.currency_text,
        "decimal(24,6)",
        {**expected, "-0.004": "R$ 0,00", None: "R$ 0,00"},
    )


def test_upper_case_is_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        assert_function_results(
            spark,
            text.upper_case,
            "string",
            {"joão lima": "JOÃO LIMA", "weiß": "WEISS", None: None},
        )
    finally:
        locale_class.setDefault(original_locale)


def test_period_label_uses_closed_month_on_first_of_month(spark):
    expected = {
        "2024-03-20": "Mês Atual - Março/2024",
        "2024-01-01": "Fechamento - Dezembro/2023",
    }
    assert_function_results(spark, text.period_label, "date", expected)


def test_parse_amount(spark):
    valid = {
        "+.5": "0.500000",
        "5.": "5.000000",
        "-1.2E+3": "-1200.000000",
        "0.0000005": "0.000001",
    }
    extreme = {
        "999999999999.999999": "999999999999.999999",
        "0e999": "0.000000",
        "1e-99999999999": "0.000000",
    }
    invalid = dict.fromkeys(
        [*"1e12 1e99999999999 12,50 NaN Infinity 1d 0x10 ١٢ .".split(), "1\n", "", None]
    )
    assert_function_results(
        spark, parsing.parse_amount, "string", valid | extreme | invalid
    )


def test_parse_timestamp(spark):
    valid = {value: value for value in ["2024-02-29 23:59:59", "2024-03-10 02:30:00"]}
    out_of_range = [
        "2023-02-29 10:00:00",
        "2024-03-19 24:00:00",
        "2024-03-19 10:00:60",
        "0000-01-01 00:00:00",
    ]
    malformed = [
        "2024-3-19 14:05:00",
        "2024-03-19T14:05:00",
        "2024-03-19 14:05:00.5",
        "2024-03-19",
        None,
    ]
    assert_function_results(
        spark,
        parsing.parse_timestamp,
        "string",
        valid | dict.fromkeys(out_of_range + malformed),
    )


def test_trimmed_strips_only_leading_and_trailing_unicode_whitespace(spark):
    assert_function_results(
        spark,
        parsing.trimmed,
        "string",
        {"\t a  b\r\n": "a  b", "\u00a0x\u3000": "x", " \n": "", None: None},
    )


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
)
@given(st.lists(st.tuples(MONEY_STRATEGY, MONEY_STRATEGY), min_size=60, max_size=60))
def test_status_and_rate_text_match_exact_fractions(spark, pairs):
    max_amount = Decimal("1e15")
    pairs += [
        (max_amount * Decimal("0.0003"), max_amount + Decimal(cents) / 100)
        for cents in (-1, 0, 1)
    ]
    metrics_df = spark.createDataFrame(
        pairs, "cut_value decimal(18,2), revenue decimal(18,2)"
    )
    results = metrics_df.select(
        rates.target_status(), text.percent_text(rates.decimal_rate())
    ).collect()
    for (cut_value, revenue), (status, rate_text) in zip(pairs, results):
        if revenue == 0:
            assert (status, rate_text) == ("undefined", "%")
            continue
        deviation = 100 * Fraction(cut_value) / Fraction(revenue) - Fraction(3, 100)
        assert status == (
            "above" if deviation > 0 else "below" if deviation < 0 else "on_target"
        )
        expected_rate = (100 * cut_value / revenue).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        assert Decimal(rate_text[:-1].replace(",", ".")) == expected_rate


def test_day_and_month_periods_for_run_date():
    assert day_period(date(2024, 3, 1)) == Period(date(2024, 2, 29), date(2024, 2, 29))
    assert month_period(date(2024, 3, 1)) == Period(date(2024, 2, 1), date(2024, 2, 29))
    assert month_period(date(2024, 1, 1)) == Period(
        date(2023, 12, 1), date(2023, 12, 31)
    )
    assert month_period(date(2024, 3, 2)) == Period(date(2024, 3, 1), date(2024, 3, 2))
    assert Period(date(2023, 12, 31), date(2024, 2, 1)).month_keys() == [
        "2023-12",
        "2024-01",
        "2024-02",
    ]


def test_period_columns_match_python_periods(spark):
    calendar_df = run_dates_between(spark, date(2023, 1, 1), date(2025, 1, 1))
    period_columns = [
        func("run_date")
        for func in (dates.month_first_day, dates.month_last_day, dates.closing_key)
    ]
    for run_date, first_day, last_day, closing_key in calendar_df.select(
        "run_date", *period_columns
    ).collect():
        assert Period(first_day, last_day) == month_period(run_date)
        assert closing_key == (f"{first_day:%Y-%m}" if run_date.day == 1 else None)
