"""Test report values and row order against manually calculated results."""

from collections import Counter
from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col

from shortfall.operators.bundle import compute_run_product_totals
from shortfall.operators.display import REPORT_BLOCK_KEY
from shortfall.operators.stock import BRANCH_PRODUCT_KEY
from shortfall.operators.summary import CUT_METRICS
from shortfall.plans import reports, steps
from shortfall.sources.tables import read_table
from tests.support import make_cut, rows, write_source_tables

RUN_DATE = date(2024, 3, 15)


def test_day_indicator(spark, small):
    # Branch 1's unrounded rate is above target, while TOTAL (0.03035%) is on target after rounding.
    assert rows(reports.cut_indicator_day(spark, small, RUN_DATE)) == [
        ("1", "300.40", "0,03%", "0,03%", "+0,00% ACIMA", "1000000.00", 0),
        ("10", "310.00", "%", "0,03%", "0% (NA META)", "0.00", 0),
        ("2", "300.00", "0,03%", "0,03%", "0% (NA META)", "1000000.00", 0),
        ("3", "0.00", "0,00%", "0,03%", "-0,03% ABAIXO", "1000000.00", 0),
        ("TOTAL", "910.40", "0,03%", "0,03%", "0% (NA META)", "3000000.00", 1),
    ]


def test_month_to_date_includes_run_date(spark, small):
    result = rows(
        reports.cut_indicator_month(spark, small, RUN_DATE),
        "branch_id",
        "cut_value",
        "deviation_text",
    )
    assert (result[0], result[-1]) == (
        ("1", "800.40", "+0,05% ACIMA"),
        ("TOTAL", "1410.40", "+0,02% ACIMA"),
    )


def test_run_on_first_of_month_reports_previous_month(spark, small):
    result = reports.cut_indicator_month(spark, small, date(2024, 3, 1))
    assert rows(result, "branch_id", "rate_text") == [
        ("1", "2000,00%"),
        ("TOTAL", "2000,00%"),
    ]


def test_day_without_activity_returns_only_empty_total_row(spark, small):
    result = reports.cut_indicator_day(spark, small, date(2024, 3, 14))
    assert rows(result) == [("TOTAL", None, "%", "%", "0% (NA META)", None, 1)]


def test_target_is_configurable(spark, small):
    result = reports.cut_indicator_day(spark, small, RUN_DATE, Decimal("0.5"))
    assert rows(result, "target_text", "deviation_text")[0] == (
        "0,50%",
        "-0,47% ABAIXO",
    )


def test_day_summary_rounds_after_aggregation(spark, small):
    stock = ("10.000", "2.000", "1.000")
    assert rows(reports.product_summary_day(spark, small, RUN_DATE)) == [
        ("10", 1, "alpha", "2.500", "310.00", 1, None, *stock),
        ("1", 2, "beta", "2.000", "200.00", 1, None, *stock),
        ("2", 3, None, "2.500", "150.00", 1, None, *stock),
        ("1", 1, "alpha", "2.000", "0.25", 1, "7.000", *stock),
    ]


def test_detail_rounds_each_line(spark, small):
    assert rows(reports.order_detail(spark, small, RUN_DATE)) == [
        ("15/03/2024", "1", 105, None, " - ", " - ", 1, "alpha", "1.000", "500.00"),
        ("14/03/2024", "1", 101, "L", "8 - ", "80 - ", 2, "beta", "2.000", "200.00"),
        (
            "14/03/2024",
            "1",
            100,
            "F",
            "7 - JOÃO",
            "70 - Ana",
            1,
            "alpha",
            "1.000",
            "0.13",
        ),
        ("14/03/2024", "10", 100, None, " - ", " - ", 1, "alpha", "2.500", "310.00"),
        ("14/03/2024", "2", 102, "F", " - ", " - ", 3, None, "2.500", "150.00"),
        (
            "14/03/2024",
            "1",
            100,
            "F",
            "7 - JOÃO",
            "70 - Ana",
            1,
            "alpha",
            "1.000",
            "0.13",
        ),
    ]


def test_detail_sorts_null_values_first_and_null_descriptions_last(spark, tmp_path):
    source = write_source_tables(
        tmp_path,
        cuts=[
            make_cut(product=product, price=price)
            for product, price in enumerate([1, 1, 1, "1.001", None], start=1)
        ],
        products=[(1, None), (2, "a"), (3, "Z"), (4, "z"), (5, "z")],
        stock=[("1", product, 1, 1, 1) for product in range(1, 6)],
    )
    assert [
        row.product_id for row in reports.order_detail(spark, source).collect()
    ] == [5, 4, 3, 2, 1]
    assert [
        row.product_id for row in reports.product_summary_day(spark, source).collect()
    ] == [3, 2, 4, 1, 5]


def test_ranking_breaks_ties_by_product_and_counts_every_stock_row(spark, tmp_path):
    source = write_source_tables(
        tmp_path,
        cuts=[make_cut(product=product, price=6) for product in range(1, 8)],
        products=[(product, "same") for product in range(1, 8)],
        stock=[("1", product, 1, 1, 1) for product in [*range(1, 8), 7]],
    )
    expected_ranking = [(1, 7, 2, "12.00"), (2, 1, 1, "6.00"), (3, 2, 1, "6.00")]
    top_three = reports.top_products(spark, source, n=3)
    result = rows(
        top_three, "period_kind", "top_rank", "product_id", "order_count", "cut_value"
    )
    assert result == [
        (kind, *entry) for kind in ("day", "month") for entry in expected_ranking
    ]


def test_indicator_display(spark, small):
    result = rows(reports.indicator_display(spark, small, RUN_DATE))
    formatted_values = ("R$ 300,40", "0,03%", "+0,00% ACIMA", "R$ 1.000.000,00")
    assert result[0] == ("Ontem", 1, "1", "Centro", *formatted_values, True, False)
    assert [line[3] for line in result] == ["Centro", "10", "2", "3", "TOTAL"] * 2
    assert result[-1][:2] == ("Mês Atual - Março/2024", 5)


def test_top_products_display(spark, small):
    assert rows(reports.top_products_display(spark, small, RUN_DATE))[:4] == [
        ("Top 5 por Filial - Ontem", 1, "1", "Centro", 2, "beta", 2, 1, "R$ 200,00"),
        ("Top 5 por Filial - Ontem", 2, "1", "Centro", 1, "alpha", 2, 1, "R$ 0,25"),
        ("Top 5 por Filial - Ontem", 3, "10", "10", 1, "alpha", 2, 1, "R$ 310,00"),
        (
            "Top 5 por Filial - Março/2024",
            1,
            "1",
            "Centro",
            1,
            "alpha",
            3,
            2,
            "R$ 500,25",
        ),
    ]


def test_batched_product_totals_match_individual_runs(spark, awkward):
    cuts = read_table(spark, awkward, "cuts")
    run_dates = [date(2024, 3, day) for day in (1, 2, 15, 20)]
    columns = [*REPORT_BLOCK_KEY, *BRANCH_PRODUCT_KEY, *CUT_METRICS]
    expected = [
        row
        for run_date in run_dates
        for row in rows(compute_run_product_totals(cuts, [run_date]), *columns)
    ]
    assert Counter(
        rows(compute_run_product_totals(cuts, run_dates), *columns)
    ) == Counter(expected)


def test_stock_rule_and_mode_are_configurable(spark, small):
    result = reports.available_stock_rule(
        spark, small, col("on_hand_qty") - col("indemnity_qty") / 2, "T"
    )
    assert rows(result.filter("gap_qty IS NOT NULL")) == [
        ("1", 1, "9.500", "9.000", "0.500")
    ]


def test_indicator_and_ranking_histories_are_sorted(spark, awkward):
    indicator_rows = rows(
        steps.indicator_order(spark, awkward), "report_day", "row_order", "branch_id"
    )
    ranking_rows = rows(steps.ranking_order(spark, awkward), "branch_id", "top_rank")
    assert indicator_rows == sorted(indicator_rows) and ranking_rows == sorted(
        ranking_rows
    )
