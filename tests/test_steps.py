"""Test individual steps and dry runs against hand-calculated results for five cuts and five invoice lines."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from shortfall.jobs import discover_jobs
from tests.support import (
    DEFAULT_TIMESTAMP,
    make_cut,
    make_invoice,
    rows,
    write_source_tables,
)

FEB, MAR = "2024-02-29", "2024-03-14"
# Branch, product, order and timestamp of each cut.
PRIOR_MONTH_CUT = ("1", 1, 100, f"{FEB} 18:00:00")
SMALL_CUT = ("1", 1, 100, f"{MAR} 00:00:00")
LARGE_CUT = ("1", 2, 101, f"{MAR} 23:59:59.500000")
UNPRICED_CUT = ("2", 1, None, f"{MAR} 09:00:00")
UNDATED_CUT = (None, 9, 102, None)
CUTS = [
    (*PRIOR_MONTH_CUT, "2.000", "10.000000", PRIOR_MONTH_CUT[3]),
    (*SMALL_CUT, "1.000", "0.125000", SMALL_CUT[3]),
    (*LARGE_CUT, "3.000", "100.125000", LARGE_CUT[3]),
    (*UNPRICED_CUT, "2.500", None, UNPRICED_CUT[3]),
    (*UNDATED_CUT, None, "7.000000", DEFAULT_TIMESTAMP),
]
INVOICES = [
    make_invoice("1", f"{FEB} 12:00:00", "50.000000"),
    make_invoice("3", f"{FEB} 12:00:00", "-50.000000"),
    make_invoice("1", f"{MAR} 12:00:00", "1000000.000000"),
    make_invoice("3", f"{MAR} 12:00:00", "10000.005000"),
    make_invoice(None, "2024-03-15 12:00:00", "99.000000"),
]
TABLES = {
    "cuts": [make_cut(*record) for record in CUTS],
    "invoice_lines": INVOICES,
    "products": [(1, "alpha"), (2, "beta")],
    "stock": [
        ("1", 1, 10, 2, 1),
        ("1", 2, 5, 0, 0),
        ("1", 2, 6, None, 0),
        ("3", 9, 1, 1, 1),
    ],
    "availability": [("1", 1, "V", 7), ("1", 2, "T", 9)],
    "order_headers": [(100, "1", "F", 7, 70), (101, "2", "L", 8, 80)],
    "branch_labels": [("1", "Centro"), ("2", None)],
    "revenue_extract": [
        (1, [(" amount", " 12.5 ")]),
        (2, [("AMOUNT", "12,50")]),
        (3, None),
    ],
    "run_ledger": [
        (date(2024, 3, day), "2024-02" if day == 2 else None, None)
        for day in range(2, 32)
        if day not in (14, 15)
    ],
}
JOB_PARAMS = {
    "report_bundle": {"run_date": date(2024, 3, 15)},
    "pending_runs": {"first_date": date(2024, 3, 1), "last_date": date(2024, 4, 1)},
}
MONTH_BRANCH_KEYS = [
    ("2024-02", "1"),
    ("2024-02", "3"),
    ("2024-03", "1"),
    ("2024-03", "2"),
    ("2024-03", "3"),
]
DAY_BRANCH_KEYS = [(FEB, "1"), (FEB, "3"), (MAR, "1"), (MAR, "2"), (MAR, "3")]
# Each month has one day of branch activity, so daily and monthly aggregates are equal.
CUT_VALUES = ["20.00", "0.00", "300.50", "0.00", "0.00"]
REVENUES = ["50.00", "-50.00", "1000000.00", "0.00", "10000.01"]


def append_columns(keys: list[tuple], *columns: list) -> list[tuple]:
    return [(*key, *values) for key, *values in zip(keys, *columns, strict=True)]


def build_cut_rows(*columns: list) -> list[tuple]:
    return append_columns(
        [PRIOR_MONTH_CUT, SMALL_CUT, LARGE_CUT, UNPRICED_CUT, UNDATED_CUT], *columns
    )


EXPECTED = {
    "report_bundle": [
        ("cut_indicator_day", MAR, MAR, 4, "300.50"),
        ("cut_indicator_month", "2024-03-01", "2024-03-15", 4, "300.50"),
        ("product_summary_day", MAR, MAR, 3, "600.89"),
        ("product_summary_month", "2024-03-01", "2024-03-15", 3, "600.89"),
        ("order_detail", "2024-03-01", "2024-03-15", 3, "600.89"),
    ],
    "pending_runs": [
        ("2024-03-01", "already_closed", "2024-02"),
        (MAR, "skip", None),
        ("2024-03-15", "daily", None),
        ("2024-04-01", "closing", "2024-03"),
    ],
    "revenue_gate": [(FEB, "0.00", False), (MAR, "1010000.01", True)],
    "table_scan": CUTS,
    "normalize_columns": INVOICES,
    "period_filter": CUTS[1:4],
    "order_linked_filter": CUTS[:3],
    "line_value": build_cut_rows(
        ["20.000000000", "0.125000000", "300.375000000", None, None]
    ),
    "null_default": build_cut_rows(
        ["2.000", "1.000", "3.000", "2.500", "0.000"],
        ["10.000000", "0.125000", "100.125000", "0.000000", "7.000000"],
    ),
    "coerce_numeric": [(1, "12.500000"), (2, "0.000000"), (3, "0.000000")],
    "active_branches": MONTH_BRANCH_KEYS,
    "branch_cut_value": [(FEB, "1", "20.00"), (MAR, "1", "300.50"), (MAR, "2", "0.00")],
    "branch_revenue": [
        (FEB, "1", "50.00"),
        (FEB, "3", "-50.00"),
        (MAR, "1", "1000000.00"),
        (MAR, "3", "10000.01"),
    ],
    "correlated_branch_sum": append_columns(MONTH_BRANCH_KEYS, CUT_VALUES),
    "branch_target": append_columns(MONTH_BRANCH_KEYS, ["0.030000"] * 5),
    "indicator_join": append_columns(
        MONTH_BRANCH_KEYS, CUT_VALUES, REVENUES, ["0.030000"] * 5
    ),
    "cut_rate": append_columns(
        DAY_BRANCH_KEYS, CUT_VALUES, REVENUES, [40.0, 0.0, 0.03005, None, 0.0]
    ),
    "append_total": [
        *append_columns(DAY_BRANCH_KEYS, [False] * 5, CUT_VALUES, REVENUES),
        (FEB, "TOTAL", True, "20.00", "0.00"),
        (MAR, "TOTAL", True, "300.50", "1010000.01"),
    ],
    "weighted_total": [
        (FEB, "20.00", "0.00", None),
        (MAR, "300.50", "1010000.01", 30050 / 1010000.01),
    ],
    "branch_deviation": append_columns(
        DAY_BRANCH_KEYS,
        [
            "+39,97% ACIMA",
            "-0,03% ABAIXO",
            "+0,00% ACIMA",
            "0% (NA META)",
            "-0,03% ABAIXO",
        ],
    ),
    "total_deviation": [(FEB, "0% (NA META)"), (MAR, "0% (NA META)")],
    "row_flags": [
        *append_columns(
            DAY_BRANCH_KEYS, [True, False, True, False, False], [False] * 5
        ),
        (FEB, "TOTAL", False, True),
        (MAR, "TOTAL", False, True),
    ],
    "product_cut_totals": [("1", 1, "3.000", "20.13"), ("1", 2, "3.000", "300.38")],
    "distinct_orders": [("1", 1, 1), ("1", 2, 1)],
    "product_stock_join": [
        (1, "1", "10.000", "2.000", "1.000", "alpha"),
        (2, "1", "5.000", "0.000", "0.000", "beta"),
        (2, "1", "6.000", None, "0.000", "beta"),
    ],
    "available_stock": [
        ("1", 1, "10.000", "2.000", "1.000", "7.000"),
        ("1", 2, "5.000", "0.000", "0.000", None),
        ("1", 2, "6.000", None, "0.000", None),
        ("3", 9, "1.000", "1.000", "1.000", None),
    ],
    "top_n_per_group": [
        ("1", 2, "beta", "6.000", "600.76", 2, 1),
        ("1", 1, "alpha", "3.000", "20.13", 1, 2),
    ],
    "stocked_cuts_join": [
        (*PRIOR_MONTH_CUT, "alpha"),
        (*SMALL_CUT, "alpha"),
        (*LARGE_CUT, "beta"),
        (*LARGE_CUT, "beta"),
    ],
    "order_header_join": build_cut_rows(
        *([value, value, None, None, None] for value in ("F", 7, 70))
    ),
    "branch_label_join": [
        (branch, month, "Centro" if branch == "1" else branch)
        for month, branch in MONTH_BRANCH_KEYS
    ],
    "date_text": build_cut_rows(
        ["29/02/2024", "14/03/2024", "14/03/2024", "14/03/2024", None]
    ),
    "month_label": [("2024-03-01", "Fevereiro/2024"), ("2024-03-15", "Março/2024")],
    "period_labels": [
        ("2024-03-01", True, "Fechamento - Fevereiro/2024"),
        ("2024-03-15", False, "Mês Atual - Março/2024"),
    ],
}


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> str:
    return write_source_tables(tmp_path_factory.mktemp("steps"), **TABLES)


@pytest.fixture(scope="module")
def results(spark, source):
    def run_job(name: str) -> list[tuple]:
        return rows(discover_jobs()[name](spark, source, **JOB_PARAMS.get(name, {})))

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(run_job, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_step_returns_expected_rows(results, name):
    assert Counter(results[name].result()) == Counter(EXPECTED[name])


def test_normalize_columns_uppercases_names(spark, source):
    assert discover_jobs()["normalize_columns"](spark, source).columns[:3] == [
        "BRANCH_ID",
        "TS",
        "AMOUNT",
    ]
