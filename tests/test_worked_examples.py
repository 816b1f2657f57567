"""Test jobs on small datasets against results calculated by hand, independently of the jobs' SQL. All names are fictional."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal

import pytest

from shortfall.jobs import discover_jobs
from shortfall.periods import Period
from tests.support import (
    DEFAULT_TIMESTAMP,
    make_cut,
    make_invoice,
    rows,
    write_source_tables,
)


@dataclass(frozen=True)
class Example:
    tables: dict[str, list[tuple]]
    expected: list[tuple]
    settings: dict = field(default_factory=dict)
    where: str = "true"


def make_timestamp(month_day: str, time_of_day: str = "12:00:00") -> str:
    return f"2024-{month_day} {time_of_day}"


def make_cut_and_invoice(
    branch: str, month_day: str, cut_value, revenue
) -> tuple[tuple, tuple]:
    return make_cut(
        branch, ts=make_timestamp(month_day), price=cut_value
    ), make_invoice(branch, make_timestamp(month_day), revenue)


def make_fact_tables(*cut_invoice_pairs: tuple[tuple, tuple]) -> dict[str, list[tuple]]:
    return dict(zip(("cuts", "invoice_lines"), map(list, zip(*cut_invoice_pairs))))


def make_stock_tables(*product_ids: int, branch: str = "1") -> dict[str, list[tuple]]:
    """Build the products and stock tables. Repeating a product ID creates duplicate stock rows."""
    return {
        "products": [(p, f"p{p}") for p in set(product_ids)],
        "stock": [(branch, p, 0, 0, 0) for p in product_ids],
    }


def make_raw_record(record_number: int, branch: str, ts: str, amount: str) -> tuple:
    return record_number, [
        (" branch_id", branch),
        ("Ts", ts),
        ("AMOUNT", amount),
        ("AMOUNT", "999"),
    ]


EXAMPLES = {
    "report_calendar": Example(
        {
            "invoice_lines": [
                *(
                    make_invoice(branch, make_timestamp("02-28"), "0.004")
                    for branch in "12"
                ),
                make_invoice(None, make_timestamp("02-28")),
                make_invoice("1", make_timestamp("03-01", "23:59:59.5"), "0.005"),
            ]
        },
        [
            (
                *(
                    "2024-02-29",
                    make_timestamp("02-29", "08:00:00"),
                    "2024-02-28",
                    "0.00",
                    False,
                ),
                *("skip", "2024-02-01", "2024-02-29", None),
            ),
            (
                *(
                    "2024-03-01",
                    make_timestamp("03-01", "08:00:00"),
                    "2024-02-29",
                    "0.00",
                    False,
                ),
                *("closing", "2024-02-01", "2024-02-29", "2024-02"),
            ),
            (
                *(
                    "2024-03-02",
                    make_timestamp("03-02", "08:00:00"),
                    "2024-03-01",
                    "0.01",
                    True,
                ),
                *("daily", "2024-03-01", "2024-03-02", None),
            ),
        ],
        {"first_date": date(2024, 2, 29), "last_date": date(2024, 3, 2)},
    ),
    # Branch 1 needs 7 units and branches 10 and 2 need 4 each. Branches 3 and 4 have surpluses of 9 and 5.
    "stock_transfer_plan": Example(
        {
            "cuts": [
                make_cut("1", qty=7),
                make_cut("2", qty=5),
                make_cut("10", qty=4),
                make_cut("3", qty=-6),
                make_cut("4", order=None),
                make_cut("5"),
            ],
            "availability": [
                *(
                    (branch, 1, "V", qty)
                    for branch, qty in {
                        "1": -3,
                        "2": 1,
                        "10": 0,
                        "3": 9,
                        "4": 5,
                        "5": None,
                    }.items()
                ),
                ("6", 1, "T", 50),
            ],
        },
        [
            (1, "3", "1", "7.000"),
            (1, "3", "10", "2.000"),
            (1, "4", "10", "2.000"),
            (1, "4", "2", "3.000"),
        ],
    ),
    "time_to_next_invoice": Example(
        {
            "cuts": [
                make_cut(),
                make_cut(),
                make_cut(order=None),
                make_cut("2"),
                make_cut(None),
            ],
            "invoice_lines": [
                make_invoice(order=7),
                make_invoice(ts=make_timestamp("03-19", "12:00:01.900")),
                make_invoice(
                    ts=make_timestamp("03-19", "12:30:00"), amount=-5, order=7
                ),
                *[make_invoice(ts=make_timestamp("03-20"), order=7)] * 2,
            ],
        },
        [
            *[("1", 1, 100, DEFAULT_TIMESTAMP, make_timestamp("03-20"), 86_400)] * 2,
            (
                "1",
                1,
                None,
                DEFAULT_TIMESTAMP,
                make_timestamp("03-19", "12:00:01.900000"),
                1,
            ),
            ("2", 1, 100, DEFAULT_TIMESTAMP, None, None),
        ],
    ),
    "above_target_streaks": Example(
        make_fact_tables(
            make_cut_and_invoice("1", "03-01", 4, 10_000),
            make_cut_and_invoice("1", "03-02", 9, 0),
            make_cut_and_invoice("1", "03-04", 5, 10_000),
            make_cut_and_invoice("1", "03-05", 3, 10_000),
            make_cut_and_invoice("1", "03-06", "3.005", 10_000),
        ),
        [
            ("1", "2024-03-01", "2024-03-04", 2, "9.00", "20000.00", False),
            ("1", "2024-03-06", "2024-03-06", 1, "3.01", "10000.00", True),
        ],
    ),
    "branch_month_ranking": Example(
        make_fact_tables(
            make_cut_and_invoice("3", "01-10", 1, 100),
            make_cut_and_invoice("1", "02-10", 4, 100),
            make_cut_and_invoice("1", "03-10", 1, 100),
            make_cut_and_invoice("2", "03-10", 2, 200),
            make_cut_and_invoice("3", "03-10", 3, 100),
            make_cut_and_invoice("4", "03-10", 3, -1),
        ),
        [
            ("2024-01", "3", "1.00", "100.00", 1.0, 1, None, None),
            ("2024-02", "1", "4.00", "100.00", 4.0, 1, None, None),
            ("2024-03", "1", "1.00", "100.00", 1.0, 1, 4.0, 1),
            ("2024-03", "2", "2.00", "200.00", 1.0, 1, None, None),
            ("2024-03", "3", "3.00", "100.00", 3.0, 3, None, None),
        ],
    ),
    "cut_stock_cover": Example(
        {
            "cuts": [
                *(make_cut(product=product, qty=5) for product in range(1, 6)),
                make_cut(product=6, qty=0),
            ],
            "stock": [
                ("1", product, 0, blocked, 0)
                for product, blocked in [(2, 9), (3, None), (4, 1), (4, 2), (5, 1)]
            ],
            "availability": [
                ("1", 1, "V", 9),
                ("1", 2, "T", 9),
                ("1", 3, "V", 5),
                ("1", 4, "V", 3),
                ("1", 5, "V", 3),
            ],
        },
        [
            ("1", 1, "5.000", "9.000", "0.000", "not_stocked"),
            ("1", 2, "5.000", None, "9.000", "unknown"),
            ("1", 3, "5.000", "5.000", "0.000", "covered"),
            ("1", 4, "5.000", "3.000", "2.000", "blocked"),
            ("1", 5, "5.000", "3.000", "1.000", "short"),
        ],
    ),
    "extract_revenue_gate": Example(
        {
            "revenue_extract": [
                make_raw_record(1, "a", make_timestamp("03-01"), "0.004"),
                make_raw_record(2, "A", make_timestamp("03-01"), "4e-3"),
                make_raw_record(3, "a", make_timestamp("03-02"), "12,50"),
                make_raw_record(4, "a", make_timestamp("03-02"), " .005 "),
                make_raw_record(5, "a", "02/03/2024", "7"),
                make_raw_record(6, " ", make_timestamp("03-02"), "7"),
            ]
        },
        [("2024-03-01", 2, 0, "0.00", False), ("2024-03-02", 2, 1, "0.01", True)],
    ),
    "late_row_restatement": Example(
        {
            "cuts": [
                make_cut(price=3),
                make_cut(loaded_at=make_timestamp("03-20", "08:00:00")),
                make_cut("2", loaded_at=make_timestamp("03-20", "07:59:59")),
            ],
            "invoice_lines": [
                make_invoice(amount=10_000),
                make_invoice("3", loaded_at=make_timestamp("04-01")),
            ],
        },
        [
            (
                "2024-03-19",
                "1",
                1,
                "3.00",
                "10000.00",
                "4.00",
                "10000.00",
                "on_target",
                "above",
            ),
            (
                "2024-03-19",
                "3",
                1,
                "0.00",
                "0.00",
                "0.00",
                "1000.00",
                "undefined",
                "below",
            ),
        ],
    ),
    "order_shortfall": Example(
        {
            "cuts": [
                make_cut(),
                make_cut(ts=None),
                make_cut(product=2),
                make_cut(product=None),
                make_cut("2"),
                make_cut(order=None),
            ],
            "invoice_lines": [
                make_invoice(amount=250),
                make_invoice(amount=-50, product=2),
                make_invoice(order=101),
            ],
            "order_headers": [(100, "1", " f", 7, 70)],
        },
        [
            (100, "1", " f", "4.00", "200.00", 2, 1, 2.0),
            (100, "2", None, "1.00", "0.00", 1, 1, None),
        ],
    ),
    "product_cut_rate": Example(
        {
            "cuts": [
                make_cut(),
                make_cut("2", order=None, price=2),
                make_cut(None),
                make_cut(product=2),
            ],
            "invoice_lines": [
                make_invoice(amount=10_500),
                make_invoice(amount=-500),
                make_invoice(ts=make_timestamp("02-01")),
            ],
            "products": [(1, "alpha")],
        },
        [
            ("2024-02", 1, "alpha", "0.00", "1000.00", 0.0, "below"),
            ("2024-03", 1, "alpha", "3.00", "10000.00", 0.03, "on_target"),
            ("2024-03", 2, None, "1.00", "0.00", None, "undefined"),
        ],
    ),
    # Daily quantities are 0, 0, 6 for product 1 and 2, 2, 2 for product 2.
    "product_cut_trend": Example(
        {
            "cuts": [
                make_cut(None, ts=make_timestamp("03-03"), qty=6),
                make_cut(ts=make_timestamp("03-04")),
                *(
                    make_cut(product=2, ts=make_timestamp(f"03-0{day}"), qty=2)
                    for day in (1, 2, 3)
                ),
            ]
        },
        [(1, 1, 3.0, -1.0), (2, 3, 0.0, 2.0)],
        {"period": Period(date(2024, 3, 1), date(2024, 3, 3))},
    ),
    "master_data_audit": Example(
        {
            "cuts": [
                make_cut(),
                make_cut(product=9, order=101),
                make_cut(product=9, order=None),
                make_cut("2", None),
            ],
            "order_headers": [(100, "1", "F", 7, None), (102, "1", "F", 8, 70)],
            "supervisors": [(7, "Eva")],
            "availability": [("1", 1, "T", 1), ("1", 2, "V", None)],
            **make_stock_tables(1, 1, 2),
        },
        [
            ("cut_product", 1, 3, 2, 1),
            ("cut_stock", 1, 3, 2, 1),
            ("cut_header", 1, 3, 2, 2),
            ("header_supervisor", 0, 2, 1, 1),
            ("header_rep", 1, 1, 1, 1),
            ("stock_availability", 0, 3, 2, 1),
            ("stock_repeated", 0, 3, 2, 1),
        ],
    ),
    "repeated_cuts_audit": Example(
        {
            "cuts": [
                *(
                    make_cut(price="0.0125", loaded_at=make_timestamp(day))
                    for day in ("03-21", "03-20", "03-22")
                ),
                make_cut("1 ", price="0.0125"),
                *[make_cut(None, qty=None)] * 2,
            ]
        },
        [
            (
                "1",
                1,
                100,
                DEFAULT_TIMESTAMP,
                "1.000",
                "0.012500",
                3,
                make_timestamp("03-20"),
                make_timestamp("03-22"),
                "0.03",
            ),
            (
                None,
                1,
                100,
                DEFAULT_TIMESTAMP,
                None,
                "1.000000",
                2,
                DEFAULT_TIMESTAMP,
                DEFAULT_TIMESTAMP,
                None,
            ),
        ],
    ),
    # The total cut value is 0.012 + 0.004 + 5. Product 1 has two stock rows, and each of its order lines rounds to zero.
    "report_tie_out": Example(
        {
            "cuts": [
                *[make_cut(price="0.004")] * 3,
                make_cut(product=2, price="0.004"),
                make_cut(order=None, price=5),
            ],
            **make_stock_tables(1, 1, 2),
        },
        [("2024-03", "1", "5.02", "5.00", "0.02", "0.01", "0.00", "0.01")],
    ),
    "rolling_cut_rate": Example(
        make_fact_tables(
            make_cut_and_invoice("1", "03-01", "0.004", 100),
            make_cut_and_invoice("1", "03-07", "0.004", 0),
            make_cut_and_invoice("1", "03-08", 1, 0),
        ),
        [
            *(
                ("1", "2024-03-01", window_days, "0.00", "100.00", 0.0, "below")
                for window_days in (7, 28)
            ),
            *(
                ("1", "2024-03-07", window_days, "0.01", "100.00", 0.01, "below")
                for window_days in (7, 28)
            ),
            ("1", "2024-03-08", 7, "1.00", "0.00", None, "undefined"),
            ("1", "2024-03-08", 28, "1.01", "100.00", 1.01, "above"),
        ],
    ),
    "skipped_day_audit": Example(
        {
            "run_ledger": [
                *(
                    (f"2024-{day}", None, None)
                    for day in ("02-29", "02-29", "03-03", "03-05")
                ),
                ("2024-03-02", "2024-02", None),
            ],
            "invoice_lines": [
                make_invoice(
                    ts=make_timestamp("03-01"),
                    loaded_at=make_timestamp("03-02", "08:00:00"),
                ),
                make_invoice(ts=make_timestamp("03-02")),
                make_invoice(
                    ts=make_timestamp("03-02"),
                    amount=-1000,
                    loaded_at=make_timestamp("03-09"),
                ),
            ],
        },
        [
            ("2024-02-29", "0.00", "0.00", "ok"),
            ("2024-03-01", "0.00", "0.00", "ok"),
            ("2024-03-02", "0.00", "1000.00", "wrongly_skipped"),
            ("2024-03-03", "1000.00", "0.00", "wrongly_reported"),
            ("2024-03-04", "0.00", "0.00", "missed"),
            ("2024-03-05", "0.00", "0.00", "ok"),
        ],
    ),
    "source_validation": Example(
        {"reps": [(1, "Ana"), (2, "Ana"), (3, "ana"), (4, ""), (5, None)]},
        [
            ("reps", "rep_id", 5, 0, 5),
            ("reps", "rep_name", 5, 1, 3),
            ("products", "product_id", 0, 0, 0),
            ("products", "description", 0, 0, 0),
        ],
        {"names": ["reps", "products"]},
    ),
    "stream_late_rows": Example(
        {
            "cuts": [
                make_cut(
                    None, price="0.005", loaded_at=make_timestamp("03-20", "08:00:00")
                ),
                make_cut(ts=None, loaded_at=make_timestamp("04-01")),
            ],
            "invoice_lines": [
                *[
                    make_invoice(
                        amount=None, loaded_at=make_timestamp("03-20", "08:01:00.900")
                    )
                ]
                * 2,
                make_invoice(loaded_at=make_timestamp("03-20", "07:59:59.999")),
            ],
        },
        [
            (
                "cuts",
                None,
                100,
                1,
                DEFAULT_TIMESTAMP,
                make_timestamp("03-20", "08:00:00"),
                "0.01",
                0,
            ),
            *[
                (
                    "invoice_lines",
                    "1",
                    100,
                    1,
                    DEFAULT_TIMESTAMP,
                    make_timestamp("03-20", "08:01:00.900000"),
                    None,
                    60,
                )
            ]
            * 2,
        ],
    ),
    "stream_order_detail": Example(
        {
            "cuts": [
                make_cut(price="0.125"),
                make_cut(product=2, order=101, qty=None),
                make_cut(order=None),
                make_cut("2"),
                make_cut(product=3),
            ],
            "order_headers": [(100, "1", "F", 7, 70), (101, "2", "L", 7, 70)],
            "supervisors": [(7, "joão")],
            **make_stock_tables(1, 1, 2),
        },
        [
            *[
                (
                    DEFAULT_TIMESTAMP,
                    "1",
                    100,
                    "F",
                    "7 - JOÃO",
                    "70 - ",
                    1,
                    "p1",
                    "1.000",
                    "0.13",
                )
            ]
            * 2,
            (DEFAULT_TIMESTAMP, "1", 101, None, " - ", " - ", 2, "p2", None, None),
        ],
    ),
    "team_cut_indicator": Example(
        {
            "cuts": [
                make_cut(price="0.005"),
                make_cut(order=101, price="0.005"),
                make_cut(order=None),
            ],
            "invoice_lines": [make_invoice(amount=100)],
            "order_headers": [(100, "1", "F", 7, 70), (101, "1", "F", 7, None)],
        },
        [
            ("2024-03", "rep", 7, 70, "0.01", "100.00", 0.01),
            ("2024-03", "rep", 7, None, "0.01", "0.00", None),
            ("2024-03", "rep", None, None, "1.00", "0.00", None),
            ("2024-03", "supervisor", 7, None, "0.02", "100.00", 0.02),
            ("2024-03", "supervisor", None, None, "1.00", "0.00", None),
            ("2024-03", "total", None, None, "1.02", "100.00", 1.02),
        ],
    ),
    "top_products_turnover": Example(
        {
            "cuts": [
                *(
                    make_cut(product=product, ts=make_timestamp("02-10"), price=value)
                    for product, value in [(1, 5), (2, 5), (3, 2)]
                ),
                *(
                    make_cut(product=product, price=value)
                    for product, value in [(1, 1), (2, 5), (3, 3)]
                ),
            ],
            **make_stock_tables(1, 2, 3, 3),
        },
        [
            ("2024-02", "1", 1, 1, None, "entered"),
            ("2024-02", "1", 2, 2, None, "entered"),
            ("2024-03", "1", 3, 1, None, "entered"),
            ("2024-03", "1", 2, 2, 2, "stayed"),
            ("2024-03", "1", 1, None, 1, "left"),
        ],
        {"n": 2},
    ),
    "top_reps_per_supervisor": Example(
        {
            "cuts": [
                make_cut(order=order, price=value)
                for order, value in [(1, 1), (1, 1), (2, 1), (3, 3), (4, 2), (5, 9)]
            ],
            "order_headers": [
                (order, "1", "F", 7, rep)
                for order, rep in {1: 71, 2: 71, 3: 70, 4: 72, 5: None}.items()
            ],
            "supervisors": [(7, "eva ")],
            "reps": [(71, "Ana")],
        },
        [
            ("2024-03", 7, 1, 70, "7 - EVA ", "70 - ", 1, "3.00"),
            ("2024-03", 7, 2, 71, "7 - EVA ", "71 - Ana", 2, "3.00"),
        ],
        {"n": 2},
    ),
    # An order spanning two branches is counted once. Values are summed before rounding: 0.005 + 0.005 gives 0.01, not 0.02.
    "cut_drilldown_totals": Example(
        {
            "cuts": [
                make_cut(price="0.005"),
                make_cut("2", None, price="0.005"),
                make_cut(order=None),
            ],
            "order_headers": [(100, "1", "F", 7, 70)],
        },
        [
            (0, "2024-03", "1", 7, "F", 1, 1, 1, "0.01"),
            (0, "2024-03", "2", None, None, 1, 1, 0, "0.01"),
            (13, None, None, 7, None, 1, 1, 1, "0.01"),
            (13, None, None, None, None, 1, 1, 0, "0.01"),
            (15, None, None, None, None, 2, 1, 1, "0.01"),
        ],
        where="level_code IN (0, 13, 15)",
    ),
    "cut_price_outliers": Example(
        {
            "cuts": [
                *(make_cut(price=price) for price in (0, "1.9", 2, 10, 11, 50, 51)),
                *(make_cut(product=2, price=price) for price in (1, 1, 1, 900)),
            ]
        },
        [
            ("1", 1, 100, DEFAULT_TIMESTAMP, "1.000", "1.900000", "10.000000", "low"),
            ("1", 1, 100, DEFAULT_TIMESTAMP, "1.000", "51.000000", "10.000000", "high"),
        ],
    ),
    "excluded_cuts": Example(
        {
            "cuts": [
                make_cut(),
                make_cut(None, ts=None),
                make_cut(None, 9),
                make_cut("1", 9, None),
                make_cut("1", None, qty=None),
                *[make_cut("01")] * 2,
            ],
            **make_stock_tables(1, 1),
        },
        [
            (None, 1, 100, None, "1.00", "no_ts", False),
            (None, 9, 100, DEFAULT_TIMESTAMP, "1.00", "no_branch", False),
            ("1", 9, None, DEFAULT_TIMESTAMP, "1.00", "no_order", True),
            ("1", None, 100, DEFAULT_TIMESTAMP, None, "unknown_product", True),
            *[("01", 1, 100, DEFAULT_TIMESTAMP, "1.00", "no_stock", True)] * 2,
        ],
    ),
    "indicator_for_periods": Example(
        {
            "cuts": [
                make_cut(ts=make_timestamp("03-19", time_of_day))
                for time_of_day in (
                    "05:59:59.900",
                    "06:00:00",
                    "14:00:00.900",
                    "14:00:01",
                )
            ],
            "invoice_lines": [make_invoice("2", amount=200)],
            "report_periods": [
                (
                    1,
                    make_timestamp("03-19", "06:00:00"),
                    make_timestamp("03-19", "14:00:00"),
                ),
                (2, make_timestamp("03-20"), make_timestamp("03-18")),
                (3, None, make_timestamp("03-20")),
            ],
        },
        [
            (1, "1", False, "2.00", "0.00", None),
            (1, "2", False, "0.00", "200.00", 0.0),
            (1, "TOTAL", True, "2.00", "200.00", 1.0),
            *((period, "TOTAL", True, None, None, None) for period in (2, 3)),
        ],
    ),
    "shortage_episodes": Example(
        {
            "cuts": [
                make_cut(ts=make_timestamp("02-28")),
                make_cut(ts=make_timestamp("03-02")),
                make_cut(order=None, ts=make_timestamp("03-02")),
                make_cut(ts=make_timestamp("03-06"), qty=None),
            ],
        },
        [
            ("1", 1, "2024-02-28", "2024-03-02", 2, 1, "3.000", "3.00"),
            ("1", 1, "2024-03-06", "2024-03-06", 1, 1, "0.000", "0.00"),
        ],
    ),
    # Branch 1 has a cut value of 12, while the target allows 3. Branch 2 is exactly on target.
    "target_gap_products": Example(
        {
            "cuts": [
                *(
                    make_cut(product=p, price=value)
                    for p, value in {4: 7, 3: 2, 2: 2, None: 1}.items()
                ),
                make_cut("2", price=3),
            ],
            "invoice_lines": [make_invoice(branch, amount=10_000) for branch in "12"],
        },
        [
            ("2024-03", "1", 1, 4, "7.00", "7.00", "9.00"),
            ("2024-03", "1", 2, 2, "2.00", "9.00", "9.00"),
        ],
    ),
    "unpriced_cut_valuation": Example(
        {
            "cuts": [
                make_cut(qty="2.5", price=None),
                make_cut(ts=make_timestamp("01-01"), price=0),
                make_cut(ts=make_timestamp("02-01"), price=1),
                make_cut(None, price="3.01"),
                make_cut("2", price=4),
                make_cut(ts=make_timestamp("03-20"), price=2),
            ]
        },
        [
            (
                "1",
                1,
                100,
                DEFAULT_TIMESTAMP,
                "2.500",
                DEFAULT_TIMESTAMP,
                "3.010000",
                "7.53",
            ),
            ("1", 1, 100, make_timestamp("01-01"), "1.000", None, None, None),
        ],
    ),
    "safe_divide": Example(
        {
            "cuts": [
                *(make_cut(price=price) for price in (10, None)),
                make_cut(product=2, order=None, ts=None, qty="0.001", price=4),
                *(make_cut(product=3, qty=qty) for qty in (1, -1)),
            ]
        },
        [("1", 1, 10.0), ("1", 2, 4.0), ("1", 3, None)],
    ),
    # Branch 1's target is 0.01 for the day and 0.02 for the month; other branches use 0.03. The TOTAL cut rate is 0.025.
    "branch_specific_targets": Example(
        {
            **make_fact_tables(
                make_cut_and_invoice("1", "03-19", 2, 10_000),
                make_cut_and_invoice("2", "03-19", 2, 10_000),
                make_cut_and_invoice("3", "03-19", 1, 0),
            ),
            "branch_targets": [
                ("1", "2024-03-01", "0.02"),
                ("1", "2024-03-19", "0.05"),
                ("1", "2024-03-19", "0.01"),
                ("2", "2024-03-20", 9),
                ("2", "2024-01-01", None),
            ],
        },
        [
            (
                "day",
                "2024-03-19",
                "1",
                False,
                "2.00",
                "10000.00",
                0.01,
                0.02,
                "0.01",
                "above",
            ),
            (
                "day",
                "2024-03-19",
                "2",
                False,
                "2.00",
                "10000.00",
                0.03,
                0.02,
                "-0.01",
                "below",
            ),
            (
                "day",
                "2024-03-19",
                "3",
                False,
                "1.00",
                "0.00",
                0.03,
                None,
                None,
                "undefined",
            ),
            (
                "day",
                "2024-03-19",
                "TOTAL",
                True,
                "5.00",
                "20000.00",
                0.023333333,
                0.025,
                "0.00",
                "above",
            ),
            (
                "month",
                "2024-03-01",
                "1",
                False,
                "2.00",
                "10000.00",
                0.02,
                0.02,
                "0.00",
                "on_target",
            ),
        ],
        where="period_kind = 'day' OR branch_id = '1'",
    ),
    # The previous day's only product has a null description, so the ranking is empty but has no "no data" notice.
    "report_sections": Example(
        {
            "cuts": [
                *(
                    make_cut(product=product, ts=make_timestamp("02-10"))
                    for product in (1, 2, 3)
                ),
                make_cut(product=4, ts=make_timestamp("02-29")),
            ],
            "invoice_lines": [make_invoice("2", make_timestamp("02-01"))],
            "products": [(1, "a"), (2, "b"), (3, "c"), (4, None)],
            "stock": make_stock_tables(1, 2, 3, 4)["stock"],
        },
        [
            *(
                (day, 1, "Indicadores de Corte (Meta fixa 0,025%)", 0, None)
                for day in ("2024-03-01", "2024-03-02")
            ),
            ("2024-03-01", 2, "Ontem", 2, None),
            ("2024-03-01", 3, "Fechamento - Fevereiro/2024", 3, None),
            ("2024-03-01", 4, "Top 2 por Filial - Ontem", 0, None),
            ("2024-03-01", 5, "Top 2 por Filial - Fevereiro/2024", 2, None),
            ("2024-03-02", 2, "Ontem", 1, None),
            ("2024-03-02", 3, "Mês Atual - Março/2024", 1, None),
            ("2024-03-02", 4, "Top 2 por Filial - Ontem", 0, "Sem dados."),
            ("2024-03-02", 5, "Top 2 por Filial - Março/2024", 0, "Sem dados."),
        ],
        {
            "first_date": date(2024, 3, 1),
            "last_date": date(2024, 3, 2),
            "target": Decimal("0.025"),
            "n": 2,
        },
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected jobs concurrently, since query planning dominates their runtime on small tables."""

    def run_job(name: str, source_path: str) -> list[tuple]:
        example = EXAMPLES[name]
        actual_rows = rows(
            discover_jobs()[name](spark, source_path, **example.settings).filter(
                example.where
            )
        )
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in actual_rows
        ]

    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    source_paths = {
        name: write_source_tables(
            tmp_path_factory.mktemp(name), **EXAMPLES[name].tables
        )
        for name in job_names
    }
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(run_job, name, source_path)
            for name, source_path in source_paths.items()
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert Counter(results[name].result()) == Counter(EXAMPLES[name].expected)
