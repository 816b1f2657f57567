"""Source rows for tests. All names, descriptions and malformed values are synthetic."""

import random
from datetime import date, datetime, timedelta

from tests.support import make_cut, make_invoice


def small_sample_tables() -> dict[str, list[tuple]]:
    """Return source tables with ten cuts, small enough to verify the 2024-03-15 run's reports by hand."""
    return {
        "cuts": [
            make_cut("1", 1, 100, "2024-03-14 00:00:00", 1, "0.125"),
            make_cut("1", 1, 100, "2024-03-14 10:00:00", 1, "0.125"),
            make_cut("1", 2, 101, "2024-03-14 23:59:59.500", 2, 100),
            make_cut("1", 2, None, "2024-03-14 12:00:00", 1, "100.15"),
            make_cut("2", 3, 102, "2024-03-14 09:00:00", "2.5", 60),
            make_cut("2", 1, 103, "2024-03-14 09:00:00", 1, 150),
            make_cut("10", 1, 100, "2024-03-14 09:00:00", "2.5", 124),
            make_cut(None, 1, 104, "2024-03-14 09:00:00", 1, 999),
            make_cut("1", 1, 105, "2024-03-15 00:00:00", 1, 500),
            make_cut("1", 1, 106, "2024-02-29 18:00:00", 1, 2000),
        ],
        "invoice_lines": [
            *(
                make_invoice(branch, "2024-03-14 12:00:00", 1_000_000)
                for branch in "123"
            ),
            make_invoice("1", "2024-02-29 12:00:00", 100),
            make_invoice("1", "2024-01-10 12:00:00", 50),
            make_invoice("2", "2024-01-10 12:00:00", -50),
        ],
        "products": [(1, "alpha"), (2, "beta"), (3, None)],
        "stock": [
            (*key, 10, 2, 1)
            for key in [("1", 1), ("1", 2), ("2", 3), ("3", 1), ("10", 1)]
        ],
        "availability": [("1", 1, "V", 7), ("1", 1, "T", 9)],
        "order_headers": [
            (100, "1", "F", 7, 70),
            (101, "1", "L", 8, 80),
            (102, "2", "F", None, None),
        ],
        "supervisors": [(7, "joão")],
        "reps": [(70, "Ana")],
        "branch_labels": [("1", "Centro"), ("2", None)],
    }


BRANCHES = ["1", "1", "1", "2", "10", "1 ", "", "TOTAL", "é", None]
PRODUCTS = [1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 64, -1, -64, 0, 2**62, 999, None]
DAYS = """
    1969-12-31 2023-10-31 2023-11-01 2023-12-31 2024-01-01 2024-01-31 2024-02-01 2024-02-28 2024-02-29 2024-02-29
    2024-03-01 2024-03-04 2024-03-09 2024-03-10 2024-03-10 2024-03-18 2024-03-19 2024-03-19 2024-03-19 2024-03-20
    2024-03-21 2024-03-25 2024-03-31 2024-04-01 2024-04-04 2024-04-05 2024-07-15
""".split()
TIMES = [
    "00:00:00",
    "01:30:00",
    "02:30:00",
    "07:59:59.999999",
    "08:00:00",
    "14:00:00",
    "23:59:59",
    "23:59:59.500",
]
DESCRIPTIONS = [
    "b",
    "B",
    "b",
    None,
    "",
    " a ",
    'x,"y";\\z',
    "1\r\n2\n3\r",
    "ação",
    "ação",
    "📦",
    "￮",
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Sample tables from small pools of edge-case values to combine nulls, ties, duplicates and boundary values."""
    rng = random.Random(seed)
    pick = rng.choice
    orders = [None, None, -5, 64, *[100] * 15, *range(101, 150)]

    def random_event_and_load_times() -> tuple[datetime | None, datetime]:
        ts = datetime.fromisoformat(f"{pick(DAYS)} {pick(TIMES)}")
        cutoff = datetime(ts.year, ts.month, ts.day) + timedelta(hours=32)
        loaded_at = cutoff + timedelta(
            seconds=pick([-200_000, -3600, -3600, -3600, -0.5, 0, 1.5, 5_000_000])
        )
        return (None if rng.random() < 0.03 else ts), loaded_at

    quantities = [1, 1, 2, "2.5", "3.5", "0.001", 0, -1, "-2.5", 40, None]
    prices = ["0.125", "0.005", "1.005", 3, 3, 3, 15, "0.6", 0, -2, "999.999999", None]
    amounts = [
        10_000,
        10_000,
        50_000,
        2_000_000,
        "0.005",
        "1234.564999",
        0,
        -10_000,
        None,
    ]
    cuts = [
        make_cut(
            pick(BRANCHES),
            pick(PRODUCTS),
            pick(orders),
            ts,
            pick(quantities),
            pick(prices),
            loaded_at,
        )
        for ts, loaded_at in (random_event_and_load_times() for _ in range(900))
    ]
    invoices = [
        make_invoice(
            pick(BRANCHES), ts, pick(amounts), pick(orders), pick(PRODUCTS), loaded_at
        )
        for ts, loaded_at in (random_event_and_load_times() for _ in range(900))
    ]
    branches = sorted(set(BRANCHES) - {None})
    products = sorted(set(PRODUCTS) - {None})
    stock_levels = [0, 1, 5, 5, "12.5", 100, -3, None]

    def random_period_bound() -> str | None:
        return None if rng.random() < 0.05 else f"{pick(DAYS)} {pick(TIMES)}"

    return {
        "cuts": cuts + cuts[:60] + cuts[:1] * 40,
        "invoice_lines": invoices + invoices[:60],
        "products": [
            (p, DESCRIPTIONS[i % len(DESCRIPTIONS)])
            for i, p in enumerate(products)
            if p != 999
        ],
        "stock": [
            (
                branch,
                product,
                pick(stock_levels),
                pick(stock_levels),
                pick(stock_levels),
            )
            for branch in [*branches, None]
            for product in [*products, None]
            for _ in range(pick([0, 1, 1, 1, 1, 2, 3]))
        ],
        "availability": [
            (branch, product, mode, pick(stock_levels))
            for branch in branches
            for product in products
            for mode in pick(["VT", "VT", "T"])
        ],
        "order_headers": [
            (
                order,
                branch,
                pick(["F", "f", " F", None]),
                pick([7, 7, 8, 9, None]),
                pick([*range(70, 79), None]),
            )
            for order in sorted(set(orders) - {None})
            for branch in branches
            if rng.random() < 0.8
        ],
        "supervisors": [(7, " joão "), (8, None)],
        "reps": [(70, "Ana"), (71, ""), (72, None), (73, "ana\nmaria")],
        "branch_labels": [
            ("1", "Centro"),
            ("2", None),
            ("TOTAL", "A real branch"),
            ("77", "Idle"),
        ],
        "revenue_extract": [
            (0, None),
            (1, []),
            (2, [None]),
            *((n, _generate_raw_fields(rng)) for n in range(3, 400)),
        ],
        "run_ledger": [
            *(
                (date(2023, 11, 2) + timedelta(days=n), None, None)
                for n in range(137)
                if n not in (60, 91)
            ),
            ("2024-01-02", "2023-12", "2024-01-02 08:05:00"),
            (None, None, None),
        ],
        "report_periods": [
            (0, "0001-01-01 00:00:00", "9999-12-31 23:59:59"),
            (1, "2024-03-19 14:00:00", "2024-03-19 14:00:00"),
            (2, "2024-03-19 23:59:59.200", "2024-03-19 23:59:59.700"),
            *((n, random_period_bound(), random_period_bound()) for n in range(3, 60)),
        ],
        "branch_targets": [
            (
                pick(BRANCHES),
                pick([*DAYS, None]),
                pick([0, "0.01", "0.025", "0.033333", 3, None]),
            )
            for _ in range(40)
        ],
    }


def _generate_raw_fields(rng: random.Random) -> list[tuple]:
    values_by_field = {
        "branch_id": ["1", " 1\t", "cd", "CD", " ", None],
        "ts": [
            *("2024-03-10 02:30:00", " 2024-03-19 14:05:00\n", "2024-03-20 00:00:00"),
            *("2024-02-30 10:00:00", "19/03/2024", None),
        ],
        "amount": [
            "1234.56",
            " -7.0000005 ",
            "+.5",
            "5.",
            "1.2E+03",
            "12,50",
            "NaN",
            "1e12",
            "",
            None,
        ],
    }
    extra_names = rng.choices([*values_by_field, "note"], k=rng.randint(0, 2))
    names = extra_names + rng.sample(list(values_by_field), rng.randint(2, 3))
    name_formatters = [
        str.upper,
        str.lower,
        " {}\t".format,
        str.title,
        lambda name: None,
    ]
    return [
        (
            rng.choice(name_formatters)(name),
            rng.choice(values_by_field.get(name, ["x"])),
        )
        for name in names
    ]
