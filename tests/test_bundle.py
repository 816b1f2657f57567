"""Compare multi-run product totals with a plain Python reference that aggregates each run separately."""

import random
from collections import defaultdict
from datetime import date, datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from shortfall.operators.bundle import compute_run_product_totals
from shortfall.operators.summary import aggregate_daily_product_totals
from shortfall.plans.publishing import Report, ReportSettings, publish, report_tables
from tests.support import (
    make_cut,
    make_dataframe,
    read_partition_in_order,
    write_source_tables,
)

RUN_DATES = [date(2024, 2, 27) + timedelta(days) for days in (0, 1, 2, 3, 4, 6, 7)]
METRIC_COLUMNS = ["cut_qty", "cut_value", "order_count"]


def compute_spark_totals(spark, cuts, run_dates, restated=True) -> dict:
    totals_df = compute_run_product_totals(
        make_dataframe(spark, "cuts", cuts), run_dates, restated
    )
    records = totals_df.select(
        "run_date", "period_kind", "branch_id", "product_id", *METRIC_COLUMNS
    ).collect()
    assert len({record[:4] for record in records}) == len(records)
    return {record[:4]: record[4:] for record in records}


def compute_expected_totals(cuts, restated) -> dict:
    groups = defaultdict(list)
    for run_date in RUN_DATES:
        yesterday = run_date - timedelta(1)
        for branch, product, order, ts, qty, price, loaded_at in cuts:
            is_late = ts.date() == run_date and loaded_at >= datetime.combine(
                run_date, time(8)
            )
            if (
                order is None
                or ts.date() > run_date
                or ts.month != yesterday.month
                or (restated and is_late)
            ):
                continue
            for period_kind in (
                ["day", "month"] if ts.date() == yesterday else ["month"]
            ):
                groups[run_date, period_kind, branch, product].append(
                    (qty or 0, Decimal(qty or 0) * (price or 0), order)
                )

    def aggregate_metrics(quantities, values, orders) -> tuple:
        return (
            sum(quantities),
            sum(values).quantize(Decimal("0.01"), ROUND_HALF_UP),
            len(set(orders)),
        )

    return {key: aggregate_metrics(*zip(*records)) for key, records in groups.items()}


def make_random_cut(rng: random.Random) -> tuple:
    ts = datetime(2024, 2, 25) + timedelta(hours=4 * rng.randrange(66))
    qty = rng.choice([None, Decimal(-1), Decimal("0.125"), Decimal(3)])
    price = rng.choice([None, Decimal("0.004999"), Decimal("12.345678")])
    loaded_at = ts + timedelta(hours=rng.choice([-1, 0, 4, 8, 100]))
    return make_cut(
        rng.choice("12"),
        rng.randrange(25),
        rng.choice([None, 1, 2, 3]),
        ts,
        qty,
        price,
        loaded_at,
    )


@pytest.mark.parametrize("restated", [False, True])
def test_shared_running_totals_match_per_run_totals(spark, restated):
    rng = random.Random(1)
    cuts = [make_random_cut(rng) for _ in range(700)]
    assert compute_spark_totals(
        spark, cuts, RUN_DATES, restated
    ) == compute_expected_totals(cuts, restated)


def test_product_with_only_late_cut_on_run_date_first_appears_in_next_run(spark):
    totals = compute_spark_totals(
        spark, [make_cut()], [date(2024, 3, 19), date(2024, 3, 20)]
    )
    assert {run_date for run_date, *_ in totals} == {date(2024, 3, 20)}


def test_value_excluding_late_cuts_is_rounded_only_once(spark):
    just_under_half_a_cent = make_cut(
        ts="2024-03-19 01:00:00", qty="0.001", price="4.999999"
    )
    totals = compute_spark_totals(
        spark,
        [just_under_half_a_cent, make_cut()],
        [date(2024, 3, 19), date(2024, 3, 20)],
    )
    assert totals[date(2024, 3, 19), "month", "1", 1] == (
        Decimal("0.001"),
        Decimal("0.00"),
        1,
    )


def test_rows_replicated_across_runs_are_not_shuffled(spark, small, capsys):
    run_dates = [date(2024, 3, day) for day in (15, 16, 18)]
    report = Report(
        report_tables(spark, small), run_dates, ReportSettings(), restated=True
    )
    for df in (
        report.detail()["order_detail"],
        report.summaries()["product_summary_month"],
    ):
        df.explain()
        assert "Exchange" not in capsys.readouterr().out
        assert {row.run_date for row in df.collect()} == set(run_dates)


def test_running_totals_use_one_shuffle_unless_product_key_is_skewed(
    spread_spark, capsys
):
    rng = random.Random(2)
    uniform_cuts = [
        (branch, i // 8, *rest)
        for i in range(400)
        for branch, _, *rest in [make_random_cut(rng)]
    ]
    skewed_cuts = [(branch, 1, *rest) for branch, _, *rest in uniform_cuts]
    for cuts, expected_shuffles in [(uniform_cuts, 1), (skewed_cuts, 4)]:
        aggregate_daily_product_totals(
            make_dataframe(spread_spark, "cuts", cuts)
        ).explain()
        assert capsys.readouterr().out.count("Exchange") == expected_shuffles
        assert compute_spark_totals(
            spread_spark, cuts, RUN_DATES
        ) == compute_expected_totals(cuts, True)


def test_batch_published_restated_runs_match_single_run_rows_and_order(
    spread_spark, spark, tmp_path
):
    rng, run_dates = random.Random(3), RUN_DATES[2:5]
    source = write_source_tables(
        tmp_path / "source",
        cuts=[make_random_cut(rng) for _ in range(700)],
        products=[(n, None if n == 7 else f"product {n}") for n in range(24)],
        stock=[
            (branch, n, 1, 0, 0) for branch in "12" for n in [*range(1, 25), 3, 3, 4]
        ],
        order_headers=[(1, "1", "F", 1, 1), (2, "2", "L", 1, 1), (9, "1", "F", 1, 1)],
    )
    multi_run_report = Report(
        report_tables(spread_spark, source), run_dates, ReportSettings(), restated=True
    )
    publish(spread_spark, multi_run_report, str(tmp_path), "08:00")
    for run_date in run_dates:
        single_run_report = Report(
            report_tables(spark, source), [run_date], ReportSettings(), restated=True
        )
        for name, expected_df in (
            single_run_report.summaries() | single_run_report.detail()
        ).items():
            actual = read_partition_in_order(tmp_path / name / f"run_date={run_date}")
            assert (
                actual.to_pylist() == expected_df.drop("run_date").toArrow().to_pylist()
            ), (name, run_date)
