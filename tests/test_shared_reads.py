"""Test table scan counts for full runs, and that sharing a scan does not change the results."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from unittest.mock import patch

import pytest

from shortfall.jobs import get_equivalent_sql
from shortfall.operators.bundle import preaggregate_invoices, compute_run_indicators
from shortfall.operators.lateness import compute_report_changes
from shortfall.plans import restating, runs
from shortfall.plans.publishing import Report, ReportSettings, publish, report_tables
from shortfall.sources.schemas import FACT_TABLES
from tests.support import (
    assert_matches_sql,
    assert_tables_equal,
    track_table_scans,
    make_cut,
    make_dataframe,
    make_invoice,
    rows,
    run_duckdb_query,
    write_source_tables,
)

RUN_DATES = [date(2024, 2, 28), date(2024, 3, 1), date(2024, 3, 2), date(2024, 3, 4)]


def generate_month_end_tables() -> dict[str, list[tuple]]:
    """Generate data around a month boundary, with nulls, duplicates, and load times on both sides of the 08:00 cutoff."""
    rng = random.Random(1)

    def random_fact_fields() -> dict:
        ts = datetime(2024, 2, 25) + timedelta(hours=4 * rng.randrange(60))
        loaded_at = ts + timedelta(
            hours=rng.choice([-30, 0, 4, 24, 100]), microseconds=rng.choice([-1, 0])
        )
        branch = rng.choice(["1", "2", "", None])
        return {
            "branch": branch,
            "ts": ts if rng.random() < 0.9 else None,
            "loaded_at": loaded_at,
        }

    ids = [None, 1, 2, 3, 4]
    cuts = [
        make_cut(
            product=rng.choice(ids),
            order=rng.choice(ids),
            price="0.004",
            **random_fact_fields(),
        )
        for _ in range(300)
    ]
    invoices = [
        make_invoice(
            amount=rng.choice([None, "0.004999", -3, 1000]), **random_fact_fields()
        )
        for _ in range(600)
    ]
    return {
        "cuts": cuts + cuts[:30],
        "invoice_lines": invoices + invoices[:60],
        "products": [(1, "alpha"), (2, None), (3, "")],
        "stock": [
            (branch, product, 1, None, 0)
            for branch in ("1", "", None)
            for product in [*ids, 1]
        ],
        "availability": [("1", 1, "V", 5), ("1", 2, "C", 5)],
        "order_headers": [
            (1, "1", "F", None, None),
            (2, "", None, 1, 1),
            (9, "1", "F", 1, 1),
        ],
    }


@pytest.mark.parametrize("restated", [False, True])
def test_preaggregating_invoices_preserves_results(spark, restated):
    tables = generate_month_end_tables()
    tables["invoice_lines"] += [make_invoice("only nulls", "2024-02-27 09:00:00", None)]
    cuts, lines, *master_tables = (
        make_dataframe(spark, name, tables[name])
        for name in (*FACT_TABLES, "products", "stock")
    )

    def compute_results(invoice_lines) -> Counter:
        changes = (
            rows(compute_report_changes(cuts, invoice_lines, *master_tables, RUN_DATES))
            if restated
            else []
        )
        return Counter(
            changes
            + rows(
                compute_run_indicators(
                    cuts, invoice_lines, RUN_DATES, restated=restated
                )
            )
        )

    preaggregated = preaggregate_invoices(lines, RUN_DATES, restated)
    assert preaggregated.count() < lines.count() / 3
    assert compute_results(preaggregated) == compute_results(lines)
    assert compute_results(
        preaggregate_invoices(lines.limit(0), RUN_DATES, restated)
    ) == compute_results(lines.limit(0))


def test_report_scans_each_large_table_once(spread_spark, tmp_path):
    tables, scan_count = track_table_scans(
        report_tables(
            spread_spark,
            write_source_tables(tmp_path / "source", **generate_month_end_tables()),
        )
    )
    publish(
        spread_spark,
        Report(tables, [date(2024, 3, 2)], ReportSettings()),
        str(tmp_path),
        "08:00",
    )
    assert [
        scan_count(name)
        for name in ("cuts", "invoice_lines", "stock", "availability", "order_headers")
    ] == [1] * 5


def test_two_month_restatement_scans_invoice_lines_once(spark, tmp_path):
    source = write_source_tables(
        tmp_path,
        run_ledger=[(day, None, None) for day in [*RUN_DATES, None]],
        **generate_month_end_tables(),
    )
    tables, scan_count = track_table_scans(report_tables(spark, source))
    with patch.object(restating, "report_tables", return_value=tables):
        changes = restating.report_restatement(spark, source)
    assert_matches_sql(changes, restating.report_restatement, source)
    assert set(rows(changes, "run_date")) == {(str(day),) for day in RUN_DATES}
    assert scan_count("invoice_lines") == 1


def test_two_month_backfill_scans_invoice_lines_once_and_cuts_once_per_month(
    spark, tmp_path
):
    source = write_source_tables(
        tmp_path,
        run_ledger=[("2024-02-27", None, None), (None, None, None)],
        **generate_month_end_tables(),
    )
    tables, scan_count = track_table_scans(report_tables(spark, source))
    first_date = date(2024, 2, 25)
    last_date = date(2024, 3, 9)
    with patch.object(runs, "report_tables", return_value=tables):
        processed_runs = runs.monitored_report_run(
            spark, source, first_date=first_date, last_date=last_date
        )
    reference_sql = f"FROM ({get_equivalent_sql(runs.monitored_report_run)}) WHERE run_date BETWEEN '{first_date}' AND '{last_date}'"
    assert_tables_equal(
        processed_runs.toArrow(), run_duckdb_query(source, reference_sql)
    )
    assert set(rows(processed_runs, "run_action")) == {
        ("closing",),
        ("daily",),
        ("skip",),
    }
    assert (scan_count("invoice_lines"), scan_count("cuts")) == (1, 2)
