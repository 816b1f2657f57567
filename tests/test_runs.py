"""Tests for report publishing: output datasets, partition overwrites on rerun and failure recovery."""

import csv
from datetime import date, datetime
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from shortfall.operators.summary import STOCK_METRICS
from shortfall.plans import publishing, reports, restating, runs
from shortfall.plans.publishing import DATASET_PERIODS
from shortfall.sources.ledger import Ledger
from shortfall.sources.partitioned import PartitionedTable
from shortfall.sources.tables import SourceError
from tests.sample_data import small_sample_tables
from tests.support import (
    append_parquet_file,
    make_arrow_table,
    assert_tables_equal,
    make_cut,
    list_data_files,
    make_invoice,
    read_partition_in_order,
    rows,
    stopping_at,
    write_source_tables,
)

DATASETS = [*DATASET_PERIODS, "indicator_display", "top_products_display"]
MID_MARCH_RANGE = {"first_date": date(2024, 3, 14), "last_date": date(2024, 3, 16)}
EXPECTED_DECISIONS = [
    ("2024-03-14", "skip", None, None, None, None, None),
    ("2024-03-15", "daily", None, "910.40", "3000000.00", "1410.40", "3000000.00"),
    ("2024-03-16", "skip", None, None, None, None, None),
]


def fail_before_ledger_append():
    return stopping_at(
        Ledger, "append", when=lambda ledger, entries: "run_action" in entries.columns
    )


def run_dates(table_path) -> list[str]:
    return sorted(
        path.name.removeprefix("run_date=") for path in table_path.glob("run_date=*")
    )


def test_manual_run_writes_every_dataset_in_report_order(
    spread_spark, spark, awkward, tmp_path
):
    runs.manual_report_run(
        spread_spark, awkward, tmp_path, datetime(2024, 3, 20, 15, 45)
    )
    assert {path.name for path in tmp_path.iterdir()} == {
        *DATASETS,
        "run_titles",
        "_claims",
    }
    for name in DATASETS:
        actual = read_partition_in_order(tmp_path / name / "run_date=2024-03-20")
        # Stock rows with the same branch and product have no defined order.
        columns = [
            column for column in actual.column_names if column not in STOCK_METRICS
        ]
        expected = getattr(reports, name)(spark, awkward).toArrow()
        assert actual.column_names == expected.column_names
        assert (
            actual.select(columns).to_pylist() == expected.select(columns).to_pylist()
        ), name
    titles = read_partition_in_order(tmp_path / "run_titles" / "run_date=2024-03-20")
    assert titles["run_title"].to_pylist() == ["Cut Report - 20/03/2024 15:45"]


def test_empty_rerun_overwrites_only_its_own_partition(spark, small, empty, tmp_path):
    runs.monitored_report_run(
        spark, small, tmp_path, date(2024, 3, 1), date(2024, 3, 15)
    )
    detail_path = tmp_path / "order_detail"
    other_partition_files = list_data_files(detail_path / "run_date=2024-03-01")
    columns = read_partition_in_order(detail_path / "run_date=2024-03-15").column_names

    totals = runs.manual_report_run(spark, empty, tmp_path, datetime(2024, 3, 15, 9))
    assert dict(rows(totals, "dataset", "row_count")) == {
        name: int("indicator" in name) for name in DATASET_PERIODS
    }
    assert (
        read_partition_in_order(detail_path / "run_date=2024-03-15").column_names
        == columns
    )
    assert list_data_files(detail_path / "run_date=2024-03-01") == other_partition_files


@pytest.mark.parametrize(
    "run",
    [
        runs.manual_report_run,
        runs.month_closing_run,
        runs.monitored_report_run,
        runs.bundle_export,
    ],
)
def test_invalid_source_schema_fails_before_writing(spark, tmp_path, run):
    source = write_source_tables(tmp_path / "source")
    pq.write_table(
        make_arrow_table("reps", []).drop(["rep_name"]),
        f"{source}/reps.parquet/part-000.parquet",
    )
    with pytest.raises(SourceError, match="reps has no column rep_name"):
        run(spark, source, tmp_path / "output")
    assert not (tmp_path / "output").exists()


def test_month_closing_recovers_from_failure_and_is_idempotent(spark, small, tmp_path):
    with fail_before_ledger_append():
        runs.month_closing_run(spark, small, tmp_path)
    totals = runs.month_closing_run(spark, small, tmp_path)
    assert (
        "2024-03",
        "order_detail",
        "2024-03-01",
        "2024-03-31",
        6,
        "1160.26",
    ) in rows(totals)
    assert rows(
        spark.read.parquet(str(tmp_path / "ledger")), "run_date", "closing_key"
    ) == [("2024-04-01", "2024-03")]

    published_files = list_data_files(tmp_path)
    rerun_totals = runs.month_closing_run(spark, small, tmp_path)
    assert rerun_totals.isEmpty() and rerun_totals.dtypes == totals.dtypes
    assert list_data_files(tmp_path) == published_files


@pytest.mark.parametrize(
    "entry", [("2024-04-02", "2024-03", None), ("2024-04-01", None, None)]
)
def test_month_closing_skips_runs_recorded_in_source_ledger(spark, tmp_path, entry):
    source = write_source_tables(tmp_path / "source", run_ledger=[entry])
    assert runs.month_closing_run(spark, source, tmp_path / "output").isEmpty()
    assert {path.name for path in (tmp_path / "output").iterdir()} == {
        "ledger",
        "_claims",
    }


def test_month_closing_requires_first_of_month(spark, small):
    with pytest.raises(ValueError, match="first"):
        runs.month_closing_run(spark, small, run_at=datetime(2024, 4, 2, 8))


def test_monitor_publishes_exactly_once_despite_failures(spark, small, tmp_path):
    with stopping_at(
        PartitionedTable,
        "replace",
        when=lambda table, *_: table.path.endswith("order_detail"),
    ):
        runs.monitored_report_run(spark, small, tmp_path, **MID_MARCH_RANGE)
    with fail_before_ledger_append():
        runs.monitored_report_run(spark, small, tmp_path, **MID_MARCH_RANGE)
    assert spark.read.parquet(str(tmp_path / "ledger")).isEmpty()

    assert (
        sorted(
            rows(runs.monitored_report_run(spark, small, tmp_path, **MID_MARCH_RANGE))
        )
        == EXPECTED_DECISIONS
    )
    assert all(run_dates(tmp_path / name) == ["2024-03-15"] for name in DATASETS)
    assert (
        read_partition_in_order(
            tmp_path / "order_detail" / "run_date=2024-03-15"
        ).num_rows
        == 6
    )

    published_files = list_data_files(tmp_path)
    assert (
        sorted(
            rows(runs.monitored_report_run(spark, small, tmp_path, **MID_MARCH_RANGE))
        )
        == EXPECTED_DECISIONS
    )
    assert list_data_files(tmp_path) == published_files


def test_backfill_matches_individual_runs(spark, awkward, tmp_path):
    runs.monitored_report_run(spark, awkward, tmp_path)
    for name in DATASETS:
        actual = read_partition_in_order(tmp_path / name / "run_date=2024-03-20")
        assert_tables_equal(actual, getattr(reports, name)(spark, awkward).toArrow())


def test_master_data_is_prefiltered_by_monthly_cuts_before_join(spread_spark, tmp_path):
    source = write_source_tables(
        tmp_path,
        cuts=[
            make_cut(product=n, order=n, ts=f"2024-0{3 if n < 100 else 1}-19 12:00:00")
            for n in range(2000)
        ],
        products=[(n, "x") for n in range(2000)],
        stock=[("1", n, 0, 0, 0) for n in range(2000)],
        order_headers=[(n, "1", "F", n, n) for n in range(2000)],
    )
    tables = publishing.report_tables(spread_spark, source)
    report = publishing.Report(tables, [date(2024, 3, 20)], publishing.ReportSettings())
    with patch.object(
        publishing, "run_detail", wraps=publishing.run_detail
    ) as detail_spy:
        assert rows(report.detail()["order_detail"], "order_id", "order_status") == [
            (n, "F") for n in range(100)
        ]
    with patch.object(
        publishing, "product_summary", wraps=publishing.product_summary
    ) as summary_spy:
        assert rows(report.summaries()["product_summary_month"], "product_id") == [
            (n,) for n in range(100)
        ]
    headers = detail_spy.call_args.args[1][2]
    stock = summary_spy.call_args.args[2]
    assert headers.count() < 200 and stock.count() < 200


def test_failure_in_second_month_preserves_first_month_output(spark, small, tmp_path):
    def list_february_closing_files() -> set[str]:
        return {
            name for name in list_data_files(tmp_path) if "run_date=2024-03-01" in name
        }

    backfill_args = (spark, small, tmp_path, date(2024, 3, 1), date(2024, 3, 15))
    with stopping_at(
        runs,
        "publish",
        when=lambda spark, report, *_: date(2024, 3, 15) in report.run_dates,
    ):
        runs.monitored_report_run(*backfill_args)
    closing_files = list_february_closing_files()
    assert runs.monitored_report_run(*backfill_args).count() == 15
    assert (
        closing_files
        and list_february_closing_files() == closing_files
        and run_dates(tmp_path / "run_titles") == ["2024-03-01", "2024-03-15"]
    )


def test_restatement_republishes_changed_reports_once_and_excludes_rows_after_run_time(
    spark, tmp_path
):
    tables = small_sample_tables()
    late_load_time = "2024-03-25 09:00:00"
    output = tmp_path / "output"
    tables["cuts"] += [
        make_cut(ts="2024-03-14 15:00:00", price=7, loaded_at=late_load_time),
        make_cut(ts="2024-03-15 09:00:00", price=999),
    ]
    tables["run_ledger"] = [
        (day, None, None) for day in ("2024-03-01", "2024-03-15", "2024-03-16")
    ]
    source = write_source_tables(tmp_path / "source", **tables)
    with stopping_at(
        PartitionedTable,
        "replace",
        when=lambda table, *_: table.path.endswith("restatements"),
    ):
        restating.report_restatement(spark, source, output)
    assert sorted(rows(restating.report_restatement(spark, source, output))) == [
        (
            "2024-03-15",
            "day",
            "1",
            1,
            "300.40",
            "307.40",
            "1000000.00",
            "1000000.00",
            3,
            4,
        ),
        (
            "2024-03-15",
            "month",
            "1",
            1,
            "800.40",
            "807.40",
            "1000000.00",
            "1000000.00",
            4,
            5,
        ),
    ]
    assert all(run_dates(output / name) == ["2024-03-15"] for name in DATASETS)
    summary = read_partition_in_order(
        output / "product_summary_month" / "run_date=2024-03-15"
    )
    assert str(summary["cut_value"][0]) == "507.25"

    published_files = list_data_files(output)
    assert (
        restating.report_restatement(spark, source, output).count() == 2
        and list_data_files(output) == published_files
    )


def test_run_is_due_at_8am_and_skipped_dates_are_not_reprocessed(spark, tmp_path):
    source = write_source_tables(tmp_path / "source", **small_sample_tables())
    output = tmp_path / "output"

    def run_monitor(now: datetime) -> list[tuple]:
        return rows(
            runs.monitored_report_run(spark, source, output, **MID_MARCH_RANGE, now=now)
        )

    assert run_monitor(datetime(2024, 3, 14, 7, 59, 59)) == []
    assert run_monitor(datetime(2024, 3, 14, 8)) == EXPECTED_DECISIONS[:1]
    append_parquet_file(
        source, "invoice_lines", [make_invoice(ts="2024-03-13 12:00:00")]
    )
    assert run_monitor(datetime(2024, 3, 15, 7)) == EXPECTED_DECISIONS[:1]


@pytest.mark.parametrize("fault", ["missing", "unreadable"])
def test_missing_or_corrupt_ledger_is_treated_as_empty(spark, tmp_path, fault):
    for name, records in small_sample_tables().items():
        append_parquet_file(tmp_path / "source", name, records)
    if fault == "unreadable":
        for path in (
            tmp_path / "source" / "run_ledger.parquet",
            tmp_path / "output" / "ledger" / "part-0.parquet",
        ):
            path.parent.mkdir(parents=True, exist_ok=True)
            # Simulate a corrupt Parquet file.
            path.write_bytes(b"not a Parquet file")
    run_date = date(2024, 3, 14)
    decisions = runs.monitored_report_run(
        spark, tmp_path / "source", tmp_path / "output", run_date, run_date
    )
    assert rows(decisions) == EXPECTED_DECISIONS[:1]


def test_export_writes_standard_csv_in_report_order(spark, awkward, empty, tmp_path):
    runs.bundle_export(spark, awkward, tmp_path)
    expected = reports.order_detail(spark, awkward, date(2024, 3, 1))
    exported_rows = []
    for path in sorted(
        (tmp_path / "export" / "order_detail" / "run_date=2024-03-01").glob("part-*")
    ):
        with path.open(encoding="utf-8", newline="") as file:
            header, *data_rows = csv.reader(file)
        assert header == expected.columns
        exported_rows += data_rows
    assert exported_rows == [
        ["" if value is None else str(value) for value in row]
        for row in expected.collect()
    ]
    assert runs.bundle_export(spark, empty, tmp_path).isEmpty()
