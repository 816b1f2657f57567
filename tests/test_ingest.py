"""Tests for idempotency and failure recovery in fact landing, upserts and extract ingestion."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from shortfall.functions.dates import day_of
from shortfall.plans import ingest, reports
from shortfall.sources import storage
from tests.support import (
    append_parquet_file,
    assert_matches_sql,
    make_cut,
    list_data_files,
    mark_exhaustive,
    make_invoice,
    rows,
    stopping_at,
    write_source_tables,
)

UPSERT_JOBS = [ingest.daily_totals_upsert, ingest.product_month_upsert]
FAILURE_POINTS = {
    "before writing": (DataFrameWriter, "parquet", lambda *_: True),
    "between tables": (
        DataFrameWriter,
        "parquet",
        lambda writer, path, *_: "/totals/" in path,
    ),
    "before the record": (
        storage,
        "write_note",
        lambda spark, path, *_: "applied" in path,
    ),
}


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory) -> str:
    """Write a source with one order's same-day, sub-cent amounts in three deliveries, and a day with no updates."""
    load_times = ["2024-01-31 23:59:59", "2024-02-01 00:00:00", "2024-03-15 00:00:00"]
    cuts = [
        make_cut(ts="2024-01-20 10:00:00", price="0.004", loaded_at=loaded_at)
        for loaded_at in load_times
    ]
    other_cuts = [
        make_cut(ts="2023-12-05 10:00:00"),
        make_cut(order=101, ts="2024-01-21 10:00:00", loaded_at=load_times[1]),
    ]
    invoices = [
        make_invoice(ts="2024-01-20 10:00:00", amount="0.005", loaded_at=loaded_at)
        for loaded_at in load_times
    ]
    return write_source_tables(
        tmp_path_factory.mktemp("deliveries"),
        cuts=cuts + other_cuts,
        invoice_lines=invoices,
    )


@pytest.mark.parametrize("job", UPSERT_JOBS)
def test_upsert_preserves_unaffected_partitions_and_ignores_replays(
    spark, deliveries, tmp_path, job
):
    job(spark, deliveries, tmp_path, [1])
    december_files = {path for path in list_data_files(tmp_path) if "2023-12" in path}
    assert_matches_sql(job(spark, deliveries, tmp_path, [3, 2]), job, deliveries)
    merged_files = list_data_files(tmp_path)
    assert december_files and december_files <= merged_files
    job(spark, deliveries, tmp_path, [1, 2, 3])
    assert list_data_files(tmp_path) == merged_files


@pytest.mark.parametrize("stop", FAILURE_POINTS)
@pytest.mark.parametrize("job", UPSERT_JOBS)
def test_failed_delivery_is_applied_exactly_once_on_retry(
    spark, deliveries, tmp_path, job, stop
):
    job(spark, deliveries, tmp_path, [1])
    with stopping_at(*FAILURE_POINTS[stop]):
        job(spark, deliveries, tmp_path, [2])
    assert_matches_sql(job(spark, deliveries, tmp_path, [3, 2]), job, deliveries)


def test_reports_on_landed_facts_use_partition_pruning(spark, small, tmp_path, capsys):
    ingest.fact_landing(spark, small, tmp_path)
    assert_matches_sql(
        ingest.fact_landing(spark, small, tmp_path), ingest.fact_landing, small
    )
    quarantine = spark.read.parquet(str(tmp_path / "quarantine" / "cuts"))
    assert rows(quarantine, "order_id", "outcome") == [(104, "no_branch")]

    report = reports.cut_indicator_day(spark, tmp_path, date(2024, 3, 15))
    report.explain("formatted")
    assert capsys.readouterr().out.count("PartitionFilters: [isnotnull(report_day") == 2
    assert rows(report) == rows(
        reports.cut_indicator_day(spark, small, date(2024, 3, 15))
    )


def test_landing_is_idempotent_and_preserves_quarantined_rows(spark, tmp_path):
    first_source = write_source_tables(
        tmp_path / "first",
        cuts=[
            make_cut(),
            make_cut(),
            make_cut(None),
            make_cut(None),
            make_cut(ts=None),
        ],
    )
    second_source = write_source_tables(
        tmp_path / "second",
        cuts=[make_cut(ts="2024-03-20 10:00:00"), make_cut(None, order=7)],
    )
    ingest.fact_landing(spark, first_source, tmp_path / "landed")
    files_before = list_data_files(tmp_path / "landed")
    assert_matches_sql(
        ingest.fact_landing(spark, first_source, tmp_path / "landed"),
        ingest.fact_landing,
        first_source,
    )
    assert list_data_files(tmp_path / "landed") == files_before

    ingest.fact_landing(spark, second_source, tmp_path / "landed")
    assert spark.read.parquet(str(tmp_path / "landed" / "cuts")).count() == 3
    rejects = rows(
        spark.read.parquet(str(tmp_path / "landed" / "quarantine" / "cuts")),
        "order_id",
        "outcome",
    )
    assert sorted(rejects) == [
        (7, "no_branch"),
        (100, "no_branch"),
        (100, "no_branch"),
        (100, "no_ts"),
    ]


def test_ingest_quarantines_raw_fields_and_adds_only_new_records(spark, tmp_path):
    valid_fields = [("branch_id", "1"), ("ts", "2024-03-19 14:05:00")]
    invalid_fields = [("TS", "19/03/2024")]
    source = write_source_tables(
        tmp_path / "source", revenue_extract=[(1, valid_fields), (2, invalid_fields)]
    )
    ingest.extract_ingest(spark, source, tmp_path)
    append_parquet_file(source, "revenue_extract", [(3, valid_fields)])
    ingested = ingest.extract_ingest(spark, source, tmp_path)
    assert sorted(rows(ingested, "record_id", "accepted")) == [
        (1, True),
        (2, False),
        (3, True),
    ]
    assert rows(
        spark.read.parquet(str(tmp_path / "quarantine" / "revenue_extract")),
        "raw_fields",
    ) == [(invalid_fields,)]
