"""Tests for single-writer folder locks (claims) with concurrent, killed and stalled runs."""

import threading
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from shortfall.cli import main
from shortfall.plans import history, ingest, restating, runs
from shortfall.sources import claims, storage
from shortfall.sources.claims import FolderInUse, claimed
from shortfall.streaming import indicators
from tests.support import (
    make_cut,
    list_data_files,
    make_invoice,
    get_hadoop_only_uri,
    rows,
    write_source_tables,
)

RUN_DATE = date(2024, 3, 15)


@pytest.fixture(autouse=True)
def quick_heartbeat(monkeypatch):
    monkeypatch.setattr(claims, "HEARTBEAT_SECONDS", 0.1)


def test_exactly_one_concurrent_run_acquires_lock(spark, tmp_path, monkeypatch):
    create_barrier = threading.Barrier(6)
    attempt_barrier = threading.Barrier(6)
    original_create = storage.create_new
    monkeypatch.setattr(
        storage,
        "create_new",
        lambda *args: (create_barrier.wait(60), original_create(*args))[1],
    )

    def try_acquire(_) -> bool:
        try:
            with claimed(spark, tmp_path):
                attempt_barrier.wait(60)
                return True
        except FolderInUse:
            attempt_barrier.wait(60)
            return False

    with ThreadPoolExecutor(6) as pool:
        assert [sum(pool.map(try_acquire, range(6))) for _ in range(10)] == [1] * 10


def test_failed_run_releases_lock_immediately(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), claimed(spark, tmp_path):
        raise ZeroDivisionError
    with claimed(spark, tmp_path) as claim:
        assert claim.number == 2 and (tmp_path / "_claims" / "1.released").exists()


def test_stale_lock_is_taken_over_and_previous_holder_cannot_continue(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(claims, "PATIENCE_SECONDS", 0.5)
    stale_claim = claims.Claim(spark, tmp_path, 1)
    storage.create_new(spark, stale_claim.path)
    with claimed(spark, tmp_path), pytest.raises(FolderInUse, match="taken over"):
        stale_claim.confirm()


@pytest.mark.parametrize(
    "job, folder",
    [
        (runs.manual_report_run, ""),
        (runs.month_closing_run, ""),
        (runs.bundle_export, "export"),
        (ingest.fact_landing, ""),
        (ingest.daily_totals_upsert, "daily_totals"),
        (history.daily_indicator_backfill, "daily_indicator_history"),
        (indicators.stream_month_to_date, "month_to_date"),
    ],
)
def test_job_writes_no_data_to_locked_folder(spark, small, tmp_path, job, folder):
    with claimed(spark, tmp_path / folder), pytest.raises(
        FolderInUse, match="another run is writing"
    ):
        job(spark, small, tmp_path)
    assert not list_data_files(tmp_path)


def test_concurrent_monitored_run_exits_with_clear_error(
    spark, small, tmp_path, monkeypatch, capsys
):
    original_publish = runs.publish

    def start_second_run_and_publish(*args):
        with pytest.raises(SystemExit):
            main(
                [
                    "monitored",
                    "--source",
                    small,
                    "--output",
                    str(tmp_path),
                    "--at",
                    f"{RUN_DATE}T09:00",
                ],
                spark,
            )
        return original_publish(*args)

    monkeypatch.setattr(runs, "publish", start_second_run_and_publish)
    assert rows(
        runs.monitored_report_run(spark, small, tmp_path, RUN_DATE, RUN_DATE),
        "run_action",
    ) == [("daily",)]
    assert "another run is writing" in capsys.readouterr().err


def test_monitored_run_writes_no_ledger_entry_after_losing_lock(
    spark, small, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        runs, "publish", lambda *_: (tmp_path / "_claims" / "2").touch()
    )
    with pytest.raises(FolderInUse, match="taken over"):
        runs.monitored_report_run(spark, small, tmp_path, RUN_DATE, RUN_DATE)
    assert spark.read.parquet(str(tmp_path / "ledger")).isEmpty()


def test_restatement_records_no_changes_after_losing_lock(spark, tmp_path, monkeypatch):
    late_cut = make_cut(loaded_at="2024-03-22 10:00:00")
    ledger = [("2024-03-20", None, None)]
    source = write_source_tables(
        tmp_path / "source",
        cuts=[late_cut],
        invoice_lines=[make_invoice()],
        run_ledger=ledger,
    )
    output = tmp_path / "reports"
    publish = restating.publish
    monkeypatch.setattr(
        restating,
        "publish",
        lambda *args: ((output / "_claims" / "2").touch(), publish(*args))[1],
    )
    with pytest.raises(FolderInUse, match="taken over"):
        restating.report_restatement(spark, source, output)
    assert not list(output.glob("restatements/run_date=*"))


def test_locking_works_on_non_local_file_system(spark, tmp_path):
    folder_uri = get_hadoop_only_uri(spark, tmp_path)
    with claimed(spark, folder_uri) as first_claim:
        assert not storage.create_new(spark, first_claim.path)
        with pytest.raises(FolderInUse), claimed(spark, folder_uri):
            pass
    with claimed(spark, folder_uri) as second_claim:
        assert second_claim.number == 2
