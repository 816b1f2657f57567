"""Test that a stream's final output is independent of batching, arrival order and restarts."""

import random
from concurrent.futures import ThreadPoolExecutor
from queue import Queue

import pytest
from pyspark.sql.streaming import DataStreamWriter

from shortfall.jobs import discover_jobs
from shortfall.plans import ingest
from shortfall.session import run_concurrently
from shortfall.sources.ledger import Ledger
from shortfall.sources.schemas import FACT_TABLES
from shortfall.sources.tables import SourceError
from shortfall.streaming import indicators, lines, products
from shortfall.streaming.runner import TriggerConfig
from tests.sample_data import generate_edge_case_tables
from tests.support import (
    append_parquet_file,
    make_cut,
    list_data_files,
    make_dataframe,
    make_invoice,
    rows,
    stopping_at,
    write_source_tables,
)

STREAMING_JOBS = [
    job for name, job in discover_jobs().items() if name.startswith("stream_")
]


@pytest.fixture(scope="module")
def restarted(spark, tmp_path_factory):
    """Run all streams over three out-of-order micro-batches, simulating a crash just before the second commits."""
    tables = generate_edge_case_tables()
    output = tmp_path_factory.mktemp("streams")
    shuffled_facts = {
        name: random.Random(3).sample(tables[name], len(tables.pop(name)))
        for name in FACT_TABLES
    }
    source = write_source_tables(
        tmp_path_factory.mktemp("arrivals"),
        **tables,
        **{name: shuffled_facts[name][0::3] for name in FACT_TABLES}
    )

    def append_batch_and_run(batch_index: int) -> list:
        for name in FACT_TABLES:
            append_parquet_file(source, name, shuffled_facts[name][batch_index::3])
        return run_concurrently(
            spark,
            lambda job: job(spark, source, output, TriggerConfig(files_per_batch=1)),
            STREAMING_JOBS,
        )

    append_batch_and_run(1)
    assert len(list(output.glob("*/checkpoint/commits/1"))) == len(STREAMING_JOBS)
    for commit_file in output.glob("*/checkpoint/commits/*1*"):
        commit_file.unlink()
    return source, dict(zip(STREAMING_JOBS, append_batch_and_run(2)))


def test_day_is_finalized_when_event_time_reaches_cutoff(spark, tmp_path):
    late_invoice = make_invoice(amount=5, loaded_at="2024-03-20 08:00:00")
    source = write_source_tables(
        tmp_path / "source",
        invoice_lines=[
            make_invoice(),
            late_invoice,
            make_invoice(ts="2024-03-20 07:59:59"),
        ],
    )
    assert indicators.stream_daily_indicator(spark, source, tmp_path).isEmpty()
    append_parquet_file(source, "cuts", [make_cut(ts="2024-03-20 08:00:00")])
    finalized_df = indicators.stream_daily_indicator(spark, source, tmp_path)
    assert rows(finalized_df) == [("2024-03-19", "1", "0.00", "1000.00", 0.0)]


def test_crash_between_output_and_ledger_writes_does_not_republish(spark, tmp_path):
    cuts = [make_cut(ts="2024-03-18 12:00:00"), make_cut(ts="2024-03-20 09:00:00")]
    source = write_source_tables(
        tmp_path / "source", cuts=cuts, invoice_lines=[make_invoice()]
    )
    folder = tmp_path / "published_days"
    with stopping_at(Ledger, "append"):
        indicators.stream_publish_once(spark, source, tmp_path)
    published_files = list_data_files(folder / "table")

    append_parquet_file(source, "cuts", [make_cut(ts="2024-03-20 10:00:00")])
    result = indicators.stream_publish_once(spark, source, tmp_path)
    assert sorted(rows(result, "report_day", "branch_id")) == [
        ("2024-03-19", "1"),
        ("2024-03-19", "TOTAL"),
    ]
    assert list_data_files(folder / "table") == published_files
    ledger = rows(spark.read.parquet(str(folder / "ledger")), "report_day", "outcome")
    assert sorted(ledger) == [("2024-03-18", "skipped"), ("2024-03-19", "published")]


def test_late_revenue_retracts_alert(spark, tmp_path):
    source = write_source_tables(
        tmp_path / "source", cuts=[make_cut()], invoice_lines=[make_invoice()]
    )
    assert rows(indicators.stream_target_alerts(spark, source, tmp_path), "alert") == [
        ("raised",)
    ]
    append_parquet_file(
        source,
        "invoice_lines",
        [
            make_invoice(
                ts="2024-03-02 10:00:00", amount=9000, loaded_at="2024-04-09 00:00:00"
            )
        ],
    )
    assert indicators.stream_target_alerts(spark, source, tmp_path).isEmpty()


def test_late_cut_merges_bursts_across_month_boundary(spark, tmp_path):
    separated_cuts = [
        make_cut(ts="2024-02-29 20:00:00"),
        make_cut("2", ts="2024-03-01 08:00:00"),
    ]
    source = write_source_tables(tmp_path / "source", cuts=separated_cuts * 2)
    assert products.stream_cut_bursts(spark, source, tmp_path).isEmpty()
    append_parquet_file(source, "cuts", [make_cut(None, ts="2024-03-01 02:00:00")])
    expected_burst = (1, "2024-02-29 20:00:00", "2024-03-01 08:00:00", 5, 2, "5.00")
    assert rows(products.stream_cut_bursts(spark, source, tmp_path)) == [expected_burst]


def test_negative_cut_restores_displaced_product_to_top_n(spark, tmp_path):
    master_tables = {
        "products": [(1, "a"), (2, "b")],
        "stock": [("1", 1, 0, 0, 0), ("1", 2, 0, 0, 0)],
    }
    source = write_source_tables(
        tmp_path / "source",
        cuts=[make_cut(product=1), make_cut(product=2, qty=5)],
        **master_tables
    )
    assert rows(
        products.stream_top_products(spark, source, tmp_path, n=1), "product_id"
    ) == [(2,)]
    append_parquet_file(source, "cuts", [make_cut(product=2, qty=-5)])
    assert rows(
        products.stream_top_products(spark, source, tmp_path, n=1), "product_id"
    ) == [(1,)]


def test_match_window_spans_adjacent_months_with_inclusive_bounds(spark, tmp_path):
    timestamps = [
        "2024-02-29 23:29:59",
        "2024-02-29 23:30:00",
        "2024-04-03 12:00:00",
        "2024-04-03 12:00:00.500",
    ]
    source = write_source_tables(
        tmp_path / "source", invoice_lines=[make_invoice(ts=ts) for ts in timestamps]
    )
    assert lines.stream_cut_invoice_match(spark, source, tmp_path).isEmpty()
    append_parquet_file(
        source,
        "cuts",
        [make_cut(ts="2024-03-01 00:30:00"), make_cut(ts="2024-03-31 12:00:00")],
    )
    matches = lines.stream_cut_invoice_match(spark, source, tmp_path)
    assert sorted(rows(matches, "invoice_ts")) == [(timestamps[1],), (timestamps[2],)]


def test_stream_with_processing_time_trigger_runs_until_stopped(spark, tmp_path):
    source = write_source_tables(tmp_path / "source", cuts=[make_cut()])
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    started_queries = Queue()
    trigger = TriggerConfig(interval="1 second", on_start=started_queries.put)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            indicators.stream_month_to_date, spark, source, tmp_path, trigger
        )
        query = started_queries.get(timeout=120)
        try:
            query.processAllAvailable()
            append_parquet_file(source, "invoice_lines", [make_invoice()])
            query.processAllAvailable()
            # Wait again: a trigger already in progress when the file arrived may have reported no new data.
            query.processAllAvailable()
        finally:
            query.stop()
    assert rows(future.result(), "cut_value", "revenue") == [("1.00", "1000.00")]
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions


def test_stream_started_on_files_counts_reingested_rows_once_and_fails_on_deletes(
    spark, tmp_path
):
    landing_folder = tmp_path / "landed"

    def make_late_cuts(order_ids: list[int]) -> list[tuple]:
        return [
            make_cut(order=order_id, loaded_at="2024-04-01 00:00:00")
            for order_id in order_ids
        ]

    def ingest_and_count_late_rows(
        name: str, order_ids: list[int], output: str = "stream"
    ) -> int:
        source = write_source_tables(
            tmp_path / name,
            cuts=make_late_cuts(order_ids),
            invoice_lines=[make_invoice()],
        )
        ingest.fact_landing(spark, source, landing_folder)
        return lines.stream_late_rows(spark, landing_folder, tmp_path / output).count()

    for name, records in {
        "cuts": make_late_cuts([1]),
        "invoice_lines": [make_invoice()],
    }.items():
        make_dataframe(spark, name, records).write.parquet(
            str(landing_folder / name / "report_day=2024-03-19")
        )
    assert (
        lines.stream_late_rows(spark, landing_folder, tmp_path / "stream").count() == 1
    )
    assert (
        ingest_and_count_late_rows("first", [1])
        == ingest_and_count_late_rows("again", [1])
        == 1
    )
    assert ingest_and_count_late_rows("late", [1, 1, 5]) == 3
    with pytest.raises(
        SourceError, match="rows of cuts from 2024-03-19 on were changed or removed"
    ):
        ingest_and_count_late_rows("withdrawn", [5])
    assert ingest_and_count_late_rows("afresh", [5], output="new stream") == 1


def test_stream_start_does_not_modify_caller_session_config(
    spark, small, tmp_path, monkeypatch
):
    conf_key = "spark.sql.shuffle.partitions"
    original_start = DataStreamWriter.start
    observed_values = []
    monkeypatch.setattr(
        DataStreamWriter,
        "start",
        lambda writer: observed_values.append(spark.conf.get(conf_key))
        or original_start(writer),
    )
    indicators.stream_month_to_date(spark, small, tmp_path)
    assert observed_values == [spark.conf.get(conf_key)] == ["8"]
    assert len(list(tmp_path.glob("*/checkpoint/state/0/[0-9]*"))) == 2
