"""Tests for incremental merge I/O cost, compaction and ranking updates."""

import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shortfall.incremental.bursts import CutBursts
from shortfall.incremental.matches import DeliveryMatches, build_order_line_events
from shortfall.incremental.product_totals import ProductMonthTotals
from shortfall.incremental.rankings import MonthlyRankings
from shortfall.sources import deliveries, storage
from shortfall.sources.deliveries import DeliveryStore, TableLayout
from tests.support import make_cut, list_data_files, make_dataframe, rows, stopping_at

HISTORY_ROWS, PRODUCTS = 400_000, 200_000


def get_bytes_read(spark) -> int:
    file_system = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")
    return sum(
        statistics.getBytesRead() for statistics in file_system.getAllStatistics()
    )


@pytest.mark.parametrize(
    "kind", [CutBursts, ProductMonthTotals, MonthlyRankings, DeliveryMatches]
)
def test_merging_one_late_cut_reads_and_writes_small_fraction_of_state(
    spark, tmp_path, kind
):
    # Vectored reads bypass Hadoop's byte counters.
    spark = spark.newSession()
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    history = spark.range(HISTORY_ROWS).selectExpr(
        "'1' AS branch_id",
        f"xxhash64(id % {PRODUCTS}) AS product_id",
        "xxhash64(id) AS order_id",
        "TIMESTAMP_NTZ '2024-03-01' + make_dt_interval(0, 0, 0, id * 6) AS ts",
        "CAST(1 AS decimal(14,3)) AS qty",
        "CAST(abs(hash(id)) / 1000 AS decimal(14,6)) AS unit_price",
    )
    products = spark.range(PRODUCTS).selectExpr("xxhash64(id) AS product_id")
    master_tables = [
        products.withColumn("description", lit("x")),
        products.withColumn("branch_id", lit("1")),
    ]
    state = kind(
        spark, str(tmp_path), *([*master_tables, 1] if kind is MonthlyRankings else [])
    )

    def merge_delivery(delivery_id: int, cuts) -> None:
        events = build_order_line_events(
            cuts, make_dataframe(spark, "invoice_lines", [])
        )
        state.merge(delivery_id, events if kind is DeliveryMatches else cuts)

    merge_delivery(0, history)
    late_cut = make_dataframe(
        spark, "cuts", [make_cut(*history.first()[:3], "2024-03-01 01:00:00")]
    )
    files_before = list_data_files(tmp_path)
    bytes_read_before = get_bytes_read(spark)
    state_bytes = sum((tmp_path / name).stat().st_size for name in files_before)
    merge_delivery(1, late_cut)
    assert get_bytes_read(spark) - bytes_read_before < 0.25 * state_bytes
    assert (
        0
        < sum(
            pq.read_metadata(tmp_path / name).num_rows
            for name in list_data_files(tmp_path) - files_before
        )
        <= 6
    )


def test_compaction_preserves_sums_and_limits_part_count_after_failure(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(deliveries, "PARTS_PER_LEVEL", 3)

    def sum_by_key(changes):
        return changes.groupBy("report_month", "key").agg(F.sum("value").alias("value"))

    layout = TableLayout(
        "report_month string, key int, value bigint", ["key"], sum_by_key
    )
    store = DeliveryStore(spark, str(tmp_path), sums=layout)
    for delivery_id in range(1, 11):
        changes = spark.sql(
            f"SELECT '2024-03' AS report_month, {delivery_id % 2} AS key, {delivery_id} AS value"
        )
        changes = changes.filter("value != 4")
        if delivery_id == 9:
            with stopping_at(storage, "write_note"):
                store.add(delivery_id, sums=changes)
            assert sorted(rows(store.read("sums"), "key", "value")) == [
                (0, 16),
                (1, 16),
            ]
        store.add(delivery_id, sums=changes)
        store.add(delivery_id, sums=changes)
    assert sorted(rows(store.read("sums"), "key", "value")) == [(0, 26), (1, 25)]
    assert len({Path(name).parent for name in store.read("sums").inputFiles()}) == 2


def test_rankings_reflect_positive_and_negative_deltas_after_each_delivery(
    spark, tmp_path
):
    rng, totals = random.Random(4), Counter()
    products = make_dataframe(
        spark, "products", [(product, "x") for product in range(6)]
    )
    stock = make_dataframe(
        spark,
        "stock",
        [(branch, product, 0, 0, 0) for branch in "1234" for product in range(6)],
    )
    rankings = MonthlyRankings(spark, str(tmp_path), products, stock, n=2)
    for delivery_id, row_count in enumerate([25, 5, 5, 5]):
        changes = [
            (rng.choice("1234"), rng.randrange(6), rng.randint(-4, 4))
            for _ in range(row_count)
        ]
        rankings.merge(
            delivery_id,
            make_dataframe(
                spark, "cuts", [make_cut(*key, qty=qty) for *key, qty in changes]
            ),
        )
        for branch, product, qty in changes:
            totals[branch, product] += qty
        ranked = sorted(totals, key=lambda key: (-totals[key], key))
        expected = [
            key
            for branch in "1234"
            for key in [key for key in ranked if key[0] == branch][:2]
        ]
        assert (
            rows(
                rankings.read().orderBy("branch_id", "top_rank"),
                "branch_id",
                "product_id",
            )
            == expected
        )
