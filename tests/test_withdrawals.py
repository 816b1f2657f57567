"""Test that source deletes propagate to line tables, product totals, rankings and bursts."""

import random
from collections import Counter
from pathlib import Path

import pytest

from shortfall.incremental.bursts import CutBursts
from shortfall.incremental.lines import LineTable
from shortfall.incremental.matches import DeliveryMatches, build_order_line_events
from shortfall.incremental.product_totals import ProductMonthTotals
from shortfall.incremental.rankings import MonthlyRankings
from shortfall.operators import skew
from shortfall.operators.changes import split_inserts_and_deletes, to_signed_changes
from shortfall.sources import storage
from shortfall.sources.deliveries import DeliveryStore, TableLayout
from shortfall.sources.partitioned import PartitionedTable
from shortfall.sources.schemas import SCHEMAS, SourceError
from shortfall.streaming import lines, products
from tests.support import (
    make_cut,
    list_data_files,
    make_dataframe,
    make_invoice,
    rows,
    stopping_at,
)

STREAMING_JOBS = [
    lines.stream_order_detail,
    lines.stream_late_rows,
    lines.stream_cut_invoice_match,
    products.stream_product_summary,
    products.stream_top_products,
    products.stream_cut_bursts,
]


def changes(spark, inserts=(), deletes=(), table_name="cuts"):
    return (
        to_signed_changes(make_dataframe(spark, table_name, inserts))
        .union(to_signed_changes(make_dataframe(spark, table_name, deletes), -1))
        .coalesce(2)
    )


@pytest.mark.parametrize("broadcast_rows", [0, 200_000])
def test_interrupted_delete_is_idempotent_and_skips_unaffected_partitions(
    spread_spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    table = LineTable(spread_spark, str(tmp_path), SCHEMAS["cuts"].toDDL())
    folder = tmp_path / "table"
    january_cut = make_cut(order=1, ts="2024-01-05 12:00:00")
    february_cut = make_cut(order=2, ts="2024-02-05 12:00:00")
    null_key_cut = make_cut(None, None, None, qty=None)

    def merge(delivery_id: int, inserts=(), deletes=()) -> None:
        table.merge(
            delivery_id,
            *split_inserts_and_deletes(changes(spread_spark, inserts, deletes)),
        )

    merge(0, [january_cut, february_cut, *[null_key_cut] * 30])
    merge(1, [null_key_cut, make_cut(order=3)])
    files_before = list_data_files(folder)
    correction = (
        [make_cut(order=4)],
        [february_cut, null_key_cut, null_key_cut, make_cut(order=9)],
    )
    with stopping_at(
        PartitionedTable,
        "replace",
        when=lambda partition, *_: partition.path.endswith("2024-02"),
    ):
        merge(2, *correction)
    with stopping_at(storage, "write_note"):
        merge(2, *correction)
    merge(2, *correction)
    merge(1, [null_key_cut, make_cut(order=3)])
    assert Counter(rows(table.read(), "order_id")) == {
        (1,): 1,
        (None,): 29,
        (3,): 1,
        (4,): 1,
    }
    assert {
        str(Path(path).parent) for path in files_before & list_data_files(folder)
    } == {"report_month=2024-01/delivery=0"}


def test_match_is_removed_once_when_both_sides_are_deleted(spark, tmp_path):
    matches = DeliveryMatches(spark, str(tmp_path))

    def merge_and_count_matches(
        delivery_id: int, cut_changes: tuple, invoice_changes: tuple
    ) -> int:
        matches.merge(
            delivery_id,
            build_order_line_events(
                changes(spark, *cut_changes),
                changes(spark, *invoice_changes, "invoice_lines"),
            ),
        )
        return matches.read().count()

    assert (
        merge_and_count_matches(0, ([make_cut()] * 3, []), ([make_invoice()] * 2, []))
        == 6
    )
    assert merge_and_count_matches(1, ([], [make_cut()]), ([], [make_invoice()])) == 2


def test_order_is_counted_until_its_last_cut_is_deleted(spark, tmp_path):
    totals = ProductMonthTotals(spark, str(tmp_path))
    first_cut = make_cut(order=7)
    second_cut = make_cut(order=7, qty=2)
    other_order_cut = make_cut(order=8, qty=4)
    other_product_cut = make_cut(product=2)
    totals.merge(
        0, changes(spark, [first_cut, second_cut, other_order_cut, other_product_cut])
    )
    totals.merge(1, changes(spark, [], [first_cut, other_order_cut, other_product_cut]))
    assert rows(totals.read(), "product_id", "cut_qty", "order_count") == [
        (1, "2.000", 1)
    ]
    totals.merge(2, changes(spark, [first_cut, other_order_cut]))
    assert rows(totals.read(), "product_id", "cut_qty", "order_count") == [
        (1, "7.000", 2)
    ]


def test_ranking_drops_product_without_cuts_but_keeps_zero_value_product(
    spark, tmp_path
):
    products_df = make_dataframe(
        spark, "products", [(product, "x") for product in (1, 2, 3)]
    )
    stock_df = make_dataframe(
        spark, "stock", [("1", product, 0, 0, 0) for product in (1, 2, 3)]
    )
    rankings = MonthlyRankings(spark, str(tmp_path), products_df, stock_df, n=2)
    cuts_to_delete = [make_cut(), make_cut(ts="2024-02-05 12:00:00")]
    rankings.merge(
        0,
        changes(
            spark,
            [*cuts_to_delete, make_cut(product=2, qty=0), make_cut(product=3, qty=-1)],
        ),
    )
    rankings.merge(1, changes(spark, [], cuts_to_delete))
    assert sorted(rows(rankings.read(), "top_rank", "product_id", "cut_value")) == [
        (1, 2, "0.00"),
        (2, 3, "-1.00"),
    ]


def test_deleted_cut_splits_burst_across_month_boundary(spark, tmp_path):
    bursts = CutBursts(spark, str(tmp_path))
    evening_ts = "2024-02-29 20:00:00"
    morning_ts = "2024-03-01 08:00:00"
    bridging_cut = make_cut("3", ts="2024-03-01 02:00:00")
    bursts.merge(
        0,
        changes(
            spark,
            [
                make_cut(ts=evening_ts),
                bridging_cut,
                bridging_cut,
                make_cut("2", ts=morning_ts),
                make_cut(ts=morning_ts),
            ],
        ),
    )
    bursts.merge(1, changes(spark, [], [bridging_cut]))
    assert rows(bursts.read(1)) == [(1, evening_ts, morning_ts, 4, 3, "4.00")]
    bursts.merge(2, changes(spark, [], [bridging_cut]))
    assert sorted(rows(bursts.read(1))) == [
        (1, evening_ts, evening_ts, 1, 1, "1.00"),
        (1, morning_ts, morning_ts, 2, 2, "2.00"),
    ]


def test_delivery_store_rejects_schema_mismatch(spark, tmp_path):
    def make_store(columns_ddl: str) -> DeliveryStore:
        return DeliveryStore(
            spark,
            str(tmp_path),
            sums=TableLayout(f"report_month string, {columns_ddl}", ["key"]),
        )

    make_store("key int").add(
        0, sums=spark.sql("SELECT '2024-03' AS report_month, 1 AS key")
    )
    with pytest.raises(SourceError, match="stored with other columns"):
        make_store("key int, value int").read("sums")
