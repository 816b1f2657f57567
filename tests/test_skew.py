"""Test the code paths for large or skewed data by forcing them on small tables."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc_nulls_first,
    expr,
    last,
    row_number,
    spark_partition_id,
)
from shortfall.operators import detail, pairs, skew, slices
from shortfall.operators.components import connected_components
from shortfall.sources.schemas import DETAIL_MASTER_TABLES
from shortfall.sources.tables import read_tables
from tests.support import make_cut, make_dataframe, rows, write_source_tables

SKEW_RESISTANT_JOBS = [
    *(
        "detail_order",
        "excluded_cuts",
        "cut_price_outliers",
        "time_to_next_invoice",
        "unpriced_cut_valuation",
    ),
    *(
        "order_detail",
        "summary_order",
        "cut_pareto",
        "target_gap_products",
        "shortage_episodes",
    ),
    *("shortage_clusters", "cut_drilldown_totals", "indicator_for_periods"),
    *("stream_product_summary", "stream_cut_invoice_match", "stream_order_detail"),
]


@pytest.fixture
def lopsided(spread_spark):
    """Return 6,000 skewed rows in 12 partitions; half have key 0, and a third share the same key and value."""
    return spread_spark.range(6000, numPartitions=12).selectExpr(
        "id",
        "IF(id % 6 < 3, 0, id % 997) AS key",
        "IF(id % 6 < 2, 5, nullif(hash(id) % 40, 0)) AS value",
    )


def get_max_partition_share(df, partition_col) -> float:
    sizes = [
        size
        for _, size in df.select(partition_col.alias("part"))
        .groupBy("part")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spread_spark, lopsided, how):
    lookup_df = spread_spark.range(800).selectExpr("id % 500 AS key", "id AS payload")
    salted_df = skew.skew_join(lopsided, lookup_df, ["key"], how)
    assert Counter(rows(salted_df)) == Counter(
        rows(lopsided.join(lookup_df, "key", how))
    )


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize("words", [1, 1000])
def test_bloom_filtered_join_matches_plain_join_at_any_filter_saturation(
    spread_spark, lopsided, monkeypatch, how, words
):
    monkeypatch.setattr(skew, "_FILTER_WORDS", words)
    join_keys = ["key", "value"]
    lookup_df = lopsided.filter("id < 200").select(join_keys)
    assert Counter(
        rows(skew.bloom_filtered_join(lopsided, lookup_df, join_keys, how))
    ) == Counter(rows(lopsided.join(lookup_df, join_keys, how)))


def test_salting_distributes_hot_key_across_partitions(spread_spark, lopsided):
    lookup_df = spread_spark.range(997).toDF("key")
    assert (
        get_max_partition_share(lopsided.join(lookup_df, "key"), spark_partition_id())
        > 0.5
    )
    assert (
        get_max_partition_share(
            skew.skew_join(lopsided, lookup_df, ["key"]), spark_partition_id()
        )
        < 0.33
    )


@pytest.fixture(scope="module")
def hot_teams(tmp_path_factory) -> str:
    """Write skewed tables: 40% of cuts lack a header, 40% share a rep, and 40% have a null product; 40% of stock rows share a key."""
    return write_source_tables(
        tmp_path_factory.mktemp("hot_teams"),
        files=16,
        cuts=[
            make_cut(product=None if n % 15 < 6 else n, order=n) for n in range(3000)
        ],
        order_headers=[
            (n, "1", "F", *[7 if n % 5 < 4 else n] * 2)
            for n in range(3000)
            if n % 5 >= 2
        ],
        products=[(n, "x") for n in range(3000)],
        stock=[("1", n, 0, 0, 0) for n in [*range(750), *[-1] * 500]],
        supervisors=[(n, "s") for n in range(3000)],
        reps=[(n, "r") for n in range(3000)],
    )


def test_detail_joins_sample_cuts_only_once(spread_spark, hot_teams, monkeypatch):
    tables = read_tables(spread_spark, hot_teams, "cuts", *DETAIL_MASTER_TABLES)
    sample_calls = []
    original_sample = type(tables[0]).sample
    monkeypatch.setattr(
        type(tables[0]),
        "sample",
        lambda *args, **kwargs: sample_calls.append(1)
        or original_sample(*args, **kwargs),
    )
    assert (
        get_max_partition_share(
            detail.build_detail_lines(*tables), spark_partition_id()
        )
        < 0.3
        and len(sample_calls) == 1
    )


def test_salted_join_preserves_rows_after_shuffle_output_loss(spread_spark, lopsided):
    lookup_df = spread_spark.range(997).toDF("key")
    map_output_tracker = spread_spark.sparkContext._jsc.sc().env().mapOutputTracker()
    host = (
        spread_spark.sparkContext._jsc.sc().env().blockManager().blockManagerId().host()
    )
    seen_ids = []
    # Partitions are fetched one at a time, so later ones come from recomputed tasks.
    for row in skew.skew_join(lopsided, lookup_df, ["key"]).toLocalIterator():
        seen_ids.append(row.id)
        if len(seen_ids) % 2000 == 0:
            map_output_tracker.removeOutputsOnHost(host)
    assert sorted(seen_ids) == list(range(6000))


def test_slices_split_tied_sort_keys_and_are_not_coalesced_by_aqe(
    spread_spark, lopsided
):
    spread_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    sliced_df = slices.sort_into_slices(
        lopsided, ["key", "value"], skew.partition_count_for_input(lopsided)
    )
    assert get_max_partition_share(sliced_df, col(slices.SLICE)) < 0.2


def test_global_rank_matches_unpartitioned_window_and_is_sorted(lopsided):
    sort_order = [desc_nulls_first("value"), asc("key")]
    ranked = rows(
        slices.with_global_rank(lopsided, ["value", "key"], sort_order, "rank"),
        "rank",
        "id",
    )
    assert sorted(ranked) == sorted(
        rows(lopsided.select(F.rank().over(Window.orderBy(*sort_order)), "id"))
    )
    assert [rank for rank, _ in ranked] == sorted(rank for rank, _ in ranked)


def test_running_totals_match_plain_window(lopsided):
    filled_df = lopsided.fillna(0)
    window = Window.partitionBy("key").orderBy("id")
    expected_cols = [
        row_number().over(window),
        F.sum("value").over(window),
        F.sum("value").over(Window.partitionBy("key")),
    ]
    result = slices.with_running_totals(filled_df, ["key"], ["id"], "value")
    assert sorted(rows(result)) == sorted(rows(filled_df.select("*", *expected_cols)))


def test_previous_non_null_forward_fills_across_all_null_slices(lopsided):
    sparse_col = expr("IF(id IN (6, 3, 5400), id, NULL)")
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result = slices.with_previous_non_null(
        lopsided, ["key"], ["id"], {"seen": sparse_col}
    )
    assert dict(rows(result, "id", "seen")) == dict(
        rows(lopsided.select("id", last(sparse_col, True).over(preceding_window)))
    )


@pytest.mark.parametrize(
    "min_orders, min_overlap",
    [(1, 0), (3, 0), (1, Fraction(1, 3)), (3, Fraction(1, 4))],
)
def test_product_pairs_for_large_orders_match_brute_force(
    spark, min_orders, min_overlap
):
    rng = random.Random(min_orders)
    order_sizes = [40, 30, 30, 12, 9, 9, 7, 5, *rng.choices(range(1, 5), k=60)]
    orders = [rng.sample(range(40), size) for size in order_sizes]
    lines = [
        make_cut(product=product, order=order_id)
        for order_id, order in enumerate(orders)
        for product in order
    ]
    cuts = make_dataframe(spark, "cuts", lines * 2)
    pair_counts = Counter(
        pair for order in orders for pair in combinations(sorted(order), 2)
    )
    order_counts = Counter(product for order in orders for product in order)
    expected = [
        (a, b, n)
        for (a, b), n in pair_counts.items()
        if n >= max(min_orders, min_overlap * (order_counts[a] + order_counts[b] - n))
    ]
    result = pairs.find_co_cut_product_pairs(
        cuts, min_orders, block_size=4, min_overlap=Fraction(min_overlap)
    )
    assert expected and sorted(
        rows(result, "product_a", "product_b", "shared_orders")
    ) == sorted(expected)


def test_large_orders_are_counted_without_generating_all_pairs(spark):
    # Self-joining these two orders would produce ten billion product pairs.
    large_orders = spark.range(200_000).selectExpr(
        "id % 2 AS order_id", "id DIV 2 AS product_id"
    )
    cuts = large_orders.union(
        spark.createDataFrame([(7, 10), (7, 20)], large_orders.schema)
    )
    assert rows(pairs.find_co_cut_product_pairs(cuts)) == [(10, 20, 3, 3, 3, 1.0)]


def test_clustering_prunes_large_order_pairs_below_min_overlap(spark):
    # Self-joining the three large orders would produce over a billion pairs, and 3 of 33 orders is below the 10% minimum overlap.
    large_orders = spark.range(150_000).selectExpr(
        "-1 - id % 3 AS order_id", "id DIV 3 AS product_id"
    )
    single_line_orders = spark.range(1_500_000).selectExpr(
        "id AS order_id", "id DIV 30 AS product_id"
    )
    co_occurring_cuts = spark.createDataFrame(
        [(order, 1) for order in range(4)], large_orders.schema
    )
    assert sorted(
        rows(
            pairs.shortage_clusters(
                large_orders.union(single_line_orders).union(co_occurring_cuts)
            )
        )
    ) == [(0, 0, 2, 1), (1, 0, 2, 1)]


def test_connected_components_handles_long_chains_and_hubs(spread_spark):
    chain = random.Random(1).sample(range(-60, 60), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(900, 950)),
        (2000, 2001),
        (2001, 2000),
    ]
    edges_df = spread_spark.createDataFrame(edges, "a bigint, b bigint").repartition(
        8, "a"
    )
    expected = {
        **dict.fromkeys(chain, -60),
        **dict.fromkeys([1000, *range(900, 950)], 900),
        2000: 2000,
        2001: 2000,
    }
    assert sorted(rows(connected_components(edges_df))) == sorted(expected.items())
