"""Compare estimates with exact results on inputs large enough for the sketches to be lossy."""

import math

import numpy as np
import pytest

from shortfall.operators import sketches
from shortfall.plans import estimates
from tests.support import make_dataframe, rows, run_duckdb_query


@pytest.fixture(params=["large", "awkward"])
def source(request, data_dir, awkward) -> str:
    return str(data_dir / "sf0.1") if request.param == "large" else awkward


def query_exact_results(source: str, query: str) -> dict[tuple, tuple]:
    """Run the query in DuckDB and return its rows keyed by the first two columns."""
    records = [
        tuple(row.values()) for row in run_duckdb_query(source, query).to_pylist()
    ]
    return {record[:2]: record[2:] for record in records}


def test_approx_distinct_orders_within_tolerance(spark, source):
    expected = query_exact_results(
        source,
        """SELECT period_id, branch_id, count(*), count(DISTINCT order_id)
           FROM report_periods JOIN cuts ON ts::DATE BETWEEN start_ts::DATE AND end_ts::DATE
           WHERE start_ts <= end_ts AND branch_id IS NOT NULL AND order_id IS NOT NULL GROUP BY ALL""",
    )
    for period, branch, cut_rows, estimate in estimates.approx_distinct_orders(
        spark, source
    ).collect():
        exact_rows, exact_orders = expected.pop((period, branch))
        assert cut_rows == exact_rows and abs(estimate - exact_orders) <= max(
            0.05 * exact_orders, 2
        )
    assert not expected


def test_sketches_deduplicate_orders_across_days_with_bounded_size(spark):
    cuts_df = spark.range(600_000).selectExpr(
        "'1' AS branch_id",
        "id DIV 3 AS order_id",
        "TIMESTAMP_NTZ '2024-03-01' + make_dt_interval(int(id % 3)) AS ts",
    )
    daily_df = sketches.build_daily_order_sketches(cuts_df)
    periods_df = make_dataframe(
        spark, "report_periods", [(1, "2024-03-01 14:00:00", "2024-03-03 00:00:00")]
    )
    assert sketches.estimate_distinct_orders(
        daily_df, periods_df
    ).first().order_estimate == pytest.approx(200_000, rel=0.05)
    assert max(len(row.orders) for row in daily_df.collect()) <= 2**14 + 64


def test_approx_quantiles_within_rank_tolerance(spark, source):
    expected = query_exact_results(
        source,
        """SELECT strftime(ts, '%Y-%m'), branch_id, list(round(qty * unit_price, 2)) FROM cuts
           WHERE ts IS NOT NULL AND branch_id IS NOT NULL AND qty * unit_price IS NOT NULL GROUP BY ALL""",
    )
    for month, branch, cut_rows, *quantiles in estimates.approx_cut_value_quantiles(
        spark, source
    ).collect():
        values = np.array(*expected.pop((month, branch)))
        assert cut_rows == len(values) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in values
            assert (values < value).sum() <= (probability + 0.005) * cut_rows + 1
            assert (values <= value).sum() >= (probability - 0.005) * cut_rows - 1
    assert not expected


def test_approx_frequent_products_within_tolerance(spark, source):
    expected = query_exact_results(
        source,
        """SELECT branch_id, product_id, count(*) AS n, sum(n) OVER (PARTITION BY branch_id)::BIGINT FROM cuts
           WHERE branch_id IS NOT NULL AND product_id IS NOT NULL GROUP BY branch_id, product_id""",
    )
    for branch, product, branch_rows, estimate in estimates.approx_frequent_products(
        spark, source
    ).collect():
        count, total = expected.pop((branch, product))
        assert (
            branch_rows == total
            and 200 * count >= total
            and abs(estimate - count) <= math.ceil(total / 400)
        )
    assert all(100 * count < total for count, total in expected.values())


def test_finds_frequent_products_when_cardinality_far_exceeds_counters(spark):
    product_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 250 = 1 THEN -2 ELSE id END AS product_id"
    cuts_df = spark.range(400_000).selectExpr("'1' AS branch_id", product_expr)
    [(_, product_id, _, estimate)] = rows(sketches.find_frequent_products(cuts_df))
    assert product_id == -1 and abs(estimate - 4000) <= 1000
