"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from shortfall.operators import skew
from shortfall.plans import branches, history, reports, steps
from tests.support import assert_matches_sql, make_cut, write_source_tables

PERIOD_REPORTS = [
    reports.cut_indicator_day,
    reports.product_summary_month,
    reports.order_detail,
    reports.top_products,
    reports.indicator_display,
]


@pytest.fixture
def plan_of(spark, wholesaler, capsys):
    def explain(job) -> str:
        job(spark, wholesaler).explain("formatted")
        return capsys.readouterr().out

    return explain


def find_fact_scans(plan: str) -> list[str]:
    return [
        node for node in plan.split("\n\n") if re.search(r"ReadSchema.*\bts:", node)
    ]


@pytest.mark.parametrize("job", PERIOD_REPORTS)
def test_period_filter_is_pushed_down_and_execution_stays_in_jvm(plan_of, job):
    plan = plan_of(job)
    assert find_fact_scans(plan) and not re.search("Python|Cartesian|NestedLoop", plan)
    for scan in find_fact_scans(plan):
        assert (
            "GreaterThanOrEqual(ts," in scan
            and "LessThan(ts," in scan
            and "loaded_at" not in scan
        )


@pytest.mark.parametrize(
    "job",
    [
        reports.indicator_display,
        history.indicator_for_periods,
        history.month_to_date_backfill,
    ],
)
def test_multi_period_jobs_scan_each_fact_table_once(plan_of, job):
    plan = plan_of(job)
    assert (
        len(find_fact_scans(plan)) == 2
        and "order_id" not in plan
        and "NestedLoop" not in plan
    )


def test_rankings_apply_window_group_limit_before_shuffle(plan_of):
    assert "row_number(), 5, Partial" in plan_of(history.top_products_backfill)


@pytest.mark.parametrize("job", [history.indicator_for_periods, steps.period_join])
def test_requested_period_range_is_pushed_down(spark, tmp_path, capsys, job):
    shift_period = (1, "2024-03-19 06:00:00", "2024-03-19 14:00:00")
    job(spark, write_source_tables(tmp_path, report_periods=[shift_period])).explain(
        "formatted"
    )
    plan = capsys.readouterr().out
    assert len(find_fact_scans(plan)) == 2 and "lambda" not in plan
    for scan in find_fact_scans(plan):
        assert (
            "GreaterThanOrEqual(ts,2024-03-19" in scan
            and "LessThan(ts,2024-03-20" in scan
        )


@pytest.mark.parametrize(
    "job",
    [
        steps.has_orders_filter,
        steps.distinct_branches,
        steps.regroup_products,
        steps.ranking_order,
    ],
)
def test_ranking_steps_do_not_read_stock_availability(plan_of, job):
    assert "stock_mode" not in plan_of(job)


def test_drilldown_rollup_partition_count_scales_with_input_rows(
    spark, tmp_path, capsys, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_ROWS", 10)
    num_partitions = spark.sparkContext.defaultParallelism + 5
    source = write_source_tables(
        tmp_path,
        cuts=[
            make_cut(str(n % 3), 7 * n, n // 2) for n in range(10 * num_partitions - 1)
        ],
    )
    totals = branches.cut_drilldown_totals(spark, source)
    totals.explain()
    assert re.search(
        rf"\(word#\w+, is_order#\w+, {num_partitions}\), REPARTITION_BY_NUM",
        capsys.readouterr().out,
    )
    assert_matches_sql(totals, branches.cut_drilldown_totals, source)
