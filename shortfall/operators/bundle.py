"""Datasets for a full report, computed for any number of run dates at once.

Every dataset has a `run_date` column. Until it is written, a row shared by several runs is held only once, with a
*span*: the inclusive range of runs from `first_run` to `last_run`. Backfilling many dates therefore needs the same
scans, joins and sorts as a single date, and only the output grows.

A *restated* run includes late-arriving rows for earlier days, but includes rows for the run date itself only if they
were loaded before the run was due. This corrects the report without advancing its cutoff time.
"""

from bisect import bisect_left
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    expr,
    get,
    inline,
    last_day,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from shortfall.defaults import TARGET_PCT, TOP_N
from shortfall.functions.dates import day_of, due_at, is_closing, first_visible_run_date
from shortfall.operators.detail import build_detail_lines, detail_report
from shortfall.operators.display import REPORT_BLOCK_KEY
from shortfall.operators.indicator import (
    append_total,
    aggregate_exact_totals,
    union_movements,
    aggregate_rounded_totals,
    with_formatted_rates,
)
from shortfall.operators.periods import period_filter, join_periods, create_run_periods
from shortfall.operators.ranking import candidates_from_summary, rank_top_products
from shortfall.operators.skew import KeySample
from shortfall.operators.slices import POSITION
from shortfall.operators.stock import STOCK_KEY
from shortfall.operators.summary import (
    CUT_METRICS,
    aggregate_daily_product_totals,
    product_cut_totals,
)
from shortfall.periods import Period, month_period
from shortfall.sources.storage import checkpoint

SPAN_COLUMNS = ["first_run", "last_run"]
SPAN_GROUP_KEY = ["period_kind", *SPAN_COLUMNS]


def compute_run_indicators(
    cuts: DataFrame,
    invoice_lines: DataFrame,
    run_dates: Sequence[date],
    target_pct: Decimal = TARGET_PCT,
    restated: bool = False,
) -> DataFrame:
    """Compute each run's daily and monthly indicators, with formatted rates, in one scan of each fact table."""
    periods = create_run_periods(cuts.sparkSession, run_dates)
    restatement_columns = _restatement_columns(restated)
    facts = union_movements(
        *(
            filter_facts_for_runs(df, run_dates, restated)
            for df in (cuts, invoice_lines)
        ),
        *restatement_columns,
    )
    daily_totals = _assign_rows_to_runs(
        aggregate_exact_totals(facts, "report_day", "branch_id", *restatement_columns),
        periods,
        restated,
    )
    return with_formatted_rates(
        append_total(
            aggregate_rounded_totals(daily_totals, *REPORT_BLOCK_KEY, "branch_id"),
            REPORT_BLOCK_KEY,
            required=periods,
        ),
        target_pct,
    )


def compute_run_product_totals(
    cuts: DataFrame,
    run_dates: Sequence[date],
    restated: bool = False,
    as_spans: bool = False,
    like: KeySample | None = None,
) -> DataFrame:
    """Compute each run's daily and monthly product totals, which feed both summaries and both rankings.

    For a single run, cuts are aggregated directly by period. With many runs that would process each cut once per run,
    so month-to-date totals are computed once and each run takes the latest one in its period. If that total is for the
    run date itself, a restated run excludes that day's late-arriving cuts. With `as_spans`, a total shared by several
    runs is returned as one row with their span.
    """
    cuts, periods = filter_facts_for_runs(
        cuts, run_dates, restated
    ), create_run_periods(cuts.sparkSession, run_dates)
    if len(run_dates) == 1:
        totals = product_cut_totals(
            _assign_rows_to_runs(
                cuts.withColumn("report_day", day_of()), periods, restated
            ),
            *REPORT_BLOCK_KEY,
        )
        return (
            totals.withColumns(dict.fromkeys(SPAN_COLUMNS, col("run_date"))).drop(
                "run_date"
            )
            if as_spans
            else totals
        )

    def build_span(
        period_kind: str, valid_from: Column, valid_to: Column, *metrics: str
    ) -> Column:
        values = (
            lit(period_kind),
            _first_run_on_or_after(valid_from, run_dates),
            valid_to,
            *map(col, metrics),
        )
        return struct(
            *(
                value.alias(name)
                for value, name in zip(values, [*SPAN_GROUP_KEY, *CUT_METRICS])
            )
        )

    day = col("report_day")
    next_day = date_add("report_day", 1)
    next_change = col("next_cut_day")
    if restated:
        next_change = date_add(next_change, col("next_all_late").cast("int"))
    month_valid_to = coalesce(date_sub(next_change, 1), date_add(last_day(day), 1))
    versions = [
        build_span("day", next_day, next_day, *CUT_METRICS),
        build_span(
            "month",
            _first_month_report_date(lit(not restated)),
            month_valid_to,
            "month_qty",
            "month_value",
            "month_orders",
        ),
    ]
    if restated:
        early_metrics = "early_qty", "early_value", "early_orders"
        versions.append(
            build_span(
                "month", _first_month_report_date(~col("all_late")), day, *early_metrics
            )
        )
    daily_totals = aggregate_daily_product_totals(
        cuts, expr("came_early IS NOT TRUE") if restated else None, like
    )
    spans = daily_totals.select(*STOCK_KEY, inline(array(*versions))).filter(
        "first_run <= last_run AND order_count > 0"
    )
    return (
        spans
        if as_spans
        else explode_run_dates(spans, run_dates).select(
            *REPORT_BLOCK_KEY, *STOCK_KEY, *CUT_METRICS
        )
    )


def compute_run_rankings(
    summary: DataFrame, run_dates: Sequence[date], n: int = TOP_N
) -> DataFrame:
    """Rank each run's top products from a summary that has spans and a `stock_rows` count per product.

    A product outranked by `n` others with the same span is outranked in every run, so only each span's top `n` are
    exploded into runs. Aggregation does not change products with one stock row, so those are pruned before its shuffle.
    """

    def filter_top_per_span(candidates: DataFrame) -> DataFrame:
        return rank_top_products(candidates, SPAN_GROUP_KEY, n).drop("top_rank")

    top_single_stock = filter_top_per_span(
        summary.filter("stock_rows = 1 AND description IS NOT NULL")
    )
    candidates = candidates_from_summary(
        top_single_stock.unionByName(summary.filter("stock_rows > 1")), SPAN_GROUP_KEY
    )
    return rank_top_products(
        explode_run_dates(filter_top_per_span(candidates), run_dates),
        REPORT_BLOCK_KEY,
        n,
    )


def run_detail(
    cuts: DataFrame,
    masters: Sequence[DataFrame],
    run_dates: Sequence[date],
    restated: bool = False,
    like: KeySample | None = None,
) -> DataFrame:
    """Build each run's monthly order detail in report order. Lines are joined and sorted once for all runs."""
    lines = build_detail_lines(
        filter_facts_for_runs(cuts, run_dates, restated),
        *masters,
        extra=_restatement_columns(restated),
        like=like,
    )
    first_run = _first_run_on_or_after(
        _first_month_report_date(col("came_early") if restated else lit(True)),
        run_dates,
    )
    spans = lines.withColumns(
        {"first_run": first_run, "last_run": date_add(last_day("report_day"), 1)}
    )
    return expand_spans_sorted(
        spans.filter("first_run <= last_run"), run_dates, detail_report
    )


def expand_spans_sorted(
    spans: DataFrame, run_dates: Sequence[date], layout: Callable[..., DataFrame]
) -> DataFrame:
    """Expand spans into per-run rows, projected and sorted by `layout`, which takes `by` and `extra` columns.

    Runs in the same month share most of their rows, so the rows are sorted and checkpointed once and each run filters
    the checkpointed partitions. The per-run copies need no shuffle, and a task never holds more than one partition.
    """
    if len(run_dates) == 1:
        return layout(spans.withColumnRenamed("first_run", "run_date"), ["run_date"])
    ordered = layout(spans, extra=SPAN_COLUMNS)
    checkpointed = checkpoint(
        ordered.withColumn(POSITION, monotonically_increasing_id())
    )
    run_dfs = [
        checkpointed.filter(
            f"DATE '{run_date}' BETWEEN first_run AND last_run"
        ).selectExpr(f"DATE '{run_date}' run_date", "*")
        for run_date in sorted(set(run_dates))
    ]
    return (
        reduce(DataFrame.union, run_dfs)
        .drop(*SPAN_COLUMNS)
        .sortWithinPartitions("run_date", POSITION)
        .drop(POSITION)
    )


def explode_run_dates(spans: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Explode each row into one row per `run_date` in its span. The result is unordered."""
    exploded = spans.withColumn(
        "run_date", explode(_date_array(sorted(set(run_dates))))
    )
    return exploded.filter("run_date BETWEEN first_run AND last_run").drop(
        *SPAN_COLUMNS
    )


def filter_facts_for_runs(
    facts: DataFrame, run_dates: Sequence[date], restated: bool = False
) -> DataFrame:
    """Filter facts to those needed by any of the runs.

    The period of a month's latest run covers the monthly and previous-day periods of all that month's runs.
    """
    latest_periods = {
        period.first_day: period for period in map(month_period, sorted(run_dates))
    }
    filtered = period_filter(facts, *latest_periods.values())
    return (
        filtered.withColumn("came_early", col("loaded_at") < due_at(day_of()))
        if restated
        else filtered
    )


def preaggregate_invoices(
    invoice_lines: DataFrame, run_dates: Sequence[date], restated: bool = False
) -> DataFrame:
    """Pre-aggregate the invoice lines needed by the runs into one line per branch and day, without rounding.

    Runs only sum whole days, so their results are unchanged. For restated runs, lines are also grouped by the first run
    in which they are visible.
    """
    group_keys = [day_of()]
    aggregations = [F.min("ts").alias("ts"), F.sum("amount").alias("amount")]
    if restated:
        group_keys.append(first_visible_run_date())
        aggregations.append(F.min("loaded_at").alias("loaded_at"))
    daily_totals = (
        filter_facts_for_runs(invoice_lines, run_dates)
        .groupBy("branch_id", *group_keys)
        .agg(*aggregations)
    )
    return daily_totals.select(
        [name for name in daily_totals.columns if name in invoice_lines.columns]
    )


def _first_month_report_date(is_visible_same_day: Column) -> Column:
    """Return the first date whose monthly period includes a row from `report_day`.

    A run on the first of the month reports the previous month.
    """
    is_reported_same_day = is_visible_same_day & ~is_closing("report_day")
    return when(is_reported_same_day, col("report_day")).otherwise(
        date_add("report_day", 1)
    )


def _first_run_on_or_after(day: Column, run_dates: Sequence[date]) -> Column:
    """Return the first run date on or after `day`, a date in the reported months, or null if there is none."""
    sorted_dates = sorted(run_dates)
    covered_period = Period(month_period(sorted_dates[0]).first_day, sorted_dates[-1])
    next_run_lookup = _date_array(
        [sorted_dates[bisect_left(sorted_dates, d)] for d in covered_period.days()]
    )
    return get(
        next_run_lookup, datediff(day, expr(f"DATE '{covered_period.first_day}'"))
    )


def _date_array(days: Sequence[date]) -> Column:
    literals = ", ".join(f"DATE '{day}'" for day in days)
    return expr(f"array({literals})")


def _restatement_columns(restated: bool) -> list[str]:
    return ["came_early"] if restated else []


def _assign_rows_to_runs(
    df: DataFrame, periods: DataFrame, restated: bool = False
) -> DataFrame:
    joined = join_periods(df, broadcast(periods))
    return joined.filter("report_day < run_date OR came_early") if restated else joined
