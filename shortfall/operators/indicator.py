"""Compute the branch indicator: cut value as a share of revenue, with a revenue-weighted total."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, grouping, lead, when

from shortfall.defaults import TARGET_PCT
from shortfall.functions.columns import ColumnOrName, all_not_null
from shortfall.functions.dates import day_of, month_key, month_start
from shortfall.functions.money import MONEY, line_value, money_sum, round_money
from shortfall.functions.rates import (
    decimal_rate,
    rate_pct,
    status_from_gap,
    target_literal,
    target_status,
)
from shortfall.functions.text import deviation_text, percent_text
from shortfall.operators.periods import (
    period_filter,
    join_periods,
    filter_to_period_span,
)
from shortfall.operators.skew import broadcast_if_small
from shortfall.periods import Period

TOTAL = "TOTAL"


def union_movements(
    cuts: DataFrame, invoice_lines: DataFrame, *extra: str
) -> DataFrame:
    """Union both fact tables into `cut_value` and `revenue` rows, dropping those with a null timestamp or branch.

    Aggregating this union avoids joining the two tables. `extra` lists additional shared columns to keep.
    """
    shared_columns = ["branch_id", "ts", day_of().alias("report_day"), *extra]
    cut_rows = cuts.select(*shared_columns, line_value().alias("cut_value"))
    revenue_rows = invoice_lines.select(*shared_columns, col("amount").alias("revenue"))
    return cut_rows.unionByName(revenue_rows, allowMissingColumns=True).filter(
        all_not_null("ts", "branch_id")
    )


def aggregate_exact_totals(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Sum `cut_value` and `revenue` by `keys` without rounding, so the result can be aggregated further."""
    return df.groupBy(*keys).agg(
        F.sum("cut_value").alias("cut_value"), F.sum("revenue").alias("revenue")
    )


def aggregate_rounded_totals(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Sum `cut_value` and `revenue` by `keys` for reporting, rounding to cents once and defaulting null sums to 0."""
    return df.groupBy(*keys).agg(
        money_sum("cut_value").alias("cut_value"), money_sum("revenue").alias("revenue")
    )


def aggregate_by_branch_day(cuts: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Return rounded totals by `report_day` and branch."""
    return aggregate_rounded_totals(
        union_movements(cuts, invoice_lines), "report_day", "branch_id"
    )


def aggregate_by_branch_month(cuts: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Return rounded totals by `month_start` and branch."""
    return aggregate_rounded_totals(
        union_movements(cuts, invoice_lines),
        month_start().alias("month_start"),
        "branch_id",
    )


def with_month_key(df: DataFrame) -> DataFrame:
    """Replace the date column `month_start` with `report_month` (e.g. '2024-03'), preserving column order."""
    return df.withColumn("month_start", month_key("month_start")).withColumnRenamed(
        "month_start", "report_month"
    )


def append_total(
    branch_totals: DataFrame, by: Sequence[str] = (), required: DataFrame | None = None
) -> DataFrame:
    """Append a TOTAL row (`is_total`) to each `by` group, summing the rounded branch totals.

    Groups listed in `required` get a TOTAL row, with null amounts, even if they have no branches.
    If `by` is empty, a single TOTAL row is always added.
    """
    if not by:
        required = branch_totals.sparkSession.range(1, numPartitions=1)
    if required is not None:
        branch_totals = branch_totals.unionByName(
            required.select(*by), allowMissingColumns=True
        )
    return (
        branch_totals.groupingSets([[*by, "branch_id"], [*by]], *by, "branch_id")
        .agg(
            grouping("branch_id").cast("boolean").alias("is_total"),
            F.sum("cut_value").cast(MONEY).alias("cut_value"),
            F.sum("revenue").cast(MONEY).alias("revenue"),
        )
        .filter("is_total OR branch_id IS NOT NULL")
        .fillna({"branch_id": TOTAL})
    )


def with_rate(totals: DataFrame, target: Decimal = TARGET_PCT) -> DataFrame:
    """Add `rate_pct` and a `status` that compares the exact rate with the target."""
    return totals.withColumns(
        {"rate_pct": rate_pct(), "status": target_status(target=target)}
    )


def compare_with_target(
    indicator: DataFrame, target: Decimal = TARGET_PCT
) -> DataFrame:
    """Add `rate_pct`, `deviation_pp` in percentage points, and `status` to branch and TOTAL rows.

    Branch status uses the exact rate, while TOTAL status uses the displayed rate, rounded to two decimal places.
    """
    rate = decimal_rate()
    target_rate = target_literal(target)
    status = when(
        col("is_total"), status_from_gap(F.round(rate, 2) - target_rate)
    ).otherwise(target_status(target=target))
    return indicator.withColumns(
        {
            "rate_pct": rate_pct(),
            "deviation_pp": round_money(rate - target_rate),
            "status": status,
        }
    )


def with_formatted_rates(
    indicator: DataFrame, target: Decimal = TARGET_PCT
) -> DataFrame:
    """Compare with the target and add the display columns `rate_text`, `target_text` and `deviation_text`."""
    return compare_with_target(indicator, target).withColumns(
        {
            "rate_text": percent_text(decimal_rate()),
            "target_text": percent_text(
                when(all_not_null("revenue"), target_literal(target))
            ),
            "deviation_text": deviation_text("status", "deviation_pp"),
        }
    )


def indicator_report(
    indicator: DataFrame, by: Sequence[str] = (), extra: Sequence[str] = ()
) -> DataFrame:
    """Select the report and `extra` columns of a formatted indicator, sorting branches as strings and TOTAL last."""
    report_columns = [
        "branch_id",
        "cut_value",
        "rate_text",
        "target_text",
        "deviation_text",
        "revenue",
    ]
    report = indicator.selectExpr(
        *by, *report_columns, "CAST(is_total AS int) AS row_order", *extra
    )
    return report.orderBy(*by, "row_order", "branch_id")


def cut_indicator(
    cuts: DataFrame,
    invoice_lines: DataFrame,
    period: Period,
    target: Decimal = TARGET_PCT,
) -> DataFrame:
    """Compute the formatted indicator for a period: one row per branch with a cut or invoice line, plus TOTAL."""
    branch_totals = aggregate_rounded_totals(
        union_movements(
            period_filter(cuts, period), period_filter(invoice_lines, period)
        ),
        "branch_id",
    )
    return with_formatted_rates(append_total(branch_totals), target)


def indicator_for_periods(
    cuts: DataFrame, invoice_lines: DataFrame, periods: DataFrame
) -> DataFrame:
    """Compute branch and TOTAL rows for each period, with `start_ts` and `end_ts` inclusive at second precision.

    Days are split at every period boundary, so each period is a union of disjoint segments. Facts are pre-aggregated
    by segment and only the segment totals are joined to periods, so overlapping periods never fan out the fact rows.
    """
    intervals = _to_half_open_intervals(periods)
    split_points = (
        intervals.selectExpr("explode(array(opens, closes)) AS split")
        .filter("split != CAST(to_date(split) AS timestamp_ntz)")
        .select(day_of("split").alias("split_day"), "split")
        .distinct()
        .withColumn(
            "next_split",
            lead("split").over(Window.partitionBy("split_day").orderBy("split")),
        )
    )
    in_segment = expr(
        "report_day = split_day AND ts >= split AND (next_split IS NULL OR ts < next_split)"
    )
    segment_start = expr(
        "coalesce(split, CAST(report_day AS timestamp_ntz)) AS segment_start"
    )
    facts = union_movements(*filter_to_period_span(intervals, cuts, invoice_lines))
    facts = facts.join(
        broadcast_if_small(split_points, 2 * periods.count()), in_segment, "left"
    )
    segment_totals = aggregate_exact_totals(
        facts, "report_day", segment_start, "branch_id"
    )
    period_segments = join_periods(segment_totals, intervals).filter(
        "segment_start >= opens AND segment_start < closes"
    )
    branch_totals = aggregate_rounded_totals(period_segments, "period_id", "branch_id")
    return append_total(branch_totals, ["period_id"], required=periods).withColumn(
        "rate_pct", rate_pct()
    )


def _to_half_open_intervals(periods: DataFrame) -> DataFrame:
    """Convert each period to a half-open interval [`opens`, `closes`) aligned to whole seconds."""

    def next_second_sql(ts_expr: str) -> str:
        return f"{ts_expr} - make_dt_interval(0, 0, 0, extract(SECOND FROM {ts_expr}) % 1) + INTERVAL 1 SECOND"

    return periods.selectExpr(
        "period_id",
        "to_date(start_ts) AS first_day",
        "to_date(end_ts) AS last_day",
        f"{next_second_sql('(start_ts - INTERVAL 1 MICROSECOND)')} AS opens",
        f"{next_second_sql('end_ts')} AS closes",
    ).filter("opens < closes")
