"""Analyses of branches and sales teams."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shortfall.defaults import TARGET_PCT, TOP_N
from shortfall.models.control_limits import compute_control_limits
from shortfall.models.mix_adjustment import compute_mix_adjusted_rates
from shortfall.operators import indicator, targets, teams, trends
from shortfall.sources.schemas import FACT_TABLES
from shortfall.sources.tables import conform_to_schema, read_table, read_tables


def rolling_cut_rate(
    spark: SparkSession,
    source: str,
    spans: Sequence[int] = (7, 28),
    target: Decimal = TARGET_PCT,
) -> DataFrame:
    """Compute rolling cut rates per branch (7 and 28 days by default) to show trends that daily and early-month rates hide."""
    facts = indicator.union_movements(*read_tables(spark, source, *FACT_TABLES))
    return trends.compute_rolling_rates(
        indicator.aggregate_exact_totals(facts, "branch_id", "report_day"),
        spans,
        target,
    )


def above_target_streaks(
    spark: SparkSession, source: str, target: Decimal = TARGET_PCT
) -> DataFrame:
    """Find streaks of consecutive trading days on which a branch was above the target."""
    return trends.above_target_streaks(
        indicator.aggregate_by_branch_day(*read_tables(spark, source, *FACT_TABLES)),
        target,
    )


def branch_month_ranking(spark: SparkSession, source: str) -> DataFrame:
    """Rank branches by monthly cut rate, alongside their previous month's rate and rank."""
    return trends.rank_branches_by_month(
        indicator.aggregate_by_branch_month(*read_tables(spark, source, *FACT_TABLES))
    )


def branch_specific_targets(
    spark: SparkSession,
    source: str,
    own_targets: DataFrame | None = None,
    default_target: Decimal = TARGET_PCT,
) -> DataFrame:
    """Compare daily and monthly rates with each branch's effective-dated target, and TOTAL with the mean target.

    If provided, `own_targets` overrides the source's `branch_targets` table.
    """
    table_name = "branch_targets"
    own_targets = (
        read_table(spark, source, table_name)
        if own_targets is None
        else conform_to_schema(own_targets, table_name)
    )
    totals = targets.aggregate_by_day_and_month(
        *read_tables(spark, source, *FACT_TABLES)
    )
    totals_with_targets = targets.with_branch_targets(
        totals, own_targets, default_target
    )
    return targets.compare_with_branch_targets(totals_with_targets, targets.PERIOD_KEY)


def cut_rate_control_limits(
    spark: SparkSession, source: str, deviations: float = 3.0
) -> DataFrame:
    """Compute each branch's baseline daily cut rate and upper control limit, and flag days outside its limits."""
    return compute_control_limits(
        indicator.aggregate_by_branch_day(*read_tables(spark, source, *FACT_TABLES)),
        deviations,
    )


def mix_adjusted_branch_rates(
    spark: SparkSession, source: str, sweeps: int = 10
) -> DataFrame:
    """Compute cut rates adjusted for product mix, so that branches are comparable."""
    return compute_mix_adjusted_rates(*read_tables(spark, source, *FACT_TABLES), sweeps)


def team_cut_indicator(spark: SparkSession, source: str) -> DataFrame:
    """Compute the monthly cut rate of each sales rep and supervisor, with a company total."""
    return teams.compute_team_indicator(
        *read_tables(spark, source, *FACT_TABLES, "order_headers")
    )


def top_reps_per_supervisor(
    spark: SparkSession, source: str, n: int = TOP_N
) -> DataFrame:
    """Return the top `n` reps by cut value for each supervisor and month."""
    return teams.rank_top_reps(
        *read_tables(spark, source, "cuts", "order_headers", "supervisors", "reps"), n
    )


def order_shortfall(spark: SparkSession, source: str) -> DataFrame:
    """Compute cut value, invoiced value and the number of cut products never delivered, for each order with cuts."""
    return teams.order_shortfall(
        *read_tables(spark, source, *FACT_TABLES, "order_headers")
    )


def cut_drilldown_totals(spark: SparkSession, source: str) -> DataFrame:
    """Compute a dashboard cube of cut totals by month, branch, supervisor and order status."""
    return teams.compute_drilldown_totals(
        *read_tables(spark, source, "cuts", "order_headers")
    )
