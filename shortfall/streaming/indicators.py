"""Streaming branch indicators. State is one row per branch and day or month.

Landed tables also propagate corrections: rows updated or deleted at the source are retracted from the aggregates.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from shortfall.defaults import TARGET_PCT
from shortfall.functions.columns import ColumnOrName, or_default
from shortfall.functions.dates import due_at, is_late, month_key, month_start
from shortfall.functions.money import money_sum, round_money
from shortfall.functions.rates import rate_pct
from shortfall.operators.changes import build_signed_movements, aggregate_signed_totals
from shortfall.operators.indicator import with_month_key, with_rate
from shortfall.operators.trends import detect_target_alerts
from shortfall.sources.partitioned import PartitionedTable
from shortfall.sources.schemas import COPIES
from shortfall.sources.storage import resolve_output_folder
from shortfall.streaming.publisher import DayPublisher
from shortfall.streaming.runner import TriggerConfig, StreamingJob

_METRICS_SCHEMA = "cut_value decimal(18,2), revenue decimal(18,2)"


def stream_daily_indicator(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Compute branch metrics for each finalized day, using the rows that arrived by 08:00 the next day."""
    output_dir = f"{resolve_output_folder(spark, output)}/daily_indicator"
    job = StreamingJob(spark, source, output_dir, pace)
    table = PartitionedTable(spark, f"{output_dir}/table", "report_month")

    def publish(daily_totals: DataFrame) -> None:
        finalized = filter_finalized_days(daily_totals).select(
            "report_day", "branch_id", "cut_value", "revenue"
        )
        table.synchronize(
            finalized.withColumns(
                {"rate_pct": rate_pct(), "report_month": month_key("report_day")}
            )
        )

    job.run_snapshots(aggregate_on_time_days(*job.signed_facts()), publish)
    return table.read(
        f"report_day date, branch_id string, {_METRICS_SCHEMA}, rate_pct double"
    )


def stream_publish_once(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Publish a dataset, including a TOTAL row, for each finalized day with revenue. Return all published rows."""
    output_dir = f"{resolve_output_folder(spark, output)}/published_days"
    job = StreamingJob(spark, source, output_dir, pace)
    publisher = DayPublisher(spark, output_dir)
    daily_totals = aggregate_on_time_days(*job.signed_facts())
    job.run_snapshots(
        daily_totals,
        lambda snapshot: publisher.publish(filter_finalized_days(snapshot)),
    )
    return publisher.read()


def stream_month_to_date(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    target: Decimal = TARGET_PCT,
) -> DataFrame:
    """Compute month-to-date totals, rate and status per branch. Late rows are always included."""
    output_dir = f"{resolve_output_folder(spark, output)}/month_to_date"
    job = StreamingJob(spark, source, output_dir, pace)
    table = PartitionedTable(spark, f"{output_dir}/table", "report_month")
    totals = _aggregate_net_totals(job, month_start().alias("month_start"))
    rounded = totals.withColumns(
        {name: round_money(or_default(name)) for name in ("cut_value", "revenue")}
    )
    monthly_metrics = with_rate(with_month_key(rounded), target)
    job.run_snapshots(monthly_metrics, table.synchronize)
    return table.read(monthly_metrics.schema)


def stream_target_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    target: Decimal = TARGET_PCT,
) -> DataFrame:
    """Flag the days a branch's month-to-date rate exceeded the target or recovered.

    Late rows can move or retract alerts.
    """
    output_dir = f"{resolve_output_folder(spark, output)}/target_alerts"
    job = StreamingJob(spark, source, output_dir, pace)
    table = PartitionedTable(spark, f"{output_dir}/table", "report_month")

    def publish(daily_totals: DataFrame) -> None:
        table.synchronize(
            detect_target_alerts(daily_totals, target).withColumn(
                "report_month", month_key("report_day")
            )
        )

    job.run_snapshots(_aggregate_net_totals(job, "report_day"), publish)
    return table.read(
        f"branch_id string, report_day date, alert string, {_METRICS_SCHEMA}"
    )


def aggregate_on_time_days(cuts: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Aggregate the signed facts that met their cutoff into totals and row counts per day and branch.

    A max timestamp cannot be retracted, so progress is tracked by counting rows at or after the due hour instead.
    """
    on_time = build_signed_movements(cuts, invoice_lines, "loaded_at").filter(
        ~is_late()
    )
    daily_totals = on_time.groupBy("report_day", "branch_id").agg(
        money_sum("cut_value").alias("cut_value"),
        money_sum("revenue").alias("revenue"),
        F.sum(COPIES).alias("counted_rows"),
        F.sum(when(col("ts") >= due_at("report_day"), col(COPIES)).otherwise(0)).alias(
            "rows_from_due_hour"
        ),
    )
    return daily_totals.filter("counted_rows > 0")


def filter_finalized_days(days: DataFrame) -> DataFrame:
    """Keep the days whose cutoff has been reached in event time."""
    last_finalized_day = F.max(
        expr("date_sub(report_day, IF(rows_from_due_hour > 0, 1, 2))")
    )
    return days.filter(col("report_day") <= days.agg(last_finalized_day).scalar())


def _aggregate_net_totals(job: StreamingJob, period: ColumnOrName) -> DataFrame:
    """Return unrounded totals per period and branch, dropping groups whose rows were all retracted."""
    totals = aggregate_signed_totals(
        build_signed_movements(*job.signed_facts()), period, "branch_id"
    )
    return totals.filter("counted_rows > 0").drop("counted_rows")
