"""Streaming indicators that stay correct when the source updates or deletes rows that were already aggregated."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from shortfall.incremental.corrected import CorrectedIndicators
from shortfall.operators.changes import build_signed_movements
from shortfall.operators.skew import compact_checkpoint
from shortfall.session import run_concurrently
from shortfall.sources.storage import resolve_output_folder
from shortfall.streaming.publisher import DayPublisher
from shortfall.streaming.runner import TriggerConfig, StreamingJob


def follow_corrections(
    spark: SparkSession,
    source: str | None,
    feed: str | None,
    output: str | None = None,
    trigger: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally update the daily and monthly indicators, and publish each day with positive TOTAL revenue.

    The stream reads the facts in `source`, the signed changes in `feed`, or both. Late rows are never dropped. Each
    micro-batch rewrites only the periods whose metrics change, and publishes, overwrites or retracts their daily
    datasets. A branch or period is removed when its last row is retracted. Returns the stored indicators.
    """
    if source is None and feed is None:
        raise ValueError("give a source, a feed of changes, or both")
    folder = f"{resolve_output_folder(spark, output)}/corrected_indicators"
    job = StreamingJob(spark, source, folder, trigger)
    indicators = CorrectedIndicators(spark, folder)
    publisher = DayPublisher(spark, f"{folder}/published_days")

    def merge_batch(batch_id: int, movements_df: DataFrame) -> None:
        if affected_days := indicators.add(batch_id, movements_df):
            metrics_df = compact_checkpoint(indicators.figures(affected_days))
            daily_metrics_df = metrics_df.filter(
                "period_kind = 'day'"
            ).withColumnRenamed("first_day", "report_day")
            df_by_writer = {
                indicators.update: metrics_df,
                publisher.publish: daily_metrics_df,
            }
            run_concurrently(
                spark,
                lambda write: write(df_by_writer[write], affected_days),
                df_by_writer,
            )

    inputs = [] if source is None else [job.signed_facts()]
    inputs += [] if feed is None else [job.changes(feed)]
    job.run_merges(
        reduce(
            DataFrame.union, (build_signed_movements(*facts) for facts in inputs)
        ).drop("ts"),
        merge_batch,
    )
    return indicators.read()
