"""Approximate aggregates with known error bounds, for histories too large to aggregate exactly on every run."""

from pyspark.sql import DataFrame, SparkSession

from shortfall.functions.dates import month_key
from shortfall.operators import sketches
from shortfall.sources.partitioned import PartitionedTable
from shortfall.sources.storage import resolve_output_folder
from shortfall.sources.tables import read_table, read_tables


def approx_distinct_orders(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write a sketch of cut orders per day and branch, then estimate distinct orders for each requested period."""
    cuts, periods = read_tables(spark, source, "cuts", "report_periods")
    table = PartitionedTable(
        spark, f"{resolve_output_folder(spark, output)}/order_sketches", "report_month"
    )
    daily_sketches = sketches.build_daily_order_sketches(cuts)
    table.replace(daily_sketches.withColumn("report_month", month_key("report_day")))
    return sketches.estimate_distinct_orders(table.read(daily_sketches.schema), periods)


def approx_cut_value_quantiles(
    spark: SparkSession, source: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate quantiles of individual cut values for each branch and month."""
    return sketches.estimate_cut_value_quantiles(
        read_table(spark, source, "cuts"), accuracy
    )


def approx_frequent_products(
    spark: SparkSession, source: str, share: float = 0.01
) -> DataFrame:
    """Find each branch's most frequently cut products without keeping a count for every product."""
    return sketches.find_frequent_products(read_table(spark, source, "cuts"), share)
