"""Product metrics computed from the stream of cuts.

State grows with data volume, so it is kept in partitioned tables rather than in Spark's state store: each micro-batch
reads and writes only its own keys, and its joins can still use adaptive query execution. Corrections to landed tables
are also propagated.
"""

from pyspark.sql import DataFrame, SparkSession

from shortfall.defaults import TOP_N
from shortfall.incremental.bursts import CutBursts
from shortfall.incremental.product_totals import ProductMonthTotals
from shortfall.incremental.rankings import MonthlyRankings
from shortfall.operators.stock import filter_stocked
from shortfall.sources.storage import resolve_output_folder
from shortfall.sources.tables import read_tables
from shortfall.streaming.runner import TriggerConfig, StreamingJob


def stream_product_summary(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Compute monthly cut totals and exact distinct order counts for each branch's stocked products.

    Totals are stored for all products, so a retraction still offsets its cut if the stock has changed in between.
    """
    output_dir = f"{resolve_output_folder(spark, output)}/product_summary"
    job = StreamingJob(spark, source, output_dir, pace)
    products, stock = read_tables(spark, source, "products", "stock")
    totals = ProductMonthTotals(spark, output_dir)
    job.run_merges(_select_cut_columns(job), totals.merge)
    stored_totals = totals.read().drop("last_delivery")
    return filter_stocked(stored_totals, products, stock).select(stored_totals.columns)


def stream_top_products(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    n: int = TOP_N,
) -> DataFrame:
    """Return the `n` most heavily cut products per branch and month."""
    output_dir = f"{resolve_output_folder(spark, output)}/monthly_rankings"
    job = StreamingJob(spark, source, output_dir, pace)
    rankings = MonthlyRankings(
        spark, output_dir, *read_tables(spark, source, "products", "stock"), n
    )
    job.run_merges(_select_cut_columns(job), rankings.merge)
    return rankings.read()


def stream_cut_bursts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    min_cuts: int = 5,
) -> DataFrame:
    """Detect bursts of at least `min_cuts` cuts of one product, with gaps of at most six hours.

    A burst is an early sign of a supplier shortage.
    """
    output_dir = f"{resolve_output_folder(spark, output)}/cut_bursts"
    job = StreamingJob(spark, source, output_dir, pace)
    bursts = CutBursts(spark, output_dir)
    job.run_merges(_select_cut_columns(job).drop("order_id"), bursts.merge)
    return bursts.read(min_cuts)


def _select_cut_columns(job: StreamingJob) -> DataFrame:
    """Return the cuts stream without unused columns, since Spark cannot prune them inside `foreachBatch`."""
    return job.follow("cuts").drop("loaded_at")
