"""Row-level streaming jobs: order detail, late rows and partial deliveries.

Each job appends to a plain table partitioned by month. Landed tables also propagate corrections: when a source row is
updated or deleted, the lines derived from it are removed from the output table.
"""

from pyspark.sql import DataFrame, SparkSession

from shortfall.functions.money import line_value, round_money
from shortfall.incremental.lines import LINES_PER_ROW, LineTable
from shortfall.incremental.matches import DeliveryMatches, build_order_line_events
from shortfall.operators.changes import split_inserts_and_deletes, is_signed
from shortfall.operators.detail import DETAIL_LINE_COLUMNS, build_detail_lines
from shortfall.operators.lateness import find_late_rows
from shortfall.operators.skew import skew_join
from shortfall.operators.stock import STOCK_KEY, count_stock_rows
from shortfall.operators.summary import filter_order_linked_cuts
from shortfall.sources.schemas import COPIES, DETAIL_MASTER_TABLES
from shortfall.sources.storage import checkpoint, resolve_output_folder
from shortfall.sources.tables import read_tables
from shortfall.streaming.runner import TriggerConfig, StreamingJob

_DETAIL_SCHEMA = """
    ts timestamp_ntz, branch_id string, order_id bigint, order_status string, supervisor string, rep string,
    product_id bigint, description string, cut_qty decimal(14,3), cut_value decimal(18,2)
"""
_LATE_ROWS_SCHEMA = """
    table_name string, branch_id string, order_id bigint, product_id bigint, ts timestamp_ntz, loaded_at timestamp_ntz,
    row_value decimal(18,2), late_seconds bigint
"""


def stream_order_detail(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Enrich each incoming cut with product, order status and sales team, and append it to a month-partitioned table.

    Lines keep the master data as of their arrival. Retracting a cut deletes all the lines it originally produced.
    """
    output_dir = f"{resolve_output_folder(spark, output)}/detail_lines"
    job = StreamingJob(spark, source, output_dir, pace)
    table = LineTable(spark, output_dir, _DETAIL_SCHEMA)
    products, stock, *orders_and_teams = read_tables(
        spark, source, *DETAIL_MASTER_TABLES
    )

    def merge_batch(batch_id: int, cuts: DataFrame) -> None:
        (inserts, deletes), extra_columns = (
            split_inserts_and_deletes(filter_order_linked_cuts(cuts)),
            [],
        )
        if is_signed(cuts):
            stock_counts = count_stock_rows(stock).withColumnRenamed(
                "stock_rows", LINES_PER_ROW
            )
            inserts = skew_join(inserts, stock_counts, STOCK_KEY)
            extra_columns = [LINES_PER_ROW]
        lines = build_detail_lines(
            inserts, products, stock, *orders_and_teams, extra_columns
        ).select("ts", *DETAIL_LINE_COLUMNS, *extra_columns)
        table.merge(
            batch_id, lines, None if deletes is None else _to_detail_changes(deletes)
        )

    job.run_merges(job.follow("cuts").drop("loaded_at"), merge_batch)
    return table.read()


def stream_late_rows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Write rows that missed their day's 08:00 cutoff to a separate table, so that none are silently dropped."""
    output_dir = f"{resolve_output_folder(spark, output)}/late_rows"
    job = StreamingJob(spark, source, output_dir, pace)
    table = LineTable(spark, output_dir, _LATE_ROWS_SCHEMA)

    def merge_batch(batch_id: int, changes: DataFrame) -> None:
        table.merge(batch_id, *split_inserts_and_deletes(checkpoint(changes)))

    job.run_merges(find_late_rows(*job.signed_facts(), COPIES), merge_batch)
    return table.read()


def stream_cut_invoice_match(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Match each cut to invoice lines for the same order line, from 1 hour before to 72 hours after the cut."""
    output_dir = f"{resolve_output_folder(spark, output)}/partial_deliveries"
    job = StreamingJob(spark, source, output_dir, pace)
    matches = DeliveryMatches(spark, output_dir)
    job.run_merges(build_order_line_events(*job.signed_facts()), matches.merge)
    return matches.read()


def _to_detail_changes(changes: DataFrame) -> DataFrame:
    """Project cut changes onto the detail line columns that do not depend on master data."""
    metrics = {"cut_qty": changes["qty"], "cut_value": round_money(line_value())}
    return changes.withColumns(metrics).select(
        "ts", "order_id", *STOCK_KEY, *metrics, COPIES
    )
