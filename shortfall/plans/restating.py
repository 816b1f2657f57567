"""Republish past reports whose metrics have changed because of late-arriving data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit, when

from shortfall.functions.columns import or_default, all_not_null
from shortfall.functions.dates import reported_day
from shortfall.functions.text import date_text
from shortfall.operators.bundle import preaggregate_invoices
from shortfall.operators.display import REPORT_BLOCK_KEY, DUE_TIME_TEXT
from shortfall.operators.lateness import compute_report_changes
from shortfall.operators.periods import PERIOD_KINDS
from shortfall.periods import group_by_reported_month
from shortfall.plans.publishing import (
    ReportPublisher,
    Report,
    ReportSettings,
    publish,
    report_tables,
)
from shortfall.sources.claims import claimed
from shortfall.sources.partitioned import (
    PartitionedTable,
    repartition_for_write,
    collect_distinct_values,
)
from shortfall.sources.storage import checkpoint, resolve_output_folder
from shortfall.sources.tables import read_table

_REPORT_LINE_KEY = [*REPORT_BLOCK_KEY, "branch_id"]
_CHANGES_SCHEMA = """
    run_date date, period_kind string, branch_id string, late_cuts bigint, old_cut decimal(18,2), new_cut decimal(18,2),
    old_revenue decimal(18,2), new_revenue decimal(18,2), old_lines bigint, new_lines bigint
"""


def report_restatement(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Republish every report in the source ledger that late-arriving rows have changed, and return the changes.

    Skipped and missed dates stay unpublished. A date's changes are written to `restatements` only after its report is
    complete, and dates whose stored changes are up to date are not republished, so the job is safe to stop and rerun.
    """
    tables = report_tables(spark, source)
    ledger_dates = collect_distinct_values(
        read_table(spark, source, "run_ledger").filter(all_not_null("run_date")),
        "run_date",
    )
    folder = resolve_output_folder(spark, output)
    changes_table = PartitionedTable(spark, f"{folder}/restatements", "run_date")
    if ledger_dates:
        # Scan the largest table once and reuse it for change detection and every month's indicators.
        tables |= {
            "invoice_lines": checkpoint(
                preaggregate_invoices(
                    tables["invoice_lines"], ledger_dates, restated=True
                )
            )
        }
        inputs = [
            tables[name] for name in ("cuts", "invoice_lines", "products", "stock")
        ]
        changes = checkpoint(compute_report_changes(*inputs, ledger_dates))
        with claimed(spark, folder) as lock:
            for run_dates in group_by_reported_month(
                changes_table.differing(changes, ledger_dates)
            ):
                publisher = publish(
                    spark,
                    Report(tables, run_dates, settings, restated=True),
                    folder,
                    DUE_TIME_TEXT,
                )
                lock.confirm()
                changes_table.replace(
                    repartition_for_write(
                        _with_published_values(changes, publisher, run_dates),
                        "run_date",
                    ),
                    run_dates,
                )
    return changes_table.read(_CHANGES_SCHEMA, ledger_dates)


def _with_published_values(
    changes: DataFrame, publisher: ReportPublisher, run_dates: list[date]
) -> DataFrame:
    """Return the changes for `run_dates`, with the new values read from the published indicators and order detail."""
    day_df, month_df = (
        publisher.read(f"cut_indicator_{kind}")
        .filter("row_order = 0")
        .withColumn("period_kind", lit(kind))
        for kind in PERIOD_KINDS
    )
    new_metrics = day_df.union(month_df).selectExpr(
        *_REPORT_LINE_KEY, "cut_value AS new_cut", "revenue AS new_revenue"
    )
    is_reported_day = col("date_text") == date_text(reported_day("run_date"))
    period_kinds = when(is_reported_day, lit(["day", "month"])).otherwise(
        lit(["month"])
    )
    detail = publisher.read("order_detail").withColumn(
        "period_kind", explode(period_kinds)
    )
    line_counts = detail.groupBy(*_REPORT_LINE_KEY).agg(count("*").alias("new_lines"))

    old_metrics = changes.filter(col("run_date").isin(run_dates)).drop(
        "new_cut", "new_revenue", "new_lines"
    )
    joined = old_metrics.join(new_metrics, _REPORT_LINE_KEY, "left").join(
        line_counts, _REPORT_LINE_KEY, "left"
    )
    return joined.withColumn("new_lines", or_default("new_lines")).select(
        changes.columns
    )
