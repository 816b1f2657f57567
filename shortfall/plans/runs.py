"""End-to-end report runs: on demand, at month end, and under the daily monitor.

Each run locks its output folder. If two runs overlap, the second raises `FolderInUse` before writing anything.
"""

import logging
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shortfall import defaults
from shortfall.functions.columns import or_default, all_not_null
from shortfall.functions.dates import timestamp_ntz_literal
from shortfall.operators import display, run_calendar
from shortfall.operators.bundle import preaggregate_invoices
from shortfall.operators.outline import build_report_outline
from shortfall.operators.periods import (
    period_filter,
    run_dates_from_facts,
    run_dates_between,
)
from shortfall.periods import ONE_DAY, Period, group_by_reported_month, month_period
from shortfall.plans.publishing import (
    ReportPublisher,
    Report,
    ReportSettings,
    compute_control_totals,
    publish,
    report_tables,
)
from shortfall.session import run_concurrently
from shortfall.sources.claims import claimed
from shortfall.sources.ledger import open_run_ledger
from shortfall.sources.partitioned import collect_distinct_values, create_empty_df
from shortfall.sources.schemas import DETAIL_MASTER_TABLES, FACT_TABLES
from shortfall.sources.storage import checkpoint, resolve_output_folder
from shortfall.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

_CONTROL_TOTALS_SCHEMA = "dataset string, first_day date, last_day date, row_count bigint, cut_value decimal(18,2)"
# Maps each exported dataset to the `run_titles` column that holds its title.
_EXPORT_TITLE_COLUMNS = {
    "product_summary_day": "day_summary_title",
    "product_summary_month": "month_summary_title",
    "order_detail": "detail_title",
}


def manual_report_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_at: datetime = defaults.RUN_AT,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Publish the full report for `run_at`, bypassing the revenue gate and the ledger.

    Returns the control totals of the written datasets. A rerun overwrites only that run date's partitions.
    """
    report = Report(report_tables(spark, source), [run_at.date()], settings)
    with claimed(spark, resolve_output_folder(spark, output)) as lock:
        publisher = publish(spark, report, lock.folder, f"{run_at:%H:%M}")
    return compute_control_totals(publisher.read, run_at.date())


def month_closing_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_at: datetime = defaults.CLOSING_AT,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Publish the previous month's report once and record the closing. `run_at` must be on the first of a month.

    Returns the control totals of the written datasets, or no rows if the month or the date is already in the ledger.
    """
    run_date = run_at.date()
    if run_date.day != 1:
        raise ValueError(
            f"a month is closed on the first of the next one, not on {run_date}"
        )
    report = Report(report_tables(spark, source), [run_date], settings)
    folder = resolve_output_folder(spark, output)
    with claimed(spark, folder) as lock:
        ledger = open_run_ledger(spark, folder, source)
        pending = run_calendar.pending_runs(
            run_dates_between(spark, run_date, run_date), ledger.read()
        )
        decision = pending.filter("NOT already_closed").withColumn(
            "run_action", lit("closing")
        )
        if decision.isEmpty():
            log.info("the closing of %s is already in the ledger", run_date)
            totals = create_empty_df(spark, _CONTROL_TOTALS_SCHEMA)
        else:
            publisher = publish(spark, report, folder, f"{run_at:%H:%M}")
            lock.confirm()
            ledger.append(_build_ledger_entries(decision, publisher, run_at))
            totals = compute_control_totals(publisher.read, run_date)
    return totals.select(
        lit(f"{month_period(run_date).first_day:%Y-%m}").alias("closing_key"), "*"
    )


def monitored_report_run(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    first_date: date = defaults.FIRST_RUN_DATE,
    last_date: date = defaults.LAST_RUN_DATE,
    now: datetime | None = None,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Close, report or skip every date in the range that is due at `now` and not yet in the ledger.

    If `now` is omitted, the whole range is due. A backlog is published and recorded in monthly batches. Dates are added
    to the ledger only after their output is complete, and publishing overwrites partitions, so the job is safe to
    restart at any point. Returns the decisions recorded for the range, including those from earlier invocations.
    """
    tables = report_tables(spark, source)
    folder = resolve_output_folder(spark, output)
    now = now or datetime.combine(last_date, time(defaults.DUE_HOUR))
    last_due_date = min(last_date, (now - timedelta(hours=defaults.DUE_HOUR)).date())

    with claimed(spark, folder) as lock:
        ledger = open_run_ledger(spark, folder, source)
        pending = run_calendar.pending_runs(
            run_dates_between(spark, first_date, last_due_date), ledger.read()
        )
        if pending_dates := collect_distinct_values(pending, "run_date"):
            # Scan the largest table once and reuse it for the revenue gate and every month's indicators.
            tables |= {
                "invoice_lines": checkpoint(
                    preaggregate_invoices(tables["invoice_lines"], pending_dates)
                )
            }
            invoice_lines = _filter_to_reported_days(
                tables["invoice_lines"], pending_dates[0], pending_dates[-1]
            )
            # Checkpoint so that the ledger records exactly the decisions that were acted on.
            decisions = checkpoint(
                run_calendar.decide_run_actions(pending, invoice_lines)
            )
            publish_dates = collect_distinct_values(
                decisions.filter("run_action IN ('closing', 'daily')"), "run_date"
            )
            log.info(
                "%d dates are pending, %d of them to be reported",
                len(pending_dates),
                len(publish_dates),
            )
            for month_dates in group_by_reported_month(pending_dates):
                batch = [
                    run_date for run_date in month_dates if run_date in publish_dates
                ]
                publisher = (
                    publish(
                        spark,
                        Report(tables, batch, settings),
                        folder,
                        display.DUE_TIME_TEXT,
                    )
                    if batch
                    else None
                )
                lock.confirm()
                ledger.append(
                    _build_ledger_entries(
                        decisions.filter(col("run_date").isin(month_dates)),
                        publisher,
                        now,
                    )
                )
    ledger_entries = ledger.read().filter(all_not_null("run_action")).drop("handled_at")
    return ledger_entries.filter(col("run_date").between(first_date, last_date))


def bundle_export(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_date: date = defaults.EXPORT_DATE,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Export a run's two product summaries, order detail and titles as CSV. Returns the rows read back from the export."""
    tables = report_tables(
        spark, source, ("cuts", *DETAIL_MASTER_TABLES, "availability")
    )
    report = Report(tables, [run_date], settings, with_display=False)
    run_dates = run_dates_between(spark, run_date, run_date)
    titles = display.run_titles(run_dates, settings.title_prefix)
    publisher = ReportPublisher(
        spark, f"{resolve_output_folder(spark, output)}/export", [run_date], "csv"
    )
    with claimed(spark, publisher.folder):
        publisher.write_groups(
            report.summaries, report.detail, lambda: {"run_titles": titles}
        )

    titles_row = titles.first()
    columns = ["branch_id", "product_id", "description", "cut_qty", "cut_value"]
    exported_dfs = [
        publisher.read(name).select(
            lit(titles_row[title_column]).alias("dataset_title"), *columns
        )
        for name, title_column in _EXPORT_TITLE_COLUMNS.items()
    ]
    return reduce(DataFrame.union, exported_dfs)


def report_bundle(
    spark: SparkSession,
    source: str,
    run_date: date = defaults.RUN_DATE,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Dry-run the report for `run_date` and return its control totals without publishing."""
    report = Report(
        report_tables(spark, source), [run_date], settings, with_display=False
    )
    groups = run_concurrently(
        spark,
        lambda build_group: build_group(),
        [report.summaries, report.indicators, report.detail],
    )
    datasets = {name: df for group in groups for name, df in group.items()}
    return compute_control_totals(datasets.get, run_date)


def report_calendar(
    spark: SparkSession,
    source: str,
    first_date: date = defaults.FIRST_DAY,
    last_date: date = defaults.CALENDAR_END,
) -> DataFrame:
    """Return the revenue gate, action, due time and month period for every run date in the range."""
    invoice_lines = _filter_to_reported_days(
        read_table(spark, source, "invoice_lines"), first_date, last_date
    )
    return run_calendar.report_calendar(
        run_dates_between(spark, first_date, last_date), invoice_lines
    )


def pending_runs(
    spark: SparkSession,
    source: str,
    first_date: date = defaults.FIRST_RUN_DATE,
    last_date: date = defaults.LAST_RUN_DATE,
) -> DataFrame:
    """Dry-run the monitor and return its action for each date in the range that is missing from the source ledger."""
    invoice_lines, ledger = read_tables(spark, source, "invoice_lines", "run_ledger")
    pending = run_calendar.pending_runs(
        run_dates_between(spark, first_date, last_date), ledger
    )
    return run_calendar.decide_run_actions(
        pending, _filter_to_reported_days(invoice_lines, first_date, last_date)
    )


def run_titles(
    spark: SparkSession, source: str, prefix: str = defaults.TITLE_PREFIX
) -> DataFrame:
    """Return period labels, dataset titles, run title and export name for every run date that follows a day with cuts."""
    return display.run_titles(
        run_dates_from_facts(read_table(spark, source, "cuts")), prefix
    )


def report_sections(
    spark: SparkSession,
    source: str,
    first_date: date = defaults.FIRST_DAY,
    last_date: date = defaults.CALENDAR_END,
    target: Decimal = defaults.TARGET_PCT,
    n: int = defaults.TOP_N,
) -> DataFrame:
    """Return each run date's report outline: headings, the lines of each table and the notice for an empty ranking."""
    scan_period = Period(month_period(first_date).first_day, last_date)
    facts = [
        period_filter(df, scan_period)
        for df in read_tables(spark, source, *FACT_TABLES)
    ]
    master_tables = read_tables(spark, source, "products", "stock")
    return build_report_outline(
        run_dates_between(spark, first_date, last_date),
        *facts,
        *master_tables,
        target,
        n,
    )


def _filter_to_reported_days(
    invoice_lines: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    return period_filter(invoice_lines, Period(first_run - ONE_DAY, last_run - ONE_DAY))


def _build_ledger_entries(
    decisions: DataFrame, publisher: ReportPublisher | None, handled_at: datetime
) -> DataFrame:
    """Build ledger entries from the decisions, adding the TOTAL metrics of their published indicators, if any."""
    entries = decisions.select(
        "run_date",
        "run_action",
        "closing_key",
        timestamp_ntz_literal(handled_at).alias("handled_at"),
    )
    if publisher is None:
        return entries
    for kind in ("day", "month"):
        metric_columns = [
            or_default(name).alias(f"{kind}_{name}")
            for name in ("cut_value", "revenue")
        ]
        totals = (
            publisher.read(f"cut_indicator_{kind}")
            .filter("row_order = 1")
            .select("run_date", *metric_columns)
        )
        entries = entries.join(totals, "run_date", "left")
    return entries
