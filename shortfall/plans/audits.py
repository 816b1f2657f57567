"""Data quality audits that explain report results: missing master data, duplicate rows and late-arriving data."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from shortfall.defaults import TARGET_PCT
from shortfall.operators import lateness, prices, quality
from shortfall.sources.schemas import DETAIL_MASTER_TABLES, FACT_TABLES
from shortfall.sources.tables import read_table, read_tables


def master_data_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find missing master rows and duplicate stock keys that cause dropped, blank or duplicated report lines."""
    return quality.audit_referential_integrity(
        *read_tables(spark, source, "cuts", *DETAIL_MASTER_TABLES, "availability")
    )


def repeated_cuts_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find duplicate cuts and the value by which they inflate the reports."""
    return quality.find_duplicate_cuts(read_table(spark, source, "cuts"))


def excluded_cuts(spark: SparkSession, source: str) -> DataFrame:
    """List the cuts excluded from the product summary and the order detail, with the exclusion reason."""
    return quality.excluded_cuts(
        *read_tables(spark, source, "cuts", "products", "stock")
    )


def report_tie_out(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile cut totals across the indicator, summary and detail reports for each month and branch."""
    return quality.reconcile_cut_values(
        *read_tables(spark, source, "cuts", "products", "stock")
    )


def late_row_restatement(
    spark: SparkSession, source: str, target: Decimal = TARGET_PCT
) -> DataFrame:
    """Compute how rows arriving after the 08:00 report changed each branch's daily totals and status."""
    return lateness.compute_restatements(
        *read_tables(spark, source, *FACT_TABLES), target
    )


def skipped_day_audit(spark: SparkSession, source: str) -> DataFrame:
    """Find run dates that were missed, or wrongly skipped or reported because invoices had not arrived by 08:00."""
    return lateness.audit_skipped_days(
        *read_tables(spark, source, "invoice_lines", "run_ledger")
    )


def unpriced_cut_valuation(spark: SparkSession, source: str) -> DataFrame:
    """Value unpriced cuts, which the reports count as zero, at the product's last known price."""
    return prices.impute_missing_prices(read_table(spark, source, "cuts"))


def cut_price_outliers(
    spark: SparkSession, source: str, factor: int = 5, min_cuts: int = 5
) -> DataFrame:
    """Find cuts priced far from their product's median. A single mistyped price can push a branch above target."""
    return prices.find_price_outliers(
        read_table(spark, source, "cuts"), factor, min_cuts
    )
