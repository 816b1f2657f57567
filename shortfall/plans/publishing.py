"""Publish full reports as one table per dataset, partitioned by run date."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from functools import cached_property, reduce
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructType

from shortfall.defaults import STOCK_MODE, TARGET_PCT, TITLE_PREFIX, TOP_N
from shortfall.functions.money import money_sum
from shortfall.operators.bundle import (
    expand_spans_sorted,
    filter_facts_for_runs,
    run_detail,
    compute_run_indicators,
    compute_run_product_totals,
    compute_run_rankings,
)
from shortfall.operators.detail import ORDER_KEY
from shortfall.operators.display import (
    indicator_display,
    run_titles,
    top_products_display,
)
from shortfall.operators.indicator import indicator_report
from shortfall.operators.periods import PERIOD_KINDS, create_run_periods
from shortfall.operators.skew import KeyBloomFilter, KeySample
from shortfall.operators.stock import STOCK_KEY, count_stock_rows
from shortfall.operators.summary import (
    filter_order_linked_cuts,
    product_summary,
    summary_report,
)
from shortfall.periods import day_period, month_period
from shortfall.session import run_concurrently
from shortfall.sources.partitioned import PartitionedTable
from shortfall.sources.schemas import DAY_PARTITION, DETAIL_MASTER_TABLES, FACT_TABLES
from shortfall.sources.storage import checkpoint, checkpoint_with_count
from shortfall.sources.tables import read_tables

Datasets = dict[str, DataFrame]

REPORT_TABLES = (*FACT_TABLES, *DETAIL_MASTER_TABLES, "availability", "branch_labels")
# Maps each of the five report datasets to the function that returns its reporting period.
DATASET_PERIODS = {
    "cut_indicator_day": day_period,
    "cut_indicator_month": month_period,
    "product_summary_day": day_period,
    "product_summary_month": month_period,
    "order_detail": month_period,
}


@dataclass(frozen=True)
class ReportSettings:
    target: Decimal = TARGET_PCT
    top_n: int = TOP_N
    stock_mode: str = STOCK_MODE
    title_prefix: str = TITLE_PREFIX


class _SharedInputs:
    """Checkpointed cuts for a set of run dates, plus the derived inputs that several datasets reuse.

    Master tables span the full history and would otherwise be fully shuffled for each month of a backlog. The two Bloom
    filters prune most rows that no reported cut references.
    """

    def __init__(self, cuts: DataFrame, stock: DataFrame):
        self.cuts, cut_count = checkpoint_with_count(cuts)
        self.cut_products, self.cut_orders = (
            KeyBloomFilter(self.cuts, keys, cut_count)
            for keys in (STOCK_KEY, ORDER_KEY)
        )
        self.stock = _prune_and_checkpoint(stock, self.cut_products)
        self.sample = KeySample(
            filter_order_linked_cuts(self.cuts), [*STOCK_KEY, "order_id"]
        )
        # Compute the sample eagerly; otherwise summaries and detail would both compute it concurrently.
        _ = self.sample.rows


@dataclass(frozen=True)
class Report:
    """Builds the report datasets for a set of run dates, in groups that share a single read of cuts and stock."""

    tables: Mapping[str, DataFrame]
    run_dates: Sequence[date]
    settings: ReportSettings
    with_display: bool = True
    restated: bool = False
    _reading: Lock = field(default_factory=Lock, init=False, repr=False, compare=False)

    def indicators(self) -> Datasets:
        facts = self._shared().cuts, self.tables["invoice_lines"]
        indicators_df = checkpoint(
            compute_run_indicators(
                *facts, self.run_dates, self.settings.target, self.restated
            )
        )
        datasets = _split_by_period_kind(
            "cut_indicator", indicators_df, indicator_report
        )
        if self.with_display:
            datasets["indicator_display"] = indicator_display(
                indicators_df, self.tables["branch_labels"]
            )
        return datasets

    def summaries(self) -> Datasets:
        shared = self._shared()
        totals = compute_run_product_totals(
            shared.cuts,
            self.run_dates,
            self.restated,
            as_spans=True,
            like=shared.sample,
        )
        products = self.tables["products"]
        stock = shared.stock
        availability = shared.cut_products.narrow(self.tables["availability"])
        totals_with_counts = totals.join(count_stock_rows(stock), STOCK_KEY)
        n = self.settings.top_n
        summary_df = checkpoint(
            product_summary(
                totals_with_counts,
                products,
                stock,
                availability,
                self.settings.stock_mode,
            )
        )
        day_df, month_df = (
            summary_df.filter(f"period_kind = '{kind}'") for kind in PERIOD_KINDS
        )
        datasets = {
            "product_summary_day": summary_report(
                day_df.withColumnRenamed("first_run", "run_date"), ["run_date"]
            ),
            "product_summary_month": expand_spans_sorted(
                month_df, self.run_dates, summary_report
            ),
        }
        if self.with_display:
            rankings = compute_run_rankings(summary_df, self.run_dates, n)
            datasets["top_products_display"] = top_products_display(
                rankings, self.tables["branch_labels"], n
            )
        return datasets

    def detail(self) -> Datasets:
        shared = self._shared()
        headers = _prune_and_checkpoint(self.tables["order_headers"], shared.cut_orders)
        input_tables = {**self.tables, "stock": shared.stock, "order_headers": headers}
        master_tables = [input_tables[name] for name in DETAIL_MASTER_TABLES]
        return {
            "order_detail": run_detail(
                shared.cuts, master_tables, self.run_dates, self.restated, shared.sample
            )
        }

    def titles(self, clock: str) -> DataFrame:
        run_dates = create_run_periods(
            self.tables["cuts"].sparkSession, self.run_dates, ["day"]
        )
        return run_titles(run_dates, self.settings.title_prefix, clock)

    def _shared(self) -> _SharedInputs:
        """Return the shared inputs. Groups run concurrently, so the first caller loads them while the others block."""
        with self._reading:
            return self._inputs

    @cached_property
    def _inputs(self) -> _SharedInputs:
        unused_columns = (
            [DAY_PARTITION] if self.restated else [DAY_PARTITION, "loaded_at"]
        )
        cuts, stock = self._pick("cuts", "stock")
        return _SharedInputs(
            filter_facts_for_runs(cuts, self.run_dates).drop(*unused_columns), stock
        )

    def _pick(self, *names: str) -> list[DataFrame]:
        return [self.tables[name] for name in names]


class ReportPublisher:
    """Writes and reads the given run dates' partitions in an output folder. Other partitions are never modified."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        run_dates: Sequence[date],
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.folder = folder
        self.run_dates = run_dates
        self.file_format = file_format
        self._schemas: dict[str, StructType] = {}

    def write(self, datasets: Datasets) -> None:
        self._schemas.update({name: df.schema for name, df in datasets.items()})
        run_concurrently(
            self.spark,
            lambda name: self._table(name).replace(datasets[name], self.run_dates),
            datasets,
        )

    def write_groups(self, *groups: Callable[[], Datasets]) -> None:
        run_concurrently(
            self.spark, lambda build_group: self.write(build_group()), groups
        )

    def read(self, name: str) -> DataFrame:
        """Read a dataset back with the schema it was written with."""
        return self._table(name).read(self._schemas[name], self.run_dates)

    def _table(self, name: str) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.folder}/{name}", "run_date", self.file_format
        )


def report_tables(
    spark: SparkSession, source: str, names: Sequence[str] = REPORT_TABLES
) -> Datasets:
    """Load and validate all input tables up front, so an invalid schema fails the run before anything is written."""
    return dict(zip(names, read_tables(spark, source, *names)))


def publish(
    spark: SparkSession, report: Report, folder: str, clock: str
) -> ReportPublisher:
    """Write the full report. Titles are written last, so their partition acts as the completion marker of a new run."""
    publisher = ReportPublisher(spark, folder, report.run_dates)
    publisher.write_groups(report.summaries, report.indicators, report.detail)
    publisher.write({"run_titles": report.titles(clock)})
    return publisher


def compute_control_totals(
    get_dataset: Callable[[str], DataFrame], run_date: date
) -> DataFrame:
    """Return the period, row count and cut value of each of a run's five datasets. TOTAL rows are counted, not summed."""

    def aggregate_dataset(name: str) -> DataFrame:
        df = get_dataset(name)
        period = DATASET_PERIODS[name](run_date)
        value_col = (
            expr("IF(row_order = 0, cut_value, NULL)")
            if "row_order" in df.columns
            else "cut_value"
        )
        period_exprs = [
            f"DATE '{period.first_day}' AS first_day",
            f"DATE '{period.last_day}' AS last_day",
        ]
        totals = df.agg(
            count("*").alias("row_count"), money_sum(value_col).alias("cut_value")
        )
        return totals.selectExpr(f"'{name}' AS dataset", *period_exprs, "*")

    return reduce(DataFrame.union, map(aggregate_dataset, DATASET_PERIODS))


def _prune_and_checkpoint(table: DataFrame, bloom_filter: KeyBloomFilter) -> DataFrame:
    """Prune a master table with the Bloom filter and checkpoint it for reuse. Small tables are returned unchanged."""
    pruned = bloom_filter.narrow(table)
    return table if pruned is table else checkpoint(pruned)


def _split_by_period_kind(
    prefix: str, df: DataFrame, formatter: Callable[[DataFrame, list[str]], DataFrame]
) -> Datasets:
    return {
        f"{prefix}_{kind}": formatter(
            df.filter(f"period_kind = '{kind}'"), ["run_date"]
        )
        for kind in PERIOD_KINDS
    }
