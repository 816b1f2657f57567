"""Daily and monthly indicators maintained incrementally from inserts and deletes."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct

from shortfall.functions.dates import month_key, month_start
from shortfall.functions.money import money_sum
from shortfall.functions.rates import rate_pct
from shortfall.operators.changes import aggregate_signed_totals
from shortfall.operators.indicator import append_total
from shortfall.operators.skew import compact_checkpoint
from shortfall.sources.deliveries import MONTH_PARTITION, DeliveryStore, TableLayout
from shortfall.sources.partitioned import (
    PartitionedTable,
    repartition_for_write,
    collect_distinct_values,
)

_KEY_COLUMNS = ["report_day", "branch_id"]
_PERIOD_COLUMNS = ["period", "period_kind", "first_day"]
_SUMS_SCHEMA = """
    report_month string, report_day date, branch_id string, cut_value decimal(38,9), revenue decimal(38,6),
    counted_rows bigint
"""
_INDICATORS_SCHEMA = """
    period_kind string, first_day date, branch_id string, is_total boolean, cut_value decimal(18,2),
    revenue decimal(18,2), rate_pct double
"""


class CorrectedIndicators:
    """An indicator table with one partition per day (e.g. '2024-03-19') and per month (e.g. '2024-03').

    It is backed by unrounded sums and row counts by day and branch. A delete subtracts exactly what its row
    contributed, and the count distinguishes a branch with no rows from one whose rows sum to zero. A delete may arrive
    before the corresponding insert.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = DeliveryStore(
            spark,
            folder,
            sums=TableLayout(_SUMS_SCHEMA, _KEY_COLUMNS, _aggregate_changes),
        )
        self.table = PartitionedTable(spark, f"{folder}/table", "period")

    def add(self, delivery_id: int, movements: DataFrame) -> list[date]:
        """Add signed movements to the sums, unless the delivery was already applied. Returns the affected days."""
        sums = compact_checkpoint(aggregate_signed_totals(movements, *_KEY_COLUMNS))
        self.store.add(
            delivery_id, sums=sums.withColumn(MONTH_PARTITION, month_key("report_day"))
        )
        return collect_distinct_values(sums, "report_day")

    def figures(self, days: Sequence[date]) -> DataFrame:
        """Return rounded branch totals and `counted_rows` for `days` and their months, reading only those months."""
        period_keys = _get_period_keys(days)
        sums = self.store.read("sums", lambda month: month in period_keys)
        day_period = struct(col("report_day").cast("string"), lit("day"), "report_day")
        month_period = struct(MONTH_PARTITION, lit("month"), month_start("report_day"))
        period_schema = "struct<period: string, period_kind: string, first_day: date>"
        exploded_sums = sums.select(
            "*",
            inline(
                array(day_period.cast(period_schema), month_period.cast(period_schema))
            ),
        )
        sum_exprs = [money_sum(name).alias(name) for name in ("cut_value", "revenue")]
        grouped = exploded_sums.filter(col("period").isin(period_keys)).groupBy(
            *_PERIOD_COLUMNS, "branch_id"
        )
        return grouped.agg(
            *sum_exprs, F.sum("counted_rows").alias("counted_rows")
        ).filter("counted_rows > 0")

    def update(self, branch_totals: DataFrame, days: Sequence[date]) -> None:
        """Sync the table with `branch_totals` for `days` and their months, rewriting only changed partitions."""
        indicators = append_total(branch_totals, _PERIOD_COLUMNS).withColumn(
            "rate_pct", rate_pct()
        )
        self.table.synchronize(
            repartition_for_write(indicators, "period"), within=_get_period_keys(days)
        )

    def read(self) -> DataFrame:
        return self.table.read(_INDICATORS_SCHEMA)


def _get_period_keys(days: Sequence[date]) -> list[str]:
    return sorted(
        {period for day in days for period in (day.isoformat(), day.isoformat()[:7])}
    )


def _aggregate_changes(changes: DataFrame) -> DataFrame:
    sum_exprs = [
        F.sum(name).alias(name) for name in ("cut_value", "revenue", "counted_rows")
    ]
    return changes.groupBy(MONTH_PARTITION, *_KEY_COLUMNS).agg(*sum_exprs)
