"""Daily branch totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shortfall.functions.columns import or_default
from shortfall.functions.dates import month_key
from shortfall.functions.money import round_money
from shortfall.operators.indicator import aggregate_exact_totals, union_movements
from shortfall.sources.deliveries import MONTH_PARTITION, DeliveryStore, TableLayout

_KEY_COLUMNS = ["report_day", "branch_id"]
_SCHEMA = """
    report_month string, report_day date, branch_id string, cut_value decimal(38,9), revenue decimal(38,6),
    last_delivery int
"""


class DailyTotals:
    """Cut value and revenue by day and branch. Sums are stored unrounded, so rounding errors never accumulate."""

    def __init__(self, spark: SparkSession, folder: str):
        self.store = DeliveryStore(
            spark, folder, totals=TableLayout(_SCHEMA, _KEY_COLUMNS, _aggregate_changes)
        )

    def merge(
        self, delivery_id: int, cuts: DataFrame, invoice_lines: DataFrame
    ) -> None:
        """Apply a delivery by appending one row per day and branch, without reading existing data."""
        metadata_columns = {
            MONTH_PARTITION: month_key("report_day"),
            "last_delivery": lit(delivery_id),
        }
        self.store.add(
            delivery_id,
            totals=aggregate_exact_totals(
                union_movements(cuts, invoice_lines), *_KEY_COLUMNS
            ).withColumns(metadata_columns),
        )

    def read(self) -> DataFrame:
        rounded_columns = {
            name: round_money(or_default(name)) for name in ("cut_value", "revenue")
        }
        return (
            self.store.read("totals").drop(MONTH_PARTITION).withColumns(rounded_columns)
        )


def _aggregate_changes(changes: DataFrame) -> DataFrame:
    sum_exprs = [F.sum(name).alias(name) for name in ("cut_value", "revenue")]
    return changes.groupBy(MONTH_PARTITION, *_KEY_COLUMNS).agg(
        *sum_exprs, F.max("last_delivery").alias("last_delivery")
    )
