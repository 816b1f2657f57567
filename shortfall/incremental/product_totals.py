"""Monthly product totals with exact distinct order counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from shortfall.functions.columns import or_default, all_not_null
from shortfall.functions.dates import month_start
from shortfall.functions.money import QUANTITY, line_value, quantity_sum, round_money
from shortfall.operators.changes import weight_cuts_by_copies
from shortfall.operators.indicator import with_month_key
from shortfall.sources.deliveries import (
    MONTH_PARTITION,
    DeliveryStore,
    TableLayout,
    make_key_filter,
)
from shortfall.sources.partitioned import collect_distinct_values
from shortfall.sources.schemas import COPIES
from shortfall.sources.storage import checkpoint

_PRODUCT_MONTH_KEY = [MONTH_PARTITION, "branch_id", "product_id"]
_ORDER_KEY = ["order_id", *_PRODUCT_MONTH_KEY]
_KEY_SCHEMA = "report_month string, branch_id string, product_id bigint"
_TOTALS_SCHEMA = f"{_KEY_SCHEMA}, cut_qty decimal(24,3), cut_value decimal(38,9), order_count bigint, last_delivery int"


class ProductMonthTotals:
    """Cut quantity, cut value and distinct order count by month, branch and product.

    Distinct counts are not additive, so the number of cuts per order is stored by month, branch and product. An order
    is counted from its first cut until its last remaining cut is deleted. This avoids storing a list of orders in any
    row.
    """

    def __init__(self, spark: SparkSession, folder: str):
        orders_layout = TableLayout(
            f"{_KEY_SCHEMA}, order_id bigint, cut_rows bigint",
            ["order_id"],
            _aggregate_order_changes,
        )
        self.store = DeliveryStore(
            spark,
            folder,
            totals=TableLayout(_TOTALS_SCHEMA, ["product_id"], _aggregate_changes),
            orders=orders_layout,
        )

    def merge(self, delivery_id: int, cuts: DataFrame) -> None:
        """Apply a delivery of signed or unsigned cuts, looking up and writing only the orders and keys it contains."""
        if self.store.is_applied(delivery_id):
            return
        order_totals = (
            weight_cuts_by_copies(cuts)
            .filter(all_not_null("ts", "branch_id", "product_id", "order_id"))
            .groupBy(
                month_start().alias("month_start"),
                "branch_id",
                "product_id",
                "order_id",
            )
            .agg(
                quantity_sum("qty").alias("cut_qty"),
                F.sum(line_value()).alias("cut_value"),
                F.sum(COPIES).alias("cut_rows"),
            )
        )
        incoming_orders = checkpoint(with_month_key(order_totals))
        months = collect_distinct_values(incoming_orders, MONTH_PARTITION)
        stored_orders = self.store.read(
            "orders",
            lambda month: month in months,
            make_key_filter(incoming_orders, _ORDER_KEY),
        )
        order_changes = incoming_orders.join(
            stored_orders.withColumnRenamed("cut_rows", "before"), _ORDER_KEY, "left"
        ).fillna({"before": 0})
        order_count_delta = expr("int(before + cut_rows > 0) - int(before > 0)")
        order_changes = checkpoint(
            order_changes.withColumns(
                {"order_count": order_count_delta, "last_delivery": lit(delivery_id)}
            )
        )
        self.store.add(
            delivery_id,
            totals=_aggregate_changes(order_changes),
            orders=order_changes.select(*_ORDER_KEY, "cut_rows"),
        )

    def read(self) -> DataFrame:
        """Return the totals for products that still have cuts."""
        totals = self.store.read("totals").filter("order_count > 0")
        return totals.withColumn("cut_value", round_money(or_default("cut_value")))


def _aggregate_order_changes(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(*_ORDER_KEY)
        .agg(F.sum("cut_rows").alias("cut_rows"))
        .filter("cut_rows != 0")
    )


def _aggregate_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*_PRODUCT_MONTH_KEY).agg(
        F.sum("cut_qty").cast(QUANTITY).alias("cut_qty"),
        *(F.sum(name).alias(name) for name in ("cut_value", "order_count")),
        F.max("last_delivery").alias("last_delivery"),
    )
