"""Stock availability, shortage coverage and transfer planning between branches.

The stock table has no primary key. Reports emit one row per stock row, so duplicate branch and product pairs produce
duplicate report rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, last, lead

from shortfall.defaults import STOCK_MODE
from shortfall.functions.columns import or_default, all_not_null
from shortfall.functions.money import QUANTITY, quantity_sum
from shortfall.operators.skew import skew_join

# Join and grouping key. Product is first: sorts compare the first column fastest, and branch has low cardinality.
STOCK_KEY = ["product_id", "branch_id"]
# The same columns in output order.
BRANCH_PRODUCT_KEY = ["branch_id", "product_id"]
UNBLOCKED_STOCK_EXPR = "coalesce(on_hand_qty, 0) - coalesce(blocked_qty, 0)"


def join_stock_with_products(products: DataFrame, stock: DataFrame) -> DataFrame:
    """Add product descriptions to stock rows, dropping unknown products."""
    return skew_join(stock, products, ["product_id"])


def count_stock_rows(stock: DataFrame) -> DataFrame:
    """Count the rows per branch and product as `stock_rows`."""
    return stock.groupBy(*STOCK_KEY).agg(count("*").alias("stock_rows"))


def count_known_product_stock_rows(products: DataFrame, stock: DataFrame) -> DataFrame:
    """Count `stock_rows` per branch and product, keeping only products present in `products`."""
    return count_stock_rows(stock).join(products, "product_id", "left_semi")


def filter_stocked(df: DataFrame, products: DataFrame, stock: DataFrame) -> DataFrame:
    """Keep rows whose product is known and stocked at their branch. Duplicate stock keys do not cause fan-out."""
    return skew_join(
        df, count_known_product_stock_rows(products, stock), STOCK_KEY, "left_semi"
    )


def get_available_quantities(
    availability: DataFrame, stock_mode: str = STOCK_MODE
) -> DataFrame:
    """Return `available_qty` for one stock mode, with at most one row per branch and product."""
    return availability.filter(col("stock_mode") == stock_mode).drop("stock_mode")


def with_available_stock(
    stock: DataFrame, availability: DataFrame, stock_mode: str = STOCK_MODE
) -> DataFrame:
    """Add `available_qty` to stock rows, null where the source system has no value."""
    return skew_join(
        stock, get_available_quantities(availability, stock_mode), STOCK_KEY, "left"
    )


def compare_stock_rule(
    stock: DataFrame,
    availability: DataFrame,
    rule: Column | str = UNBLOCKED_STOCK_EXPR,
    stock_mode: str = STOCK_MODE,
) -> DataFrame:
    """Compare each stock row's available quantity under `rule` (a Column or SQL expression) to the source system's."""
    rule_qty_df = stock.withColumn(
        "rule_qty", (expr(rule) if isinstance(rule, str) else rule).cast(QUANTITY)
    )
    gap_qty = expr("rule_qty - available_qty").cast(QUANTITY).alias("gap_qty")
    joined_df = with_available_stock(rule_qty_df, availability, stock_mode)
    return joined_df.select(*BRANCH_PRODUCT_KEY, "rule_qty", "available_qty", gap_qty)


def compute_stock_coverage(
    cuts: DataFrame,
    stock: DataFrame,
    availability: DataFrame,
    stock_mode: str = STOCK_MODE,
) -> DataFrame:
    """Classify each branch and product by whether current stock would cover the quantity cut from orders."""
    blocked_df = stock.groupBy(*STOCK_KEY).agg(
        or_default(F.max("blocked_qty")).cast("decimal(14,3)").alias("blocked_qty")
    )
    coverage_status = expr("""
        CASE WHEN blocked_qty IS NULL THEN 'not_stocked'
             WHEN available_qty IS NULL THEN 'unknown'
             WHEN available_qty >= cut_qty THEN 'covered'
             WHEN available_qty + blocked_qty >= cut_qty THEN 'blocked'
             ELSE 'short' END AS cover
    """)
    available_df = get_available_quantities(availability, stock_mode)
    shortages_df = (
        _aggregate_cut_quantities(cuts)
        .join(available_df, STOCK_KEY, "left")
        .join(blocked_df, STOCK_KEY, "left")
    )
    quantity_cols = [
        "cut_qty",
        "available_qty",
        or_default("blocked_qty").alias("blocked_qty"),
    ]
    return shortages_df.select(*BRANCH_PRODUCT_KEY, *quantity_cols, coverage_status)


def plan_stock_transfers(
    cuts: DataFrame, availability: DataFrame, stock_mode: str = STOCK_MODE
) -> DataFrame:
    """Plan transfers by greedily allocating each product's largest surpluses to its largest deficits.

    Cumulative sums map a product's deficits and surpluses to intervals on the same axis. Each segment between adjacent
    endpoints that overlaps both a deficit and a surplus is one transfer. Two windows over the product's branches
    find all segments without a cross join of deficits and surpluses.
    """
    balances_df = (
        get_available_quantities(availability, stock_mode)
        .filter(all_not_null("available_qty"))
        .join(_aggregate_cut_quantities(cuts), STOCK_KEY, "left")
        .selectExpr(
            *STOCK_KEY, "greatest(available_qty, 0) - coalesce(cut_qty, 0) AS balance"
        )
        .filter("balance != 0")
        .selectExpr(*STOCK_KEY, "balance > 0 AS is_surplus", "abs(balance) AS size")
    )
    size_desc_window = Window.partitionBy("product_id", "is_surplus").orderBy(
        desc("size"), "branch_id"
    )
    end_desc_window = Window.partitionBy("product_id").orderBy(desc("ends_at"))
    intervals_df = balances_df.repartition("product_id").withColumn(
        "ends_at", F.sum("size").over(size_desc_window)
    )
    segments_df = intervals_df.select(
        "product_id",
        last(expr("IF(is_surplus, branch_id, NULL)"), ignorenulls=True)
        .over(end_desc_window)
        .alias("from_branch"),
        last(expr("IF(is_surplus, NULL, branch_id)"), ignorenulls=True)
        .over(end_desc_window)
        .alias("to_branch"),
        (col("ends_at") - lead("ends_at", 1, 0).over(end_desc_window))
        .cast(QUANTITY)
        .alias("transfer_qty"),
    )
    return segments_df.filter(all_not_null("from_branch", "to_branch")).filter(
        "transfer_qty > 0"
    )


def _aggregate_cut_quantities(cuts: DataFrame) -> DataFrame:
    """Sum the quantity cut from orders per branch and product, keeping only positive totals."""
    order_cuts_df = cuts.filter(all_not_null(*STOCK_KEY, "order_id"))
    return (
        order_cuts_df.groupBy(*STOCK_KEY)
        .agg(quantity_sum("qty").alias("cut_qty"))
        .filter("cut_qty > 0")
    )
