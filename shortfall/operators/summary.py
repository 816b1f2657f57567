"""Product summary: order cuts aggregated by branch and product."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_and,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lead,
    lit,
    when,
)

from shortfall.defaults import STOCK_MODE
from shortfall.functions.columns import ColumnOrName, or_default, all_not_null
from shortfall.functions.dates import day_of, month_start
from shortfall.functions.money import (
    QUANTITY,
    line_value,
    money_sum,
    quantity_sum,
    round_money,
)
from shortfall.operators.skew import KeySample, partition_count_for_rows, skew_join
from shortfall.operators.slices import with_global_rank
from shortfall.operators.stock import (
    BRANCH_PRODUCT_KEY,
    STOCK_KEY,
    get_available_quantities,
)

CUT_METRICS = ["cut_qty", "cut_value", "order_count"]
STOCK_METRICS = ["available_qty", "on_hand_qty", "blocked_qty", "indemnity_qty"]
SUMMARY_COLUMNS = [*BRANCH_PRODUCT_KEY, "description", *CUT_METRICS, *STOCK_METRICS]

# One digit below the maximum decimal precision, so subtracting two sums preserves the scale of 9.
_EXACT_SUM_TYPE = "decimal(37,9)"


def filter_order_linked_cuts(cuts: DataFrame) -> DataFrame:
    """Keep cuts with a timestamp and an order ID. The summary and detail use only these; the indicator counts all."""
    return cuts.filter(all_not_null("ts", "order_id"))


def product_cut_totals(cuts: DataFrame, *by: ColumnOrName) -> DataFrame:
    """Aggregate quantity, value and distinct order count of order-linked cuts per `by`, branch and product.

    Spark counts distinct orders in two stages. The first shuffle key includes the order ID, which spreads hot products.
    """
    return (
        filter_order_linked_cuts(cuts)
        .groupBy(*by, *STOCK_KEY)
        .agg(
            quantity_sum("qty").alias("cut_qty"),
            money_sum(line_value()).alias("cut_value"),
            count_distinct("order_id").alias("order_count"),
        )
    )


def product_summary(
    totals: DataFrame,
    products: DataFrame,
    stock: DataFrame,
    availability: DataFrame,
    stock_mode: str = STOCK_MODE,
) -> DataFrame:
    """Join product totals to stock metrics, returning one row per stock row of a known product with cuts."""
    with_availability_df = totals.join(
        get_available_quantities(availability, stock_mode), STOCK_KEY, "left"
    )
    return join_totals_with_stock(with_availability_df, products, stock)


def summary_report(
    summary: DataFrame, by: Sequence[str] = (), extra: Sequence[str] = ()
) -> DataFrame:
    """Select the report columns plus `extra`, sorted by `by` and then descending cut value across all branches."""
    return summary.select(*by, *SUMMARY_COLUMNS, *extra).orderBy(
        *by, *_report_sort_order(), *BRANCH_PRODUCT_KEY
    )


def build_ranked_summary(
    cuts: DataFrame, products: DataFrame, stock: DataFrame
) -> DataFrame:
    """Return summary rows in report order with a global `sort_rank`."""
    summary_df = join_totals_with_stock(product_cut_totals(cuts), products, stock)
    summary_df = summary_df.select(*BRANCH_PRODUCT_KEY, "description", "cut_value")
    return with_global_rank(
        summary_df, ["cut_value", "description"], _report_sort_order(), "sort_rank"
    )


def build_stock_positions(
    cuts: DataFrame,
    products: DataFrame,
    stock: DataFrame,
    availability: DataFrame,
    stock_mode: str = STOCK_MODE,
) -> DataFrame:
    """Return the summary columns for every stock row of a known product, defaulting missing cut metrics to zero."""
    sample = KeySample(stock, STOCK_KEY)
    with_availability_df = skew_join(
        stock,
        get_available_quantities(availability, stock_mode),
        STOCK_KEY,
        "left",
        sample,
    )
    with_cuts_df = skew_join(
        with_availability_df, product_cut_totals(cuts), STOCK_KEY, "left", sample
    )
    positions_df = skew_join(with_cuts_df, products, ["product_id"], like=sample)
    return positions_df.withColumns(
        {name: or_default(name) for name in CUT_METRICS}
    ).select(*SUMMARY_COLUMNS)


def aggregate_daily_product_totals(
    cuts: DataFrame, is_late: Column | None = None, key_sample: KeySample | None = None
) -> DataFrame:
    """Compute daily and month-to-date metrics per branch and product, plus the `next_cut_day` in the same month.

    Distinct order counts are not additive across days, so each order counts towards the month on its first cut day.
    Both windows are bounded by the days in one month. Passing `is_late` adds `early_qty`, `early_orders` and
    `early_value`: month-to-date metrics excluding only the current day's late cuts. It also adds `all_late` and
    `next_all_late`, which flag whether the current day and the next cut day have only late cuts.

    One shuffle by branch and product is reused by every step and by downstream stock joins. If a product is hot, cuts
    are distributed by order and pre-aggregated by day before that shuffle. `key_sample` is a sample of the
    order-linked cuts.
    """
    late_expr = lit(False) if is_late is None else is_late
    late_col = col("is_late")
    order_cuts_df = filter_order_linked_cuts(cuts).select(
        *STOCK_KEY,
        "order_id",
        "qty",
        "unit_price",
        day_of().alias("report_day"),
        late_expr.alias("is_late"),
    )
    sample = key_sample or KeySample(order_cuts_df, STOCK_KEY)
    is_balanced = (
        sample.rows is not None and sample.hot_keys(STOCK_KEY, at_most=1) is None
    )
    if is_balanced:
        order_cuts_df = order_cuts_df.repartition(
            partition_count_for_rows(order_cuts_df, sample.row_estimate()), *STOCK_KEY
        )
    order_days_df = (
        order_cuts_df.withColumn("month_start", month_start("report_day"))
        .groupBy("month_start", "report_day", *STOCK_KEY, "order_id")
        .agg(
            F.sum("qty").alias("qty"),
            F.sum(line_value()).alias("exact_value"),
            F.sum(when(late_col, col("qty"))).alias("late_qty"),
            F.sum(when(late_col, line_value())).alias("late_value"),
            bool_and(late_col).alias("only_late"),
        )
    )
    order_window = Window.partitionBy("order_id", *STOCK_KEY, "month_start")
    daily_df = (
        order_days_df.withColumn(
            "first_cut_day", F.min("report_day").over(order_window)
        )
        .groupBy("month_start", "report_day", *STOCK_KEY)
        .agg(
            quantity_sum("qty").alias("cut_qty"),
            or_default(F.sum("exact_value")).alias("exact_value"),
            count("*").alias("order_count"),
            expr("count_if(report_day = first_cut_day)").alias("new_orders"),
            quantity_sum("late_qty").alias("late_qty"),
            or_default(F.sum("late_value")).cast(_EXACT_SUM_TYPE).alias("late_value"),
            expr("count_if(report_day = first_cut_day AND only_late)").alias(
                "late_orders"
            ),
            bool_and("only_late").alias("all_late"),
        )
    )
    if not is_balanced:
        daily_df = daily_df.repartition(*STOCK_KEY)
    mtd_window = Window.partitionBy(*STOCK_KEY, "month_start").orderBy("report_day")
    mtd_qty, mtd_orders, mtd_value = (
        F.sum(name).over(mtd_window)
        for name in ("cut_qty", "new_orders", "exact_value")
    )
    early_cols = [
        (mtd_qty.cast(QUANTITY) - col("late_qty")).cast(QUANTITY).alias("early_qty"),
        (mtd_orders - col("late_orders")).alias("early_orders"),
        round_money(mtd_value.cast(_EXACT_SUM_TYPE) - col("late_value")).alias(
            "early_value"
        ),
        "all_late",
        lead("all_late").over(mtd_window).alias("next_all_late"),
    ]
    return daily_df.select(
        "report_day",
        *BRANCH_PRODUCT_KEY,
        "cut_qty",
        "order_count",
        round_money("exact_value").alias("cut_value"),
        mtd_qty.cast(QUANTITY).alias("month_qty"),
        mtd_orders.alias("month_orders"),
        round_money(mtd_value).alias("month_value"),
        lead("report_day").over(mtd_window).alias("next_cut_day"),
        *([] if is_late is None else early_cols),
    )


def join_totals_with_stock(
    totals: DataFrame, products: DataFrame, stock: DataFrame
) -> DataFrame:
    """Join totals to stock and products. Aggregated totals have no hot keys, but duplicate stock keys can cause skew."""
    sample = KeySample(stock, STOCK_KEY)
    return skew_join(
        skew_join(stock, totals, STOCK_KEY, like=sample),
        products,
        ["product_id"],
        like=sample,
    )


def _report_sort_order() -> list[Column]:
    return [desc("cut_value"), asc_nulls_last("description")]
