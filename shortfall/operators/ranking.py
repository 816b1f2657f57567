"""Rank the top products of each branch by cut value."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr, isnull, row_number, when

from shortfall.defaults import TOP_N
from shortfall.functions.columns import all_not_null
from shortfall.functions.dates import month_start
from shortfall.functions.money import money_sum, quantity_sum
from shortfall.operators.indicator import with_month_key
from shortfall.operators.stock import BRANCH_PRODUCT_KEY, STOCK_KEY, count_stock_rows
from shortfall.operators.summary import CUT_METRICS, product_cut_totals


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], tiebreak_col: str, n: int = TOP_N
) -> DataFrame:
    """Return each group's top `n` rows by `cut_value`, numbered as `top_rank`. Ties never add extra rows.

    Spark applies the per-group limit within each task before the shuffle, so large groups do not cause skew.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("cut_value"), tiebreak_col
    )
    return df.withColumn("top_rank", row_number().over(rank_window)).filter(
        f"top_rank <= {int(n)}"
    )


def candidates_from_summary(summary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate summary rows into ranking candidates by branch and product, skipping null descriptions."""
    grouped = summary.filter(all_not_null("description")).groupBy(
        *by, *BRANCH_PRODUCT_KEY, "description"
    )
    return grouped.agg(
        quantity_sum("cut_qty").alias("cut_qty"),
        money_sum("cut_value").alias("cut_value"),
        F.sum("order_count").alias("order_count"),
    )


def candidates_from_totals(
    totals: DataFrame, products: DataFrame, stock: DataFrame
) -> DataFrame:
    """Build ranking candidates directly from product totals, for jobs that do not need the summary.

    The summary has one row per stock row, so metrics are multiplied by the stock row count to match it.
    """
    joined_df = totals.join(count_stock_rows(stock), STOCK_KEY).join(
        products.filter(all_not_null("description")), "product_id"
    )
    metric_types = {name: dtype for name, dtype in totals.dtypes if name in CUT_METRICS}
    scaled_metrics = {
        name: expr(f"CAST({name} * stock_rows AS {dtype})")
        for name, dtype in metric_types.items()
    }
    return joined_df.withColumns(scaled_metrics).drop("stock_rows")


def rank_top_products(
    candidates: DataFrame, by: Sequence[str] = (), n: int = TOP_N
) -> DataFrame:
    """Return the top `n` products by cut value per `by` and branch, breaking ties by lowest `product_id`."""
    return top_n_per_group(candidates, [*by, "branch_id"], "product_id", n)


def top_products_turnover(
    cuts: DataFrame, products: DataFrame, stock: DataFrame, n: int = TOP_N
) -> DataFrame:
    """Label the products that entered, stayed in or left each branch's top `n` since the previous calendar month."""
    totals_df = product_cut_totals(cuts, month_start().alias("month_start"))
    # Emit two rows per ranked product: one for its own month and one as the next month's previous rank.
    stacked_df = rank_top_products(
        candidates_from_totals(totals_df, products, stock), ["month_start"], n
    ).selectExpr(
        *STOCK_KEY,
        "stack(2, month_start, top_rank, NULL, add_months(month_start, 1), NULL, top_rank)"
        " AS (month_start, top_rank, previous_rank)",
    )
    ranks_df = stacked_df.groupBy("month_start", *BRANCH_PRODUCT_KEY).agg(
        F.max("top_rank").alias("top_rank"),
        F.max("previous_rank").alias("previous_rank"),
    )
    list_length = count("top_rank").over(Window.partitionBy("month_start", "branch_id"))
    movement = (
        when(isnull("top_rank"), "left")
        .when(isnull("previous_rank"), "entered")
        .otherwise("stayed")
    )
    filtered_df = (
        ranks_df.withColumn("list_length", list_length)
        .filter("list_length > 0")
        .drop("list_length")
    )
    return with_month_key(filtered_df.withColumn("movement", movement))
