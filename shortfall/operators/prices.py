"""Impute missing cut prices and detect price outliers. Both handle skew by spreading hot products across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc_nulls_last, expr, struct, when

from shortfall.functions.columns import all_not_null
from shortfall.functions.money import round_money
from shortfall.operators.skew import skew_join
from shortfall.operators.slices import with_previous_non_null, with_running_totals

_CUT_COLUMNS = ["branch_id", "product_id", "order_id", "ts", "qty"]


def impute_missing_prices(cuts: DataFrame) -> DataFrame:
    """Value each unpriced cut at the product's latest price as of its timestamp, using the lowest price on ties."""
    valid_cuts = cuts.filter(all_not_null("product_id", "ts"))
    prices = valid_cuts.filter("unit_price > 0").select(
        "product_id", "ts", "unit_price"
    )
    unpriced_cuts = valid_cuts.filter("unit_price IS NULL OR unit_price = 0").select(
        *_CUT_COLUMNS
    )
    events = unpriced_cuts.unionByName(prices, allowMissingColumns=True)
    # Within a timestamp, sort prices descending and unpriced cuts last, so the lowest price is forward-filled.
    order_by = ["ts", desc_nulls_last("unit_price")]
    price_struct = when(all_not_null("unit_price"), struct("ts", "unit_price"))
    forward_filled = with_previous_non_null(
        events, ["product_id"], order_by, {"latest": price_struct}
    )
    return forward_filled.filter("unit_price IS NULL").select(
        *_CUT_COLUMNS,
        col("latest.ts").alias("price_ts"),
        col("latest.unit_price").alias("last_price"),
        round_money(expr("qty * latest.unit_price")).alias("estimated_value"),
    )


def compute_median_prices(cuts: DataFrame, min_cuts: int = 5) -> DataFrame:
    """Compute the exact lower median of each product's positive prices from a histogram of its distinct prices."""
    histogram = (
        _filter_priced_cuts(cuts)
        .groupBy("product_id", "unit_price")
        .agg(count("*").alias("cut_rows"))
    )
    return (
        with_running_totals(histogram, ["product_id"], ["unit_price"], "cut_rows")
        .filter(col("group_total") >= min_cuts)
        .filter(
            "2 * running_total >= group_total AND 2 * (running_total - cut_rows) < group_total"
        )
        .selectExpr("product_id", "unit_price AS median_price")
    )


def find_price_outliers(
    cuts: DataFrame, factor: int = 5, min_cuts: int = 5
) -> DataFrame:
    """Return cuts priced more than `factor` times above or below their product's median."""
    price = col("unit_price")
    median = col("median_price")
    direction = when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    with_median = skew_join(
        _filter_priced_cuts(cuts), compute_median_prices(cuts, min_cuts), ["product_id"]
    )
    return with_median.select(
        *_CUT_COLUMNS, price, median, direction.alias("direction")
    ).filter(all_not_null("direction"))


def _filter_priced_cuts(cuts: DataFrame) -> DataFrame:
    return cuts.filter("product_id IS NOT NULL AND unit_price > 0")
