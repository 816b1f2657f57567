"""Audit source data quality and measure the impact of data issues on the reports."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, lit, when

from shortfall.functions.columns import all_not_null
from shortfall.functions.dates import month_start
from shortfall.functions.money import MONEY, line_value, money_sum, round_money
from shortfall.operators.detail import ORDER_KEY
from shortfall.operators.indicator import with_month_key
from shortfall.operators.skew import KeySample, skew_join
from shortfall.operators.stock import (
    BRANCH_PRODUCT_KEY,
    STOCK_KEY,
    get_available_quantities,
    count_known_product_stock_rows,
)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts for every column, scanning each table once."""

    def profile_table(name: str, table: DataFrame) -> DataFrame:
        count_exprs = [expr(f"""named_struct(
                'row_count', count(*), 'null_count', count(*) - count(`{column}`),
                'distinct_count', count(DISTINCT `{column}`)
            ) AS `{column}`""") for column in table.columns]
        column_stats = table.agg(*count_exprs).unpivot(
            [], table.columns, "column_name", "counts"
        )
        return column_stats.select(
            lit(name).alias("table_name"), "column_name", "counts.*"
        )

    return reduce(
        DataFrame.unionByName,
        [profile_table(name, table) for name, table in tables.items()],
    )


def audit_referential_integrity(
    cuts: DataFrame,
    products: DataFrame,
    stock: DataFrame,
    order_headers: DataFrame,
    supervisors: DataFrame,
    reps: DataFrame,
    availability: DataFrame,
) -> DataFrame:
    """Check each lookup the reports rely on and return one row of failure counts per check.

    Rows are pre-aggregated by key before any join, so hot keys cannot cause skew.
    """

    def count_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(count("*").alias("copies"))
            .withColumn("has_key", all_not_null(*keys))
        )

    def check_foreign_key(
        df: DataFrame, reference: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        reference_keys = reference.selectExpr(*join_keys, "true AS found").distinct()
        return (
            count_by_key(df, join_keys)
            .join(reference_keys, join_keys, "left")
            .selectExpr("copies", "has_key", "found IS NULL AS fails")
        )

    checks = {
        "cut_product": check_foreign_key(cuts, products, ["product_id"]),
        "cut_stock": check_foreign_key(cuts, stock, STOCK_KEY),
        "cut_header": check_foreign_key(cuts, order_headers, ORDER_KEY),
        "header_supervisor": check_foreign_key(
            order_headers, supervisors, ["supervisor_id"]
        ),
        "header_rep": check_foreign_key(order_headers, reps, ["rep_id"]),
        "stock_availability": check_foreign_key(
            stock, get_available_quantities(availability), STOCK_KEY
        ),
        "stock_repeated": count_by_key(stock, STOCK_KEY).selectExpr(
            "copies", "has_key", "copies > 1 AS fails"
        ),
    }
    count_exprs = [
        "coalesce(sum(copies) FILTER (WHERE NOT has_key), 0) AS null_key_rows",
        "coalesce(sum(copies) FILTER (WHERE has_key), 0) AS checked_rows",
        "coalesce(sum(copies) FILTER (WHERE has_key AND fails), 0) AS failed_rows",
        "count_if(has_key AND fails) AS failed_keys",
    ]
    results = [
        check.selectExpr(f"'{name}' AS check_name", *count_exprs)
        for name, check in checks.items()
    ]
    return reduce(DataFrame.union, results)


def find_duplicate_cuts(cuts: DataFrame) -> DataFrame:
    """Return groups of duplicate cuts, ignoring `loaded_at`, with the value added by the extra copies."""
    groups = cuts.groupBy(
        "branch_id", "product_id", "order_id", "ts", "qty", "unit_price"
    ).agg(
        count("*").alias("copies"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    # Cast the extra quantity to precision 23 so that multiplying by the price keeps all nine decimal places.
    extra_value = round_money(
        expr("CAST((copies - 1) * qty AS decimal(23,3)) * unit_price")
    )
    return groups.filter("copies > 1").withColumn("extra_value", extra_value)


def landing_status() -> Column:
    """Return 'landed' if a fact can be assigned to a day and branch, otherwise 'no_ts' or 'no_branch'."""
    return expr(
        "CASE WHEN ts IS NULL THEN 'no_ts' WHEN branch_id IS NULL THEN 'no_branch' ELSE 'landed' END"
    )


def excluded_cuts(cuts: DataFrame, products: DataFrame, stock: DataFrame) -> DataFrame:
    """Return cuts excluded from the summary and detail reports, with the first `reason` that applies."""
    # Null the join key of cuts with no timestamp or order, so they match no stock row. The anti join keeps few cuts.
    keyed_cuts = cuts.withColumn(
        "listed_as", when(all_not_null("ts", "order_id"), col("product_id"))
    )
    stock_counts = count_known_product_stock_rows(products, stock).withColumnRenamed(
        "product_id", "listed_as"
    )
    reason = expr("""
        CASE WHEN ts IS NULL THEN 'no_ts'
             WHEN branch_id IS NULL THEN 'no_branch'
             WHEN order_id IS NULL THEN 'no_order'
             WHEN is_known IS NULL THEN 'unknown_product'
             ELSE 'no_stock' END AS reason
    """)
    key_sample = KeySample(keyed_cuts, ["listed_as", *STOCK_KEY])
    excluded_cuts = skew_join(
        keyed_cuts, stock_counts, ["listed_as", "branch_id"], "left_anti", key_sample
    )
    known_products = products.selectExpr("product_id", "true AS is_known")
    return skew_join(
        excluded_cuts, known_products, ["product_id"], "left", key_sample
    ).select(
        *BRANCH_PRODUCT_KEY,
        "order_id",
        "ts",
        round_money(line_value()).alias("cut_value"),
        reason,
        all_not_null("ts", "branch_id").alias("in_indicator"),
    )


def reconcile_cut_values(
    cuts: DataFrame, products: DataFrame, stock: DataFrame
) -> DataFrame:
    """Reconcile the indicator's cut value with the summary and detail totals for each month and branch."""
    order_linked_value = when(all_not_null("order_id"), line_value())
    product_totals = (
        cuts.filter(all_not_null("ts", "branch_id"))
        .groupBy(month_start().alias("month_start"), *STOCK_KEY)
        .agg(
            F.sum(line_value()).alias("all_cuts"),
            F.sum(when(isnull("order_id"), line_value())).alias("without_order"),
            money_sum(order_linked_value).alias("summary_row"),
            money_sum(round_money(order_linked_value)).alias("detail_lines"),
        )
    )
    branch_totals = (
        product_totals.join(
            count_known_product_stock_rows(products, stock), STOCK_KEY, "left"
        )
        .groupBy("month_start", "branch_id")
        .agg(
            money_sum("all_cuts").alias("indicator_value"),
            money_sum(expr("IF(stock_rows IS NULL, all_cuts, without_order)")).alias(
                "excluded_value"
            ),
            money_sum(expr("summary_row * stock_rows")).alias("summary_value"),
            money_sum(expr("summary_row * (stock_rows - 1)")).alias(
                "repeated_stock_value"
            ),
            money_sum(expr("detail_lines * stock_rows")).alias("detail_value"),
        )
    )
    rounding_gap = expr(
        "indicator_value - excluded_value + repeated_stock_value - summary_value"
    ).cast(MONEY)
    return with_month_key(branch_totals.withColumn("rounding_gap", rounding_gap))
