"""Branch cut rates adjusted for product mix."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, try_divide

from shortfall.functions.columns import or_default, all_not_null
from shortfall.functions.money import line_value
from shortfall.operators.indicator import aggregate_exact_totals
from shortfall.operators.skew import broadcast_if_small
from shortfall.operators.stock import STOCK_KEY
from shortfall.sources.storage import checkpoint


def compute_mix_adjusted_rates(
    cuts: DataFrame, invoice_lines: DataFrame, iterations: int = 10
) -> DataFrame:
    """Return each branch's raw cut rate and its rate standardised to the company-wide product mix.

    Cut value is modelled as revenue x product factor x branch factor, and the two sets of factors are fitted
    alternately. Product factors are never materialised: each iteration derives them in a window partitioned by product,
    so all iterations reuse one shuffle and only the branch factors are passed between them.
    """
    if iterations < 1:
        raise ValueError("at least one sweep is needed")
    branch_products = checkpoint(_aggregate_branch_products(cuts, invoice_lines))
    branch_count = branch_products.select("branch_id").distinct().count()
    by_product = branch_products.repartition("product_id")

    branches = _update_branch_factors(by_product.withColumn("branch_factor", lit(1.0)))
    for _ in range(iterations - 1):
        branch_factors = broadcast_if_small(
            branches.select("branch_id", "branch_factor"), branch_count
        )
        branches = _update_branch_factors(by_product.join(branch_factors, "branch_id"))

    branches = checkpoint(branches)
    company_mix_factor = branches.selectExpr("sum(expected) / sum(revenue)").scalar()
    return branches.select(
        "branch_id",
        expr("100 * cut_value / revenue AS raw_rate_pct"),
        (col("branch_factor") * company_mix_factor * 100).alias("adjusted_rate_pct"),
    )


def _aggregate_branch_products(cuts: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    facts = cuts.select(*STOCK_KEY, line_value().alias("cut_value")).unionByName(
        invoice_lines.selectExpr(*STOCK_KEY, "amount AS revenue"),
        allowMissingColumns=True,
    )
    totals = aggregate_exact_totals(
        facts.filter(all_not_null(*STOCK_KEY)), *STOCK_KEY
    ).filter("revenue > 0")
    return totals.selectExpr(
        *STOCK_KEY,
        "double(greatest(cut_value, 0)) AS cut_value",
        "double(revenue) AS revenue"
    )


def _update_branch_factors(branch_products: DataFrame) -> DataFrame:
    """Run one iteration: derive product factors from the current branch factors, then refit the branch factors."""
    product_window = Window.partitionBy("product_id")
    exposure = F.sum(expr("revenue * branch_factor")).over(product_window)
    with_factors = branch_products.withColumn(
        "product_factor",
        or_default(try_divide(F.sum("cut_value").over(product_window), exposure)),
    )
    return with_factors.groupBy("branch_id").agg(
        expr("sum(cut_value) AS cut_value"),
        expr("sum(revenue) AS revenue"),
        expr("sum(revenue * product_factor) AS expected"),
        expr(
            "coalesce(try_divide(sum(cut_value), sum(revenue * product_factor)), 0) AS branch_factor"
        ),
    )
