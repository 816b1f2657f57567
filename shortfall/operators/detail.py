"""Order detail: line-level cuts enriched with order and sales team attributes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_first,
    spark_partition_id,
)

from shortfall.functions.dates import day_of
from shortfall.functions.money import line_value, round_money
from shortfall.functions.text import code_name_label, date_text, upper_case
from shortfall.operators.skew import JoinedKeySample, KeySample, skew_join
from shortfall.operators.slices import with_global_rank
from shortfall.operators.stock import STOCK_KEY
from shortfall.operators.summary import filter_order_linked_cuts

ORDER_KEY = ["order_id", "branch_id"]
DETAIL_LINE_COLUMNS = [
    "branch_id",
    "order_id",
    "order_status",
    "supervisor",
    "rep",
    "product_id",
    "description",
    "cut_qty",
    "cut_value",
]


def with_order_header(
    facts: DataFrame, order_headers: DataFrame, like: KeySample | None = None
) -> DataFrame:
    """Left join order headers on order and branch to add status, supervisor and rep. Unmatched facts get nulls."""
    return skew_join(facts, order_headers, ORDER_KEY, "left", like)


def with_team_labels(
    df: DataFrame,
    supervisors: DataFrame,
    reps: DataFrame,
    like: KeySample | None = None,
) -> DataFrame:
    """Add `supervisor` (upper case) and `rep` labels, both formatted like '70 - Ana'.

    Rows with a hot or null join key are spread across tasks to avoid skew.
    """
    like = like or KeySample(df, ["supervisor_id", "rep_id"])
    uppercased_supervisors = supervisors.withColumn(
        "supervisor_name", upper_case("supervisor_name")
    )
    labels = {
        "supervisor": code_name_label("supervisor_id", "supervisor_name"),
        "rep": code_name_label("rep_id", "rep_name"),
    }
    with_names = skew_join(
        skew_join(df, reps, ["rep_id"], "left", like),
        uppercased_supervisors,
        ["supervisor_id"],
        "left",
        like,
    )
    return with_names.withColumns(labels).drop("supervisor_name", "rep_name")


def join_cuts_with_stock(
    cuts: DataFrame,
    products: DataFrame,
    stock: DataFrame,
    like: KeySample | None = None,
) -> DataFrame:
    """Inner join cuts to stock and products, adding description and value. A cut repeats per matching stock row."""
    like = like or KeySample(cuts, STOCK_KEY)
    with_stock = skew_join(cuts, stock.select(*STOCK_KEY), STOCK_KEY, like=like)
    value_columns = {
        "exact_value": line_value(),
        "cut_value": round_money(line_value()),
    }
    return skew_join(with_stock, products, ["product_id"], like=like).withColumns(
        value_columns
    )


def build_detail_lines(
    cuts: DataFrame,
    products: DataFrame,
    stock: DataFrame,
    order_headers: DataFrame,
    supervisors: DataFrame,
    reps: DataFrame,
    extra: Sequence[str] = (),
    like: KeySample | None = None,
) -> DataFrame:
    """Build unordered detail lines, keeping any `extra` columns from `cuts`, which may be a streaming DataFrame.

    The two large tables are joined first to keep descriptive text columns out of their shuffles. `like` is a key sample
    of the order-linked cuts.
    """
    linked_cuts = filter_order_linked_cuts(cuts).select(
        *STOCK_KEY, "order_id", "ts", "qty", "unit_price", *extra
    )
    key_sample = like or KeySample(linked_cuts, [*STOCK_KEY, "order_id"])
    enriched = join_cuts_with_stock(
        with_order_header(linked_cuts, order_headers, key_sample),
        products,
        stock,
        key_sample,
    )
    lines = with_team_labels(
        enriched,
        supervisors,
        reps,
        JoinedKeySample(key_sample, order_headers, ORDER_KEY),
    )
    return lines.withColumns(
        {
            "report_day": day_of(),
            "date_text": date_text(day_of()),
            "cut_qty": col("qty"),
        }
    )


def detail_report(
    lines: DataFrame, by: Sequence[str] = (), extra: Sequence[str] = ()
) -> DataFrame:
    """Sort detail lines latest first within each `by` group, and select the report columns plus any `extra` ones.

    Order, product and current partition ID act as tiebreakers, so range partitioning can split many identical lines.
    """
    ordered = lines.orderBy(
        *by, *_report_sort_order(), "order_id", "product_id", spark_partition_id()
    )
    return ordered.select(*by, "date_text", *DETAIL_LINE_COLUMNS, *extra)


def build_ranked_detail(
    cuts: DataFrame, products: DataFrame, stock: DataFrame
) -> DataFrame:
    """Build detail lines in report order, each with its `sort_rank`."""
    lines = join_cuts_with_stock(
        filter_order_linked_cuts(cuts), products, stock
    ).select("ts", "branch_id", "order_id", "product_id", "description", "exact_value")
    ranked = with_global_rank(
        lines,
        ["ts", "branch_id", "exact_value", "description"],
        _report_sort_order(),
        "sort_rank",
    )
    return ranked.withColumn("cut_value", round_money("exact_value")).drop(
        "exact_value"
    )


def _report_sort_order() -> list[Column]:
    return [
        desc("ts"),
        asc("branch_id"),
        desc_nulls_first("exact_value"),
        asc_nulls_last("description"),
    ]
