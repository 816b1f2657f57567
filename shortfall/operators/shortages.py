"""Time-based shortage analysis: episodes, bursts of cuts, and time until supply resumes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    datediff,
    desc,
    explode,
    expr,
    flatten,
    lag,
    row_number,
    sequence,
    when,
)

from shortfall.functions.columns import all_not_null
from shortfall.functions.dates import day_of, seconds_between
from shortfall.functions.money import line_value, money_sum, quantity_sum
from shortfall.operators.changes import ensure_signed, is_signed
from shortfall.operators.skew import skew_join
from shortfall.operators.slices import with_previous_non_null
from shortfall.operators.stock import BRANCH_PRODUCT_KEY, STOCK_KEY
from shortfall.sources.schemas import COPIES

BURST_GAP_HOURS = 6
# An invoice line matches a cut on the same order line if it falls within this many hours before or after the cut.
MATCH_HOURS_BEFORE = 1
MATCH_HOURS_AFTER = 72


def find_shortage_episodes(cuts: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Sessionize each branch and product's cuts into episodes of days at most `max_gap_days` apart.

    The window runs over distinct days, which bounds its partition size. Cuts are joined back afterwards.
    """
    day_key = [*STOCK_KEY, "report_day"]
    dated_cuts_df = cuts.filter(all_not_null("ts", *STOCK_KEY)).withColumn(
        "report_day", day_of()
    )
    day_window = Window.partitionBy(*STOCK_KEY).orderBy("report_day")
    is_same_episode = (
        datediff("report_day", lag("report_day").over(day_window)) <= max_gap_days
    )
    episode_days_df = (
        dated_cuts_df.select(*day_key)
        .distinct()
        .withColumn(
            "first_day", when(is_same_episode, None).otherwise(col("report_day"))
        )
        .withColumn("first_day", F.max("first_day").over(day_window))
        .withColumn("day_number", row_number().over(day_window))
    )
    return (
        skew_join(dated_cuts_df, episode_days_df, day_key)
        .groupBy(*BRANCH_PRODUCT_KEY, "first_day")
        .agg(
            F.max("report_day").alias("last_day"),
            expr("max(day_number) - min(day_number) + 1 AS cut_days"),
            count_distinct("order_id").alias("order_count"),
            quantity_sum("qty").alias("cut_qty"),
            money_sum(line_value()).alias("cut_value"),
        )
    )


def time_to_next_invoice(cuts: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """For each cut, find the next invoice for the same branch and product on a different order.

    Events are scanned in reverse time order, tracking the next invoice and the first one after it with a different
    order ID. The match is always one of the two, which avoids a range join of each cut to all later invoices.
    """
    event_cols = [*BRANCH_PRODUCT_KEY, "order_id", "ts"]
    events_df = cuts.selectExpr(*event_cols, "false AS is_invoice").union(
        invoice_lines.filter("amount > 0").selectExpr(*event_cols, "true AS is_invoice")
    )
    # Cuts sort before invoices with the same timestamp, so a cut only matches strictly later invoices.
    order_by = [desc("ts"), "is_invoice", "order_id"]
    is_same_order = "upcoming.order_id = order_id"
    fill_exprs = {
        "upcoming": expr("IF(is_invoice, struct(ts, order_id), NULL)"),
        "other_order_ts": expr(
            f"IF(NOT is_invoice OR {is_same_order}, NULL, upcoming.ts)"
        ),
    }
    return (
        with_previous_non_null(
            events_df.filter(all_not_null("ts", *STOCK_KEY)),
            STOCK_KEY,
            order_by,
            fill_exprs,
        )
        .filter("NOT is_invoice")
        .selectExpr(
            *event_cols,
            f"IF({is_same_order}, other_order_ts, upcoming.ts) AS next_invoice_ts",
        )
        .withColumn("wait_seconds", seconds_between("ts", "next_invoice_ts"))
    )


def build_burst_fragments(
    cuts: DataFrame, gap_hours: int = BURST_GAP_HOURS
) -> DataFrame:
    """Pre-aggregate cuts by product and time bucket. A bucket spans `gap_hours`, so its cuts belong to one burst."""
    grouped = cuts.filter(all_not_null("ts", "product_id")).groupBy(
        "product_id", _time_bucket("ts", gap_hours).alias("slot")
    )
    return grouped.agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("cut_rows"),
        collect_set("branch_id").alias("branches"),
        F.sum(line_value()).alias("cut_value"),
    ).drop("slot")


def merge_bursts(fragments: DataFrame, gap_hours: int = BURST_GAP_HOURS) -> DataFrame:
    """Merge each product's fragments or existing bursts that overlap or are at most `gap_hours` apart.

    A product has only a few fragments per day regardless of its cut count, so window partitions stay small.
    """
    product_window = Window.partitionBy("product_id").orderBy("first_ts", "last_ts")
    max_prev_end = F.max("last_ts").over(
        product_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start_flag = when(
        col("first_ts") <= max_prev_end + expr(f"INTERVAL {int(gap_hours)} HOURS"), 0
    ).otherwise(1)
    numbered_df = fragments.withColumn("opens", start_flag).withColumn(
        "burst", F.sum("opens").over(product_window)
    )
    bursts_df = numbered_df.groupBy("product_id", "burst").agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("cut_rows").alias("cut_rows"),
        array_distinct(flatten(collect_list("branches"))).alias("branches"),
        F.sum("cut_value").alias("cut_value"),
    )
    return bursts_df.drop("burst")


def find_cuts_in_bursts(
    cuts: DataFrame, bursts: DataFrame, gap_hours: int = BURST_GAP_HOURS
) -> DataFrame:
    """Return the cuts that belong to the given bursts. Joining on time bucket spreads a hot product across tasks."""
    bucket = explode(
        sequence(
            _time_bucket("first_ts", gap_hours), _time_bucket("last_ts", gap_hours)
        )
    )
    burst_buckets_df = bursts.select("product_id", bucket.alias("slot"))
    bucketed_cuts_df = cuts.withColumn("slot", _time_bucket("ts", gap_hours))
    return skew_join(
        bucketed_cuts_df, burst_buckets_df, burst_buckets_df.columns, "left_semi"
    ).select(cuts.columns)


def match_partial_deliveries(cuts: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Join cuts to positive invoice lines for the same order line within the match interval.

    The join key includes a time bucket as wide as that interval, so each cut probes at most two buckets.
    If either input is signed, so is the output: each pair's copy count is the product of its two rows' counts.
    """
    line_key = ["order_id", "branch_id", "product_id"]
    bucket_hours = MATCH_HOURS_BEFORE + MATCH_HOURS_AFTER
    lower_bound = f"cut_ts - INTERVAL {MATCH_HOURS_BEFORE} HOURS"
    upper_bound = f"cut_ts + INTERVAL {MATCH_HOURS_AFTER} HOURS"
    cuts_df = (
        ensure_signed(cuts)
        .selectExpr(*line_key, "ts AS cut_ts", "qty AS cut_qty", f"{COPIES} AS cuts")
        .withColumn(
            "slot",
            explode(
                sequence(
                    _time_bucket(lower_bound, bucket_hours),
                    _time_bucket(upper_bound, bucket_hours),
                )
            ),
        )
    )
    invoices_df = ensure_signed(invoice_lines.filter("amount > 0")).select(
        *line_key,
        col("ts").alias("invoice_ts"),
        "amount",
        COPIES,
        _time_bucket("ts", bucket_hours).alias("slot"),
    )
    matched_df = skew_join(invoices_df, cuts_df, [*line_key, "slot"]).filter(
        f"invoice_ts BETWEEN {lower_bound} AND {upper_bound}"
    )
    copies_exprs = (
        [f"cuts * {COPIES} AS {COPIES}"]
        if is_signed(cuts) or is_signed(invoice_lines)
        else []
    )
    return matched_df.selectExpr(
        *line_key, "cut_ts", "invoice_ts", "cut_qty", "amount", *copies_exprs
    )


def _time_bucket(ts_expr: str, hours: int) -> Column:
    """Return the index of the time bucket containing `ts_expr`, for buckets of `hours` wall-clock hours."""
    return expr(
        f"floor((unix_date(to_date({ts_expr})) * 24L + hour({ts_expr})) / {int(hours)})"
    )
