"""Detection of anomalously high daily cut values for each subject (a branch, product or rep)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    median,
    try_divide,
)

from shortfall.functions.columns import all_not_null
from shortfall.functions.money import round_money
from shortfall.operators.detail import ORDER_KEY
from shortfall.operators.indicator import (
    aggregate_exact_totals,
    union_movements,
    aggregate_rounded_totals,
)
from shortfall.sources.storage import checkpoint

# Scales the median absolute deviation (MAD) to be comparable with a standard deviation.
_MAD_TO_STDDEV = 1.4826
# Minimum spread on the log scale, so that a low-variance subject is not flagged for a small change.
_MIN_SPREAD = 0.25
# Weight of the subject kind's prior spread, in equivalent days of a subject's own history.
_PRIOR_WEIGHT_DAYS = 4


def detect_anomalous_days(
    cuts: DataFrame,
    invoice_lines: DataFrame,
    order_headers: DataFrame,
    threshold: float = 3.5,
) -> DataFrame:
    """Return the days whose `score`, a robust z-score against the subject's baseline, is at least `threshold`.

    Daily cut value is first normalised by the subject's sales activity, so that high sales alone do not flag a day.
    Baseline and spread are medians on the log scale over days with cuts, so anomalies cannot mask themselves by
    inflating them. Every subject is scored: the shorter its history, the more both estimates shrink towards the prior
    for its kind. A subject has at most one row per calendar day.
    """
    subject_window = Window.partitionBy("subject_kind", "subject_id")
    sales = F.expr("double(greatest(revenue, 0))")
    activity = (
        coalesce(try_divide(sales, avg(sales).over(subject_window)), lit(1.0)) + 1
    ) / 2
    subject_days = checkpoint(
        _aggregate_subject_days(cuts, invoice_lines, order_headers)
        .withColumn("activity", activity)
        .filter("cut_value > 0")
        .withColumn("level", F.expr("ln(cut_value / activity)"))
        .withColumns(
            {
                "own_norm": median("level").over(subject_window),
                "history_days": count("*").over(subject_window),
            }
        )
        .withColumn(
            "own_spread",
            median(F.expr("abs(level - own_norm)")).over(subject_window)
            * _MAD_TO_STDDEV,
        )
    )
    pooled_spread_sql = f"((history_days - 1) * own_spread + {_PRIOR_WEIGHT_DAYS} * kind_spread) / (history_days - 1 + {_PRIOR_WEIGHT_DAYS})"
    scored = (
        subject_days.join(
            broadcast(_compute_priors_by_kind(subject_days)), "subject_kind"
        )
        .withColumn(
            "variance", F.expr(f"pow(greatest({pooled_spread_sql}, {_MIN_SPREAD}), 2)")
        )
        .withColumn(
            "trust",
            F.expr("between_subjects / (between_subjects + variance / history_days)"),
        )
        .withColumn("norm", F.expr("kind_norm + trust * (own_norm - kind_norm)"))
        .withColumn(
            "score",
            F.expr(
                "round((level - norm) / sqrt(variance * (1 + trust / history_days)), 6)"
            ),
        )
    )
    return scored.filter(col("score") >= threshold).select(
        *("subject_kind", "subject_id", "report_day", "cut_value", "revenue"),
        round_money(F.expr("exp(norm) * activity")).alias("expected_value"),
        "score",
        "history_days",
    )


def _compute_priors_by_kind(subject_days: DataFrame) -> DataFrame:
    """Return one row per subject kind with the mean and variance of its baselines and its mean day-to-day spread."""

    def mean_over_subjects(expr: str) -> str:
        return f"sum({expr} / history_days) / sum(1D / history_days)"

    variance_sql = f"{mean_over_subjects('own_norm * own_norm')} - pow({mean_over_subjects('own_norm')}, 2)"
    return subject_days.groupBy("subject_kind").agg(
        F.expr(mean_over_subjects("own_norm")).alias("kind_norm"),
        F.expr(f"greatest({variance_sql}, {_MIN_SPREAD**2})").alias("between_subjects"),
        F.expr("coalesce(avg(own_spread) FILTER (WHERE history_days > 1), 0)").alias(
            "kind_spread"
        ),
    )


def _aggregate_subject_days(
    cuts: DataFrame, invoice_lines: DataFrame, order_headers: DataFrame
) -> DataFrame:
    facts = union_movements(cuts, invoice_lines, "product_id", "order_id")
    daily_columns = ["report_day", "cut_value", "revenue"]
    by_product = aggregate_exact_totals(
        facts, "report_day", "branch_id", "product_id"
    ).selectExpr(
        "stack(2, 'branch', branch_id, 'product', string(product_id)) AS (subject_kind, subject_id)",
        *daily_columns,
    )
    by_order = aggregate_exact_totals(facts, "report_day", *ORDER_KEY).join(
        order_headers, ORDER_KEY
    )
    subjects = by_product.union(
        by_order.selectExpr("'rep'", "string(rep_id)", *daily_columns)
    )
    return aggregate_rounded_totals(
        subjects.filter(all_not_null("subject_id")),
        "subject_kind",
        "subject_id",
        "report_day",
    )
