"""Test models against reference implementations, held-out outcomes and injected anomalies."""

import random
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from shortfall.models.control_limits import compute_control_limits
from shortfall.operators import skew
from shortfall.operators.indicator import aggregate_by_branch_day
from shortfall.plans import branches, predictions
from shortfall.sources.schemas import FACT_TABLES
from tests.support import (
    make_cut,
    mark_exhaustive,
    make_dataframe,
    make_invoice,
    rows,
    run_duckdb_query,
    write_source_tables,
)

MOVEMENTS_SQL = """(
    SELECT branch_id, product_id, ts, qty * unit_price AS cut, 0 AS amount FROM cuts
    UNION ALL SELECT branch_id, product_id, ts, 0, amount FROM invoice_lines
)"""


def write_history_before(source: str, cutoff: datetime, output_dir) -> str:
    for name in FACT_TABLES:
        history = pq.read_table(
            f"{source}/{name}.parquet", filters=pc.field("ts") < cutoff
        )
        pq.write_table(history, output_dir / f"{name}.parquet")
    return str(output_dir)


def to_indexed_pandas(df, *index_columns: str) -> pd.DataFrame:
    return (
        df.toArrow()
        .to_pandas()
        .set_index(list(index_columns), verify_integrity=True)
        .sort_index()
    )


def day(offset: int) -> datetime:
    return datetime(2024, 1, 1, 12) + timedelta(days=offset)


@pytest.mark.parametrize(
    "source, broadcast_rows",
    [("awkward", 1000), *mark_exhaustive(("wholesaler", 1000), ("awkward", 0))],
)
def test_mix_adjustment_matches_reference_implementation(
    request, spark, monkeypatch, source, broadcast_rows
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", broadcast_rows)
    source = request.getfixturevalue(source)
    pairs = run_duckdb_query(
        source,
        f"""SELECT branch_id, product_id, greatest(sum(cut), 0)::DOUBLE AS c, sum(amount)::DOUBLE AS r FROM {MOVEMENTS_SQL}
            WHERE branch_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL HAVING r > 0""",
    ).to_pandas()

    def fit_factor(key: str, other_factor) -> pd.Series:
        sums = (
            pairs.assign(expected=pairs.r * other_factor)
            .groupby(key)[["c", "expected"]]
            .transform("sum")
        )
        return (sums.c / sums.expected).where(sums.expected != 0, 0)

    branch_factor = 1.0
    for _ in range(10):
        product_factor = fit_factor("product_id", branch_factor)
        branch_factor = fit_factor("branch_id", product_factor)
    company_mix = np.average(product_factor, weights=pairs.r)
    by_branch = pairs.assign(adjusted=100 * branch_factor * company_mix).groupby(
        "branch_id"
    )

    result = to_indexed_pandas(
        branches.mix_adjusted_branch_rates(spark, source), "branch_id"
    )
    assert result.raw_rate_pct.to_dict() == pytest.approx(
        (100 * by_branch.c.sum() / by_branch.r.sum()).to_dict(), rel=1e-9
    )
    assert result.adjusted_rate_pct.to_dict() == pytest.approx(
        by_branch.adjusted.first().to_dict(), rel=1e-9
    )


def test_control_limits_match_reference_implementation(spark):
    prices = {
        "many passes": [1, 2] * 15 + [10**power for power in range(1, 8)],
        "on the limit": [0] * 9 + [7],
        "low day": [50, 51] * 10 + [0],
        "constant": [3] * 5,
        "single": [4],
    }
    cuts = [
        make_cut(branch, ts=day(n), price=price)
        for branch, values in prices.items()
        for n, price in enumerate(values)
    ]
    invoices = [make_invoice(branch, ts, 300) for branch, _, _, ts, *_ in cuts]
    daily_totals = aggregate_by_branch_day(
        make_dataframe(spark, "cuts", [*cuts, make_cut("single", ts=day(9))]),
        make_dataframe(spark, "invoice_lines", invoices),
    )
    result = to_indexed_pandas(
        compute_control_limits(daily_totals), "branch_id", "report_day"
    )

    for branch, values in prices.items():
        rates = inliers = np.array(values) / 3
        while not (
            within_limits := abs(inliers - inliers.mean()) <= 3 * inliers.std() + 1e-9
        ).all():
            inliers = inliers[within_limits]
        actual = result.loc[branch]
        assert list(actual.is_outlier) == list(~np.isin(rates, inliers))
        assert np.allclose(actual.rate_pct, rates) and np.allclose(
            actual.usual_rate_pct, inliers.mean()
        )
        assert np.allclose(actual.upper_limit_pct, inliers.mean() + 3 * inliers.std())
    outlier_counts = result.is_outlier.groupby("branch_id").sum()
    assert outlier_counts[["many passes", "on the limit", "low day"]].tolist() == [
        7,
        0,
        1,
    ]


def test_forecast_beats_mean_baseline_without_data_leakage(spark, wholesaler, tmp_path):
    result = to_indexed_pandas(
        predictions.branch_cut_forecast(spark, wholesaler), "branch_id", "report_day"
    )
    daily_totals = run_duckdb_query(
        wholesaler,
        """SELECT branch_id, ts::DATE AS report_day, round(sum(qty * unit_price), 2)::DOUBLE AS value,
                  month(ts) = 3 AS held_out
           FROM cuts WHERE branch_id IS NOT NULL AND ts >= '2023-11-01' AND ts < '2024-04-01' GROUP BY ALL""",
    ).to_pandas()
    train_means = (
        daily_totals[~daily_totals.held_out].groupby("branch_id").value.sum() / 121
    )
    actual = (
        daily_totals.set_index(["branch_id", "report_day"])
        .value.reindex(result.index)
        .fillna(0)
    )
    assert len(result) == 31 * len(train_means) and np.allclose(
        result.actual_value.astype(float), actual
    )
    assert (result.forecast_value >= 0).all()
    assert (
        abs(actual - result.forecast_value).sum()
        <= 0.95 * abs(actual.sub(train_means, level="branch_id")).sum()
    )

    truncated_result = predictions.branch_cut_forecast(
        spark, write_history_before(wholesaler, datetime(2024, 3, 1), tmp_path)
    )
    assert to_indexed_pandas(
        truncated_result, "branch_id", "report_day"
    ).forecast_value.equals(result.forecast_value)


def test_breach_risk_beats_constant_baseline_without_data_leakage(
    spark, wholesaler, tmp_path
):
    result = to_indexed_pandas(
        predictions.month_end_breach_risk(spark, wholesaler), "branch_id", "report_day"
    )
    above_target = run_duckdb_query(
        wholesaler,
        f"""SELECT branch_id FROM {MOVEMENTS_SQL} WHERE strftime(ts, '%Y-%m') = '2024-03' AND branch_id IS NOT NULL
            GROUP BY ALL HAVING round(sum(amount), 2) > 0 AND round(sum(cut), 2) > 0.0003 * round(sum(amount), 2)""",
    )
    assert list(result.closed_above) == list(
        result.index.isin(above_target["branch_id"].to_pylist(), level="branch_id")
    )
    assert result.risk.between(0, 1).all()
    assert (
        (result.risk - result.closed_above) ** 2
    ).mean() < 0.8 * result.closed_above.var(ddof=0)

    truncated_source = write_history_before(wholesaler, datetime(2024, 3, 11), tmp_path)
    truncated_result = to_indexed_pandas(
        predictions.month_end_breach_risk(spark, truncated_source),
        "branch_id",
        "report_day",
    )
    assert truncated_result.risk.equals(result.risk[truncated_result.index])


def test_repeat_risk_meets_auc_threshold_without_data_leakage(
    spark, wholesaler, tmp_path
):
    result = to_indexed_pandas(
        predictions.repeat_cut_risk(spark, wholesaler), "branch_id", "product_id"
    )
    outcomes = run_duckdb_query(
        wholesaler,
        """SELECT branch_id, product_id, bool_or(ts >= '2024-03-25' AND ts < '2024-04-01') AS again FROM cuts
           WHERE branch_id IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL HAVING min(ts) < '2024-03-25'""",
    ).to_pandas()
    assert (
        result.cut_again.to_dict()
        == outcomes.set_index(["branch_id", "product_id"]).again.to_dict()
    )
    differences = np.subtract.outer(
        result.risk[result.cut_again].to_numpy(),
        result.risk[~result.cut_again].to_numpy(),
    )
    assert (
        result.risk.between(0, 1).all() and (np.sign(differences).mean() + 1) / 2 >= 0.7
    )

    truncated_result = predictions.repeat_cut_risk(
        spark, write_history_before(wholesaler, datetime(2024, 3, 25), tmp_path)
    )
    assert to_indexed_pandas(truncated_result, "branch_id", "product_id").risk.equals(
        result.risk
    )


def test_segments_have_low_variance_and_are_numbered_by_frequency(spark, wholesaler):
    result = to_indexed_pandas(
        predictions.product_cut_segments(spark, wholesaler), "product_id"
    )
    counts = run_duckdb_query(
        wholesaler,
        """SELECT count(*), count(DISTINCT ts::DATE), count(DISTINCT branch_id) FROM cuts
           WHERE ts IS NOT NULL AND branch_id IS NOT NULL AND product_id IS NOT NULL
           GROUP BY product_id ORDER BY product_id""",
    ).to_pandas()
    assert np.array_equal(result.drop(columns="segment"), counts)
    features = np.log(result.drop(columns="segment"))
    segments = features.groupby(result.segment)
    assert (
        list(segments.groups) == [1, 2, 3, 4, 5]
        and segments.cut_rows.mean().is_monotonic_increasing
    )
    within_sse, total_sse = (
        np.sum((features - mean).to_numpy() ** 2)
        for mean in (segments.transform("mean"), features.mean())
    )
    assert within_sse <= 0.12 * total_sse


@pytest.fixture(scope="module")
def habits(tmp_path_factory) -> str:
    """Write a source with two contrasting cut patterns.

    Branch 'heavy' cuts product 1 every weekday, far above target. Branch 'light' cuts a new product every fifth day.
    """
    days = [day(n) for n in range(-61, 91)]
    weekday_cuts = [
        make_cut("heavy", 1, ts=ts, price=20) for ts in days if ts.weekday() < 5
    ]
    one_off_cuts = [
        make_cut("light", 100 + n, ts=ts, price="0.1")
        for n, ts in enumerate(days)
        if n % 5 == 0
    ]
    alternate_day_cuts = [
        make_cut("heavy", product, ts=ts, price=0)
        for ts in days[::2]
        for product in (2, 3)
    ]
    edge_case_cuts = [
        make_cut(None),
        make_cut("heavy", None, price=None),
        make_cut("light", ts=None),
        make_cut("heavy", ts=day(9), price=90_000),
    ]
    invoices = [
        make_invoice(branch, ts, 10_000)
        for ts in days
        for branch in ("heavy", "light", None)
    ]
    cuts = weekday_cuts + one_off_cuts + alternate_day_cuts + edge_case_cuts
    return write_source_tables(
        tmp_path_factory.mktemp("habits"), cuts=cuts, invoice_lines=invoices
    )


def test_forecast_learns_weekly_seasonality_despite_price_outlier(spark, habits):
    result = to_indexed_pandas(
        predictions.branch_cut_forecast(spark, habits), "branch_id", "report_day"
    )
    assert np.allclose(
        result.forecast_value["heavy"],
        result.actual_value["heavy"].astype(float),
        atol=0.01,
    )
    assert (result.forecast_value["light"] == 0).all()


def test_breach_risk_separates_branches_from_first_day(spark, habits):
    result = to_indexed_pandas(
        predictions.month_end_breach_risk(spark, habits), "branch_id", "report_day"
    )
    assert (
        len(result) == 62
        and result.risk["heavy"].min() > 0.8
        and result.risk["light"].max() < 0.2
    )


def test_repeat_risk_ranks_chronic_shortages_above_one_offs(spark, habits):
    result = to_indexed_pandas(
        predictions.repeat_cut_risk(spark, habits), "branch_id", "product_id"
    )
    assert list(result.index[result.cut_again]) == [
        ("heavy", 1),
        ("heavy", 2),
        ("heavy", 3),
    ]
    assert result.risk["heavy"].min() > 0.5 > result.risk["light"].max()


def test_segments_are_ordered_from_one_off_to_chronic(spark, habits):
    segment_by_product = dict(
        rows(predictions.product_cut_segments(spark, habits), "product_id", "segment")
    )
    assert [segment_by_product.pop(product) for product in (1, 2, 3)] == [
        3,
        2,
        2,
    ] and set(segment_by_product.values()) == {1}


@pytest.mark.parametrize(
    "job",
    mark_exhaustive(
        predictions.branch_cut_forecast,
        predictions.month_end_breach_risk,
        predictions.repeat_cut_risk,
        predictions.product_cut_segments,
        predictions.unusual_cut_detection,
        branches.cut_rate_control_limits,
    ),
)
def test_edge_case_rows_produce_non_null_finite_results(spark, awkward, job):
    result = job(spark, awkward).toArrow().to_pandas()
    assert result.notna().all(axis=None) and np.isfinite(
        result.select_dtypes("float")
    ).all(axis=None)


def test_models_handle_minimal_data(spark, tmp_path):
    source = write_source_tables(
        tmp_path,
        cuts=[make_cut(product=1), make_cut(product=2)],
        invoice_lines=[make_invoice()],
    )
    assert rows(predictions.product_cut_segments(spark, source), "segment") == [
        (1,),
        (1,),
    ]
    [(closed_above, risk)] = rows(
        predictions.month_end_breach_risk(spark, source), "closed_above", "risk"
    )
    assert closed_above and 0.6 < risk < 1
    [(cut_again, risk)] = set(
        rows(predictions.repeat_cut_risk(spark, source), "cut_again", "risk")
    )
    assert not cut_again and 0 < risk < 0.5


def test_breach_risk_detects_breach_with_no_prior_breaches(spark, tmp_path):
    days = [day(n) for n in range(-61, 91)]
    rng = random.Random(1)
    cuts = [
        make_cut(str(branch), ts=ts, price=rng.randint(0, 2))
        for ts in days
        for branch in range(20)
    ]
    cuts += [make_cut("0", ts=ts, price=5000) for ts in days if ts.month == 3]
    invoices = [
        make_invoice(str(branch), ts, 10_000) for ts in days for branch in range(20)
    ]
    source = write_source_tables(tmp_path, cuts=cuts, invoice_lines=invoices)
    risk = to_indexed_pandas(
        predictions.month_end_breach_risk(spark, source), "branch_id", "report_day"
    ).risk
    assert risk["0"].min() > 0.5 and risk.drop("0").max() < 0.05


def test_spike_is_flagged_with_three_days_of_history(spark, tmp_path):
    rng = random.Random(2)
    cuts = [
        make_cut(product=p, ts=day(n), qty=p * rng.randint(5, 15))
        for p in range(2, 30)
        for n in range(p)
    ]
    cuts += [
        make_cut(product=1, ts=day(n), qty=qty) for n, qty in enumerate([10, 12, 1000])
    ]
    flagged = predictions.unusual_cut_detection(
        spark, write_source_tables(tmp_path, cuts=cuts)
    )
    assert rows(
        flagged.where("subject_kind = 'product'"), "subject_id", "report_day"
    ) == [("1", "2024-01-03")]


def test_injected_spike_is_attributed_to_branch_product_and_rep(spark, tmp_path):
    rng, cuts, invoices = random.Random(5), [], []
    for n in range(40):
        for subject in (1, 2):
            # Subject 2's sales and cuts both rise 10x on day 30. The increase is proportional, so it is not an anomaly.
            volume = 10 if (subject, n) == (2, 30) else 1
            cuts.append(
                make_cut(
                    str(subject), subject, subject, day(n), volume * rng.randint(8, 12)
                )
            )
            invoices.append(
                make_invoice(str(subject), day(n), volume * 1000, subject, subject)
            )
    headers = [(1, "1", "F", 7, 71), (2, "2", "F", 7, 72)]
    spike = make_cut("1", 1, 1, day(20), 90)
    source = write_source_tables(
        tmp_path, cuts=[*cuts, spike], invoice_lines=invoices, order_headers=headers
    )
    flagged = rows(
        predictions.unusual_cut_detection(spark, source),
        "subject_kind",
        "subject_id",
        "report_day",
    )
    assert sorted(flagged) == [
        (*subject_key, "2024-01-21")
        for subject_key in [("branch", "1"), ("product", "1"), ("rep", "71")]
    ]
