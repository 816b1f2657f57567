import pytest

from shortfall.cli import main
from tests.support import rows


def test_manual_mode_applies_settings(spark, small, tmp_path, capsys):
    settings = [
        "--at",
        "2024-03-15T09:30",
        "--target",
        "0.5",
        "--title-prefix",
        "Cortes",
    ]
    main(["manual", "--source", small, "--output", str(tmp_path), *settings], spark)
    assert "order_detail" in capsys.readouterr().out
    assert set(
        rows(spark.read.parquet(str(tmp_path / "cut_indicator_day")), "target_text")
    ) == {("0,50%",)}
    assert rows(spark.read.parquet(str(tmp_path / "run_titles")), "run_title") == [
        ("Cortes - 15/03/2024 09:30",)
    ]


def test_monitored_mode_defaults_to_current_date(spark, small, tmp_path):
    main(
        [
            "monitored",
            "--source",
            small,
            "--output",
            str(tmp_path),
            "--at",
            "2024-03-14T08:01",
        ],
        spark,
    )
    ledger = rows(
        spark.read.parquet(str(tmp_path / "ledger")),
        "run_date",
        "run_action",
        "handled_at",
    )
    assert ledger == [("2024-03-14", "skip", "2024-03-14 08:01:00")]


def test_runs_job_by_name(spark, small, tmp_path):
    period_setting = "period=2024-02-01..2024-02-29"
    main(
        [
            "job",
            "cut_indicator",
            "--source",
            small,
            "--output",
            str(tmp_path),
            "--set",
            period_setting,
        ],
        spark,
    )
    assert set(
        rows(spark.read.parquet(str(tmp_path / "cut_indicator")), "cut_value")
    ) == {("2000.00",)}


def test_unknown_setting_exits_with_error_message(spark, small, capsys):
    with pytest.raises(SystemExit):
        main(["job", "cut_pareto", "--source", small, "--set", "colour=red"], spark)
    assert "cut_pareto has no setting colour" in capsys.readouterr().err


def test_lists_jobs_with_descriptions(capsys):
    main(["jobs"])
    assert "Products in classes A, B and C" in capsys.readouterr().out
