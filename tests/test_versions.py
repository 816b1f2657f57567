"""Test snapshot isolation of versioned sources for in-progress, interrupted and completed refreshes."""

from collections import Counter
from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameReader

from shortfall.cli import main
from shortfall.plans import reports, versioning
from shortfall.plans.publishing import DATASET_PERIODS
from shortfall.plans.versioning import (
    facts_to_compare,
    restore_version,
    store_version,
    versioned_report_run,
)
from shortfall.sources.claims import FolderInUse, claimed
from shortfall.sources.tables import SourceError, read_table
from shortfall.sources.versions import Version, open_version
from tests.support import (
    make_cut,
    list_data_files,
    make_dataframe,
    get_hadoop_only_uri,
    rows,
    stopping_at,
)

MID_MARCH = datetime(2024, 3, 15, 8)


def store(spark, folder, **tables: list[tuple]) -> int:
    return store_version(
        spark,
        {
            name: make_dataframe(spark, name, records)
            for name, records in tables.items()
        },
        folder,
    )


def test_versions_preserve_rows_and_write_only_changed_day_partitions(
    spark, tmp_path, capsys
):
    unchanged_cuts = [make_cut(ts="2024-03-10 02:30:00")] * 2
    swapped_null_cut = make_cut(product=None, order=1, ts="2024-03-12 10:00:00")
    snapshots = [
        [
            *unchanged_cuts,
            make_cut(ts=None),
            make_cut(ts="2024-03-11 10:00:00"),
            make_cut(product=1, order=None, ts="2024-03-12 10:00:00"),
        ],
        [swapped_null_cut, *unchanged_cuts, make_cut(ts=None), make_cut(ts=None)],
        [],
    ]
    written_partitions = []
    for cuts in snapshots:
        files_before = list_data_files(tmp_path)
        store(spark, tmp_path, cuts=cuts, invoice_lines=[], products=[(1, "alpha")])
        written_partitions.append(
            {path.split("/")[-2] for path in list_data_files(tmp_path) - files_before}
        )
    assert written_partitions[1:] == [
        {"report_day=2024-03-12", "report_day=__HIVE_DEFAULT_PARTITION__"},
        set(),
    ]
    for version_number, cuts in enumerate(snapshots, start=1):
        stored_df = read_table(spark, f"{tmp_path}@v{version_number}", "cuts").drop(
            "report_day"
        )
        assert Counter(rows(stored_df)) == Counter(
            rows(make_dataframe(spark, "cuts", cuts))
        )

    reports.cut_indicator_day(spark, f"{tmp_path}@v2", date(2024, 3, 11)).explain(
        "formatted"
    )
    assert "PartitionFilters: [isnotnull(report_day" in capsys.readouterr().out


def test_master_tables_are_stored_without_read_back_and_reused_when_unchanged(
    spark, tmp_path
):
    edge_cases = [
        (None, None, None, None, None),
        ("", 1, 0, None, 0),
        *[("1", 1, "0.001", 2, None)] * 2,
    ]
    snapshots = [edge_cases, edge_cases[::-1], edge_cases[:-1], [], edge_cases]
    with patch.object(
        DataFrameReader,
        "parquet",
        side_effect=AssertionError("a stored table was read back"),
    ):
        versions = [
            open_version(spark, tmp_path, store(spark, tmp_path, stock=stock, reps=[]))
            for stock in snapshots
        ]
    for version, stock in zip(versions, snapshots):
        assert Counter(rows(version.read("stock"))) == Counter(
            rows(make_dataframe(spark, "stock", stock))
        )
        assert version.tables["reps"] == {}
    original, reordered, deduplicated, emptied, _ = (
        version.tables["stock"] for version in versions
    )
    assert original == reordered != deduplicated and emptied == {}


def test_report_reads_stock_from_pinned_version_during_refresh(
    spark, small, tmp_path, monkeypatch
):
    folder = str(tmp_path / "versions")
    output = tmp_path / "reports"
    original_publish = versioning.publish
    main(["snapshot", "--source", small, "--output", folder], spark)
    with monkeypatch.context() as patcher:
        stock_update = {"stock": [("1", 2, 10, 9, 1)]}
        patcher.setattr(
            versioning,
            "publish",
            lambda *args: store(spark, folder, **stock_update)
            and original_publish(*args),
        )
        v1_report = versioned_report_run(spark, folder, output, MID_MARCH)
    assert sorted(
        rows(
            v1_report,
            "source_version",
            "branch_id",
            "product_id",
            "cut_value",
            "blocked_qty",
        )
    ) == [
        (1, "1", 1, "500.25", "2.000"),
        (1, "1", 2, "200.00", "2.000"),
        (1, "10", 1, "310.00", "2.000"),
        (1, "2", 3, "150.00", "2.000"),
    ]

    v1_files = list_data_files(output / "source_version=1")
    main(
        [
            "versioned",
            "--source",
            folder,
            "--output",
            str(output),
            "--at",
            MID_MARCH.isoformat(),
        ],
        spark,
    )
    v2_output = output / "source_version=2"
    summary = spark.read.parquet(str(v2_output / "product_summary_month"))
    assert rows(summary, "product_id", "blocked_qty") == [(2, "9.000")]
    assert {*DATASET_PERIODS, "indicator_display", "top_products_display"} < {
        path.name for path in v2_output.iterdir()
    }
    assert list_data_files(output / "source_version=1") == v1_files


def test_restore_rolls_back_bad_refresh_without_copying_data(spark, tmp_path):
    folder = get_hadoop_only_uri(spark, tmp_path)

    def read_names(source=folder) -> list[str]:
        return [
            name
            for table in ("products", "reps")
            for _, name in rows(read_table(spark, source, table))
        ]

    store(spark, folder, products=[(1, "good")], reps=[(1, "good")])
    store(
        spark,
        folder,
        products=[(1, "bad")],
        reps=[(1, "bad")],
        supervisors=[(1, "added")],
    )
    files_before = list_data_files(tmp_path)
    with stopping_at(Version, "record"):
        restore_version(spark, folder, 1)
    with pytest.raises(SourceError, match="no complete version of table supervisors"):
        restore_version(spark, folder, 1, ["reps", "supervisors"])
    with claimed(spark, folder), pytest.raises(FolderInUse):
        restore_version(spark, folder, 1)
    assert read_names() == ["bad", "bad"]

    main(["restore", "--output", folder, "--version", "1", "--table", "reps"], spark)
    assert read_names() == ["bad", "good"]
    assert restore_version(spark, folder, 1) == 4
    assert (read_names(), read_names(f"{folder}@v2")) == (
        ["good", "good"],
        ["bad", "bad"],
    )
    assert (
        rows(read_table(spark, folder, "supervisors")) == [(1, "added")]
        and list_data_files(tmp_path) == files_before
    )
