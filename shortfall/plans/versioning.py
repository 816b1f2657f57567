"""Versioned snapshots of the source tables, reports on a single version, and signed changes between two snapshots."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shortfall import defaults
from shortfall.operators.changes import compute_row_changes
from shortfall.plans.publishing import (
    REPORT_TABLES,
    Report,
    ReportSettings,
    publish,
    report_tables,
)
from shortfall.session import run_concurrently
from shortfall.sources.claims import claimed
from shortfall.sources.feed import ChangeFeed
from shortfall.sources.refresh import next_version
from shortfall.sources.schemas import DAY_PARTITION, FACT_TABLES, SourceError
from shortfall.sources.storage import resolve_output_folder
from shortfall.sources.tables import conform_to_schema, pin_source_version
from shortfall.sources.versions import open_version, parse_source_version

Tables = Mapping[str, DataFrame]


def store_version(spark: SparkSession, tables: Tables, folder: str) -> int:
    """Store a snapshot of the source tables as the next version of `folder` and return its number.

    The version is committed only after all tables are written. Until then, or if the refresh is interrupted, jobs that
    use the folder as their source read the previous version. An interrupted refresh can simply be rerun.
    """
    validated_tables = {
        name: conform_to_schema(df, name) for name, df in tables.items()
    }
    with claimed(spark, folder) as claim, next_version(claim) as draft:
        run_concurrently(
            spark,
            lambda name: draft.store(name, validated_tables[name]),
            validated_tables,
        )
    return draft.version.number


def restore_version(
    spark: SparkSession, folder: str, version: int, names: Sequence[str] = ()
) -> int:
    """Roll back a bad refresh by restoring all tables of an earlier version, or only those in `names`.

    The restore is committed as a new version, whose number is returned. It reuses the existing data files, so no rows
    are read or written. Intermediate versions remain available for reports built on them. Other tables are unchanged.
    """
    snapshot = open_version(spark, folder, version)
    if missing := [name for name in names if name not in snapshot.tables]:
        raise SourceError(
            f"{snapshot.source} has no complete version of table {missing[0]}"
        )
    with claimed(spark, snapshot.folder) as claim, next_version(claim) as draft:
        draft.version.tables.update(
            {name: snapshot.tables[name] for name in names or snapshot.tables}
        )
    return draft.version.number


def versioned_report_run(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_at: datetime = defaults.CLOSING_AT,
    version: int | None = None,
    settings: ReportSettings = ReportSettings(),
) -> DataFrame:
    """Publish the full report as of `run_at` from one version of `folder`, by default the current one.

    All tables are read from that version regardless of concurrent refreshes, so rerunning a past month shows the stock
    and names as they were then. The report is written to `<output>/source_version=<number>`, where a rerun overwrites
    its run date. Returns the monthly product summary as written, with a `source_version` column.
    """
    snapshot = open_version(spark, folder, version)
    if missing := [name for name in REPORT_TABLES if name not in snapshot.tables]:
        raise SourceError(
            f"{snapshot.source} has no complete version of table {missing[0]}"
        )
    tables = dict(
        zip(REPORT_TABLES, run_concurrently(spark, snapshot.read, REPORT_TABLES))
    )
    report = Report(tables, [run_at.date()], settings)
    output_folder = resolve_output_folder(spark, output)
    with claimed(spark, output_folder):
        published = publish(
            spark,
            report,
            f"{output_folder}/source_version={snapshot.number}",
            f"{run_at:%H:%M}",
        )
    return published.read("product_summary_month").select(
        lit(snapshot.number).alias("source_version"), "*"
    )


def facts_to_compare(
    spark: SparkSession, old_source: str, new_source: str
) -> list[Tables]:
    """Read the fact tables of two sources for `deliver_changes`, skipping partitions known to be identical.

    If both sources are versioned, even in different folders, day partitions with matching manifest fingerprints are
    pruned. A daily comparison of a long history then scans only the changed days. Other sources are read in full.
    """
    sources = [pin_source_version(spark, source) for source in (old_source, new_source)]
    versions = [
        open_version(spark, source)
        for source in sources
        if parse_source_version(source)[1]
    ]
    if len(versions) < 2 or any(
        name not in version.tables for version in versions for name in FACT_TABLES
    ):
        return [report_tables(spark, source, FACT_TABLES) for source in sources]
    old, new = versions
    return [
        {name: diff.read(name) for name in FACT_TABLES}
        for diff in (old.differing_from(new), new.differing_from(old))
    ]


def deliver_changes(
    spark: SparkSession, old: Tables, new: Tables, feed: str, delivery: int
) -> DataFrame:
    """Append to `feed` the signed changes that turn the facts of `old` into those of `new`, ignoring `loaded_at`.

    The append is atomic and idempotent: if the feed already contains this delivery number, nothing is compared or
    written, so a delivery is safe to retry. Returns the delivery as read back from the feed.
    """
    ignored_columns = ["loaded_at", DAY_PARTITION]
    df_pairs = {
        name: [
            conform_to_schema(snapshot[name], name).drop(*ignored_columns)
            for snapshot in (old, new)
        ]
        for name in FACT_TABLES
    }
    change_feed = ChangeFeed(spark, str(feed))
    with claimed(spark, change_feed.path):
        if delivery not in change_feed.deliveries():
            changes = run_concurrently(
                spark, lambda name: compute_row_changes(*df_pairs[name]), FACT_TABLES
            )
            change_feed.append(delivery, dict(zip(FACT_TABLES, changes)))
    return change_feed.read(delivery).drop("loaded_at")
