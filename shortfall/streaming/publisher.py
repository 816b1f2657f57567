"""Idempotent publishing of finalized days. A day is republished only to correct it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shortfall.operators.changes import fingerprint
from shortfall.operators.indicator import append_total
from shortfall.sources.ledger import Ledger
from shortfall.sources.partitioned import PartitionedTable, repartition_for_write

_DATASET_SCHEMA = "report_day date, branch_id string, is_total boolean, cut_value decimal(18,2), revenue decimal(18,2)"
_LEDGER_SCHEMA = "report_day date, counted_rows bigint, outcome string, fingerprint string, revision int"


class DayPublisher:
    """Publishes one dataset per day, using its own ledger so that a stream never suppresses a batch report.

    The ledger records each day's row count and a fingerprint of its metrics. If these change after the day was
    processed, its dataset is corrected in place and a new revision is recorded. Otherwise it is never rewritten.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self.datasets = PartitionedTable(spark, f"{output_dir}/table", "report_day")
        self.ledger = Ledger(spark, f"{output_dir}/ledger", _LEDGER_SCHEMA)

    def publish(
        self, finalized_totals: DataFrame, report_days: Sequence[date] | None = None
    ) -> None:
        """Publish the days whose branch totals are new or changed, writing the output before the ledger.

        A processed day that no longer has any totals is withdrawn. If `report_days` is given, only those days are
        checked.
        """
        day_summaries = finalized_totals.groupBy("report_day").agg(
            F.sum("counted_rows").alias("counted_rows"),
            expr("IF(sum(revenue) > 0, 'published', 'skipped') AS outcome"),
            fingerprint(["branch_id", "cut_value", "revenue", "counted_rows"]).alias(
                "fingerprint"
            ),
        )
        latest_revisions = (
            self.ledger.read()
            .groupBy("report_day")
            .agg(expr("max(struct(revision, fingerprint)) AS last"))
        )
        if report_days is not None:
            latest_revisions = latest_revisions.filter(
                col("report_day").isin(report_days)
            )
        new_entries = (
            day_summaries.join(latest_revisions, "report_day", "full")
            .filter("fingerprint IS DISTINCT FROM last.fingerprint")
            .fillna({"outcome": "withdrawn"})
            .selectExpr(
                *day_summaries.columns, "coalesce(last.revision, 0) + 1 AS revision"
            )
        )
        outcomes = {
            str(entry.report_day): entry.outcome for entry in new_entries.collect()
        }
        if not outcomes:
            return
        totals_to_publish = finalized_totals.join(
            new_entries.filter("outcome = 'published'"), "report_day", "left_semi"
        )
        datasets = repartition_for_write(
            append_total(totals_to_publish, ["report_day"]), "report_day"
        )
        # After a failure between the output and ledger writes, the datasets are already correct and none are rewritten.
        self.datasets.synchronize(datasets, within=outcomes)
        self.ledger.append(new_entries)

    def read(self) -> DataFrame:
        return self.datasets.read(_DATASET_SCHEMA)
