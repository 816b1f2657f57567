"""Ledgers: small append-only tables that record what has been published."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shortfall.sources import storage
from shortfall.sources.partitioned import create_empty_df
from shortfall.sources.tables import SourceError, read_table

log = logging.getLogger(__name__)

# Entries copied from the source have only a date, closing key and timestamp; new ones add the action and metrics.
RUN_LEDGER_SCHEMA = """
    run_date date, run_action string, closing_key string, day_cut_value decimal(18,2), day_revenue decimal(18,2),
    month_cut_value decimal(18,2), month_revenue decimal(18,2), handled_at timestamp_ntz
"""


@dataclass(frozen=True)
class Ledger:
    """A Parquet table that treats missing or corrupt files as empty, so that lost state never blocks a report."""

    spark: SparkSession
    path: str
    schema: str

    def read(self) -> DataFrame:
        if not storage.exists(self.spark, self.path):
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("ignoreCorruptFiles", "true")
            .parquet(self.path)
        )

    def append(self, entries_df: DataFrame) -> None:
        """Append entries, filling missing columns with nulls. Call only after their output is fully written."""
        aligned_df = create_empty_df(self.spark, self.schema).unionByName(
            entries_df, allowMissingColumns=True
        )
        aligned_df.write.mode("append").parquet(self.path)


def open_run_ledger(spark: SparkSession, folder: str, source: str) -> Ledger:
    """Open an output folder's ledger of processed dates and closed months.

    On first use it is seeded from the source's `run_ledger` table, which is never modified.
    """
    ledger = Ledger(spark, f"{folder}/ledger", RUN_LEDGER_SCHEMA)
    seed_marker_path = f"{ledger.path}/_inherited"
    if not storage.exists(spark, seed_marker_path):
        try:
            ledger.append(
                read_table(spark, source, "run_ledger", ignoreCorruptFiles="true")
            )
        except SourceError as error:
            log.warning("starting with an empty ledger: %s", error)
        storage.write_note(spark, seed_marker_path)
    return ledger
