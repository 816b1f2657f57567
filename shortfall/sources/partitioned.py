"""Output tables that are overwritten by partition, so that reruns are idempotent."""

import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from shortfall.session import run_concurrently
from shortfall.sources import storage

# RFC 4180 quoting without whitespace trimming. Null is written as an empty field and an empty string as "".
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Reports are mostly names and descriptions, which zstd compresses much better than the default codec.
_PARQUET_OPTIONS = {"compression": "zstd"}


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet or CSV table partitioned by `column`, which holds a date or a month key."""

    spark: SparkSession
    path: str
    column: str
    file_format: str = "parquet"

    def partitions(self) -> list[str]:
        """List the existing partition values as strings."""
        prefix = f"{self.column}="
        return [
            name[len(prefix) :]
            for name in storage.list_folder(self.spark, self.path)
            if name.startswith(prefix)
        ]

    def read(
        self, schema: StructType | str, partition_values: Iterable | None = None
    ) -> DataFrame:
        """Read the whole table, or only the given partitions. A missing table or partition is treated as empty."""
        existing = self.partitions()
        selected = (
            existing
            if partition_values is None
            else sorted(set(existing) & {str(value) for value in partition_values})
        )
        if not selected:
            return create_empty_df(self.spark, schema)
        reader = (
            self.spark.read.format(self.file_format)
            .schema(schema)
            .option("basePath", self.path)
        )
        if self.file_format == "csv":
            # Use a null marker that matches no real value, so that only unquoted empty fields are read as null.
            reader = reader.options(
                **_CSV_OPTIONS,
                multiLine="true",
                mode="FAILFAST",
                nullValue=uuid.uuid4().hex,
            )
        column_names = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).fieldNames()
        return reader.load([self._folder(value) for value in selected]).select(
            *column_names
        )

    def replace(self, df: DataFrame, partition_values: Iterable = ()) -> list[str]:
        """Overwrite only the partitions present in `df` or listed in `partition_values`, and return their values.

        A listed partition with no rows is written as an empty file with the table's schema, because dynamic partition
        overwrite alone would leave its stale rows in place.
        """
        options = {
            "format": self.file_format,
            **(_CSV_OPTIONS if self.file_format == "csv" else _PARQUET_OPTIONS),
        }
        written_partitions = overwrite_partitions(
            df, self.path, [self.column], **options
        )
        empty_partitions = {str(value) for value in partition_values} - set(
            written_partitions
        )

        def write_empty_partition(value: str) -> None:
            empty_df = create_empty_df(self.spark, df.schema).drop(self.column)
            empty_df.write.save(self._folder(value), mode="overwrite", **options)

        run_concurrently(self.spark, write_empty_partition, empty_partitions)
        return sorted([*written_partitions, *empty_partitions])

    def synchronize(self, df: DataFrame, within: Iterable | None = None) -> list[str]:
        """Update the table, or the partitions in `within`, to match `df`, rewriting only the partitions that differ."""
        if not self.partitions():
            return self.replace(df)
        changed = self.differing(df, within)
        return (
            self.replace(df.filter(col(self.column).isin(changed)), changed)
            if changed
            else []
        )

    def differing(self, df: DataFrame, within: Iterable | None = None) -> list:
        """Return the partition values for which `df` differs from the table, or from its partitions in `within`."""
        stored_df = self.read(df.schema, within)
        signed_df = df.withColumn("_side", lit(1)).unionByName(
            stored_df.withColumn("_side", lit(-1))
        )
        diff_df = (
            signed_df.groupBy(*df.columns)
            .agg(F.sum("_side").alias("_side"))
            .filter("_side != 0")
        )
        return collect_distinct_values(diff_df, self.column)

    def _folder(self, value: str) -> str:
        return f"{self.path}/{self.column}={value}"


def overwrite_partitions(
    df: DataFrame, path: str, columns: list[str], **options: str
) -> list[str]:
    """Overwrite only the partitions present in `df`, and return the values written for the first partition column."""
    observation = Observation()
    observed_df = df.observe(observation, collect_set(columns[0]).alias("values"))
    # The mode must be uppercase: Spark does not recognise the lowercase form under a Turkish locale.
    writer = (
        observed_df.write.format("parquet")
        .mode("overwrite")
        .option("partitionOverwriteMode", "DYNAMIC")
    )
    writer.partitionBy(*columns).save(path, **options)
    return sorted(str(value) for value in observation.get["values"])


def repartition_for_write(df: DataFrame, column: str) -> DataFrame:
    """Repartition by `column` across all cores, since per-file overhead dominates when writing small partitions."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, column)


def collect_distinct_values(df: DataFrame, column: str) -> list:
    """Return the sorted distinct values of a day or month column, whose low cardinality makes it safe to collect."""
    return sorted(row[0] for row in df.select(column).distinct().collect())


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can recognise and prune from joins and unions."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in fields
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)
