"""Line-level tables that support incremental inserts and deletes."""

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat_ws,
    desc,
    expr,
    greatest,
    least,
    lit,
    struct,
)

from shortfall.functions.dates import day_of, month_key
from shortfall.operators.changes import replicate_rows
from shortfall.operators.skew import broadcast_if_small, skew_join
from shortfall.session import run_concurrently
from shortfall.sources import storage
from shortfall.sources.deliveries import MONTH_PARTITION
from shortfall.sources.partitioned import (
    PartitionedTable,
    collect_distinct_values,
    create_empty_df,
    overwrite_partitions,
)
from shortfall.sources.schemas import COPIES

# Optional column on inserts: the number of identical lines produced by one source row. They are deleted together.
LINES_PER_ROW = "lines_per_row"


class LineTable:
    """A plain Parquet table partitioned by month of `time` and by delivery. Any reader sees only the live lines.

    Each delivery appends to its own partitions. Deletes are copy-on-write and rewrite only the affected partitions.
    The new contents are first staged and recorded in a manifest, so a delivery interrupted while replacing partitions
    completes on retry without applying a delete twice. The caller must hold a lock on the folder.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str, time: str = "ts"):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.time = time
        self.path = f"{folder}/table"
        self._stored_schema = f"{schema}, {LINES_PER_ROW} bigint, {MONTH_PARTITION} string, delivery bigint"

    def merge(
        self, delivery_id: int, inserts: DataFrame, deletes: DataFrame | None = None
    ) -> None:
        """Append `inserts` and apply `deletes`, unless the delivery was already applied.

        A delete has the time column, any other columns that identify a line, and a negative `copies_change`. The most
        recent duplicates are deleted first. A delete that matches no line from an earlier delivery is a no-op.
        """
        commit_marker_path = f"{self.folder}/lines_applied/{delivery_id}"
        if storage.exists(self.spark, commit_marker_path):
            return
        if deletes is not None:
            self._withdraw(delivery_id, deletes)
        output_df = inserts.withColumns(
            {MONTH_PARTITION: self._month(), "delivery": lit(delivery_id)}
        )
        overwrite_partitions(output_df, self.path, [MONTH_PARTITION, "delivery"])
        storage.write_note(self.spark, commit_marker_path)

    def read(self) -> DataFrame:
        empty_df = create_empty_df(self.spark, self.schema)
        if not storage.exists(self.spark, self.path):
            return empty_df
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(empty_df.columns)
        )

    def _month(self) -> Column:
        return month_key(day_of(self.time))

    def _withdraw(self, delivery_id: int, deletes: DataFrame) -> None:
        staging_path = f"{self.folder}/revised_lines"
        manifest_path = f"{self.folder}/revisions/{delivery_id}"
        if not storage.exists(self.spark, manifest_path):
            remaining_lines, deliveries_by_month = self._revise(deletes)
            remaining_lines.write.parquet(staging_path, mode="overwrite")
            storage.write_note(
                self.spark, manifest_path, json.dumps(deliveries_by_month)
            )
        deliveries_by_month = json.loads(
            storage.read_text_file(self.spark, manifest_path)
        )
        remaining_lines = self.spark.read.schema(self._stored_schema).parquet(
            staging_path
        )

        def replace_partitions(month: str) -> None:
            month_table = PartitionedTable(
                self.spark, f"{self.path}/{MONTH_PARTITION}={month}", "delivery"
            )
            month_table.replace(
                remaining_lines.filter(col(MONTH_PARTITION) == month).drop(
                    MONTH_PARTITION
                ),
                deliveries_by_month[month],
            )

        run_concurrently(self.spark, replace_partitions, deliveries_by_month)

    def _revise(self, deletes: DataFrame) -> tuple[DataFrame, dict[str, list[int]]]:
        """Return the remaining lines of the partitions affected by `deletes`, and their delivery IDs by month."""
        line_key = struct(*(name for name in deletes.columns if name != COPIES)).alias(
            "line"
        )
        delete_counts = deletes.groupBy(
            line_key, self._month().alias(MONTH_PARTITION)
        ).agg((-F.sum(COPIES)).alias("withdrawn"))
        delete_counts = storage.checkpoint(delete_counts)
        months = collect_distinct_values(delete_counts, MONTH_PARTITION)
        delete_counts = broadcast_if_small(
            delete_counts.drop(MONTH_PARTITION), delete_counts.count()
        )
        stored_lines = PartitionedTable(self.spark, self.path, MONTH_PARTITION).read(
            self._stored_schema, months
        )
        keyed_lines = stored_lines.fillna({LINES_PER_ROW: 1}).select("*", line_key)

        matched_lines = (
            skew_join(keyed_lines, delete_counts, ["line"])
            .groupBy(*keyed_lines.columns, "withdrawn")
            .agg(expr("count(*) AS lines"))
        )
        latest_first_window = Window.partitionBy("line").orderBy(
            desc("delivery"), *stored_lines.columns
        )
        net_source_rows = F.sum(expr(f"lines DIV {LINES_PER_ROW}")).over(
            latest_first_window
        ) - col("withdrawn")
        retained_count = least(
            "lines", greatest(net_source_rows, lit(0)) * col(LINES_PER_ROW)
        )
        matched_lines = storage.checkpoint(
            matched_lines.withColumn("kept", retained_count)
        )

        deliveries_by_month = dict(
            matched_lines.filter("kept < lines")
            .groupBy(MONTH_PARTITION)
            .agg(collect_set("delivery"))
            .collect()
        )
        affected_partitions = [
            f"{month}/{delivery_id}"
            for month in deliveries_by_month
            for delivery_id in deliveries_by_month[month]
        ]
        in_affected_partition = concat_ws("/", MONTH_PARTITION, "delivery").isin(
            affected_partitions
        )
        unmatched_lines = skew_join(
            keyed_lines.filter(in_affected_partition),
            delete_counts,
            ["line"],
            "left_anti",
        ).select(stored_lines.columns)
        return (
            unmatched_lines.union(
                replicate_rows(
                    matched_lines.filter(in_affected_partition),
                    "kept",
                    stored_lines.columns,
                )
            ),
            deliveries_by_month,
        )
