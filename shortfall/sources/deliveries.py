"""Tables that apply numbered deliveries exactly once, at a cost that scales with the delivery, not the history."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shortfall.operators.skew import broadcast_if_small
from shortfall.session import run_concurrently
from shortfall.sources import storage
from shortfall.sources.partitioned import PartitionedTable, create_empty_df
from shortfall.sources.schemas import SourceError

MONTH_PARTITION = "report_month"
# Number of parts at one level that are compacted into a single part at the next.
PARTS_PER_LEVEL = 8
# Up to this many key values are pushed down as an IN filter, so the scan reads only the pages that may contain them.
_MAX_IN_LIST_VALUES = 500
_PAGE_ROWS = 2000

Transform = Callable[[DataFrame], DataFrame]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class TableLayout:
    """A table's schema (including `report_month`), file sort order, and the aggregation that merges its changes."""

    schema: str
    sort_by: Sequence[str]
    add_up: Transform = _identity


class DeliveryStore:
    """Merge-on-read Parquet tables, partitioned by month, to which each delivery appends only its changes.

    Tiered compaction keeps the number of parts to read small: every 8th delivery is compacted with the previous 7,
    every 64th with the previous 63, and so on. Each row is therefore rewritten at most once per level.

    The number of committed deliveries alone determines which parts are active, and each delivery is written to a part
    that is not active yet. Writing its commit marker therefore updates all tables atomically, and a failure before
    that has no visible effect. The caller must hold a claim on the folder.
    """

    def __init__(self, spark: SparkSession, folder: str, **layouts: TableLayout):
        self.spark = spark
        self.folder = folder
        self.layouts = layouts

    def is_applied(self, delivery: int) -> bool:
        return storage.exists(self.spark, f"{self.folder}/applied/{delivery}")

    def add(self, delivery: int, **changes: DataFrame) -> None:
        """Append the changes to each table, unless this delivery has already been applied."""
        if self.is_applied(delivery):
            return
        count = self._count()
        storage.get_or_create_marker(
            self.spark, f"{self.folder}/columns", self._columns()
        )
        [new_part], parts_to_compact = _part_names(count + 1) - _part_names(
            count
        ), _part_names(count) - _part_names(count + 1)

        def write_part(name: str) -> None:
            layout = self.layouts[name]
            existing_df = self._read_parts(name, parts_to_compact)
            rows = changes[name]
            if parts_to_compact:
                rows = layout.add_up(existing_df.unionByName(rows))
            typed_df = rows.selectExpr(
                *(
                    f"CAST({column} AS {dtype}) AS {column}"
                    for column, dtype in existing_df.dtypes
                )
            )
            sorted_df = typed_df.hint(
                "rebalance", MONTH_PARTITION
            ).sortWithinPartitions(MONTH_PARTITION, *layout.sort_by)
            options = {
                "partitionOverwriteMode": "STATIC",
                "parquet.page.row.count.limit": _PAGE_ROWS,
            }
            sorted_df.write.options(**options).parquet(
                f"{self.folder}/{name}/{new_part}", "overwrite", MONTH_PARTITION
            )

        run_concurrently(self.spark, write_part, self.layouts)
        storage.write_note(self.spark, f"{self.folder}/applied/{delivery}")

    def read(
        self,
        name: str,
        month_filter: Callable[[str], bool] = bool,
        key_filter: Transform = _identity,
    ) -> DataFrame:
        """Read a table for the months that match `month_filter`. `key_filter` is applied before changes are merged."""
        return self.layouts[name].add_up(
            key_filter(self._read_parts(name, _part_names(self._count()), month_filter))
        )

    def _count(self) -> int:
        """Count committed deliveries. Raise on a schema mismatch, since mismatched columns would be read as nulls."""
        count = sum(
            name.isdigit()
            for name in storage.list_folder(self.spark, f"{self.folder}/applied")
        )
        schema_path = f"{self.folder}/columns"
        if count and not (
            storage.exists(self.spark, schema_path)
            and storage.read_text_file(self.spark, schema_path) == self._columns()
        ):
            raise SourceError(
                f"{self.folder} was stored with other columns; rebuild it in a new output folder"
            )
        return count

    def _columns(self) -> str:
        return "\n".join(
            f"{name}: {' '.join(layout.schema.split())}"
            for name, layout in sorted(self.layouts.items())
        )

    def _read_parts(
        self, name: str, parts: set[str], month_filter: Callable[[str], bool] = bool
    ) -> DataFrame:
        path = f"{self.folder}/{name}"
        schema = self.layouts[name].schema
        if missing := [
            part for part in parts if not storage.exists(self.spark, f"{path}/{part}")
        ]:
            raise FileNotFoundError(
                f"{path} lacks its part {missing[0]}; rebuild it in a new output folder"
            )
        partition_paths = [
            f"{path}/{part}/{MONTH_PARTITION}={month}"
            for part in sorted(parts)
            for month in filter(
                month_filter,
                PartitionedTable(
                    self.spark, f"{path}/{part}", MONTH_PARTITION
                ).partitions(),
            )
        ]
        empty_df = create_empty_df(self.spark, schema)
        if not partition_paths:
            return empty_df
        return (
            self.spark.read.schema(schema)
            .option("basePath", path)
            .parquet(*partition_paths)
            .select(empty_df.columns)
        )


def make_key_filter(keys_df: DataFrame, keys: Sequence[str]) -> Transform:
    """Return a transform that semi-joins stored rows with `keys_df` on `keys`.

    For small key sets, predicate pushdown skips most of the data in files sorted by the first key.
    """

    def filter_by_keys(stored_df: DataFrame) -> DataFrame:
        if not stored_df.inputFiles():
            return stored_df
        values = [
            row[0]
            for row in keys_df.select(keys[0]).distinct().take(_MAX_IN_LIST_VALUES + 1)
        ]
        if len(values) <= _MAX_IN_LIST_VALUES:
            stored_df = stored_df.filter(col(keys[0]).isin(values))
        return stored_df.join(
            broadcast_if_small(keys_df.select(*keys), keys_df.count()),
            list(keys),
            "left_semi",
        )

    return filter_by_keys


def _part_names(delivery_count: int) -> set[str]:
    """Return the active parts. Each digit of `delivery_count` in base `PARTS_PER_LEVEL` is one level's part count."""
    parts, level = set(), 0
    while delivery_count:
        delivery_count, digit = divmod(delivery_count, PARTS_PER_LEVEL)
        parts |= {f"level={level}/slot={slot}" for slot in range(digit)}
        level += 1
    return parts
