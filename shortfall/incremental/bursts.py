"""Incremental sessionization of each product's cuts into bursts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, size

from shortfall.functions.columns import or_default, all_not_null
from shortfall.functions.dates import day_of, month_key
from shortfall.functions.money import round_money
from shortfall.operators.changes import (
    consolidate_changes,
    split_inserts_and_deletes,
    is_signed,
    replicate_rows,
    to_signed_changes,
)
from shortfall.operators.shortages import (
    BURST_GAP_HOURS,
    build_burst_fragments,
    find_cuts_in_bursts,
    merge_bursts,
)
from shortfall.sources.deliveries import (
    MONTH_PARTITION,
    DeliveryStore,
    TableLayout,
    make_key_filter,
)
from shortfall.sources.schemas import COPIES
from shortfall.sources.storage import checkpoint

_BURST_COLUMNS = [
    "product_id",
    "first_ts",
    "last_ts",
    "cut_rows",
    "branches",
    "cut_value",
]
_SCHEMA = """
    report_month string, product_id bigint, first_ts timestamp_ntz, last_ts timestamp_ntz, cut_rows bigint,
    branches array<string>, cut_value decimal(38,9), sign bigint
"""
_CUT_COLUMNS = ["product_id", "ts", "branch_id", "qty", "unit_price"]
_ARCHIVE_SCHEMA = """
    report_month string, product_id bigint, ts timestamp_ntz, branch_id string, qty decimal(14,3),
    unit_price decimal(14,6), copies_change bigint
"""


class CutBursts:
    """Stores all bursts, even single-cut ones, because a late-arriving cut can merge small bursts into a large one.

    Bursts are partitioned by the month in which they end. A delivery retracts only the bursts affected by its cuts,
    using a `sign` of -1, and appends their updated versions.

    Deleting a cut can shorten or split its burst, which must then be recomputed from the remaining cuts. Signed cuts
    are therefore archived by product. Unsigned cuts skip that overhead and cannot be deleted.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_hours: int = BURST_GAP_HOURS
    ):
        archive_layout = TableLayout(_ARCHIVE_SCHEMA, ["product_id", "ts"])
        self.store = DeliveryStore(
            spark,
            folder,
            bursts=TableLayout(_SCHEMA, ["product_id"], _aggregate_changes),
            cuts=archive_layout,
        )
        self.gap_hours = gap_hours

    def merge(self, delivery_id: int, cuts: DataFrame) -> None:
        if self.store.is_applied(delivery_id):
            return
        cuts = cuts.filter(all_not_null("ts", "product_id")).select(
            *_CUT_COLUMNS, *([COPIES] if is_signed(cuts) else [])
        )
        inserts, deletes = split_inserts_and_deletes(cuts)
        fragments = checkpoint(build_burst_fragments(inserts, self.gap_hours))
        if deletes is None:
            affected_bursts = remaining_bursts = self._within_reach(fragments)
        else:
            affected_bursts = self._within_reach(
                fragments.unionByName(build_burst_fragments(deletes, self.gap_hours))
            )
            remaining_bursts = self._without(affected_bursts, deletes)
        merged_bursts = merge_bursts(
            remaining_bursts.unionByName(fragments), self.gap_hours
        )
        changes = merged_bursts.withColumn("sign", lit(1)).unionByName(
            affected_bursts.withColumn("sign", lit(-1))
        )
        cuts_to_archive = cuts if is_signed(cuts) else to_signed_changes(cuts).limit(0)
        self.store.add(
            delivery_id,
            bursts=changes.withColumn(MONTH_PARTITION, month_key(day_of("last_ts"))),
            cuts=cuts_to_archive.withColumn(MONTH_PARTITION, month_key(day_of())),
        )

    def read(self, min_cuts: int = 5) -> DataFrame:
        large_bursts = self.store.read("bursts").filter(col("cut_rows") >= min_cuts)
        return large_bursts.select(
            *("product_id", "first_ts", "last_ts", "cut_rows"),
            size("branches").cast("bigint").alias("branch_count"),
            round_money(or_default("cut_value")).alias("cut_value"),
        )

    def _within_reach(self, fragments: DataFrame) -> DataFrame:
        """Return the stored bursts within `gap_hours` of a fragment of the same product."""
        gap_interval = f"INTERVAL {int(self.gap_hours)} HOURS"
        time_ranges = fragments.selectExpr(
            "product_id AS owner",
            f"first_ts - {gap_interval} AS since",
            f"last_ts + {gap_interval} AS until",
        )
        first_month = time_ranges.agg(month_key(day_of(F.min("since")))).first()[0]

        def filter_overlapping(stored_bursts: DataFrame) -> DataFrame:
            join_condition = expr(
                "product_id = owner AND last_ts >= since AND first_ts <= until"
            )
            return make_key_filter(fragments, ["product_id"])(stored_bursts).join(
                time_ranges, join_condition, "left_semi"
            )

        affected_bursts = self.store.read(
            "bursts",
            lambda month: first_month is not None and month >= first_month,
            filter_overlapping,
        )
        return checkpoint(affected_bursts.select(*_BURST_COLUMNS))

    def _without(self, bursts: DataFrame, deletes: DataFrame) -> DataFrame:
        """Apply `deletes`, rebuilding affected products' bursts as fragments and passing the rest through unchanged."""
        products_with_deletes = deletes.select("product_id").distinct()
        stale_bursts = checkpoint(
            bursts.join(products_with_deletes, "product_id", "left_semi")
        )
        first_month, last_month = stale_bursts.agg(
            month_key(day_of(F.min("first_ts"))), month_key(day_of(F.max("last_ts")))
        ).first()
        if first_month is None:
            return bursts
        archived_cuts = self.store.read(
            "cuts",
            lambda month: first_month <= month <= last_month,
            make_key_filter(stale_bursts, ["product_id"]),
        )
        remaining_cuts = consolidate_changes(
            find_cuts_in_bursts(
                archived_cuts.drop(MONTH_PARTITION), stale_bursts, self.gap_hours
            ).unionByName(deletes)
        )
        fragments = build_burst_fragments(
            replicate_rows(remaining_cuts, COPIES, _CUT_COLUMNS), self.gap_hours
        )
        return bursts.join(
            products_with_deletes, "product_id", "left_anti"
        ).unionByName(fragments)


def _aggregate_changes(changes: DataFrame) -> DataFrame:
    return (
        changes.groupBy(MONTH_PARTITION, *_BURST_COLUMNS)
        .agg(F.sum("sign").alias("sign"))
        .filter("sign != 0")
    )
