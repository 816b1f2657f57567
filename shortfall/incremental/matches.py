"""Incremental matching of order lines that were cut but still partially delivered."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from shortfall.functions.columns import all_not_null
from shortfall.functions.dates import day_of, month_key
from shortfall.incremental.lines import LineTable
from shortfall.operators.changes import split_inserts_and_deletes, ensure_signed
from shortfall.operators.periods import period_filter
from shortfall.operators.shortages import (
    MATCH_HOURS_AFTER,
    MATCH_HOURS_BEFORE,
    match_partial_deliveries,
)
from shortfall.periods import Period, merge_periods
from shortfall.sources.deliveries import (
    MONTH_PARTITION,
    DeliveryStore,
    TableLayout,
    make_key_filter,
)
from shortfall.sources.partitioned import collect_distinct_values
from shortfall.sources.schemas import COPIES
from shortfall.sources.storage import checkpoint

_ORDER_LINE_KEY = ["order_id", "branch_id", "product_id"]
_EVENT_KEY = [*_ORDER_LINE_KEY, "ts"]
_MATCH_WINDOW = timedelta(days=-(-max(MATCH_HOURS_BEFORE, MATCH_HOURS_AFTER) // 24))
_EVENTS_SCHEMA = """
    order_id bigint, branch_id string, product_id bigint, ts timestamp_ntz, qty decimal(14,3), amount decimal(18,6),
    copies_change bigint, report_day date, report_month string
"""
_MATCHES_SCHEMA = """
    order_id bigint, branch_id string, product_id bigint, cut_ts timestamp_ntz, invoice_ts timestamp_ntz,
    cut_qty decimal(14,3), amount decimal(18,6)
"""


def build_order_line_events(cuts: DataFrame, invoice_lines: DataFrame) -> DataFrame:
    """Union the cut and invoice line changes that are eligible for matching. Only invoice lines have an `amount`."""
    cut_events = ensure_signed(cuts).select(*_EVENT_KEY, COPIES, "qty")
    invoice_events = (
        ensure_signed(invoice_lines)
        .filter("amount > 0")
        .select(*_EVENT_KEY, COPIES, "amount")
    )
    return cut_events.unionByName(invoice_events, allowMissingColumns=True).filter(
        all_not_null(*_EVENT_KEY)
    )


class DeliveryMatches:
    """An incremental join of cuts with invoice lines that handles arbitrarily late data.

    A stream-stream join would need unbounded state for this. Instead, earlier events are stored in a table sorted by
    timestamp, and each delivery reads only its own order lines within the match window. A match is emitted when its
    second row arrives. Deleting either row emits the match again with a negative sign, which retracts it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.store = DeliveryStore(
            spark, folder, events=TableLayout(_EVENTS_SCHEMA, ["ts"])
        )
        self.matches = LineTable(spark, folder, _MATCHES_SCHEMA, time="cut_ts")

    def merge(self, delivery_id: int, events: DataFrame) -> None:
        """Apply `events` from `build_order_line_events`, appending new matches and deleting invalidated ones."""
        if self.store.is_applied(delivery_id):
            return
        # Store the date alongside the timestamp, because Spark can skip Parquet pages by date but not by TIMESTAMP_NTZ.
        new_events = checkpoint(
            events.withColumns(
                {"report_day": day_of(), MONTH_PARTITION: month_key(day_of())}
            )
        )
        lookup_periods = merge_periods(
            Period(day - _MATCH_WINDOW, day + _MATCH_WINDOW)
            for day in collect_distinct_values(new_events, "report_day")
        )
        months = {month for period in lookup_periods for month in period.month_keys()}

        def filter_candidates(events_df: DataFrame) -> DataFrame:
            return make_key_filter(new_events, _ORDER_LINE_KEY)(
                period_filter(events_df, *lookup_periods)
            )

        stored_events = checkpoint(
            self.store.read("events", lambda month: month in months, filter_candidates)
        )
        is_cut = "amount IS NULL"
        match_changes = match_partial_deliveries(
            new_events.filter(is_cut), new_events.unionByName(stored_events)
        )
        match_changes = match_changes.union(
            match_partial_deliveries(stored_events.filter(is_cut), new_events)
        )
        self.matches.merge(
            delivery_id, *split_inserts_and_deletes(checkpoint(match_changes))
        )
        self.store.add(delivery_id, events=new_events)

    def read(self) -> DataFrame:
        return self.matches.read()
