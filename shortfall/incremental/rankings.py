"""Incrementally maintained monthly rankings of cut products per branch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shortfall.defaults import TOP_N
from shortfall.functions.columns import or_default, all_not_null
from shortfall.functions.dates import month_start
from shortfall.functions.money import line_value, round_money
from shortfall.operators.changes import weight_cuts_by_copies
from shortfall.operators.indicator import with_month_key
from shortfall.operators.ranking import candidates_from_totals, rank_top_products
from shortfall.operators.stock import STOCK_KEY
from shortfall.operators.summary import filter_order_linked_cuts
from shortfall.sources.deliveries import (
    MONTH_PARTITION,
    DeliveryStore,
    TableLayout,
    Transform,
    make_key_filter,
)
from shortfall.sources.partitioned import PartitionedTable, collect_distinct_values
from shortfall.sources.schemas import COPIES
from shortfall.sources.storage import checkpoint

_KEY_COLUMNS = [*STOCK_KEY, MONTH_PARTITION]
_RANKING_KEY = ["branch_id", MONTH_PARTITION]
_TOTALS_SCHEMA = "report_month string, branch_id string, product_id bigint, cut_value decimal(38,9), cut_rows bigint"
_RANKINGS_SCHEMA = "report_month string, branch_id string, top_rank int, product_id bigint, cut_value decimal(18,2)"


class MonthlyRankings:
    """Stores the top-N rankings and the totals of all products, since a negative cut can promote any unranked product.

    A product that becomes eligible through a master data change enters a ranking with its next cut. A product is
    removed when its last cut is retracted, but not when its cuts sum to zero.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        products: DataFrame,
        stock: DataFrame,
        n: int = TOP_N,
    ):
        self.store = DeliveryStore(
            spark,
            base_path,
            totals=TableLayout(_TOTALS_SCHEMA, ["product_id"], _aggregate_changes),
        )
        self.lists = PartitionedTable(spark, f"{base_path}/table", MONTH_PARTITION)
        self.products = products
        self.stock = stock
        self.n = n

    def merge(self, delivery_id: int, cuts: DataFrame) -> None:
        """Add plain or signed cuts and update the affected rankings. A replay only repeats the ranking update."""
        changes = weight_cuts_by_copies(
            filter_order_linked_cuts(cuts).filter(all_not_null(*STOCK_KEY))
        )
        agg_exprs = F.sum(line_value()).alias("cut_value"), F.sum(COPIES).alias(
            "cut_rows"
        )
        deltas = checkpoint(
            with_month_key(
                changes.groupBy(month_start().alias("month_start"), *STOCK_KEY).agg(
                    *agg_exprs
                )
            )
        )
        self.store.add(delivery_id, totals=deltas)

        months = collect_distinct_values(deltas, MONTH_PARTITION)
        existing = self.lists.read(_RANKINGS_SCHEMA, months)
        affected_keys = deltas.select(*_RANKING_KEY).distinct()
        if existing.inputFiles():
            candidates = self._contenders(
                months,
                deltas,
                checkpoint(affected_keys.join(existing, _RANKING_KEY, "left")),
            )
        else:
            candidates = self._candidates(months, lambda totals: totals)
        ranked = rank_top_products(candidates, [MONTH_PARTITION], self.n).select(
            existing.columns
        )
        self.lists.replace(
            ranked.unionByName(existing.join(affected_keys, _RANKING_KEY, "left_anti")),
            months,
        )

    def read(self) -> DataFrame:
        return self.lists.read(_RANKINGS_SCHEMA)

    def _contenders(
        self, months: list[str], deltas: DataFrame, previous_rankings: DataFrame
    ) -> DataFrame:
        """Return the candidate products for the affected rankings.

        If `n` previously ranked products have not decreased in value, only they and the products in the delivery can
        qualify. Any other ranking is recomputed from all products of its branch and month.
        """
        keys = deltas.select(*_KEY_COLUMNS).union(
            previous_rankings.select(*_KEY_COLUMNS)
        )
        current = checkpoint(
            self._candidates(months, make_key_filter(keys, _KEY_COLUMNS))
        )
        compared = previous_rankings.withColumnRenamed(
            "cut_value", "listed_value"
        ).join(current, _KEY_COLUMNS, "left")
        non_decreasing_counts = compared.groupBy(*_RANKING_KEY).agg(
            expr("count_if(cut_value >= listed_value) AS places")
        )
        recompute_keys = checkpoint(
            non_decreasing_counts.filter(col("places") < self.n)
        )
        recomputed = self._candidates(
            collect_distinct_values(recompute_keys, MONTH_PARTITION),
            make_key_filter(recompute_keys, _RANKING_KEY),
        )
        return current.join(recompute_keys, _RANKING_KEY, "left_anti").unionByName(
            recomputed
        )

    def _candidates(self, months: list[str], row_filter: Transform) -> DataFrame:
        totals = self.store.read(
            "totals", lambda month: month in months, row_filter
        ).filter("cut_rows > 0")
        rounded = totals.withColumn("cut_value", round_money(or_default("cut_value")))
        return candidates_from_totals(rounded, self.products, self.stock).drop(
            "description"
        )


def _aggregate_changes(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*_KEY_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in ("cut_value", "cut_rows"))
    )
