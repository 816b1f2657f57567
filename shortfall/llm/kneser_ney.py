"""Two Kneser-Ney bigram models over a shared vocabulary of any size, stored as sparse tables.

Each class backs off from its bigrams to its own continuation counts, and then to the combined continuation counts of
both classes. An n-gram that is unseen in one class therefore gets a small probability instead of zero.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, greatest, lit, log

from shortfall.llm.corpus import SkewAwareLookup

CLASSES = ("ordinary", "toxic")


class LanguageModels:
    """Per-class bigram models in which P(token | previous) is `kept + backoff * lower`."""

    def __init__(self, counts: DataFrame, discount: float):
        """Build from materialized rows of `previous`, `token` and one count per class. Counts may be fractional."""

        def discounted_count(name: str) -> Column:
            return greatest(col(name) - discount, lit(0.0))

        def build_aggregates(*names: str) -> list[Column]:
            totals = {name: greatest(F.sum(name), lit(1)) for name in names}
            backoffs = [
                (1 - F.sum(discounted_count(name)) / totals[name]).alias(
                    f"backoff_{name}"
                )
                for name in names
            ]
            return [*(totals[name].alias(f"total_{name}") for name in names), *backoffs]

        self._contexts = SkewAwareLookup(
            counts.groupBy("previous").agg(*build_aggregates(*CLASSES))
        )
        discounted_probs = [
            (discounted_count(name) / col(f"total_{name}")).alias(f"kept_{name}")
            for name in CLASSES
        ]
        self._bigrams = SkewAwareLookup(
            self._contexts.joined_to(counts, ["previous"]).select(
                "previous", "token", *discounted_probs
            )
        )

        names = (*CLASSES, "shared")
        counts = counts.withColumn("shared", col("ordinary") + col("toxic"))
        continuations = counts.groupBy("token").agg(
            *(count_if(col(name) > 0).alias(name) for name in names)
        )
        global_stats = continuations.agg(
            count("*").alias("tokens"), *build_aggregates(*names)
        ).first()

        def interpolate(name: str, lower_order: Column | float) -> Column:
            return (
                discounted_count(name) / global_stats[f"total_{name}"]
                + global_stats[f"backoff_{name}"] * lower_order
            )

        shared_prob = interpolate("shared", 1 / global_stats.tokens)
        lower_order_probs = [
            interpolate(name, shared_prob).alias(f"lower_{name}") for name in CLASSES
        ]
        self._unigrams = SkewAwareLookup(
            continuations.select("token", *lower_order_probs)
        )

    def with_log_ratio(self, bigrams: DataFrame) -> DataFrame:
        """Add `log_ratio`: the toxic minus the ordinary log-probability that `token` follows `previous`."""
        joined = self._bigrams.joined_to(bigrams, ["previous", "token"])
        joined = self._unigrams.joined_to(
            self._contexts.joined_to(joined, ["previous"]), ["token"]
        )
        ordinary_prob, toxic_prob = (
            expr(
                f"coalesce(kept_{name}, 0) + coalesce(backoff_{name}, 1) * lower_{name}"
            )
            for name in CLASSES
        )
        return joined.select(
            *bigrams.columns, log(toxic_prob / ordinary_prob).alias("log_ratio")
        )
