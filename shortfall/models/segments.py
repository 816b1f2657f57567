"""Groups of products that are cut alike, from one-off to chronic shortages."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    expr,
    lit,
    ln,
)

from shortfall.functions.columns import all_not_null
from shortfall.functions.dates import day_of
from shortfall.sources.storage import checkpoint

_COUNT_COLUMNS = ["cut_rows", "cut_days", "branch_count"]
_POINT_PARTITIONS = 8


def cluster_products(cuts: DataFrame, segments: int = 5, seed: int = 1) -> DataFrame:
    """K-means on the logarithms of each product's cuts, days and branches. Segment 1 is the least often cut."""
    profiles = checkpoint(
        cuts.filter(all_not_null("ts", "branch_id", "product_id"))
        .groupBy("product_id")
        .agg(
            count("*").alias("cut_rows"),
            count_distinct(day_of()).cast("int").alias("cut_days"),
            count_distinct("branch_id").cast("int").alias("branch_count"),
        )
    )
    if profiles.isEmpty():
        return profiles.withColumn("segment", lit(1))

    # Very many products share their counts, so the model sees each distinct point once, with a weight. Its random start
    # depends on how the points are laid out; a fixed layout makes the segments the same on any cluster.
    features = array_to_vector(array(*map(ln, _COUNT_COLUMNS)))
    distinct = profiles.groupBy(*_COUNT_COLUMNS).agg(count("*").alias("products"))
    laid_out = distinct.repartition(
        _POINT_PARTITIONS, *_COUNT_COLUMNS
    ).sortWithinPartitions(*_COUNT_COLUMNS)
    points = checkpoint(laid_out).withColumn("features", features)
    # The default block solver fails when there are fewer distinct points than segments.
    model = KMeans(
        k=segments, weightCol="products", seed=seed, maxIter=30, tol=0.02, solver="row"
    ).fit(points)

    level = expr("sum(products * ln(cut_rows)) / sum(products) AS level")
    clusters = model.transform(points).groupBy("prediction").agg(level).collect()
    ascending = [
        cluster.prediction
        for cluster in sorted(clusters, key=lambda cluster: cluster.level)
    ]
    segment = array_position(lit(ascending), col("prediction")).cast("int")
    assigned = model.transform(profiles.withColumn("features", features))
    return assigned.select("product_id", *_COUNT_COLUMNS, segment.alias("segment"))
