"""K-means clustering of embeddings in integer arithmetic, so results do not depend on Spark cluster or partitioning.

The nearest centroid is found by equal-average equal-variance search (Lee and Chen, "Fast closest codeword search
algorithm for vector quantisation", 1994). For two n-dimensional vectors with means m and deviations v, where v is the
norm of the mean-centered vector, the squared distance is at least n (m1 - m2)^2 + (v1 - v2)^2. Centroids are sorted by
mean and scanned outward from the query vector's mean. The first term terminates the scan in one direction, the full
bound prunes individual centroids, and exact integer distances are computed only for the rest. Ties go to the lowest
cluster id.

Each iteration makes one pass over the vectors. Each task emits one partial sum per centroid, so vectors are never
shuffled and large clusters cause no skew. Only the centroids, whose count the caller sets, are collected and broadcast.

A vector is dropped if it is null, has the wrong dimension, or has a null or non-finite component. All other rows are
used, including duplicates and rows with a null id. With fewer vectors than clusters, every vector becomes a centroid;
with no vectors, the result is empty. Components of any magnitude are handled exactly, but a distance or sum of
distances that overflows a bigint is returned as null.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    col,
    concat,
    count,
    greatest,
    lit,
    sha2,
    when,
)

from shortfall.llm.arrays import run_start_mask
from shortfall.llm.corpus import arrow_schema, cache_per_worker

_COMPONENTS_PER_BATCH = 1 << 18
# Partial sums are encoded as signed digits in this base, so Spark can sum them across any number of tasks without overflow.
_DIGIT_BASE = 1 << 32
_DIGITS_SCHEMA = "cluster int, position int, power int, digit bigint"
_ASSIGNMENT_SCHEMA = "vec_id bigint, cluster int, distance bigint"
# Deviations are floating-point square roots. This relative tolerance keeps rounding error from pruning a valid candidate.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantization settings: vectors have `dimensions` components, and each component x maps to floor(`scale` * x)."""

    dimensions: int = 64
    scale: int = 64

    def __post_init__(self):
        if self.dimensions < 1 or self.scale < 1:
            raise ValueError("dimensions and scale must be at least 1")


def fit_centroids(
    embeddings: DataFrame,
    num_clusters: int = 16,
    iterations: int = 3,
    seed: int = 1,
    grid: QuantizationGrid = QuantizationGrid(),
) -> np.ndarray:
    """Fit k-means on a DataFrame of `vec_id` and `embedding` and return the integer centroids, one per row.

    Centroids are initialized to the vectors with the lowest SHA-256 of `<seed>:<vec_id>`. Ties are broken by embedding,
    and null ids sort last. Each iteration sets the centroid of every non-empty cluster to the floor of its mean.
    """
    if num_clusters < 1 or iterations < 0:
        raise ValueError("clusters must be at least 1 and iterations at least 0")
    vectors = _filter_valid_vectors(embeddings, grid)
    sample_key = sha2(concat(lit(f"{seed}:"), col("vec_id").cast("string")), 256)
    initial_vectors = (
        vectors.orderBy(sample_key.asc_nulls_last(), "embedding")
        .limit(num_clusters)
        .toArrow()["embedding"]
    )
    centroids = _quantize_vectors(initial_vectors.combine_chunks(), grid)
    for _ in range(iterations if len(centroids) else 0):
        new_centroids = _update_centroids(vectors, centroids, grid)
        if np.array_equal(new_centroids, centroids):
            break
        centroids = new_centroids
    return centroids


def assign_clusters(
    embeddings: DataFrame,
    centroids: np.ndarray,
    grid: QuantizationGrid = QuantizationGrid(),
) -> DataFrame:
    """Assign each valid vector to its nearest centroid, returning `vec_id`, `cluster` and the squared `distance`."""
    get_codebook = cache_per_worker(embeddings, Codebook, centroids)
    schema = arrow_schema(_ASSIGNMENT_SCHEMA)

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, points in _iter_quantized_batches(batches, grid):
            cluster_ids, distances = get_codebook().nearest(points)
            overflows = distances > np.iinfo(np.int64).max
            distances = pa.array(
                np.where(overflows, 0, distances).astype(np.int64), mask=overflows
            )
            yield pa.record_batch(
                [batch["vec_id"], cluster_ids, distances], schema=schema
            )

    return _filter_valid_vectors(embeddings, grid).mapInArrow(
        assign_partition, _ASSIGNMENT_SCHEMA
    )


def describe_clusters(assignments: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Summarize each cluster as `cluster`, `vectors`, `cluster_inertia`, total `inertia` and `centroid` (e.g. '3,-1')."""
    distance_sum = F.sum(col("distance").cast("decimal(38, 0)"))
    cluster_stats = assignments.groupBy("cluster").agg(
        count("*"), when(count("distance") == count("*"), distance_sum)
    )
    sizes = [0] * len(centroids)
    inertias = [0] * len(centroids)
    for cluster, size, inertia in cluster_stats.collect():
        sizes[cluster], inertias[cluster] = size, (
            2**63 if inertia is None else int(inertia)
        )

    def to_nullable_bigints(values: list[int]) -> pa.Array:
        return pa.array(
            [value if value < 2**63 else None for value in values], pa.int64()
        )

    columns = {
        "cluster": pa.array(range(len(centroids)), pa.int32()),
        "vectors": to_nullable_bigints(sizes),
        "cluster_inertia": to_nullable_bigints(inertias),
        "inertia": to_nullable_bigints([sum(inertias)] * len(centroids)),
        "centroid": pa.array(
            [",".join(map(str, centroid)) for centroid in centroids.tolist()],
            pa.string(),
        ),
    }
    return assignments.sparkSession.createDataFrame(pa.table(columns))


class Codebook:
    """Nearest-centroid index sorted by mean. Bounds are scaled by the dimension count, so sums replace means."""

    def __init__(self, centroids: np.ndarray):
        centroids = _downcast_if_safe(centroids)
        self._numbers = np.argsort(centroids.sum(axis=1), kind="stable").astype(
            np.int32
        )
        self._centroids = centroids[self._numbers]
        self._sums, self._deviations = _compute_moments(self._centroids)

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the id of each point's nearest centroid and the squared distance to it."""
        points = _downcast_if_safe(points)
        (num_points, num_dims), last_index = points.shape, len(self._centroids) - 1
        sums, deviations = _compute_moments(points)
        upper = np.searchsorted(self._sums, sums).clip(max=last_index)
        lower = (upper - 1).clip(min=0)
        start = np.where(
            abs(self._sums[upper] - sums) < abs(self._sums[lower] - sums), upper, lower
        )
        best_ids = self._numbers[start]
        min_distances = self._distances(points, start)

        active_rows = {-1: np.arange(num_points), 1: np.arange(num_points)}
        for step in range(1, last_index + 1):
            for direction, rows in active_rows.items():
                candidates = start[rows] + direction * step
                mean_bound = (
                    self._sums[candidates.clip(0, last_index)] - sums[rows]
                ) ** 2
                is_active = (
                    (candidates >= 0)
                    & (candidates <= last_index)
                    & (mean_bound <= num_dims * min_distances[rows])
                )
                rows = rows[is_active]
                candidates = candidates[is_active]
                mean_bound = mean_bound[is_active]
                active_rows[direction] = rows

                point_devs = deviations[rows]
                centroid_devs = self._deviations[candidates]
                max_dev_diff = np.sqrt(
                    (num_dims * min_distances[rows] - mean_bound).astype(float)
                )
                within_bound = abs(
                    point_devs - centroid_devs
                ) <= max_dev_diff + _ROUNDING_TOLERANCE * (point_devs + centroid_devs)
                rows = rows[within_bound]
                candidates = candidates[within_bound]

                distances = self._distances(points[rows], candidates)
                cluster_ids = self._numbers[candidates]
                is_better = (distances < min_distances[rows]) | (
                    (distances == min_distances[rows]) & (cluster_ids < best_ids[rows])
                )
                best_ids[rows[is_better]], min_distances[rows[is_better]] = (
                    cluster_ids[is_better],
                    distances[is_better],
                )
            if not any(map(len, active_rows.values())):
                break
        return best_ids, min_distances

    def _distances(
        self, points: np.ndarray, centroid_indices: np.ndarray
    ) -> np.ndarray:
        differences = points - self._centroids[centroid_indices]
        return (differences * differences).sum(axis=1)


def _filter_valid_vectors(embeddings: DataFrame, grid: QuantizationGrid) -> DataFrame:
    vectors = embeddings.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    # Spark orders NaN above infinity, so this also rejects NaN.
    is_finite = greatest(
        array_max("embedding"), -array_min("embedding")
    ) * grid.scale < float("inf")
    has_no_nulls = F.size(array_compact("embedding")) == F.size("embedding")
    return vectors.filter(
        (F.size("embedding") == grid.dimensions) & is_finite & has_no_nulls
    )


def _downcast_if_safe(points: np.ndarray) -> np.ndarray:
    """Cast integer-valued points to int64 if no bound or distance can overflow, otherwise to Python ints."""
    limit = (1 << 30) // points.shape[1]
    fits_int64 = -limit < points.min(initial=0) and points.max(initial=0) < limit
    return (
        points.astype(np.int64, copy=False)
        if fits_int64
        else np.frompyfunc(int, 1, 1)(points)
    )


def _quantize_vectors(vectors: pa.Array, grid: QuantizationGrid) -> np.ndarray:
    return _downcast_if_safe(
        np.floor(vectors.flatten().to_numpy().reshape(-1, grid.dimensions) * grid.scale)
    )


def _iter_quantized_batches(
    batches: Iterator[pa.RecordBatch], grid: QuantizationGrid
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    rows_per_chunk = _COMPONENTS_PER_BATCH // grid.dimensions + 1
    for batch in batches:
        for start in range(0, len(batch), rows_per_chunk):
            chunk = batch[start : start + rows_per_chunk]
            yield chunk, _quantize_vectors(chunk["embedding"], grid)


def _compute_moments(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's component sum and its deviation scaled by the square root of the dimension count."""
    sums = points.sum(axis=1)
    return sums, np.sqrt(
        (points.shape[1] * (points * points).sum(axis=1) - sums * sums).astype(float)
    )


def _update_centroids(
    vectors: DataFrame, centroids: np.ndarray, grid: QuantizationGrid
) -> np.ndarray:
    """Run one k-means iteration and return the new centroids. Cluster sizes are summed as an extra component."""
    get_codebook = cache_per_worker(vectors, Codebook, centroids)
    schema = arrow_schema(_DIGITS_SCHEMA)
    shape = len(centroids), grid.dimensions + 1

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for _, points in _iter_quantized_batches(batches, grid):
            cluster_ids, _ = get_codebook().nearest(points)
            order = np.argsort(cluster_ids)
            group_starts = np.flatnonzero(run_start_mask(cluster_ids[order]))
            totals = totals.astype(np.result_type(totals, points), copy=False)
            sums = np.column_stack(
                [
                    np.add.reduceat(points[order], group_starts),
                    np.diff(group_starts, append=len(order)),
                ]
            )
            totals[cluster_ids[order[group_starts]]] += sums
        power = 0
        while totals.any():
            digits = (totals + _DIGIT_BASE // 2) % _DIGIT_BASE - _DIGIT_BASE // 2
            indices = digits.nonzero()
            columns = [
                *indices,
                np.full(len(indices[0]), power),
                digits[indices].astype(np.int64),
            ]
            yield pa.record_batch(columns, schema=schema)
            totals = (totals - digits) // _DIGIT_BASE
            power = power + 1

    grouped_digits = (
        vectors.select("embedding")
        .mapInArrow(compute_partial_sums, _DIGITS_SCHEMA)
        .groupBy("cluster", "position", "power")
    )
    *indices, powers, digit_sums = (
        column.to_numpy() for column in grouped_digits.sum("digit").toArrow().columns
    )
    totals = np.zeros(shape, object)
    np.add.at(
        totals,
        tuple(indices),
        digit_sums.astype(object) * _DIGIT_BASE ** powers.astype(object),
    )
    sums, sizes = totals[:, :-1], totals[:, -1:]
    return _downcast_if_safe(
        np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids)
    )
