import hashlib
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shortfall.llm import jobs
from shortfall.llm.clustering import (
    Codebook,
    QuantizationGrid,
    assign_clusters,
    describe_clusters,
    fit_centroids,
)
from tests.llm.support import row_multiset


def sha256_hex(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def nearest(point: list[int], centroids: list[list[int]]) -> tuple[int, int]:
    return min(
        (sum((x - y) ** 2 for x, y in zip(point, centroid)), cluster_id)
        for cluster_id, centroid in enumerate(centroids)
    )[::-1]


def reference_report(records: list[tuple]) -> Counter:
    def null_on_overflow(value: int) -> int | None:
        return value if value < 2**63 else None

    valid_points = [
        (vec_id, [math.floor(64 * x) for x in vector])
        for vec_id, vector in records
        if len(vector or []) == 64
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    seed_candidates = sorted(
        (vec_id is None, sha256_hex(f"1:{vec_id}"), point)
        for vec_id, point in valid_points
    )
    centroids = [point for *_, point in seed_candidates[:16]]
    for _ in range(3):
        labels = [nearest(point, centroids)[0] for _, point in valid_points]
        for cluster_id in set(labels):
            members = [
                point
                for (_, point), label in zip(valid_points, labels)
                if label == cluster_id
            ]
            centroids[cluster_id] = [
                sum(column) // len(members) for column in zip(*members)
            ]
    assignments = [
        (vec_id, *nearest(point, centroids)) for vec_id, point in valid_points
    ]
    inertia = Counter()
    for _, cluster, distance in assignments:
        inertia[cluster] += distance
    digests = [sha256_hex(",".join(map(str, centroid))) for centroid in centroids]
    return Counter(
        (
            vec_id,
            cluster,
            *map(null_on_overflow, (distance, inertia[cluster], inertia.total())),
            digests[cluster],
        )
        for vec_id, cluster, distance in assignments
    )


def random_vectors(count: int, stddev: float = 0.3) -> list[tuple]:
    rng = random.Random(count)
    return [
        (vec_id, [rng.gauss(vec_id % 5 / 10 - 0.2, stddev) for _ in range(64)])
        for vec_id in range(count)
    ]


INVALID_VECTORS = [
    None,
    [],
    [1.0] * 63,
    [1.0] * 65,
    *([0.5] * 63 + [x] for x in (None, math.nan, math.inf, -math.inf)),
]
CASES = {
    "odd rows": [
        *random_vectors(150),
        *random_vectors(150)[:3],
        (None, [0.25] * 64),
        *enumerate(INVALID_VECTORS, start=200),
    ],
    "ties and empty clusters": [
        *random_vectors(30),
        *((vec_id, [-0.001] * 64) for vec_id in range(100, 200)),
    ],
    "fewer vectors than clusters": random_vectors(5),
    "large components": random_vectors(40, 3e5),
    "components beyond any bigint": [
        *random_vectors(40),
        (50, [3e38] * 64),
        (51, [-1e30] * 64),
        (52, [-1.5e30] * 64),
    ],
    "nothing usable": list(enumerate(INVALID_VECTORS)),
    "no rows": [],
}


@pytest.mark.parametrize("case", CASES)
def test_report_matches_reference_kmeans(spark, tmp_path, case):
    ids, vectors = list(zip(*CASES[case])) or ([], [])
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float32())),
        }
    )
    for conflicting_column in ("cluster", "distance", "centroid"):
        table = table.append_column(conflicting_column, table["vec_id"])
    (tmp_path / "embeddings.parquet").mkdir()
    for part_index, part in enumerate((table[:20], table[20:90], table[90:])):
        pq.write_table(
            part, tmp_path / "embeddings.parquet" / f"part-{part_index}.parquet"
        )
    report = jobs.embedding_clusters(spark, tmp_path)
    assert [dtype for _, dtype in report.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        "bigint",
        "string",
    ]
    assert row_multiset(report) == reference_report(
        list(zip(ids, table["embedding"].to_pylist()))
    )


point_lists = st.lists(
    st.lists(st.integers(-3, 3), min_size=3, max_size=3), min_size=1, max_size=25
)


@settings(max_examples=200, deadline=None)
@given(
    point_lists,
    point_lists,
    st.sampled_from([1, 7, 119_304_646, 10**25]),
    st.booleans(),
)
def test_nearest_centroid_matches_brute_force_including_ties(
    vectors, centroids, factor, scale_centroids
):
    vectors, centroids = (
        np.array(vectors, object) * factor,
        np.array(centroids, object) * factor**scale_centroids,
    )
    actual = zip(*Codebook(centroids).nearest(vectors))
    assert list(actual) == [
        nearest(point, centroids.tolist()) for point in vectors.tolist()
    ]


@pytest.mark.parametrize("differing", ["mean", "deviation"])
def test_each_bound_prunes_most_distance_computations(monkeypatch, differing):
    rng = np.random.default_rng(1)
    levels = np.arange(200)[:, None] * 10
    centroids = rng.permutation(
        levels * (np.ones(16, int) if differing == "mean" else np.tile([1, -1], 8))
    )
    vectors = centroids + rng.integers(-2, 3, centroids.shape)
    distance_counts = []
    original_distances = Codebook._distances
    monkeypatch.setattr(
        Codebook,
        "_distances",
        lambda *args: distance_counts.append(len(args[1])) or original_distances(*args),
    )
    assert Codebook(centroids).nearest(vectors)[0].tolist() == list(range(200))
    assert sum(distance_counts) < 0.05 * 200 * 200


def test_assigns_new_vectors_to_centroids_fitted_on_custom_grid(spark):
    def make_embeddings_df(*vectors: list[float]):
        return spark.createDataFrame(
            list(enumerate(vectors)), "vec_id bigint, embedding array<double>"
        )

    grid = QuantizationGrid(dimensions=2, scale=10)
    centroids = fit_centroids(
        make_embeddings_df([-0.1, 0.0], [-0.2, 0.1], [5.0, 5.0], [1e308, 0.0]),
        2,
        iterations=9,
        grid=grid,
    )
    assert sorted(centroids.tolist()) == [[-2, 0], [50, 50]]
    cluster_stats = describe_clusters(
        assign_clusters(make_embeddings_df([0.0, 0.1], [0.1, 0.0]), centroids, grid),
        centroids,
    )
    assert row_multiset(cluster_stats.drop("cluster")) == {
        (2, 14, 14, "-2,0"): 1,
        (0, 0, 14, "50,50"): 1,
    }
