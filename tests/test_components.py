"""Test connected components on a partition with far more edges than a task may hold in memory."""

import random

from shortfall.operators import components
from tests.support import rows


def compute_expected_components(edges: list[tuple[int, int]]) -> dict[int, int]:
    component_by_node = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = component_by_node[left] | component_by_node[right]
        component_by_node.update(dict.fromkeys(merged, merged))
    return {
        node: min(component)
        for node, component in component_by_node.items()
        if len(component) > 1
    }


def test_components_match_reference_with_small_edge_batches(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_AT_ONCE", 16)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "8")
    rng = random.Random(3)
    path_nodes = rng.sample(range(150), 150)
    star_edges = [(999, node) for node in range(200, 290)]
    random_edges = [
        (rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(129)
    ]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *star_edges,
        *random_edges,
        *[(600, 600)] * 32,
    ]
    result_df = components.connected_components(
        session.createDataFrame(edges, "left bigint, right bigint").coalesce(1)
    )
    assert sorted(rows(result_df)) == sorted(compute_expected_components(edges).items())
