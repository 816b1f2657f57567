"""Connected components for graphs of any size and diameter.

Based on the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), with each
task contracting the components within its own partition of the edges. The number of iterations is logarithmic in the
length of the longest chain, and no step collects a whole component or all of a node's neighbours in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from shortfall.operators.skew import compact_checkpoint
from shortfall.sources.storage import checkpoint

# Approximate maximum number of edges a task buffers (under 200 MB), regardless of partition size.
LINKS_AT_ONCE = 1 << 20
# Larger initial partitions let each task contract more edges, which reduces the number of iterations.
_TARGET_PARTITION_MB = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that is linked to another with its `component`, the smallest node ID reachable from it.

    `edges` must have exactly two bigint columns.
    """
    edges = compact_checkpoint(edges.toDF("node", "parent"), _TARGET_PARTITION_MB)
    parent_pointers = compact_checkpoint(_contract_within_partitions(edges))
    while not _has_converged(parent_pointers):
        min_parents = checkpoint(
            parent_pointers.groupBy("node").agg(F.min("parent"))
        ).toDF("parent", "grandparent")
        shortcut_edges = parent_pointers.join(min_parents, "parent", "left").select(
            "node", coalesce("grandparent", "parent")
        )
        # The first contraction leaves each node at most one parent per chunk, which bounds skew in the shuffle by node.
        by_node = (
            _contract_within_partitions(shortcut_edges)
            .repartition("node")
            .sortWithinPartitions("node")
        )
        parent_pointers = checkpoint(_contract_within_partitions(by_node))
    roots = parent_pointers.select("parent").distinct().select("parent", "parent")
    return parent_pointers.union(roots).toDF("node", "component")


def _has_converged(parent_pointers: DataFrame) -> bool:
    """Return True if every non-root node has exactly one parent and every parent is a root."""
    endpoints = parent_pointers.selectExpr(
        "stack(2, node, 1, 0, parent, 0, 1) AS (node, parents, children)"
    )
    nodes = endpoints.groupBy("node").agg(
        expr("sum(parents) + max(children) > 1 AS is_open")
    )
    return nodes.filter("is_open").isEmpty()


def _contract_within_partitions(edges: DataFrame) -> DataFrame:
    """Replace each chunk of a partition's edges with pointers from every node to its smallest reachable node there.

    The pointer of a chunk's last node is carried over to the next chunk, so if the edges are sorted by node, all of a
    node's parents are merged even across chunk boundaries.
    """
    chunk_size = LINKS_AT_ONCE

    # Nested so that it is pickled by value and the executors do not need this package installed.
    def contract_partition(batches):
        import numpy as np
        import pyarrow as pa

        def find_roots(edge_arrays):
            nodes, indices = np.unique(
                np.concatenate(edge_arrays, axis=1), return_inverse=True
            )
            src, dst = indices.reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[src] != root[dst]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[src], root[dst]),
                    np.minimum(root[src], root[dst]),
                )
                while (root[root] != root).any():
                    root = root[root]
            return np.stack([nodes, nodes[root]])[:, nodes[root] != nodes]

        def to_record_batch(edge_array):
            return pa.record_batch({"node": edge_array[0], "parent": edge_array[1]})

        chunk, edge_count = [], 0
        for batch in batches:
            chunk.append(np.stack([column.to_numpy() for column in batch.columns]))
            edge_count += len(batch)
            if edge_count >= chunk_size:
                root_pointers = find_roots(chunk)
                carryover_mask = root_pointers[0] == chunk[-1][0, -1]
                yield to_record_batch(root_pointers[:, ~carryover_mask])
                chunk = [root_pointers[:, carryover_mask]]
                edge_count = 0
        if chunk:
            yield to_record_batch(find_roots(chunk))

    return edges.mapInArrow(contract_partition, "node bigint, parent bigint")
