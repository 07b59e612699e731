"""Connected components of a graph represented as an edge list."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.plans.materialize import materialize, materialize_with_metrics
from gaugeline.session import get_max_group_rows

# Multiplying by an odd number permutes the 64-bit integers, so the hash is collision-free.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def assign_node_ids(nodes: DataFrame, locality_cols: Sequence[str]) -> DataFrame:
    """Add a stable ``node`` ID, ordered by ``locality_cols`` so adjacent nodes get nearby IDs."""
    return materialize(
        nodes.orderBy(*locality_cols).withColumn(
            "node", F.monotonically_increasing_id()
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the ``a``-``b`` edge list with its ``component``, a member node's ID.

    Each iteration splits the edges into partitions of bounded size and contracts each partition
    locally. Nodes that span partitions connect the local components, forming a smaller graph for
    the next iteration. The iteration count is logarithmic regardless of graph diameter. With IDs
    from ``assign_node_ids``, only edges at partition boundaries remain after the first iteration.
    """
    max_edges = get_max_group_rows(edges.sparkSession)
    symmetric_edges = F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    node_mappings = []
    while True:
        edges, observed = materialize_with_metrics(edges, links=F.count("*"))
        if observed["links"] <= max_edges:
            labels = _contract_partitions(edges.coalesce(1))
            break
        num_partitions = math.ceil(observed["links"] / max_edges)
        partitioned = edges.select(F.inline(symmetric_edges)).repartitionByRange(
            num_partitions, "a", "b"
        )
        local_labels = materialize(_contract_partitions(partitioned))
        mapping = materialize(
            local_labels.groupBy("node").agg(F.min("component").alias("piece"))
        )
        node_mappings.append(mapping)
        boundary_nodes = local_labels.join(mapping, "node").filter(
            F.col("component") != F.col("piece")
        )
        edges = boundary_nodes.select(
            F.col("component").alias("a"), F.col("piece").alias("b")
        ).distinct()

    for mapping in reversed(node_mappings):
        joined = mapping.join(
            labels.withColumnRenamed("node", "piece"), "piece", "left"
        )
        labels = joined.select(
            "node", F.coalesce("component", "piece").alias("component")
        )
    return labels


def _contract_partitions(edges: DataFrame) -> DataFrame:
    """Compute connected components locally within each partition."""

    # Nested so that it is pickled by value and executors do not need this package installed.
    def find_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endpoints = [
            np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]
        if not endpoints:
            return
        endpoints = np.concatenate(endpoints, axis=1).ravel()
        # Choose roots in hash order to avoid slow convergence on worst-case node ID orderings.
        _, first_indices, inverse_indices = np.unique(
            endpoints.view(np.uint64) * _HASH_MULTIPLIER,
            return_index=True,
            return_inverse=True,
        )
        nodes = endpoints[first_indices]
        pairs = inverse_indices.reshape(2, -1)
        parent = np.arange(len(nodes))
        while pairs.size:
            np.minimum.at(parent, pairs.max(axis=0), pairs.min(axis=0))
            while not np.array_equal(parent[parent], parent):
                parent = parent[parent]
            pairs = parent[pairs]
            pairs = pairs[:, pairs[0] != pairs[1]]
        yield pa.record_batch({"node": nodes, "component": nodes[parent]})

    return edges.mapInArrow(find_components, "node long, component long")
