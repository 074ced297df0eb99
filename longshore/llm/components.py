"""Connected components of a graph with integer node IDs, using star contraction."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from longshore.files import SharedPath
from longshore.frames import materialize
from longshore.llm.batches import coalesce_batches

EDGE_SCHEMA = "node long, root long"
_EDGE_BUFFER_ROWS = 1 << 20


def build_star_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Return a minimal edge set linking each node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src = endpoints[: len(left)]
    dst = endpoints[len(left) :]
    parent = np.arange(len(nodes))
    while len(src):
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[src] != parent[dst]
        src = parent[src[unmerged]]
        dst = parent[dst[unmerged]]
    is_leaf = parent != np.arange(len(nodes))
    return pa.record_batch([nodes[is_leaf], nodes[parent[is_leaf]]], ["node", "root"])


def find_connected_components(edges: DataFrame, scratch_dir: SharedPath) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` must be materialized and point from a ``node`` to a smaller ``root``. Each iteration
    redirects all edges to their root's smallest neighbor and then merges edges that share a node,
    as in the large-star and small-star steps of Kiveris et al. (2014). Merging whole batches at
    once saves most iterations. Edges are partitioned by their larger endpoint to avoid skew from
    large stars. Every iteration is materialized in ``scratch_dir``, and the result reads from it.
    """
    iteration = 0
    while not _is_star_forest(edges):
        iteration += 1
        # Spark splits skewed join keys only if neither side is an unmaterialized aggregate.
        parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "parent")
        parents = materialize(parents, scratch_dir / f"parents-{iteration}")
        redirected = edges.join(parents, "root", "left").select(
            "node", F.coalesce("parent", "root").alias("root")
        )
        merged = (
            redirected.repartition("node")
            .sortWithinPartitions("node")
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        edges = materialize(merged, scratch_dir / f"pass-{iteration}")
    return edges


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in coalesce_batches(batches, _EDGE_BUFFER_ROWS):
        yield build_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a root has no other edges."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_leaf", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_leaf").alias("is_leaf"), F.count("*").alias("links")
    )
    return degrees.filter((F.col("is_leaf") == 1) & (F.col("links") > 1)).count() == 0
