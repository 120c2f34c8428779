"""Connected components by randomised contraction.

Follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020): every node is
merged into the node with the lowest hash in its neighbourhood. Each iteration removes a constant
fraction of the nodes on average, so even long chains take a logarithmic number of iterations, and
the graph never grows.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staywise.operators.skew import join_group_aggregates
from staywise.sources.scratch import materialize

# Session config: contraction stops at this edge count (about 3 MB), and a single task labels the remaining graph.
REMAINDER_EDGES_CONF = "spark.staywise.remainderEdges"
_DEFAULT_REMAINDER_EDGES = 200_000


def link_by_keys(df: DataFrame, keys: Sequence[str], node_col: str) -> DataFrame:
    """Return edges ``a, b`` linking each node to the lowest node ID that shares its ``keys``."""
    roots = (
        df.groupBy(*keys)
        .agg(F.min(node_col).alias("a"), F.max(node_col).alias("_highest"))
        .filter("a < _highest")
    )
    return join_group_aggregates(df, roots, keys).select(
        "a", F.col(node_col).alias("b")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node that is connected to another node.

    ``edges`` holds 64-bit node IDs in columns ``a, b``. A component's ID is one of its node IDs, not
    necessarily the lowest.
    """
    edge_threshold = int(
        edges.sparkSession.conf.get(REMAINDER_EDGES_CONF, str(_DEFAULT_REMAINDER_EDGES))
    )
    edges = _deduplicate_edges(edges)
    mappings = []
    while edges.count() > edge_threshold:
        mapping = _choose_targets(edges, seed=len(mappings))
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = (
                edges.join(mapping.toDF(endpoint, "target"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("target", endpoint)
            )
        edges = _deduplicate_edges(edges)

    labels = materialize(_label_remainder(edges))
    for mapping in reversed(mappings):
        propagated = mapping.join(
            labels.withColumnRenamed("node", "target"), "target", "left"
        )
        labels = materialize(
            propagated.select(
                "node", F.coalesce("component", "target").alias("component")
            )
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    undirected = edges.filter("a != b").select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(undirected.distinct())


def _choose_targets(edges: DataFrame, seed: int) -> DataFrame:
    a_if_lower_hash = F.when(
        F.xxhash64(F.lit(seed), "a") <= F.xxhash64(F.lit(seed), "b"), F.col("a")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.coalesce(a_if_lower_hash, "b").alias("target"),
    )
    target = F.min_by("target", F.xxhash64(F.lit(seed), "target"))
    return materialize(candidates.groupBy("node").agg(target.alias("target")))


def _label_remainder(edges: DataFrame) -> DataFrame:
    # Nested so that it is serialised with the task and executors do not need this package installed.
    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
        if not edge_arrays:
            return
        nodes, edge_index = np.unique(np.concatenate(edge_arrays), return_inverse=True)
        edge_index = edge_index.reshape(-1, 2)
        parent = np.arange(len(nodes))
        while (parent[edge_index[:, 0]] != parent[edge_index[:, 1]]).any():
            roots = parent[edge_index]
            np.minimum.at(parent, roots.max(axis=1), roots.min(axis=1))
            while (parent != parent[parent]).any():
                parent = parent[parent]
        yield pa.record_batch({"node": nodes, "component": nodes[parent]})

    return edges.coalesce(1).mapInArrow(
        label_components, "node bigint, component bigint"
    )
