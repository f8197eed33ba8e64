"""Connected components using alternating large-star and small-star contraction.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows with the logarithm of a component's size rather than with its diameter. No step collects a node's
adjacency list: minima are aggregated and joined back, so high-degree nodes are not a bottleneck.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagwright.skew import HotKeys, salted_join
from flagwright.workspace import materialize

# Maximum number of Arrow edge batches a task merges at once, to bound its memory usage.
_BATCHES_AT_ONCE = 100


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `edges` must have two columns of the same type. Roots and isolated nodes have no row in the output.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"), F.least(*endpoint_cols).alias("root")
    )
    directed_edges = directed_edges.filter(F.col("node") != F.col("root"))
    while True:
        directed_edges = materialize(
            directed_edges.distinct().mapInArrow(
                _contract_partition, directed_edges.schema
            )
        )
        if _is_star_forest(directed_edges):
            return directed_edges
        directed_edges = _small_star(_large_star(directed_edges))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min(edges["root"]).alias("lowest")
    )
    joined = salted_join(edges, min_neighbours, HotKeys.find(edges, ["root"]), "left")
    return materialize(
        joined.select("node", F.coalesce("lowest", "root").alias("root"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its smallest neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = salted_join(edges, min_neighbours, HotKeys.find(edges, ["node"]))
    return joined.select(source_node.alias("node"), F.col("lowest").alias("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has exactly one edge."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "id")
    has_extra_edges = F.bool_or(F.col("role") == "node") & (F.count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(has_extra_edges.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges into stars, like a map-side combiner, to reduce the number of global iterations."""
    while chunk := list(islice(batches, _BATCHES_AT_ONCE)):
        edges = pa.Table.from_batches(chunk)
        node_ids = pc.unique(
            pa.chunked_array(edges["node"].chunks + edges["root"].chunks)
        ).sort()
        left, right = (
            pc.index_in(endpoints, node_ids).to_numpy() for endpoints in edges.columns
        )
        root = np.arange(len(node_ids))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root != root[root]).any():
                root = root[root]
        non_roots = np.flatnonzero(root != np.arange(len(node_ids)))
        yield pa.record_batch(
            {"node": node_ids.take(non_roots), "root": node_ids.take(root[non_roots])}
        )
