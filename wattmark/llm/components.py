"""Connected components by the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmark.operators.joins import join_lookup
from wattmark.scratch import staged


def component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in an edge list of longs to `root`, the minimum node in its component.

    Roots have no row of their own. No step collects adjacency lists, so high-degree nodes need no
    extra memory. Each iteration reads its input from files staged in the shared folder.
    """
    edges = staged(_contract_locally(edge_list.toDF("node", "root")))
    while not _is_star_forest(edges):
        edges = staged(_contract_locally(_small_star(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("hub")).agg(
        F.min("root").alias("least")
    )
    joined = join_lookup(
        edges.withColumnRenamed("root", "hub"), min_neighbours, ["hub"]
    )
    return joined.select("node", F.coalesce("least", "hub").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    src = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        join_lookup(edges, min_neighbours, ["node"], "inner")
        .select(src, "least")
        .toDF("node", "root")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").isEmpty()


def _contract_locally(edges: DataFrame) -> DataFrame:
    """Contract each batch of edges into stars before shuffling, preserving connectivity."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, endpoints = np.unique(
                [col.to_numpy() for col in batch.columns], return_inverse=True
            )
            parent = np.arange(len(nodes))
            while (parent[endpoints[0]] != parent[endpoints[1]]).any():
                np.minimum.at(
                    parent, parent[endpoints].max(axis=0), parent[endpoints].min(axis=0)
                )
                while (parent != parent[parent]).any():
                    parent = parent[parent]
            is_leaf = nodes != nodes[parent]
            yield pa.record_batch(
                {"node": nodes[is_leaf], "root": nodes[parent][is_leaf]}
            )

    return edges.mapInArrow(contract_batches, "node long, root long").distinct()
