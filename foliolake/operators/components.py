"""Connected components of a graph whose nodes are strings or numbers.

The algorithm alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Edges always point from a node to a smaller ``parent``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foliolake.operators.skew import salted_join
from foliolake.scratch import IterationCheckpointer


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each node in a two-column edge list to its ``root``, the smallest node in its component.

    Root nodes do not get a row of their own.
    """
    checkpointer = IterationCheckpointer()
    edges = checkpointer.advance(_contract_edges(edge_list.toDF("node", "parent")))
    while not _is_star_forest(edges):
        edges = checkpointer.advance(_large_star(edges))
        edges = checkpointer.advance(_contract_edges(_small_star(edges)))
    return edges.withColumnRenamed("parent", "root")


def local_connected_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label nodes 0 to ``num_nodes`` - 1 with the smallest node in their component, within a single task."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _min_parent_per_node(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(join_key)).agg(
        F.min("parent").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node to the smallest neighbour of its parent."""
    joined = salted_join(edges, _min_parent_per_node(edges, "parent"), ["parent"])
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its parents to the smallest of those parents."""
    joined = salted_join(edges, _min_parent_per_node(edges, "node"), ["node"])
    child = F.when(F.col("parent") == F.col("least"), F.col("node")).otherwise(
        F.col("parent")
    )
    return joined.select(child.alias("node"), F.col("least").alias("parent"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("is_child") == 1) & (F.col("edges") > 1)).isEmpty()


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Reduce the edge count while preserving connectivity by collapsing each batch's components into stars."""
    return edges.distinct().mapInArrow(_contract_batches, edges.schema.toNullable())


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = pc.unique(pa.concat_arrays(batch.columns)).sort()
        src, dst = (
            pc.index_in(column, value_set=nodes).to_numpy() for column in batch.columns
        )
        root = local_connected_components(src, dst, len(nodes))
        children = np.flatnonzero(root != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes.take(children), "parent": nodes.take(root[children])}
        )
