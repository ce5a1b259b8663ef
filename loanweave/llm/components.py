"""Distributed connected components using local contraction and pointer jumping."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from loanweave.llm.arrays import Batches
from loanweave.llm.joins import skew_aware_join, partition_by_row_count
from loanweave.sources.scratch import Workspace

EDGE_SCHEMA = "node bigint, root bigint"


def contract_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one (node, root) edge per non-root node, where the root is the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        endpoints = parent[endpoints]
    is_non_root = parent != np.arange(len(nodes))
    return nodes[is_non_root], nodes[parent[is_non_root]]


def _contract_partition(batches: Batches) -> Batches:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield pa.record_batch(
            list(contract_edges(edges["node"].to_numpy(), edges["root"].to_numpy())),
            ["node", "root"],
        )


def connected_components(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Given (`node`, `root`) edges, return each node with the smallest node in its component as `root`.

    Root nodes get no row of their own. Each iteration contracts edges within partitions and then applies pointer
    jumping, until every component is a star; a path converges in a logarithmic number of iterations. Edges are
    partitioned by their larger endpoint, so the centre of a large star does not skew a single task.
    """
    edges_df = edges_df.selectExpr(
        "greatest(node, root) AS node", "least(node, root) AS root"
    ).filter("node != root")
    edges_df = workspace.store(edges_df)
    n_edges = edges_df.count()
    while True:
        edges_df = workspace.store(
            partition_by_row_count(edges_df.repartition("node"), n_edges).mapInArrow(
                _contract_partition, EDGE_SCHEMA
            )
        )
        endpoints_df = edges_df.selectExpr(
            "stack(2, node, root, root, NULL) AS (root, parent)"
        )
        parents_df = endpoints_df.groupBy("root").agg(
            F.min("parent").alias("parent"), count("*").alias("n_rows")
        )
        unconverged_df = workspace.store(
            partition_by_row_count(
                parents_df.filter("parent IS NOT NULL AND n_rows > 1"), n_edges
            )
        )
        if unconverged_df.isEmpty():
            return edges_df
        edges_df = skew_aware_join(
            edges_df, unconverged_df, ["root"], col("node")
        ).selectExpr("node", "coalesce(parent, root) AS root")
