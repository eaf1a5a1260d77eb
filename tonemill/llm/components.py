"""Distributed connected components for graphs too large for a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonemill.llm.frames import Workspace


def connected_components(edges_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each node to the smallest node in its component, given edges ``(node, root)`` with ``root < node``.

    The smallest node of a component has no output row. A node's *parent* is its smallest out-neighbour.
    Each iteration links a node's other out-neighbours to its parent and points the node at its grandparent,
    halving every path (Liu and Tarjan, 2019). The algorithm converges when all components are stars.
    Iterations use only aggregation and joins against a materialized table, so no task has to hold the
    full adjacency list of a high-degree node in memory.
    """
    while True:
        endpoints_df = edges_df.selectExpr(
            "stack(2, node, root, root, NULL) AS (node, target)"
        )
        is_unconverged = F.expr(
            "min(target) != max(target) OR count(target) NOT IN (0, count(*))"
        )
        nodes_df = workspace.keep(
            endpoints_df.groupBy("node").agg(
                F.min("target").alias("parent"), is_unconverged.alias("unsettled")
            )
        )
        parents_df = nodes_df.filter("parent IS NOT NULL").select("node", "parent")
        if nodes_df.filter("unsettled").count() == 0:
            return parents_df.toDF("node", "root")
        ancestors_df = edges_df.join(parents_df, "node").join(
            parents_df.toDF("root", "grandparent"), "root", "left"
        )
        next_edges_df = ancestors_df.selectExpr(
            "if(root = parent, node, root) AS node",
            "if(root = parent, coalesce(grandparent, parent), parent) AS root",
        )
        edges_df = workspace.keep(next_edges_df.distinct())
