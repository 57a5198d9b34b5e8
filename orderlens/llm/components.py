"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.staging import staged


def _closer(links: DataFrame) -> DataFrame:
    """Tie every node to the smallest of its neighbours and itself; returns ``node > root`` links."""
    both = links.select("node", "root").union(links.select(F.col("root"), F.col("node")))
    least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
    tied = both.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
    own = least.select("node", F.col("least").alias("root"))
    return tied.union(own).where("node > root").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``(a, b)`` links whose component has a smaller node.

    ``root`` is the smallest node that can be reached. Nodes that are the smallest of their
    component, and nodes without links, are left out. Each round moves the links of a node to its
    smallest neighbour, so a chain of n nodes takes about log n rounds. A node with very many
    links is handled by grouped minima and a join that Spark can split.
    """
    found = staged(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where("node > root").distinct(), "links")
    while True:
        # done when the links are stars: each node has one root, and no root has a root itself
        nodes = found.select("node").union(found.select("root").distinct())
        if nodes.groupBy("node").count().where("count > 1").limit(1).count() == 0:
            return found
        found = staged(_closer(found), "links")
