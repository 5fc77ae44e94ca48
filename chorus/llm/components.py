"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links`` (columns ``a, b``): the smallest node it can reach.

    Each round gives a node the smallest root among its neighbours and then the root of that root,
    so chains shorten by half or more. Rounds go on until nothing changes. Every half-round joins
    two stored tables directly, so that adaptive execution can split a node with very many links.
    """
    links = stored(links.select("a", "b").union(links.select("b", "a")).where("a <> b"), "component-links")
    roots = stored(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        "node", F.least("node", "b").alias("root")), "component-roots")
    while True:
        near = (links.join(roots.withColumnRenamed("node", "b"), "b").select(F.col("a").alias("node"), "root")
                .union(roots).groupBy("node").agg(F.min("root").alias("root")))
        near = stored(near, "component-roots")
        jumped = near.join(near.select(F.col("node").alias("root"), F.col("root").alias("next")), "root")
        jumped = stored(jumped.select("node", F.col("next").alias("root")), "component-roots")
        changed = jumped.join(roots.withColumnRenamed("root", "old"), "node").where("root <> old")
        if changed.isEmpty():
            return jumped
        roots = jumped
