"""Groups of nodes that links join, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.session import checkpoint


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``): the smallest node of its group.

    Each round every node passes the smallest neighbour it knows on to its larger neighbours, and then
    links itself to that neighbour only. What remains in the end is one star per group, and no round
    makes more links than the one before had.
    """
    spark = links.sparkSession
    links = checkpoint(spark, links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("_near")).select("a", F.least("a", "_near").alias("root"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        larger = checkpoint(spark, larger.distinct())
        # Now each link leads from a larger to a smaller node: of these keep the smallest, and tie the others to it.
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        stars = checkpoint(spark, smaller.union(least.select("a", F.col("root").alias("b"))).distinct())
        if stars.join(links, ["a", "b"], "left_anti").isEmpty() and links.join(stars, ["a", "b"], "left_anti").isEmpty():
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        links = stars
