"""Connected components of a graph whose edges lie in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .workspace import Workspace


def connected_components(edges: DataFrame, work: Workspace, name: str) -> DataFrame:
    """(node, root) for every node of ``edges`` (columns a, b; long), root the smallest node.

    Edges lead from a larger node u to a smaller one v.  In each round v gives way to its
    own smallest neighbour, then all smaller neighbours of a node turn to the smallest of
    them.  That never adds edges and halves the depth, so a few rounds end in stars.  A
    root with very many nodes around it is a plain join key, which Spark can split.
    """
    current = work.store(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), f"{name}-0"
    )
    step = 0
    while not _is_stars(current):
        step += 1
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lower = both.groupBy("u").agg(F.min("v").alias("low")).where("low < u").withColumnRenamed("u", "via")
        lower = work.store(lower, f"{name}-{step}-lower")
        turned = current.join(lower, F.col("v") == F.col("via"), "left").select("u", F.coalesce("low", "v").alias("v"))
        least = turned.withColumn("low", F.min("v").over(Window.partitionBy("u")))
        following = least.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v")).where("u <> v")
        current = work.store(following.distinct(), f"{name}-{step}")
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)


def _is_stars(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour, and that one none."""
    down = edges.groupBy("u").agg(F.count("*").alias("below"))
    if not down.where("below > 1").isEmpty():
        return False
    return edges.select(F.col("v").alias("u")).join(down, "u", "left_semi").isEmpty()
