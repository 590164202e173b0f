"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayflow.llm.lineage import stored


def _with_least(edges: DataFrame) -> DataFrame:
    """Add the least neighbour of ``a``. Summed up and joined back, so no node's neighbours meet in one task."""
    return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")


def _settled(edges: DataFrame) -> bool:
    """Whether each component is a star: every node has one root at most, and no root has another."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("times")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(1).alias("times")).distinct())
    return ends.groupBy("node").agg(F.sum("times").alias("times")).where("times > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node of its component) for every node that an edge ``a``, ``b`` names.

    Large-star and small-star steps alternate: every node hands its larger, then its smaller neighbours on to the
    least one, until each component is a star around its least node. The number of steps grows with the logarithm
    of the number of nodes.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct())
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        small = _with_least(large.distinct())
        edges = stored(small.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                      F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
                                    .alias("edge")).select("edge.*").where("a <> b").distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def merge_components(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``classes`` (``node``, ``root``) after further ``links`` (``a``, ``b``).

    Only the components that the links join are worked out anew, as a graph of their roots; nodes without a component
    come in as their own.
    """
    ends = links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    added = ends.join(classes, "node", "left_anti").select("node", F.col("node").alias("root"))
    known = stored(classes.unionByName(added))
    between = links.join(known.toDF("a", "from"), "a").join(known.toDF("b", "to"), "b") \
        .select(F.col("from").alias("a"), F.col("to").alias("b"))
    moved = connected_components(between).toDF("root", "new")
    return stored(known.join(moved, "root", "left").select("node", F.coalesce("new", "root").alias("root")))
