"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.session import written


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (columns ``a`` and ``b``, never NULL) with the least node it is connected to.

    Returns ``node`` and ``component``. Each step links the greater neighbours of every node, and then the
    smaller ones, to the least node among them, until all links lead straight to a least node. That takes
    about the logarithm of the longest chain. Each step leaves its links in the shared folder, and only their
    number reaches the driver.
    """
    edges = written(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                    "links")
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        outer = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = outer.groupBy("a").agg(F.min("b").alias("least"))
        inner = outer.join(least, "a")
        step = written(inner.select("b", "least").where("b <> least").unionByName(
            least.select(F.col("a").alias("b"), "least")).distinct().select(F.col("b").alias("a"), F.col("least").alias("b")),
            "links")
        if step.count() == edges.count() and step.exceptAll(edges).isEmpty():
            break
        edges = step
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()
