"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from replaykit.llm.order import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Point the neighbours of every node to the smallest node among them: the larger
    neighbours (``large``), or the smaller ones and the node itself."""
    if large:
        links = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = links.withColumn("least", F.least("a", F.min("b").over(Window.partitionBy("a"))))
    if large:
        moved = least.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = least.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.filter("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for all nodes of ``links`` (``a``,
    ``b``) but the roots themselves. The number of turns grows with the logarithm of the longest path."""
    seen, links = None, links.filter("a <> b").select("a", "b")
    while True:
        links = stored(_star(_star(links, True), False), "components")
        mark = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = mark
