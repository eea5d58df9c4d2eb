"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.common import discard, stored


def star(links: DataFrame, large: bool) -> DataFrame:
    """One step of the star algorithm: hang neighbours on the smallest of them.

    The large star moves a node's larger neighbours, the small star the node
    itself and its smaller ones.  Minima are aggregated before they meet the links,
    so a hub with very many neighbours is not gathered anywhere.
    """
    both = links.union(links.select("b", "a"))
    near = both if large else both.filter("b < a")
    low = near.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = near.join(low, "a")
    if large:
        return moved.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("m").alias("b")).union(low.select("a", F.col("m").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """Component of every linked node: columns node and root, its smallest node.

    ``links`` has two columns of comparable ids.  Large and small stars alternate
    until only stars are left, which takes a number of rounds that grows with the
    logarithm of the largest component.  Links to itself keep a node in the result
    only if it has others.
    """
    links = links.toDF("a", "b").filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    rows = 2 * links.count()  # a step makes at most two links of one
    now = stored(links.distinct(), "component-links", rows)
    while not settled(now):
        for large in (True, False):
            before, now = now, stored(star(now, large).filter("a != b").distinct(), "component-links", rows)
            discard(before)
    return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(now.select("b", "b")).distinct()


def settled(links: DataFrame) -> bool:
    """Whether every link leads straight to a root: nobody has two, no root has one."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1").isEmpty()
