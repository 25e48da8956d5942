"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubjay.llm.common import settled


def components(links: DataFrame) -> DataFrame:
    """node and component (its smallest reachable node) of every node in ``links`` (a, b: long).

    Turns the graph into stars around the smallest nodes: in turn, every node's larger and
    its smaller neighbours are linked to the smallest one.  Needs a number of rounds that
    grows with the logarithm of the number of nodes, each of them a grouping and a join.
    Links with a null end and loops are left out.
    """
    links = settled(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        facts = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if facts == seen or not facts[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b")).distinct()
        seen = facts
        both = links.union(links.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        # Every link now leads from a node to a smaller one.
        large = settled(large.distinct())
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
        links = settled(small.select("x.*").filter("a <> b").distinct())
