"""Connected components of a link table that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwatch.llm.frames import stored

#: Parts into which the links of one node are dealt, so that no task gets all of a large group.
PARTS = 64


def with_nearest(links: DataFrame) -> DataFrame:
    """Links (a, b) with the smallest b of their a: a, b, root.

    Each node's links stay dealt over several parts.  Only the smallest b of each part
    is compared across parts, and the answer goes back to every part that has links.
    """
    dealt = links.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)))
    parts = dealt.groupBy("a", "part").agg(F.min("b").alias("root"))
    nearest = parts.groupBy("a").agg(F.min("root").alias("root"), F.collect_list("part").alias("parts"))
    return dealt.join(nearest.select("a", "root", F.explode("parts").alias("part")), ["a", "part"]).select("a", "b", "root")


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: node, component.

    Links (a, b) are rewired towards the smallest neighbour, by turns from the
    larger and the smaller end, until every node hangs on its component's
    smallest.  Each round is written to the cluster's shared folder.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = stored(links.where("a <> b").select(high.alias("a"), low.alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rewired = with_nearest(both).where("b > a").select(F.col("b").alias("a"), F.least("root", "a").alias("b"))
        ends = F.explode(F.array(F.struct("a", "root"), F.struct(F.col("b").alias("a"), "root")))
        links = stored(with_nearest(rewired).select(ends.alias("x")).select("x.a", F.col("x.root").alias("b")).where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
