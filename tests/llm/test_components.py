"""Connected components against a plain union of sets, on made-up links."""

import random

import pytest

from vitalwatch.llm.components import connected_components, with_nearest


def plain(links):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        root[high] = low
    return {x: find(x) for x in root if find(x) != x}


random.seed(5)
CASES = {
    "star": [(7, x) for x in range(8, 3000)],
    "star with a smaller end": [(500, x) for x in range(501, 2000)] + [(1999, 3)],
    "chain": [(x, x + 1) for x in range(60)],
    "random": [(random.randrange(900), random.randrange(900)) for _ in range(500)],
    "repeated, reversed and to itself": [(2, 1), (1, 2), (2, 1), (4, 4), (5, 4)],
    "none": [],
}


@pytest.mark.parametrize("name", CASES)
def test_components_match_plain_union(spark, name):
    links = CASES[name]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found if r.node != r.component} == plain(links)
    assert len({r.node for r in found}) == len(found)


def test_links_of_one_node_are_joined_in_several_tasks(spark):
    from pyspark.sql import functions as F

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        star = spark.range(1, 5001).select(F.lit(0).cast("long").alias("a"), F.col("id").alias("b"))
        shares = [r["count"] for r in with_nearest(star).groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert sum(shares) == 5000 and max(shares) < 2500
