"""Feed preparation from exported records."""

import pytest

from tests.compare import assert_same_rows, duck
from vitalwatch.operators.ordinal import with_position


def test_positions_are_gap_free_with_a_hot_value(spark):
    from pyspark.sql import functions as F

    # A third of the rows share one order value, as a hot key would.
    df = spark.range(0, 30000, numPartitions=7).select(
        F.when(F.col("id") % 3 == 0, F.lit(5)).otherwise(F.col("id")).alias("k")
    )
    spark.conf.set("spark.sql.shuffle.partitions", "6")
    try:
        rows = with_position(df, ["k"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    positions = sorted(r["position"] for r in rows)
    assert positions == list(range(30000))
    by_pos = sorted(rows, key=lambda r: r["position"])
    keys = [r["k"] for r in by_pos]
    assert keys == sorted(keys)
