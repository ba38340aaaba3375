"""Gap-free row positions in a global order, at any scale.

An unpartitioned ``row_number()`` runs in one task, and
``monotonically_increasing_id()`` leaves gaps.  Instead:

1. range-partition and sort by the order columns plus a per-row tie-break,
   so even a value shared by a third of all rows is split across tasks;
2. make those partitions stable (a reliable checkpoint in the shared
   checkpoint folder, or a persisted copy when none is configured), so the
   counting pass and the numbering pass see the same rows in the same
   places, even if an executor is lost in between;
3. count rows per partition and turn the counts into offsets with a
   running sum over the partitions (one row per partition);
4. position = partition offset + index within the partition.

The offsets table has exactly one row per partition, a size known before
it is built, so it is broadcast when that number is modest.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalwatch.session import checkpoint_root

# Rows in the offsets table above which it is shuffled instead of broadcast.
MAX_BROADCAST_PARTITIONS = 1_000_000
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def stable(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once: a reliable checkpoint in the shared checkpoint
    folder (lineage cut, survives executor loss), or a persisted copy when no
    checkpoint folder is configured."""
    spark = df.sparkSession
    if checkpoint_root(spark):
        return df.checkpoint(eager=True)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.count()
    return kept


def with_position(df: DataFrame, order: list[str], position: str = "position") -> DataFrame:
    """Add ``position`` = 0, 1, 2, ... in ``order`` (ascending, nulls first).

    Rows equal in ``order`` are numbered in an arbitrary but fixed order;
    use it where such rows are interchangeable copies, or make ``order``
    unique.
    """
    keyed = df.withColumn("_tie", F.monotonically_increasing_id())
    ranged = keyed.orderBy(*[F.col(c).asc_nulls_first() for c in order], "_tie")
    fixed = stable(ranged)
    numbered = fixed.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    )
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    if fixed.rdd.getNumPartitions() <= MAX_BROADCAST_PARTITIONS:
        offsets = F.broadcast(offsets)
    return numbered.join(offsets, "_pid").withColumn(position, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_pid", "_local", "_offset", "_tie"
    )
