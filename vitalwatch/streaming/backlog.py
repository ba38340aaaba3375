"""Catching up on many waiting files, with the results of taking them one by one.

Each micro-batch costs about the same however little it holds, so a backlog of small
files is taken in large micro-batches.  Spark moves the watermark once per micro-batch
and would then drop fewer late readings.  So lateness is worked out file by file
beforehand, from the times in the waiting files: readings carry in ``closed_until`` the
watermark that closed windows before their file came, and ``windows.windowed`` leaves
out those whose window had closed.  Spark's own watermark lags behind that one, so it
drops nothing more and closes no window early.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalwatch.operators.delays import file_clocks
from vitalwatch.operators.windows import width_micros, window_end
from vitalwatch.schemas import AlertRule
from vitalwatch.session import scratch_dir

#: Micro-batches' worth of files that jobs take at once when they catch up.
CATCH_UP = 5000


def came_late(readings: DataFrame, rule: AlertRule) -> Column:
    """Whether a reading's window had closed before its file came; never without ``closed_until``."""
    if "closed_until" not in readings.columns:
        return F.lit(False)
    return F.coalesce(window_end(rule.time, rule.width) <= F.col("closed_until"), F.lit(False))


def closing_times(waiting: DataFrame, files_per_batch: int, rule: AlertRule) -> DataFrame:
    """For each file with late readings, the watermark that they are judged by.

    That is the watermark after the micro-batch before the previous one, when every
    micro-batch takes ``files_per_batch`` files in the order in which they arrived.
    """
    times = waiting.select(F.col("_file").alias("source_file"), F.col("_arrived").alias("received_at"), F.col(rule.time).alias("timestamp"))
    folder = scratch_dir(waiting.sparkSession, "file_clocks")
    file_clocks(times).write.parquet(folder)
    clocks = waiting.sparkSession.read.parquet(folder)
    judge = F.expr(f"(position div {files_per_batch} - 1) * {files_per_batch} - 1")
    watermark = F.timestamp_micros(F.unix_micros("clock") - width_micros(rule.delay))
    watermarks = clocks.select(F.col("position").alias("judge"), watermark.alias("closed_until"))
    judged = clocks.select("source_file", "oldest", judge.alias("judge")).join(watermarks, "judge")
    return judged.where(window_end("oldest", rule.width) <= F.col("closed_until")).select("source_file", "closed_until")


def judged_by_file(stream: DataFrame, waiting: DataFrame, files_per_batch: int, rule: AlertRule) -> DataFrame:
    """The stream with ``closed_until``, its ``_file`` being the path of each row's file.

    ``waiting`` has the times of the same folder's readings, each with ``_file`` and ``_arrived``.
    Files that arrive after this call are judged by Spark's watermark alone.
    """
    folder = scratch_dir(stream.sparkSession, "closing_times")
    closing_times(waiting, files_per_batch, rule).write.parquet(folder)
    late = stream.sparkSession.read.parquet(folder).withColumnRenamed("source_file", "_late_file")
    return stream.join(late, F.col("_file") == F.col("_late_file"), "left").drop("_late_file")
