"""Watermarked tumbling windows over a stream of readings.

A row older than the watermark still counts while its window is open; a
row whose window has already closed is dropped.  In append mode each
window is emitted once, when the watermark passes its end; in update mode
every micro-batch re-emits the windows it changed.

The watermark is ``max event time seen - delay``; Spark judges lateness
with the watermark of two batches back and closes windows with that of
the previous batch, so a window closes when ``window_end <= watermark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalwatch.schemas import HEART_RATE_RULE, AlertRule
from vitalwatch.streaming.backlog import came_late


def windowed(readings: DataFrame, rule: AlertRule = HEART_RATE_RULE, keep_window: bool = False) -> DataFrame:
    """Per key and window: mean, row count, minimum and maximum of ``rule.value``.

    ``keep_window`` keeps the ``window`` struct, which a later event-time
    operator in the same query needs.
    """
    agg = (
        readings.where(~came_late(readings, rule))
        .withWatermark(rule.time, rule.delay)
        .groupBy(F.col(rule.key), F.window(rule.time, rule.width).alias("window"))
        .agg(
            F.avg(rule.value).alias("avg_heart_rate"),
            F.count(F.lit(1)).alias("reading_count"),
            F.min(rule.value).alias("min_hr"),
            F.max(rule.value).alias("max_hr"),
        )
    )
    cols = [F.col(rule.key).alias("patient_id"), F.col("window.end").alias("window_end"),
            "avg_heart_rate", "reading_count", "min_hr", "max_hr"]
    if keep_window:
        cols.append("window")
    return agg.select(*cols)


def adjacent_alerts(readings: DataFrame, rule: AlertRule = HEART_RATE_RULE) -> DataFrame:
    """Back-to-back high windows without custom state.

    Closed high windows are regrouped by their event time into windows of
    twice the width, sliding by one width: two adjacent windows share
    exactly one such window, and two windows further apart share none.  A
    regrouped window holding two rows is an alert for the later one.
    """
    closed = windowed(readings, rule, keep_window=True)
    high = closed.where(F.col("avg_heart_rate") > F.lit(rule.threshold)).where(~F.isnan("avg_heart_rate"))
    width_us = _micros(rule.width)
    pair = F.window(F.window_time("window"), f"{2 * width_us} microseconds", f"{width_us} microseconds")
    pairs = high.groupBy("patient_id", pair.alias("pair")).agg(
        F.count(F.lit(1)).alias("n"),
        F.max("window_end").alias("window_end"),
        F.max_by("avg_heart_rate", "window_end").alias("avg_heart_rate"),
        F.min_by("avg_heart_rate", "window_end").alias("prev_avg_hr"),
    )
    return pairs.where(F.col("n") == 2).select("patient_id", "window_end", "avg_heart_rate", "prev_avg_hr")


def _micros(width: str) -> int:
    from vitalwatch.operators.windows import width_micros

    return width_micros(width)
