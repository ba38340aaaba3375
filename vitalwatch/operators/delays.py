"""What a watermark delay costs: readings lost and alerts missed, against time waited.

The delays are weighed over past deliveries, all in one pass over the readings.
Files count in the order in which they arrived, one for each micro-batch.  After
a file the stream's clock is the newest time seen; a window is closed once its
end is a whole delay behind the clock, and a reading is dropped when the clock
of two files earlier had closed its window.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitalwatch.functions.rounding import is_high
from vitalwatch.operators.ordinal import stable, with_position
from vitalwatch.operators.windows import window_end
from vitalwatch.session import scratch_dir

#: Files whose clocks are worked out in one task.
FILES_PER_GROUP = 10_000


def file_clocks(readings: DataFrame) -> DataFrame:
    """Per delivered file: its position, when it came, its oldest time, and the newest time seen up to it."""
    files = readings.groupBy("source_file").agg(
        F.min("received_at").alias("received_at"), F.max("timestamp").alias("newest"), F.min("timestamp").alias("oldest")
    )
    placed = with_position(files, ["received_at", "source_file"]).withColumn("group", F.expr(f"position div {FILES_PER_GROUP}"))
    so_far = Window.partitionBy("group").orderBy("position").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy("group").agg(F.max("newest").alias("newest")).select("group", F.max("newest").over(earlier).alias("carried"))
    return placed.withColumn("clock", F.max("newest").over(so_far)).join(carried, "group").select(
        "source_file", "position", "received_at", "oldest", F.greatest("clock", "carried").alias("clock")
    )


def windows_by_delay(readings: DataFrame, clocks: DataFrame, delays: list[int]) -> DataFrame:
    """Each window as every delay leaves it: ``kept_<delay>`` readings, ``measured_<delay>`` of them with a heart
    rate, and the ``total_<delay>`` of these.  ``all`` stands for the window with all its readings.

    A reading that one delay loses is lost by every shorter one, so only the longest of them
    is worked out for each reading.
    """
    applied = clocks.select((F.col("position") + 2).alias("position"), F.col("clock").alias("applied"))
    judged = clocks.select("source_file", "position", "oldest").join(applied, "position")
    # Few files have late readings.  Stored apart, they are known to be few and are brought to the readings.
    folder = scratch_dir(readings.sparkSession, "late_files")
    judged.where(_closed(window_end("oldest"), F.col("applied"), min(delays))).select("source_file", "applied").write.parquet(folder)
    late_files = readings.sparkSession.read.parquet(folder)
    timed = readings.where("timestamp IS NOT NULL").withColumn("window_end", window_end("timestamp")).join(late_files, "source_file", "left")
    lost_by = F.array_max(F.array(*[F.when(_closed(F.col("window_end"), F.col("applied"), d), d) for d in delays]))
    # Few readings share both file and window, so they are moved before they are merged.
    moved = timed.select("patient_id", "window_end", lost_by.alias("lost_by"), "heart_rate").repartition("patient_id", "window_end")
    merged = moved.groupBy("patient_id", "window_end", "lost_by").agg(
        F.sum("heart_rate").alias("total"), F.count("heart_rate").alias("measured"), F.count(F.lit(1)).alias("kept")
    )
    sums = [F.sum(name).alias(f"{name}_all") for name in ("total", "measured", "kept")]
    for delay in delays:
        in_time = F.col("lost_by").isNull() | (F.col("lost_by") < delay)
        sums += [F.sum(F.when(in_time, F.col(name))).alias(f"{name}_{delay}") for name in ("total", "measured", "kept")]
    return merged.groupBy("patient_id", "window_end").agg(*sums)


def _closed(end: Column, clock: Column, delay: int) -> Column:
    """Whether a window that ends then is a whole delay in minutes behind the clock."""
    return end <= clock - F.expr(f"INTERVAL {delay} MINUTES")


def outcomes(windows: DataFrame, last: dt.datetime | None, delays: list[int], threshold: float) -> DataFrame:
    """Per window end and delay: late readings, closed windows, alerts, and those that the history has too.

    ``delay_minutes`` is null for the history.  There are as many rows as the calendar has
    windows, not as patients have.
    """
    earlier = Window.partitionBy("patient_id").orderBy("window_end").rowsBetween(Window.unboundedPreceding, -1)
    decided = windows
    for name in ["all", *delays]:
        emitted = F.coalesce(F.col(f"kept_{name}") > 0, F.lit(False))
        if name != "all":
            emitted &= F.coalesce(_closed(F.col("window_end"), F.lit(last).cast("timestamp"), name), F.lit(False))
        high = is_high(F.try_divide(f"total_{name}", f"measured_{name}"), threshold)
        decided = decided.withColumn(f"high_{name}", F.when(emitted, high))
    previous = {name: F.last(f"high_{name}", ignorenulls=True).over(earlier) for name in ["all", *delays]}
    alerts = decided.select("*", *[F.coalesce(F.col(f"high_{name}") & high, F.lit(False)).alias(f"alert_{name}") for name, high in previous.items()])
    counts = [
        F.struct(
            F.lit(None if name == "all" else name).cast("int").alias("delay_minutes"),
            F.sum(F.col("kept_all") - F.coalesce(f"kept_{name}", F.lit(0))).alias("late_rows"),
            F.count(f"high_{name}").alias("closed_windows"),
            F.count_if(f"alert_{name}").alias("live_alerts"),
            F.count_if(F.col(f"alert_{name}") & F.col("alert_all")).alias("shared"),
        )
        for name in ["all", *delays]
    ]
    return alerts.groupBy("window_end").agg(F.array(*counts).alias("counts")).select("window_end", F.inline("counts"))


def closing_times(clocks: DataFrame, due: DataFrame) -> DataFrame:
    """For each time ``due``, on a whole minute: when the first file came that moved the clock there.

    One task orders the minutes; they are as many as the calendar has, not as the readings.
    """
    reached = clocks.where("clock IS NOT NULL").groupBy(F.date_trunc("minute", "clock").alias("due")).agg(F.min("received_at").alias("came"))
    later = Window.orderBy(F.col("due").desc())
    steps = reached.unionByName(due.distinct(), allowMissingColumns=True)
    return steps.withColumn("closed_at", F.min("came").over(later)).where("came IS NULL").drop("came")


def watermark_study(readings: DataFrame, delays: list[int], threshold: float) -> DataFrame:
    """One row for each delay in minutes: late readings, closed windows, live alerts, those
    missed and those false against all readings, and the mean seconds an alert had to wait."""
    clocks = stable(file_clocks(readings))
    last = clocks.agg(F.max("clock")).first()[0]
    due = F.col("window_end") + F.make_interval(mins="delay_minutes")
    found = stable(outcomes(windows_by_delay(readings, clocks, delays), last, delays, threshold).withColumn("due", due))
    waited = found.join(closing_times(clocks, found.where("live_alerts > 0 AND due IS NOT NULL").select("due")), "due", "left")
    seconds = (F.unix_micros("closed_at") - F.unix_micros("window_end")) / 1e6
    sums = [F.sum(name).alias(name) for name in ("late_rows", "closed_windows", "live_alerts", "shared")]
    mean_wait = F.try_divide(F.sum(seconds * F.col("live_alerts")), F.sum(F.when(seconds.isNotNull(), F.col("live_alerts"))))
    counts = waited.groupBy("delay_minutes").agg(*sums, mean_wait.alias("mean_wait_seconds"))
    # From here on there is one row for each delay, and one for the history.
    named = readings.sparkSession.createDataFrame([(d,) for d in [None, *delays]], "delay_minutes int")
    counts = counts.withColumnRenamed("delay_minutes", "_delay")
    rows = named.join(counts, F.col("delay_minutes").eqNullSafe(F.col("_delay")), "left").drop("_delay")
    rows = rows.na.fill(0, ["late_rows", "closed_windows", "live_alerts", "shared"])
    history = F.max(F.when(F.col("delay_minutes").isNull(), F.col("live_alerts"))).over(Window.partitionBy())
    return rows.withColumn("missed_alerts", history - F.col("shared")).where("delay_minutes IS NOT NULL").select(
        "delay_minutes", "late_rows", "closed_windows", "live_alerts", "missed_alerts",
        (F.col("live_alerts") - F.col("shared")).alias("false_alerts"), "mean_wait_seconds",
    )
