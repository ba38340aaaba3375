"""Sustained high heart rate as episodes: one row per unbroken run of high windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalwatch.functions.rounding import is_high
from vitalwatch.operators.windows import window_end


def tachycardia_episodes(readings: DataFrame, threshold: float = 100.0) -> DataFrame:
    """Runs of two or more high windows of a patient, with what else was read meanwhile.

    A window that is not high ends a run; a gap without readings does not.
    Readings are counted per patient, window and disease label first, so a
    busy patient is spread over all of its windows before they are put in order.
    """
    label = F.lower(F.trim("predicted_disease"))
    disease = F.when(~label.isin("", "none"), label)
    windows = (
        readings.where(F.col("timestamp").isNotNull())
        .groupBy("patient_id", window_end("timestamp").alias("window_end"), disease.alias("disease"))
        .agg(
            F.sum("heart_rate").alias("total"),
            F.count("heart_rate").alias("measured"),
            F.min("spo2").alias("spo2"),
            F.count_if(F.lower(F.trim("fall_detection")) == "yes").alias("falls"),
            F.count(F.lit(1)).alias("rows"),
        )
        .groupBy("patient_id", "window_end")
        .agg(
            F.try_divide(F.sum("total"), F.sum("measured")).alias("mean"),
            F.min("spo2").alias("spo2"),
            F.sum("falls").alias("falls"),
            F.collect_list(F.struct("disease", "rows")).alias("labels"),
        )
    )
    so_far = Window.partitionBy("patient_id").orderBy("window_end").rowsBetween(Window.unboundedPreceding, 0)
    high = is_high(F.col("mean"), threshold)
    runs = windows.withColumn("run", F.count_if(~high).over(so_far)).where(high)
    # A window's own numbers count at the first of its labels only.
    first = F.col("pos") == 0
    per_disease = (
        runs.select("*", F.posexplode("labels").alias("pos", "label"))
        .groupBy("patient_id", "run", F.col("label.disease").alias("disease"))
        .agg(
            F.min("window_end").alias("start"),
            F.max("window_end").alias("end"),
            F.count_if(first).alias("windows"),
            F.max("mean").alias("peak"),
            F.min("spo2").alias("spo2"),
            F.sum(F.when(first, F.col("falls")).otherwise(0)).alias("falls"),
            F.sum("label.rows").alias("rows"),
        )
    )
    most_frequent = F.min(F.when(F.col("disease").isNotNull(), F.struct((-F.col("rows")).alias("rank"), "disease")))
    return (
        per_disease.groupBy("patient_id", "run")
        .agg(
            F.min("start").alias("first_window_end"),
            F.max("end").alias("last_window_end"),
            F.sum("windows").alias("high_windows"),
            F.max("peak").alias("peak_avg_hr"),
            F.min("spo2").alias("lowest_spo2"),
            F.sum("falls").alias("falls"),
            most_frequent["disease"].alias("top_disease"),
        )
        .where("high_windows >= 2")
        .drop("run")
    )
