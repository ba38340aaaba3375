"""Summary reports over readings, windows and alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def roster(readings: DataFrame, key: str = "patient_id") -> DataFrame:
    """Distinct keys, compared exactly, sorted by code point with null first.

    Distinct is a hash aggregate with map-side combining, so a hot key
    costs one row per map task.
    """
    return readings.select(key).distinct().orderBy(F.col(key).asc_nulls_first())


def preview(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` (nulls first); a distributed top-k."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def alert_totals(decided: DataFrame, key: str = "patient_id") -> DataFrame:
    """One row: readings, windows, alerts and distinct alerted keys.

    ``decided`` holds one row per (key, window) group, plus a null-window
    group per key for rows without a time (see ``window_totals``); its
    ``reading_count`` therefore sums to every input row.  A null key counts
    as one alerted key.
    """
    alert = F.coalesce(F.col("alert"), F.lit(False))
    return decided.agg(
        F.coalesce(F.sum("reading_count"), F.lit(0)).cast("long").alias("readings"),
        F.count("window_end").cast("long").alias("windows"),
        F.count(F.when(alert, F.lit(1))).cast("long").alias("alerts"),
        (
            F.count_distinct(F.when(alert, F.col(key)))
            + F.coalesce(F.max(F.when(alert & F.col(key).isNull(), F.lit(1)).otherwise(F.lit(0))), F.lit(0))
        )
        .cast("long")
        .alias("alerted_patients"),
    )


def alerts_per_key(decisions: DataFrame, key: str = "patient_id", end: str = "window_end") -> DataFrame:
    """Per key with an alert: how many, first and last alert end, longest streak."""
    return (
        decisions.where(F.col("alert"))
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).cast("long").alias("alerts"),
            F.min(end).alias("first_alert_end"),
            F.max(end).alias("last_alert_end"),
            F.max("alert_count").cast("int").alias("longest_streak"),
        )
    )


# Heart-rate codes a monitor sends instead of a reading.
LEAD_OFF_HR = 0
SENSOR_ERROR_HR = 255
# Body temperatures above this are taken to be Fahrenheit.
FAHRENHEIT_ABOVE = 50.0
# Event times this long before their file arrived come from a reset device clock.
RESET_CLOCK_DAYS = 30


def quality_profile(readings: DataFrame, columns: list[str]) -> DataFrame:
    """Per delivered file: rows and counts of each kind of dirty reading.

    ``repeated_rows`` counts rows that repeat an earlier identical row of
    the same file.  Equal rows are merged first, spread by patient and time.  Most
    are distinct, so none are combined before that exchange: it would only fill the
    memory of the tasks that read them.
    """
    file = ["source_file", "received_at"]
    ts, hr = F.col("timestamp"), F.col("heart_rate")
    reset = ts < F.timestamp_add("DAY", F.lit(-RESET_CLOCK_DAYS), F.col("received_at"))
    spread = readings.repartition("source_file", "patient_id", "timestamp")
    distinct = spread.groupBy(*file, *columns).agg(F.count(F.lit(1)).alias("copies"))

    def rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    return distinct.groupBy(*file).agg(
        F.sum("copies").alias("rows"),
        rows_where(ts.isNull()).alias("null_timestamps"),
        rows_where(F.col("patient_id").isNull()).alias("null_patient_ids"),
        rows_where(hr.isNull()).alias("null_heart_rates"),
        rows_where(hr == LEAD_OFF_HR).alias("lead_off_readings"),
        rows_where(hr == SENSOR_ERROR_HR).alias("sensor_error_readings"),
        rows_where(F.col("temperature") > FAHRENHEIT_ABOVE).alias("fahrenheit_temperatures"),
        rows_where(reset).alias("reset_clock_readings"),
        F.sum(F.col("copies") - 1).alias("repeated_rows"),
    )


# The device's own heart-rate label for a reading it considers high.
DEVICE_HIGH_LABEL = "High"


def label_agreement(
    readings: DataFrame,
    key: str = "patient_id",
    time: str = "timestamp",
    value: str = "heart_rate",
    label: str = "heart_rate_alert",
    threshold: float = 100.0,
    width: str = "2 minutes",
) -> DataFrame:
    """Per key and window: how many device labels disagree with the window's verdict.

    The window is high when its unrounded mean is strictly above
    ``threshold`` (a null mean is not).  A labelled reading disagrees when
    the window is high and its label is not ``High``, or the window is not
    high and its label is ``High``; unlabelled readings never disagree.
    One partially aggregated exchange on (key, window), as for the window
    means, so a hot key spreads over all of its windows.
    """
    from vitalwatch.functions.rounding import is_high
    from vitalwatch.operators.windows import window_end

    counts = (
        readings.where(F.col(time).isNotNull())
        .groupBy(F.col(key), window_end(time, width).alias("window_end"))
        .agg(
            F.avg(value).alias("avg_heart_rate"),
            F.count(F.lit(1)).alias("reading_count"),
            F.count(label).alias("labelled"),
            F.count(F.when(F.col(label) == DEVICE_HIGH_LABEL, 1)).alias("label_high"),
        )
        .withColumn("window_high", is_high(F.col("avg_heart_rate"), threshold))
    )
    disagreeing = F.when(F.col("window_high"), F.col("labelled") - F.col("label_high")).otherwise(F.col("label_high"))
    return counts.select(
        key, "window_end", "avg_heart_rate", "window_high", "reading_count", "labelled", "label_high",
        disagreeing.alias("disagreeing"),
    )
