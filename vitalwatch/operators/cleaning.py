"""Repair of raw readings: which cannot be used, what to mend, and one row for each reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalwatch.schemas import READING_COLUMNS

#: Heart rates that are codes: lead off and sensor error.
SENSOR_CODES = (0, 255)
#: No patient is this warm in Celsius, so higher temperatures are Fahrenheit.
MAX_CELSIUS = 50
_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def unusable(max_age: str = "30 days") -> Column:
    """Why a reading cannot be used, in a fixed order; empty when it can."""
    reset = F.col("timestamp") < F.col("received_at") - F.expr(f"INTERVAL {max_age}")
    return F.array_compact(
        F.array(
            F.when(F.col("timestamp").isNull(), "timestamp_missing"),
            F.when(reset, "clock_reset"),
            F.when(F.coalesce(F.trim("patient_id"), F.lit("")) == "", "patient_id_missing"),
        )
    )


def repaired(readings: DataFrame) -> DataFrame:
    """Ids in one spelling, no sensor codes, temperatures in Celsius; other values verbatim."""
    heart_rate, degrees = F.col("heart_rate"), F.col("temperature")
    return readings.withColumns(
        {
            "patient_id": F.translate(F.trim("patient_id"), _LOWER, _UPPER),
            "heart_rate": F.when(~heart_rate.isin(*SENSOR_CODES), heart_rate),
            "temperature": F.when(degrees > MAX_CELSIUS, F.round((degrees - 32) / 1.8, 1)).otherwise(degrees),
        }
    )


def one_of_each(readings: DataFrame) -> DataFrame:
    """Each distinct reading once, with the file that brought it first and its number of copies.

    Most readings are distinct, so combining them before the exchange would only fill the
    memory of the tasks that read them.
    """
    first = F.min(F.struct("received_at", "source_file")).alias("first")
    return (
        readings.repartition("patient_id", "timestamp")
        .groupBy(*READING_COLUMNS)
        .agg(first, F.count(F.lit(1)).alias("copies"))
        .select(*READING_COLUMNS, "first.source_file", "first.received_at", "copies")
    )
