"""Schemas of the feed and of every derived table, and the alert rule."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The ten columns of a delivered reading, in file order.
READING_COLUMNS = [
    "timestamp",
    "patient_id",
    "heart_rate",
    "spo2",
    "temperature",
    "bp_systolic",
    "bp_diastolic",
    "fall_detection",
    "predicted_disease",
    "heart_rate_alert",
]

READING_SCHEMA = StructType(
    [
        StructField("timestamp", TimestampType(), True),
        StructField("patient_id", StringType(), True),
        StructField("heart_rate", IntegerType(), True),
        StructField("spo2", IntegerType(), True),
        StructField("temperature", DoubleType(), True),
        StructField("bp_systolic", IntegerType(), True),
        StructField("bp_diastolic", IntegerType(), True),
        StructField("fall_detection", StringType(), True),
        StructField("predicted_disease", StringType(), True),
        StructField("heart_rate_alert", StringType(), True),
    ]
)

# Integer-typed reading columns; the rest are text, a double and a time.
INTEGER_COLUMNS = ["heart_rate", "spo2", "bp_systolic", "bp_diastolic"]

# A closed window as the windowing stage stores it.
WINDOW_SCHEMA = StructType(
    [
        StructField("patient_id", StringType(), True),
        StructField("window_end", TimestampType(), True),
        StructField("avg_heart_rate", DoubleType(), True),
        StructField("reading_count", LongType(), True),
        StructField("min_hr", IntegerType(), True),
        StructField("max_hr", IntegerType(), True),
    ]
)

# A rendered decision, as the monitor prints and stores it.
RENDERED_SCHEMA = StructType(
    [
        StructField("patient_id", StringType(), True),
        StructField("window_end", StringType(), True),
        StructField("avg_heart_rate", DoubleType(), True),
        StructField("prev_avg_hr", DoubleType(), True),
        StructField("alert", BooleanType(), True),
        StructField("alert_message", StringType(), True),
    ]
)

# Columns of an exported patient record (one spreadsheet row).
RECORD_SCHEMA = StructType(
    [
        StructField("patient_number", LongType(), True),
        StructField("heart_rate_bpm", LongType(), True),
        StructField("spo2_level_pct", LongType(), True),
        StructField("body_temperature_c", DoubleType(), True),
        StructField("systolic_bp_mmhg", LongType(), True),
        StructField("diastolic_bp_mmhg", LongType(), True),
        StructField("fall_detection", StringType(), True),
        StructField("predicted_disease", StringType(), True),
        StructField("heart_rate_alert", StringType(), True),
    ]
)


@dataclass(frozen=True)
class AlertRule:
    """A sustained-threshold rule: the window mean of ``value`` must exceed
    ``threshold`` in a window and in the key's previous window."""

    key: str = "patient_id"
    time: str = "timestamp"
    value: str = "heart_rate"
    threshold: float = 100.0
    width: str = "2 minutes"
    delay: str = "3 minutes"


HEART_RATE_RULE = AlertRule()
SYSTOLIC_RULE = AlertRule(value="bp_systolic", threshold=140.0)
