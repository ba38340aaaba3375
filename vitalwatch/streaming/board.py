"""The ward board: every patient's latest vital signs and early-warning score, live.

Readings are repaired, and unusable ones left out, as for analysis (see
``operators.cleaning``).  For each patient and vital sign the query keeps the
newest value only.  A late or repeated reading never replaces a newer one, so
the board does not depend on the order of the files, and it needs no watermark:
its state is one row for each patient.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from vitalwatch.operators import cleaning
from vitalwatch.schemas import READING_SCHEMA
from vitalwatch.streaming import sinks, versions
from vitalwatch.streaming.sources import STREAM_READING_SCHEMA

#: Reading files that also say when they were received, which shows clocks that were reset.
ARRIVAL_SCHEMA = StructType([*STREAM_READING_SCHEMA.fields, StructField("received_at", TimestampType(), True)])

#: Warning points of each vital sign: (highest value, points) in ascending order, then the points above.
WARNING_POINTS = {
    "heart_rate": ([(40, 3), (50, 1), (90, 0), (110, 1), (130, 2)], 3),
    "spo2": ([(91, 3), (93, 2), (95, 1)], 0),
    "temperature": ([(35.0, 3), (36.0, 1), (38.0, 0), (39.0, 1)], 2),
    "bp_systolic": ([(90, 3), (100, 2), (110, 1), (219, 0)], 3),
}

BOARD_SCHEMA = StructType(
    [
        StructField("patient_id", StringType(), True),
        StructField("last_seen", TimestampType(), True),
        *[READING_SCHEMA[name] for name in WARNING_POINTS],
        StructField("warning_score", IntegerType(), True),
    ]
)


def warning_points(name: str) -> Column:
    """Points for the vital sign in column ``name``; 0 without a value."""
    steps, above = WARNING_POINTS[name]
    points = F.when(F.col(name).isNull(), 0)
    for highest, given in steps:
        points = points.when(F.col(name) <= highest, given)
    return points.otherwise(above)


def ward_board(readings: DataFrame) -> DataFrame:
    """One row per patient: when last seen, the newest value of each vital sign, and their score.

    Of values with the same time, the one with more points counts, then the larger.
    Works on a table and on a stream.
    """
    usable = cleaning.repaired(readings.where(F.size(cleaning.unusable()) == 0))
    newest = [
        F.max(F.when(F.col(name).isNotNull(), F.struct("timestamp", warning_points(name).alias("points"), F.col(name).alias("value")))).alias(name)
        for name in WARNING_POINTS
    ]
    latest = usable.groupBy("patient_id").agg(F.max("timestamp").alias("last_seen"), *newest)
    score = sum((F.coalesce(F.col(f"{name}.points"), F.lit(0)) for name in WARNING_POINTS), F.lit(0))
    values = [F.col(f"{name}.value").alias(name) for name in WARNING_POINTS]
    return latest.select("patient_id", "last_seen", *values, score.alias("warning_score"))


def start_board(readings: DataFrame, out_dir: str, checkpoint: str, console_rows: int | None = 25, trigger=None):
    """Keep the board current: each micro-batch prints and stores the patients it changed.

    A restart on the same folders resumes after the last finished micro-batch; one
    that was cut short is done again and replaces what it had stored.
    """
    writer = (
        ward_board(readings)
        .writeStream.outputMode("update")
        .foreachBatch(versions.version_files(out_dir, ["patient_id"], console_rows, "ward board"))
        .option("checkpointLocation", checkpoint)
        .queryName("ward_board")
    )
    return (trigger(writer) if trigger else writer).start()


def read_board(spark: SparkSession, out_dir: str) -> DataFrame:
    """The board as it stands: each patient's row of the last micro-batch that changed it."""
    stored = sinks.read_batch_files(spark, out_dir, BOARD_SCHEMA, fmt="parquet")
    return versions.newest_rows(stored, ["patient_id"])
