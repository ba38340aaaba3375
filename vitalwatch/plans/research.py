"""Readings for research: nobody is named, and nothing rare enough to point at someone stays."""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.plans.ingest import clean_readings
from vitalwatch.session import scratch_dir

VITALS = ["heart_rate", "spo2", "temperature", "bp_systolic", "bp_diastolic"]
LABELS = ["fall_detection", "predicted_disease", "heart_rate_alert"]
#: Patients who must share a label for it to stay.
LEAST_PATIENTS = 5


def pseudonym(patient_id: Column, secret: str) -> Column:
    """HMAC-SHA256 of the id: the same for one secret, and not to be worked out without it."""
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, patient_id.cast("binary")), 256))), 256)


def mask(readings: DataFrame, secret: str, least_patients: int = LEAST_PATIENTS) -> DataFrame:
    """Clean readings without ids, dates and file names.

    A patient's times count from their first reading.  Labels are lower-cased; one that
    fewer than ``least_patients`` patients have, as free-text notes are, becomes ``other``.
    The common labels are stored first: Spark then knows that they are few and brings
    them to the readings, which would otherwise be moved once for each column of labels.
    """
    tidy = readings.withColumns({c: F.lower(F.trim(c)) for c in LABELS})
    first = tidy.groupBy("patient_id").agg(F.min("timestamp").alias("first")).withColumn("subject", pseudonym(F.col("patient_id"), secret))
    rows = tidy.join(first, "patient_id")
    labels = F.array(*[F.struct(F.lit(c).alias("kind"), F.col(c).alias("label")) for c in LABELS])
    # One row per label and patient first, so that a common label is counted by many tasks.
    held = tidy.select("patient_id", F.inline(labels)).where("label IS NOT NULL").distinct()
    counted = held.groupBy("kind", "label").agg(F.count(F.lit(1)).alias("patients")).where(F.col("patients") >= least_patients)
    folder = scratch_dir(readings.sparkSession, "common_labels")
    counted.write.parquet(folder)
    stored = readings.sparkSession.read.schema(counted.schema).parquet(folder)
    for column in LABELS:
        common = stored.where(F.col("kind") == column).select(F.col("label").alias(column), "patients")
        rows = rows.join(common, column, "left")
        rows = rows.withColumn(column, F.when(F.col(column).isNotNull() & F.col("patients").isNull(), "other").otherwise(F.col(column))).drop("patients")
    elapsed = F.floor((F.unix_micros("timestamp") - F.unix_micros("first")) / 1000).cast("long")
    return rows.select("subject", elapsed.alias("elapsed_ms"), *VITALS, *LABELS)


def research_extract(spark: SparkSession, tables_dir: str, out_dir: str | None = None, secret: str | None = None, report=print) -> DataFrame:
    """Write the cleaned readings as an extract that names no patient, and return it.

    Give the same ``secret`` to get the same pseudonyms again; by default it is the
    environment variable RESEARCH_SECRET, or else a random one that is thrown away.
    It appears in Spark's query plans in hashed form, so keep event logs as private as
    the readings.  ``out_dir`` must not exist yet (default: a fresh folder under the
    checkpoint folder).
    """
    out = out_dir or scratch_dir(spark, "research_extract")
    secret = secret or os.environ.get("RESEARCH_SECRET") or secrets.token_hex(32)
    extract = mask(clean_readings(spark, tables_dir, report=report), secret)
    extract.write.parquet(out)
    return spark.read.schema(extract.schema).parquet(out)
