"""Merging repeated readings."""

from pyspark.sql import functions as F

from vitalwatch.operators.cleaning import one_of_each
from vitalwatch.schemas import READING_SCHEMA


def test_readings_are_moved_before_they_are_merged(spark):
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in READING_SCHEMA]
    arrived = F.timestamp_seconds("id").alias("received_at")
    merged = one_of_each(spark.range(3).select(*columns, F.concat(F.lit("f"), "id").alias("source_file"), arrived))
    before_exchange = merged._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]
    assert "Aggregate" not in before_exchange
    assert [(r["source_file"], r["copies"]) for r in merged.collect()] == [("f0", 3)]
