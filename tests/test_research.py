"""The research extract, against its rules in plain Python on invented readings."""

import datetime as dt
import hashlib
import hmac
from vitalwatch.plans import research

SCHEMA = (
    "timestamp timestamp, patient_id string, heart_rate int, spo2 int, temperature double, bp_systolic int, bp_diastolic int, "
    "fall_detection string, predicted_disease string, heart_rate_alert string, source_file string"
)


def test_masking(spark):
    start = dt.datetime(2024, 1, 15, 8)
    rows = [(start + dt.timedelta(microseconds=1999 * i), f"P{i % 6}", 60 + i, 97, None, 120, 80, [" No", "yes "][i == 3], f"note {i}" if i % 4 else "Flu", None, "f") for i in range(24)]
    found = sorted(map(tuple, research.mask(spark.createDataFrame(rows, SCHEMA), "made-up secret").collect()))
    key = hashlib.sha256(b"made-up secret").digest()
    flu = {r[1] for r in rows if r[8] == "Flu"}
    expected = []
    for r in rows:
        first = min(x[0] for x in rows if x[1] == r[1])
        disease = "flu" if r[8] == "Flu" and len(flu) >= 5 else "other"
        expected.append((hmac.new(key, r[1].encode(), "sha256").hexdigest(), (r[0] - first) // dt.timedelta(milliseconds=1), *r[2:7], "no" if r[7] == " No" else "other", disease, None))
    assert found == sorted(expected)


def test_few_labels_are_brought_to_the_readings(spark):
    fields = [f"cast(null AS {kind}) AS {name}" for name, kind in (column.split() for column in SCHEMA.split(", "))][2:7]
    labels = [f"concat('label ', id % 3) AS {name}" for name in research.LABELS]
    readings = spark.range(50_000).selectExpr("timestamp_seconds(id) AS timestamp", "concat('P', id % 5000) AS patient_id", *fields, *labels)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        plan = research.mask(readings, "made-up secret")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("BroadcastHashJoin") == len(research.LABELS)
