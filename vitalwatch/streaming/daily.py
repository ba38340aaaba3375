"""Historical alerts kept current from a folder where CSV files keep arriving.

A run loads the files that no earlier run has loaded (a file stream with a
checkpoint, stopped when it has caught up) and stores their sums per patient and
window.  Readings are never read twice.  Only patients with new readings are decided
again: their sums are merged, and the alerts that differ from before are stored.
Current alerts are the newest of these rows for each patient and window.

Under ``state_dir``: ``windows/`` (sums of each load), ``source/`` (which files are
loaded), ``changes/`` (what each run changed) and ``runs/``, the list of finished runs.  Sums and changes are kept in parts by patient, so that a run reads only parts with
news.  A run that fails before it is listed is made good by the next.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from vitalwatch.functions.rounding import mean_half_up
from vitalwatch.operators import alerts
from vitalwatch.operators.windows import window_end
from vitalwatch.schemas import HEART_RATE_RULE
from vitalwatch.streaming.monitor import trigger_of, wait_for
from vitalwatch.streaming.sinks import is_missing_path
from vitalwatch.streaming.sources import watch_feed_csv
from vitalwatch.streaming.versions import newest_rows

#: Parts that patients are dealt over; it must stay the same for a state folder.
PARTS = 16

_KEY = ["patient_id", "window_end"]
_SUMS = "patient_id string, window_end timestamp, total long, measured long, batch_id long, part int"
_CHANGES = "run_date date, patient_id string, window_end timestamp, change string, avg_heart_rate double, prev_avg double"
_STORED_CHANGES = f"{_CHANGES}, run int, attempt string, part int"
_RUNS = "number int, attempt string, last_load long"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stored rows; none before the first are written."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], schema)


def _runs(spark: SparkSession, state_dir: str) -> list:
    """Finished runs, oldest first."""
    return _read(spark, os.path.join(state_dir, "runs"), _RUNS).orderBy("number").collect()


def _store(rows: DataFrame, path: str) -> None:
    """Write rows in parts by patient, in place of what an attempt that was cut short left there."""
    parts = rows.withColumn("part", F.pmod(F.xxhash64("patient_id"), F.lit(PARTS)).cast("int"))
    parts.repartition("part").write.mode("overwrite").partitionBy("part").parquet(path)


def _load(spark: SparkSession, feed_dir: str, state_dir: str, files_per_batch: int) -> DataFrame:
    """Sums per patient and window of each load, after loading the files that have arrived."""

    def add(batch: DataFrame, batch_id: int) -> None:
        timed = batch.where(F.col("timestamp").isNotNull())
        sums = timed.groupBy("patient_id", window_end("timestamp").alias("window_end")).agg(
            F.sum("heart_rate").alias("total"), F.count("heart_rate").alias("measured")
        )
        _store(sums, os.path.join(state_dir, "windows", f"batch_id={batch_id}"))

    files = watch_feed_csv(spark, feed_dir, files_per_batch)
    writer = files.writeStream.foreachBatch(add).option("checkpointLocation", os.path.join(state_dir, "source"))
    wait_for([trigger_of(True, None)(writer.queryName("new_files")).start()])
    return _read(spark, os.path.join(state_dir, "windows"), _SUMS)


def alert_changes(before: DataFrame, now: DataFrame) -> DataFrame:
    """Alerts added, revised or withdrawn between two states of the alert table."""
    means = F.struct("avg_heart_rate", "prev_avg")
    sides = before.select(*_KEY, means.alias("old")).unionByName(now.select(*_KEY, means.alias("new")), allowMissingColumns=True)
    both = sides.groupBy(*_KEY).agg(F.max("old").alias("old"), F.max("new").alias("new"))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "withdrawn").when(F.col("old") != F.col("new"), "revised")
    return both.select(*_KEY, change.alias("change"), F.coalesce("new", "old").alias("means")).where("change IS NOT NULL").select(*_KEY, "change", "means.*")


def refresh_alerts(
    spark: SparkSession, feed_dir: str, state_dir: str, run_date: dt.date, files_per_batch: int = 10_000, report=print
) -> DataFrame:
    """Load what has arrived in ``feed_dir`` (subfolders included) and return the changed alerts.

    Running again without new files changes nothing.
    """
    sums, runs = _load(spark, feed_dir, state_dir, files_per_batch), _runs(spark, state_dir)
    new = sums.where(F.col("batch_id") > (runs[-1]["last_load"] if runs else -1))
    # One row for each part, of which there are few.
    news = new.groupBy("part").agg(F.max("batch_id").alias("last")).collect()
    patients = new.select(F.col("patient_id").alias("seen")).distinct()

    def with_news(rows: DataFrame) -> DataFrame:
        parts = rows.where(F.col("part").isin([r["part"] for r in news]))
        return parts.join(patients, F.col("patient_id").eqNullSafe(F.col("seen")), "left_semi")

    means = with_news(sums).groupBy(*_KEY).agg(mean_half_up(F.sum("total"), F.sum("measured")).alias("avg_heart_rate"))
    now = alerts.decide(means, threshold=HEART_RATE_RULE.threshold, prev_value="prev_avg").where("alert")
    before = _standing(with_news(_changes(spark, state_dir, runs)))
    changed = alert_changes(before, now).select(F.lit(run_date).alias("run_date"), "*", F.lit(len(runs)).alias("run"))
    attempt = f"{len(runs)}-{uuid.uuid4().hex}"
    _store(changed, os.path.join(state_dir, "changes", f"attempt={attempt}"))
    last_load = max([r["last"] for r in news] + [r["last_load"] for r in runs[-1:]], default=-1)
    finished = spark.createDataFrame([(len(runs), attempt, last_load)], _RUNS)
    finished.coalesce(1).write.mode("append").parquet(os.path.join(state_dir, "runs"))

    made = _changes(spark, state_dir, finished.collect()).drop("run", "attempt", "part")
    counts = {r["change"]: r["count"] for r in made.groupBy("change").count().collect()}
    report(f"{run_date}: " + ", ".join(f"{counts.get(c, 0)} {c}" for c in ("added", "revised", "withdrawn")))
    return made


def _changes(spark: SparkSession, state_dir: str, runs: list) -> DataFrame:
    """What these runs changed; attempts that were cut short are left out."""
    stored = _read(spark, os.path.join(state_dir, "changes"), _STORED_CHANGES)
    return stored.where(F.col("attempt").isin([r["attempt"] for r in runs]))


def _standing(changes: DataFrame) -> DataFrame:
    """The alerts that stand after all these changes."""
    newest = newest_rows(changes.drop("attempt", "part").withColumnRenamed("run", "batch_id"), _KEY)
    return newest.where("change != 'withdrawn'").select(*_KEY, "avg_heart_rate", "prev_avg")


def read_changes(spark: SparkSession, state_dir: str) -> DataFrame:
    """The changes of all finished runs."""
    return _changes(spark, state_dir, _runs(spark, state_dir)).drop("run", "attempt", "part")


def read_current_alerts(spark: SparkSession, state_dir: str) -> DataFrame:
    """The alerts as the last finished run left them."""
    return _standing(_changes(spark, state_dir, _runs(spark, state_dir)))
