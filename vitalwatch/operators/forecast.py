"""How likely a patient who is not high yet is to raise an alert soon.

The chance is learned from the past: how often windows with a similar mean, after a
window with a similar mean, were followed by an alert.  Means are put in bands, so
what is learned is one small table, whatever the number of readings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Width of a band in beats per minute, and the number of bands; the last takes all higher means.
BAND_WIDTH = 3
BANDS = 50
#: A pair of bands counts as much as its wider group once it has this many windows.
PRIOR_WINDOWS = 20


def band(mean: Column | str) -> Column:
    """The band of a mean, from 1; 0 without a mean."""
    mean = F.col(mean) if isinstance(mean, str) else mean
    return F.coalesce(F.least(F.greatest(F.floor(mean / BAND_WIDTH), F.lit(0)), F.lit(BANDS - 1)) + 1, F.lit(0)).cast("int")


def with_alerts_soon(decisions: DataFrame, horizon: dt.timedelta) -> DataFrame:
    """Add ``alerts_soon``: whether the patient alerts at a later window, at most ``horizon`` later."""
    reach = horizon // dt.timedelta(microseconds=1)
    later = Window.partitionBy("patient_id").orderBy(F.unix_micros("window_end")).rangeBetween(1, reach)
    return decisions.withColumn("alerts_soon", F.coalesce(F.max("alert").over(later), F.lit(False)))


def learned_risks(past: DataFrame) -> DataFrame:
    """The chance of ``alerts_soon`` for every pair of bands: now, before, risk.

    Pairs with few windows lean on all windows of the present band, and those on all
    windows, so a pair never seen has a chance too.
    """
    size = BANDS + 1
    seen = past.groupBy("now", "before").agg(F.count(F.lit(1)).alias("n"), F.count_if("alerts_soon").alias("hits"))
    pairs = past.sparkSession.range(size * size).select(
        F.expr(f"int(id div {size})").alias("now"), (F.col("id") % size).cast("int").alias("before")
    )
    counted = pairs.join(seen, ["now", "before"], "left").na.fill(0, ["n", "hits"])

    def total(name: str, *keys: str) -> Column:
        return F.sum(name).over(Window.partitionBy(*keys))

    overall = (total("hits") + 1) / (total("n") + 2)
    of_band = (total("hits", "now") + PRIOR_WINDOWS * overall) / (total("n", "now") + PRIOR_WINDOWS)
    return counted.select("now", "before", ((F.col("hits") + PRIOR_WINDOWS * of_band) / (F.col("n") + PRIOR_WINDOWS)).alias("risk"))


def alert_forecast(decisions: DataFrame, learn_until: dt.datetime, threshold: float, horizon: dt.timedelta = dt.timedelta(minutes=10)) -> DataFrame:
    """For each window that is not high: the learned chance of an alert soon, and whether one came.

    ``decisions`` are those of ``alerts.decide``.  Only windows whose whole horizon ends by
    ``learn_until`` are learned from, so nothing later has a part in the chances.
    """
    judged = with_alerts_soon(decisions, horizon).where(F.coalesce(F.col("avg_heart_rate") <= threshold, F.lit(True)))
    judged = judged.withColumns({"now": band("avg_heart_rate"), "before": band("prev_avg_hr")})
    risks = learned_risks(judged.where(F.col("window_end") <= F.lit(learn_until - horizon)))
    # One row for each pair of bands, about 2,600.
    return judged.join(F.broadcast(risks), ["now", "before"]).select(
        "patient_id", "window_end", (F.col("window_end") > F.lit(learn_until)).alias("held_out"), "risk", "alerts_soon"
    )
