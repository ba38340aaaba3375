"""Historical (batch) alert jobs over the ``readings`` table.

Every job here is one Spark plan: a narrow Parquet scan, a partially
aggregated window aggregate hashed on (patient, window), and at most one
further exchange hashed on the patient for the previous-window lookup.
There is no Python in the plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.operators import alerts, delays, episodes, forecast, reports, windows
from vitalwatch.schemas import HEART_RATE_RULE, SYSTOLIC_RULE
from vitalwatch.sources.tables import read_table

KEY_END = ["patient_id", "window_end"]
#: Forecasts learn from readings before this time.
LEARN_UNTIL = dt.datetime(2024, 1, 20, 8, tzinfo=dt.timezone.utc)
#: Watermark delays to weigh, in minutes.
DELAYS = [0, 1, 3, 10, 30, 60]


def _readings(spark: SparkSession, tables_dir: str, value: str = "heart_rate") -> DataFrame:
    return read_table(spark, tables_dir, "readings", ["timestamp", "patient_id", value])


def raw_decisions(spark: SparkSession, tables_dir: str, max_gap_seconds: int | None = None) -> DataFrame:
    """Every window with its unrounded mean, previous mean, alert flag and streak."""
    stats = windows.window_stats(_readings(spark, tables_dir))
    return alerts.decide(stats, threshold=HEART_RATE_RULE.threshold, max_gap_seconds=max_gap_seconds)


# --- window summaries ------------------------------------------------------


def window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, count, minimum and maximum heart rate per patient and 2-minute window."""
    return windows.window_stats(_readings(spark, tables_dir))


def window_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rounded mean heart rate and reading count per window, ordered by patient and end."""
    means = windows.window_mean(_readings(spark, tables_dir))
    return means.orderBy(F.col("patient_id").asc_nulls_first(), "window_end")


def vital_window_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and mean of every vital sign per patient and window."""
    df = read_table(spark, tables_dir, "readings", ["timestamp", "patient_id", *windows.VITALS])
    return windows.vital_window_stats(df)


def high_windows(spark: SparkSession, tables_dir: str, threshold: float = 100.0) -> DataFrame:
    """Windows whose rounded mean is strictly above the threshold."""
    means = windows.window_mean(_readings(spark, tables_dir))
    return means.where(F.col("avg_heart_rate") > F.lit(threshold))


def high_windows_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first ten high windows by patient and window end."""
    return reports.preview(high_windows(spark, tables_dir), 10, KEY_END)


def previous_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every window with the mean and end of the patient's previous window and the gap."""
    stats = windows.window_stats(_readings(spark, tables_dir))
    return alerts.with_previous(stats).select(
        "patient_id", "window_end", "avg_heart_rate", "prev_avg_hr", "prev_window_end", "gap_seconds"
    )


def entity_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct patient ids, sorted by code point, null first."""
    return reports.roster(read_table(spark, tables_dir, "readings", ["patient_id"]))


# --- alerts on raw means ---------------------------------------------------


def sustained_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows whose raw mean and previous raw mean both exceed 100 bpm."""
    return raw_decisions(spark, tables_dir).where("alert").select(
        "patient_id", "window_end", "avg_heart_rate", "prev_avg_hr"
    )


def sustained_alerts_adjacent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As sustained_alerts, but only when the previous window ends 2 minutes earlier."""
    return raw_decisions(spark, tables_dir, max_gap_seconds=120).where("alert").select(
        "patient_id", "window_end", "avg_heart_rate", "prev_avg_hr"
    )


def sustained_bp_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same rule on systolic pressure: two successive window means above 140 mmHg."""
    rule = SYSTOLIC_RULE
    stats = windows.window_stats(_readings(spark, tables_dir, rule.value), value=rule.value, mean_name="avg_value")
    decided = alerts.decide(stats, value="avg_value", threshold=rule.threshold, prev_value="prev_avg_value")
    return decided.where("alert").select("patient_id", "window_end", "avg_value", "prev_avg_value")


def sustained_low_spo2_alerts(spark: SparkSession, tables_dir: str, floor: float = 90.0) -> DataFrame:
    """Desaturation: two successive window means of oxygen saturation below ``floor`` percent."""
    readings = read_table(spark, tables_dir, "oximeter_readings", ["timestamp", "patient_id", "spo2"])
    # Below a floor is above it once both change sign.
    below = windows.window_stats(readings.withColumn("spo2", -F.col("spo2")), value="spo2", mean_name="below")
    decided = alerts.decide(below, value="below", threshold=-floor, prev_value="prev_below")
    return decided.where("alert").select(
        "patient_id", "window_end", (-F.col("below")).alias("avg_spo2"), (-F.col("prev_below")).alias("prev_avg_spo2")
    )


def alert_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every window with its alert flag and the running alert count of its high run."""
    return raw_decisions(spark, tables_dir).select(
        "patient_id", "window_end", "avg_heart_rate", "alert", "alert_count"
    )


def alert_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts rendered as the monitor prints them."""
    return alerts.render(raw_decisions(spark, tables_dir).where("alert"))


def window_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full rendered decision table: one row per window, alerting or not."""
    return alerts.render(raw_decisions(spark, tables_dir), keep=["alert_count"])


def alerts_per_patient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient: alert count, first and last alert end, longest streak."""
    return reports.alerts_per_key(raw_decisions(spark, tables_dir))


# --- alerts on rounded means (the historical report) -----------------------


def batch_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Windows whose rounded mean and previous rounded mean both exceed 100."""
    return rounded_alerts_of(_readings(spark, tables_dir))


def alert_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: readings loaded, windows formed, alerts and distinct alerted patients."""
    return summary_of(_readings(spark, tables_dir))


def summary_of(readings: DataFrame) -> DataFrame:
    """Totals of a historical alert run over any readings DataFrame."""
    totals = windows.window_totals(readings)
    decided = alerts.decide(totals, threshold=HEART_RATE_RULE.threshold, prev_value="prev_avg")
    return reports.alert_totals(decided)


def rounded_alerts_of(readings: DataFrame) -> DataFrame:
    """Windows whose rounded mean and previous rounded mean both exceed 100."""
    means = windows.window_mean(readings)
    decided = alerts.decide(means, threshold=HEART_RATE_RULE.threshold, prev_value="prev_avg")
    return decided.where("alert").select("patient_id", "window_end", "avg_heart_rate", "prev_avg")


def report_run(readings: DataFrame, report=print) -> DataFrame:
    """Report totals and the first high windows and alerts; return the alerts.

    The readings are scanned and aggregated once into the window table
    (plus one group per key for rows without a time), which is made stable
    in the checkpoint folder; the totals, both previews and the returned
    alerts are all computed from that much smaller table.
    """
    from vitalwatch.operators.ordinal import stable

    totals = stable(windows.window_totals(readings))
    decided = alerts.decide(totals, threshold=HEART_RATE_RULE.threshold, prev_value="prev_avg")
    row = reports.alert_totals(decided).first()
    report(
        f"readings loaded: {row['readings']}, windows: {row['windows']}, "
        f"alerts: {row['alerts']}, distinct patients alerted: {row['alerted_patients']}"
    )
    real = totals.where(F.col("window_end").isNotNull())
    report("first high windows (rounded mean > 100):")
    for r in reports.preview(real.where(F.col("avg_heart_rate") > 100), 10, KEY_END).collect():
        report(f"  {r['patient_id']} {r['window_end']} {r['avg_heart_rate']} n={r['reading_count']}")
    alerts_df = decided.where("alert").select("patient_id", "window_end", "avg_heart_rate", "prev_avg")
    report("first sustained alerts:")
    for r in reports.preview(alerts_df, 20, KEY_END).collect():
        report(f"  {r['patient_id']} {r['window_end']} {r['avg_heart_rate']} prev={r['prev_avg']}")
    return alerts_df


def alert_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first twenty historical alerts by patient and window end."""
    return reports.preview(batch_alerts(spark, tables_dir), 20, KEY_END)


def batch_sustained_alerts(spark: SparkSession, tables_dir: str, report=print) -> DataFrame:
    """The historical alert run: report totals and previews, return the alerts.

    The readings are aggregated once into a stable window table; the
    report's three small actions (one totals row and two top-k lists) and
    the returned alerts all read that table.
    """
    return report_run(_readings(spark, tables_dir), report)


def rollup_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts from stored closed windows, taken per patient in write order.

    Rows are ordered by ``batch_id`` then ``window_end``; a repeated high
    row right after its first copy alerts again.
    """
    rollups = read_table(
        spark, tables_dir, "window_rollups", ["patient_id", "window_end", "avg_heart_rate", "batch_id"]
    )
    decided = alerts.decide(rollups, order_by=["batch_id", "window_end"], threshold=HEART_RATE_RULE.threshold)
    return decided.where("alert").select("patient_id", "window_end", "avg_heart_rate", "prev_avg_hr", "batch_id")


def reading_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: null times and ids, lead-off and error codes,
    Fahrenheit temperatures, reset clocks and repeated rows."""
    from vitalwatch.schemas import READING_COLUMNS

    readings = read_table(spark, tables_dir, "readings", [*READING_COLUMNS, "source_file", "received_at"])
    return reports.quality_profile(readings, READING_COLUMNS)


def device_label_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per patient window: the window's high verdict against the device's own
    per-reading heart-rate labels, with the number of labels that disagree."""
    readings = read_table(spark, tables_dir, "readings", ["timestamp", "patient_id", "heart_rate", "heart_rate_alert"])
    return reports.label_agreement(readings, threshold=HEART_RATE_RULE.threshold)


def tachycardia_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sustained high heart rate as one row: when, how high, and oxygen, falls and disease meanwhile."""
    columns = ["timestamp", "patient_id", "heart_rate", "spo2", "fall_detection", "predicted_disease"]
    return episodes.tachycardia_episodes(read_table(spark, tables_dir, "readings", columns), HEART_RATE_RULE.threshold)


def alert_forecast(spark: SparkSession, tables_dir: str, learn_until: dt.datetime = LEARN_UNTIL) -> DataFrame:
    """Each window that is not high, with the learned chance of an alert within 10 minutes."""
    return forecast.alert_forecast(raw_decisions(spark, tables_dir), learn_until, HEART_RATE_RULE.threshold)


def watermark_study(spark: SparkSession, tables_dir: str, minutes: list[int] | None = None) -> DataFrame:
    """What each watermark delay would have lost, and how long its alerts would have waited."""
    columns = ["timestamp", "patient_id", "heart_rate", "source_file", "received_at"]
    return delays.watermark_study(read_table(spark, tables_dir, "readings", columns), minutes or DELAYS, HEART_RATE_RULE.threshold)
