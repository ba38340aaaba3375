"""Batch alert jobs against their reference SQL, on the small and odd tables."""

import pytest

from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir
from vitalwatch.operators import reports
from vitalwatch.plans import history

JOBS = [
    "sustained_low_spo2_alerts",
    "window_stats",
    "window_mean",
    "vital_window_stats",
    "high_windows",
    "high_windows_preview",
    "previous_window",
    "entity_roster",
    "sustained_alerts",
    "sustained_alerts_adjacent",
    "sustained_bp_alerts",
    "alert_streaks",
    "alerts_per_patient",
    "alert_messages",
    "window_decisions",
    "alert_summary",
    "alert_preview",
    "rollup_alerts",
    "reading_quality_profile",
    "device_label_agreement",
    "tachycardia_episodes",
    "alert_forecast",
    "watermark_study",
]
ORDERED = {"window_mean", "entity_roster", "high_windows_preview", "alert_preview"}


def test_alert_plan_has_two_exchanges_and_no_python(spark):
    df = history.sustained_alerts(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") <= 2
    assert "Python" not in plan and "ArrowEval" not in plan


def test_segmented_previous_equals_single_pass(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from vitalwatch.operators import alerts, windows

    # Made-up readings: three keys (one null) with gaps that cross many short segments.
    base = dt.datetime(2024, 1, 15, 8, 0, 0)
    rows = []
    for i in range(400):
        for key in ("A", "B", None):
            if (i * 7 + len(key or "")) % 5 == 0:
                continue
            hr = 95 + (i * 13 + len(key or "x")) % 15
            rows.append((base + dt.timedelta(seconds=i * 37), key, hr))
    df = spark.createDataFrame(rows, "timestamp timestamp, patient_id string, heart_rate int")
    stats = windows.window_stats(df)
    single = alerts.decide(stats).select("patient_id", "window_end", "prev_avg_hr", "alert")
    split = alerts.decide_segmented(stats, segment="4 minutes").select("patient_id", "window_end", "prev_avg_hr", "alert")
    a = sorted(map(tuple, single.collect()), key=str)
    b = sorted(map(tuple, split.collect()), key=str)
    assert a == b
    assert single.where(F.col("alert")).count() > 10


def test_label_agreement_edge_cases(spark):
    import datetime as dt

    from vitalwatch.operators import reports

    # Made-up readings: one high window, one window at exactly 100, one with
    # no heart rates, unlabelled readings, a null key and a reading without a time.
    t = dt.datetime(2024, 1, 15, 8, 0, 0)
    rows = [
        (t, "A", 120, "High"),
        (t + dt.timedelta(seconds=10), "A", 110, "Normal"),
        (t + dt.timedelta(seconds=20), "A", 101, None),
        (t + dt.timedelta(minutes=2), "A", 100, "High"),
        (t + dt.timedelta(minutes=2, seconds=5), "A", 100, "Low"),
        (t, "B", None, "High"),
        (t, None, 130, "Normal"),
        (None, "A", 200, "High"),
    ]
    df = spark.createDataFrame(rows, "timestamp timestamp, patient_id string, heart_rate int, heart_rate_alert string")
    got = {
        (r["patient_id"], r["window_end"].strftime("%H:%M")): (
            r["window_high"], r["reading_count"], r["labelled"], r["label_high"], r["disagreeing"]
        )
        for r in reports.label_agreement(df).collect()
    }
    assert got == {
        ("A", "08:02"): (True, 3, 2, 1, 1),
        ("A", "08:04"): (False, 2, 2, 1, 1),
        ("B", "08:02"): (False, 1, 1, 1, 1),
        (None, "08:02"): (True, 1, 1, 0, 1),
    }


def test_forecast_ranks_and_is_calibrated(spark):
    held = history.alert_forecast(spark, data_dir("sf0.01")).where("held_out").select("risk", "alerts_soon").toPandas()
    hit, miss = held.risk[held.alerts_soon], held.risk[~held.alerts_soon]
    ranks = held.risk.rank()
    auc = (ranks[held.alerts_soon].sum() - len(hit) * (len(hit) + 1) / 2) / (len(hit) * len(miss))
    assert len(hit) >= 50 and auc > 0.75
    assert 0.5 < held.risk.mean() / held.alerts_soon.mean() < 2


def test_later_readings_do_not_change_a_forecast(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from vitalwatch.operators import alerts, forecast, windows
    from vitalwatch.sources.tables import read_table

    readings = read_table(spark, data_dir("sf0.001"), "readings", ["timestamp", "patient_id", "heart_rate"])
    now = F.lit(dt.datetime(2024, 1, 21, tzinfo=dt.timezone.utc))

    def risks(rows):
        found = forecast.alert_forecast(alerts.decide(windows.window_stats(rows)), history.LEARN_UNTIL, 100.0)
        return sorted((r[0] or "", r[1], r[2]) for r in found.where(F.col("window_end") <= now).select("patient_id", "window_end", "risk").collect())

    changed = readings.withColumn("heart_rate", F.when(F.col("timestamp") >= now, 190).otherwise(F.col("heart_rate")))
    assert risks(readings) == risks(changed) != []


def test_longer_delays_lose_no_more_readings(spark):
    rows = history.watermark_study(spark, data_dir("sf0.001")).orderBy("delay_minutes").collect()
    late = [r["late_rows"] for r in rows]
    assert late == sorted(late, reverse=True) and late[0] > late[-1]
    assert len({r["live_alerts"] - r["false_alerts"] + r["missed_alerts"] for r in rows}) == 1


def test_study_keeps_one_row_for_each_window(spark):
    import datetime as dt

    from vitalwatch.operators import delays

    # Made-up readings in one file each; the last comes 5 minutes after its window's end was reached.
    start = dt.datetime(2024, 1, 15, 8, 0)
    minutes = [0, 3, 7, 8, 1]
    rows = [(start + dt.timedelta(minutes=m), "A", 100 + m, f"f{i}", start + dt.timedelta(minutes=i)) for i, m in enumerate(minutes)]
    readings = spark.createDataFrame(rows, "timestamp timestamp, patient_id string, heart_rate int, source_file string, received_at timestamp")
    found = delays.windows_by_delay(readings, delays.file_clocks(readings), [10, 5, 0]).orderBy("window_end").collect()
    assert [(r["kept_all"], r["kept_0"], r["kept_5"], r["kept_10"]) for r in found] == [(2, 1, 1, 2), (1, 1, 1, 1), (1, 1, 1, 1), (1, 1, 1, 1)]
    assert [r["total_all"] for r in found] == [201, 103, 107, 108]
    study = {r["delay_minutes"]: (r["late_rows"], r["closed_windows"]) for r in delays.watermark_study(readings, [10, 5, 0], 100.0).collect()}
    assert study == {10: (0, 0), 5: (1, 1), 0: (1, 3)}


def test_study_and_forecast_of_empty_tables(spark):
    from vitalwatch.operators import alerts, delays, forecast, windows

    readings = spark.createDataFrame([], "timestamp timestamp, patient_id string, heart_rate int, source_file string, received_at timestamp")
    assert forecast.alert_forecast(alerts.decide(windows.window_stats(readings)), history.LEARN_UNTIL, 100.0).count() == 0
    assert [tuple(r) for r in delays.watermark_study(readings, [3], 100.0).collect()] == [(3, 0, 0, 0, 0, 0, None)]


def test_quality_profile_moves_rows_before_it_merges_them(spark):
    readings = spark.createDataFrame([("f", "a", 60)] * 3, "source_file string, patient_id string, heart_rate int")
    extra = {"timestamp": "timestamp", "received_at": "timestamp", "temperature": "double"}
    readings = readings.selectExpr("*", *[f"cast(null AS {kind}) AS {name}" for name, kind in extra.items()])
    profile = reports.quality_profile(readings, ["timestamp", "patient_id", "heart_rate", "temperature"])
    before_exchange = profile._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]
    assert "Aggregate" not in before_exchange
    assert [(r["rows"], r["repeated_rows"], r["null_timestamps"], r["lead_off_readings"]) for r in profile.collect()] == [(3, 2, 3, 0)]
