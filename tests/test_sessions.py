"""Monitored stretches, live against historical alerts, and alerts kept current day by day."""

import datetime as dt
import os
from vitalwatch.streaming import daily

START = dt.datetime(2024, 1, 15, 8, 0)


def at(minutes):
    return START + dt.timedelta(minutes=minutes)


def deliver(folder, name, readings):
    """A feed file made up for the test."""
    os.makedirs(os.path.dirname(os.path.join(folder, name)), exist_ok=True)
    lines = ["timestamp,patient_id,heart_rate", *(f"{t},{p},{h}" for t, p, h in readings)]
    with open(os.path.join(folder, name), "w") as file:
        file.write("\n".join(lines) + "\n")


def test_each_days_files_change_the_alerts(spark, scratch):
    feed, state, reports = os.path.join(scratch, "feed"), os.path.join(scratch, "state"), []

    def run(day):
        changed = daily.refresh_alerts(spark, feed, state, dt.date(2024, 1, day), report=reports.append)
        return {tuple(r)[2:] for r in changed.collect()}

    deliver(feed, "gw00/a.csv", [(at(0), "A", 110), (at(2), "A", 120), (at(4), "A", 130)])
    assert run(15) == {(at(4), "added", 120.0, 110.0), (at(6), "added", 130.0, 120.0)}
    assert run(15) == set()
    deliver(feed, "gw01/b.csv", [(at(0), "A", 10), (at(2), "A", 121)])
    assert run(16) == {(at(4), "withdrawn", 120.0, 110.0), (at(6), "revised", 130.0, 120.5)}
    assert reports[-1] == "2024-01-16: 0 added, 1 revised, 1 withdrawn"
    assert [tuple(r)[1:] for r in daily.read_current_alerts(spark, state).collect()] == [(at(6), 130.0, 120.5)]
    assert daily.read_changes(spark, state).count() == 4


def test_only_patients_with_news_are_decided_again(spark, scratch):
    """Stored rows of the other patients are left alone; ids may be null, and a cut-off run is made good."""
    feed, state = os.path.join(scratch, "feed"), os.path.join(scratch, "state")

    def run(day):
        return {tuple(r)[1:4] for r in daily.refresh_alerts(spark, feed, state, dt.date(2024, 1, day), report=lambda _: None).collect()}

    deliver(feed, "a.csv", [(at(0), p, 110) for p in ("A", "B", "")] + [(at(2), p, 120) for p in ("A", "B", "")])
    assert run(15) == {("A", at(4), "added"), ("B", at(4), "added"), (None, at(4), "added")}
    # Sums of B that would withdraw its alert, if they were read.
    part = spark.read.parquet(os.path.join(state, "windows")).where("patient_id = 'B'").first()["part"]
    hidden = spark.createDataFrame([("B", at(4), 0, 50)], "patient_id string, window_end timestamp, total long, measured long")
    hidden.write.mode("append").parquet(os.path.join(state, "windows", "batch_id=0", f"part={part}"))
    deliver(feed, "b.csv", [(at(2), "A", 10), (at(4), "", 130)])
    daily._load(spark, feed, state, 10)  # a run that got no further
    assert run(16) == {("A", at(4), "withdrawn"), (None, at(6), "added")}
    assert {(r["patient_id"], r["window_end"]) for r in daily.read_current_alerts(spark, state).collect()} == {("B", at(4)), (None, at(4)), (None, at(6))}
