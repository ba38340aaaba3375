"""Streaming windows and the stateful detector on hand-built inputs."""

import os
import time

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.streamfiles import at, edge_rows, write_files
from vitalwatch.operators import alerts, windows
from vitalwatch.streaming import  monitor, sinks, sources
from vitalwatch.streaming import windows as swindows

NOW = monitor.trigger_of(True, None)


def _batch_decisions(spark):
    rows = [(at(s), k, hr) for k, s, hr in edge_rows()]
    df = spark.createDataFrame(rows, "timestamp timestamp, patient_id string, heart_rate int")
    return alerts.decide(windows.window_stats(df))


def _t(hh_mm):
    h, m = hh_mm.split(":")
    return at((int(h) - 8) * 3600 + int(m) * 60).replace(tzinfo=None)


def test_edge_cases_in_batch(spark):
    got = {(r["patient_id"], r["window_end"]): r for r in _batch_decisions(spark).collect()}
    fired = sorted((k, str(e.time())[:5], r["alert_count"]) for (k, e), r in got.items() if r["alert"])
    assert fired == [
        ("GAP", "08:22", 1),
        ("NEAR", "08:04", 1),
        ("RUN", "08:04", 1),
        ("RUN", "08:06", 2),
        ("RUN", "08:12", 1),
        ("TIE", "08:04", 1),
    ]
    assert got[("NULLS", _t("08:04"))]["reading_count"] == 1
    assert got[("NULLS", _t("08:04"))]["avg_heart_rate"] is None


def test_edge_cases_rounding_and_message(spark):
    rows = [(at(s), k, hr) for k, s, hr in edge_rows()]
    df = spark.createDataFrame(rows, "timestamp timestamp, patient_id string, heart_rate int")
    rounded = alerts.decide(windows.window_mean(df), prev_value="prev_avg").where("alert")
    keys = sorted((r["patient_id"], r["avg_heart_rate"]) for r in rounded.collect())
    assert ("NEAR", 100.0) not in keys
    assert ("TIE", 100.13) in keys
    shown = alerts.render(_batch_decisions(spark).where("patient_id = 'TIE' AND alert")).first()
    assert shown["avg_heart_rate"] == 100.12 and shown["prev_avg_hr"] == 100.25
    assert shown["alert_message"] == (
        "CLINICAL ALERT - patient TIE avg HR 100.1 bpm (prev window was 100.2) - "
        "sustained over 2 windows, window ending 2024-01-15 08:04:00"
    )


def test_adjacent_and_idle_rules_in_batch(spark):
    rows = [(at(s), k, hr) for k, s, hr in edge_rows()]
    df = spark.createDataFrame(rows, "timestamp timestamp, patient_id string, heart_rate int")
    stats = windows.window_stats(df)
    adjacent = {r["patient_id"] for r in alerts.decide(stats, max_gap_seconds=120).where("alert").collect()}
    idle = {r["patient_id"] for r in alerts.decide(stats, max_gap_seconds=600).where("alert").collect()}
    assert "GAP" not in adjacent and "GAP" not in idle and "RUN" in adjacent and "RUN" in idle


def _split(rows, parts):
    ordered = sorted(rows, key=lambda r: r[1])
    size = -(-len(ordered) // parts)
    return [ordered[i : i + size] for i in range(0, len(ordered), size)]


def test_stream_decisions_equal_batch_on_closed_windows(spark, scratch):
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    folder = os.path.join(scratch, "in")
    write_files(folder, _split(edge_rows(), 4))
    stream = sources.watch_readings(spark, folder, 1)
    decided = monitor.alert_decisions(stream)
    q = (
        decided.writeStream.foreachBatch(sinks.batch_files(os.path.join(scratch, "out"), fmt="parquet"))
        .option("checkpointLocation", os.path.join(scratch, "ckpt"))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination(300)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    got = {(r["patient_id"], r["window_end"]): (r["alert"], r["alert_count"])
           for r in spark.read.parquet(os.path.join(scratch, "out")).collect()}
    batch = {(r["patient_id"], r["window_end"]): (r["alert"], r["alert_count"])
             for r in _batch_decisions(spark).collect()}
    last = max(s for _, s, _ in edge_rows())
    closing = at(last).replace(tzinfo=None)
    closed = {k: v for k, v in batch.items() if (closing - k[1]).total_seconds() >= 180}
    assert got == closed
    assert ("CLOCK", _t("09:02")) not in got


def test_many_folders_are_listed_by_few_tasks(spark, scratch):
    folder = os.path.join(scratch, "in")
    for n in range(200):
        os.makedirs(os.path.join(folder, f"gateway-{n}"))
    sc = spark.sparkContext
    sc.setJobGroup("listing", "folders of a stream")
    try:
        sources.watch_readings(spark, folder)
        tracker = sc.statusTracker()
        stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
        tasks = [tracker.getStageInfo(s).numTasks for s in stages]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert tasks and max(tasks) <= 4 * sc.defaultParallelism


def test_alert_files_are_idempotent_and_skip_empty_batches(spark, scratch):
    out = os.path.join(scratch, "alerts")
    write = sinks.batch_files(out)
    batch = spark.createDataFrame(
        [("P1", "2024-01-15 08:04:00", 110.0, 120.0, True, "x")],
        "patient_id string, window_end string, avg_heart_rate double, prev_avg_hr double, alert boolean, alert_message string",
    )
    write(batch, 3)
    write(batch, 3)
    write(batch.where("false"), 4)
    assert sinks.read_batch_files(spark, out).count() == 1
    assert sorted(os.listdir(out)) == ["batch_id=3"]


def test_monitor_restart_resumes_without_loss_or_repeats(spark, scratch):
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    folder = os.path.join(scratch, "in")
    parts = _split(edge_rows(), 6)
    write_files(folder, parts[:3])
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    monitor.start_monitor(spark, folder, out, ckpt, available_now=True, console=False).wait(300)
    first = monitor.read_alerts(spark, out).count()
    write_files(folder, parts[3:], start_index=3)
    monitor.start_monitor(spark, folder, out, ckpt, available_now=True, console=False).wait(300)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    rows = [(r["patient_id"], r["window_end"]) for r in monitor.read_alerts(spark, out).collect()]
    assert len(rows) == len(set(rows))
    assert ("RUN", "2024-01-15 08:04:00") in rows and first <= len(rows)
    assert {k for k, _ in rows} == {"RUN", "GAP", "NEAR", "TIE"}


def _alerts_one_by_one(means, threshold=100.0, gap=None, ends=None):
    prev_mean, prev_end, count, out = None, None, 0, []
    for i, m in enumerate(means):
        e = ends[i]
        linked = prev_end is not None and (gap is None or e - prev_end <= gap)
        alert = linked and m == m and m > threshold and prev_mean is not None and prev_mean == prev_mean and prev_mean > threshold
        count = count + 1 if alert else 0
        out.append((alert, count))
        prev_mean, prev_end = m, e
    return out


def test_idle_patients_leave_the_state_store(spark, scratch):
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    folder = os.path.join(scratch, "in")
    write_files(folder, _split(edge_rows(), 3))
    decided = monitor.alert_decisions(sources.watch_readings(spark, folder, 1), idle_timeout_ms=600_000)
    ckpt = os.path.join(scratch, "ckpt")
    q = (
        decided.where("alert").writeStream.foreachBatch(sinks.batch_files(os.path.join(scratch, "out"), fmt="parquet"))
        .option("checkpointLocation", ckpt)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination(300)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    fired = {r["patient_id"] for r in spark.read.parquet(os.path.join(scratch, "out")).collect()}
    assert "GAP" not in fired and "RUN" in fired
    ops = spark.read.format("state-metadata").load(ckpt).collect()
    operator = next(r["operatorId"] for r in ops if "transformWithState" in r["operatorName"])
    state = spark.read.format("statestore").option("operatorId", operator).option("stateVarName", "last").load(ckpt)
    # The final watermark (08:57) passes every key's last window end plus ten minutes.
    assert state.count() == 0


def test_monitor_prints_untruncated_alerts(spark, scratch, capfd):
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    folder = os.path.join(scratch, "in")
    write_files(folder, _split(edge_rows(), 2))
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    monitor.start_monitor(spark, folder, out, ckpt, available_now=True, console=True).wait(300)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    printed = capfd.readouterr().out
    assert (
        "CLINICAL ALERT - patient TIE avg HR 100.1 bpm (prev window was 100.2) - "
        "sustained over 2 windows, window ending 2024-01-15 08:04:00"
    ) in printed
    assert len(monitor.read_alerts(spark, out).collect()) == 6


@pytest.mark.parametrize("layout", ["gw{}/f{}.parquet", "source_file=gw{}%2Ff{}.parquet/part-0.parquet"])
def test_files_in_subfolders_are_read_once_with_their_names(spark, scratch, layout):
    flat = os.path.join(scratch, "flat")
    write_files(flat, _split(edge_rows(), 4))
    folder = os.path.join(scratch, "in")
    for i, name in enumerate(sorted(f for f in os.listdir(flat) if f.endswith(".parquet"))):
        target = os.path.join(folder, layout.format(i % 2, i))
        os.makedirs(os.path.dirname(target), exist_ok=True)
        table = pq.read_table(os.path.join(flat, name))
        pq.write_table(table.drop_columns(["source_file"]), target)
    stream = sources.watch_readings(spark, folder).select("source_file")
    writer = stream.writeStream.foreachBatch(sinks.batch_files(os.path.join(scratch, "out"), fmt="parquet"))
    monitor.wait_for([NOW(writer.option("checkpointLocation", os.path.join(scratch, "ckpt"))).start()], 120)
    found = spark.read.parquet(os.path.join(scratch, "out"))
    assert {r[0] for r in found.select("source_file").distinct().collect()} == {f"gw{i % 2}/f{i}.parquet" for i in range(4)}
    assert found.count() == len(edge_rows())


def test_waiting_for_a_stalled_query_raises(spark, scratch):
    write_files(os.path.join(scratch, "in"), _split(edge_rows(), 2))
    stream = sources.watch_readings(spark, os.path.join(scratch, "in"))
    writer = stream.writeStream.foreachBatch(lambda batch, n: time.sleep(30)).option("checkpointLocation", os.path.join(scratch, "ckpt"))
    with pytest.raises(TimeoutError):
        monitor.wait_for([NOW(writer).start()], 2)


def test_console_says_when_a_batch_has_more_rows_than_shown(spark, scratch, capfd):
    sinks.batch_files(scratch, console_rows=20)(spark.range(25), 7)
    assert f"25 rows in this batch, 20 shown; all of them are in {scratch}/batch_id=7" in capfd.readouterr().out


def _settled(query, batches):
    """Wait until the query has nothing left to do after at least that many micro-batches."""
    for _ in range(1200):
        if query.exception():
            raise query.exception()
        progress = query.lastProgress
        if progress and progress["batchId"] + 1 >= batches and not query.status["isTriggerActive"] and not query.status["isDataAvailable"]:
            return
        time.sleep(0.1)
    raise TimeoutError


def test_monitor_writes_each_closed_window_once_from_one_aggregation(spark, scratch):
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    folder, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    write_files(folder, _split(edge_rows(), 4))
    running = monitor.start_monitor(spark, folder, out, os.path.join(scratch, "ckpt"), console=False, available_now=True)
    assert len(running.queries) == 1
    running.wait(300)
    closed = swindows.windowed(sources.watch_readings(spark, folder, 1))
    sinks.windows_to_files(closed, os.path.join(scratch, "w"), os.path.join(scratch, "c1"), trigger=NOW).awaitTermination(300)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    ours, plain = (sorted(map(tuple, sinks.read_window_files(spark, d).collect())) for d in (os.path.join(out, "windows"), os.path.join(scratch, "w")))
    assert len(ours) > 10
    assert ours == plain


def test_two_stage_monitor_catches_up_in_order(spark, scratch):
    """Several micro-batches, and a restart inside a high run, give the alerts of the single query."""
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    folder, two, ckpt = os.path.join(scratch, "in"), os.path.join(scratch, "two"), os.path.join(scratch, "ckpt")
    # Made-up readings: the runs of high windows of ten patients begin and end at different times.
    rows = [(f"P{p}", 120 * w + p, 130 if (w + p) % 9 > 2 else 80) for w in range(24) for p in range(10)]
    parts = _split(rows, 12)
    write_files(folder, parts[:7])

    def run():
        for stage in ("windows", "alerts"):
            queries = monitor.start_two_stage(spark, folder, two, ckpt, stage=stage, trigger=NOW, batches_at_once=2)
            monitor.wait_for(queries, 300)
        return queries[-1].lastProgress["batchId"] + 1

    first = run()
    write_files(folder, parts[7:], 7)
    assert run() > first + 1 > 2
    monitor.start_monitor(spark, folder, os.path.join(scratch, "one"), os.path.join(scratch, "ckpt1"), console=False, available_now=True).wait(300)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    both = [sorted(map(tuple, monitor.read_alerts(spark, d).collect())) for d in (two, os.path.join(scratch, "one"))]
    assert both[0] == both[1] and len(both[0]) > 50


def test_a_failing_query_ends_the_wait_and_stops_the_others(spark, scratch):
    def fail(batch, n):
        raise ValueError("made to fail")

    stream = spark.readStream.format("rate").load()
    lasting, failing = (
        stream.writeStream.foreachBatch(work).option("checkpointLocation", os.path.join(scratch, name)).start()
        for name, work in (("a", lambda batch, n: None), ("b", fail))
    )
    with pytest.raises(Exception, match="made to fail"):
        monitor.wait_for([lasting, failing], 60)
    assert not lasting.isActive
