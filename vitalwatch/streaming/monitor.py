"""The live monitor: window summaries and sustained alerts from a folder of reading files.

Queries, each with its own checkpoint under ``checkpoint_dir``:

* ``running``  - running window summaries to the console, update mode,
  up to 25 rows per micro-batch;
* ``monitor``  - window aggregate chained into the per-patient detector.  Per
  non-empty micro-batch, each closed window is written once to
  ``output_dir/windows/batch_id=<n>``, and alerting decisions are rendered,
  printed and written to ``output_dir/alerts/batch_id=<n>``.  On request, readings
  that came too late for their window are listed in ``output_dir/late``.

A restart on the same folders resumes each query from its checkpoint:
source offsets, window state and per-patient state, so no alert is lost
or repeated.
"""

from __future__ import annotations

import os
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalwatch.operators.alerts import render
from vitalwatch.schemas import HEART_RATE_RULE, WINDOW_SCHEMA, AlertRule
from vitalwatch.session import configure_streaming
from vitalwatch.streaming import detector, late, sinks, sources, versions, windows
from vitalwatch.streaming.backlog import CATCH_UP


def wait_for(queries: list, stall_s: float | None = None) -> None:
    """Return when every query has ended, and never before.

    All are watched together: when one fails, the others are stopped and its failure
    is raised.  With ``stall_s``, the same happens with a TimeoutError when a query
    finishes no micro-batch for that long, so that unfinished output is not taken for
    the whole.
    """
    seen = {query.runId: (None, time.monotonic()) for query in queries}

    def trouble(query) -> Exception | None:
        if not query.isActive:
            return query.exception()
        progress = query.lastProgress
        now, (before, since) = progress and (progress["batchId"], progress["timestamp"]), seen[query.runId]
        if now != before:
            seen[query.runId] = now, time.monotonic()
        elif stall_s is not None and time.monotonic() - since >= stall_s:
            return TimeoutError(f"streaming query {query.name} finished no micro-batch in {stall_s} s")
        return None

    while True:
        running = [query for query in queries if query.isActive]
        for query in queries:
            if (error := trouble(query)) is not None:
                for other in queries:
                    other.stop()
                raise error
        if not running:
            return
        time.sleep(0.2)


@dataclass
class Monitor:
    """Handles of a started monitor."""

    queries: list
    output_dir: str

    def wait(self, stall_s: float | None = None) -> None:
        """Return when all queries have ended; see ``wait_for``."""
        wait_for(self.queries, stall_s)

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def read_input(
    spark: SparkSession, input_dir: str, files_per_batch: int = 1, input_format: str = "parquet", catch_up: int = 1,
    rule: AlertRule = HEART_RATE_RULE,
) -> DataFrame:
    """Readings from the watched folder: typed files, or delivered CSV (``feed_csv``)."""
    if input_format == "feed_csv":
        return sources.watch_feed_csv(spark, input_dir, files_per_batch, catch_up, rule)
    return sources.watch_readings(spark, input_dir, files_per_batch, fmt=input_format, catch_up=catch_up, rule=rule)


def trigger_of(available_now: bool, processing_time: str | None):
    if available_now:
        return lambda w: w.trigger(availableNow=True)
    if processing_time:
        return lambda w: w.trigger(processingTime=processing_time)
    return None


def alert_decisions(
    readings: DataFrame, rule: AlertRule = HEART_RATE_RULE, idle_timeout_ms: int | None = None, clock: str = "event",
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Decisions for closed windows, in one query: window aggregate, then the detector.

    ``keep`` names further columns of the windows (count, minimum, maximum) to hand on.
    ``idle_timeout_ms`` forgets idle patients on the event-time (``clock="event"``)
    or wall-clock (``"processing"``) clock.
    """
    event_timers = idle_timeout_ms is not None and clock == "event"
    closed = windows.windowed(readings, rule, keep_window=event_timers)
    if not event_timers:
        closed = closed.select("patient_id", "window_end", "avg_heart_rate", *keep)
    return detector.detect_chained(closed, rule.threshold, idle_timeout_ms, clock, keep)


def start_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    input_format: str = "parquet",
    console: bool = True,
    available_now: bool = False,
    processing_time: str | None = None,
    rule: AlertRule = HEART_RATE_RULE,
    idle_timeout_ms: int | None = None,
    clock: str = "event",
    alert_rows: int = 20,
    late_rows: bool = False,
    catch_up: int = 1,
) -> Monitor:
    """Start the monitor's queries and return their handles.

    ``idle_timeout_ms`` forgets patients who are silent for that long (see
    ``alert_decisions``); up to ``alert_rows`` alerts of a micro-batch are printed.
    With ``late_rows``, readings that came too late are listed too (see ``late``).
    ``catch_up`` takes that many micro-batches' files at once, with the same results (see ``backlog``).
    """
    configure_streaming(spark)
    trig = trigger_of(available_now, processing_time)
    readings = read_input(spark, input_dir, files_per_batch, input_format, catch_up, rule)
    queries = []
    if console:
        running = windows.windowed(readings, rule)
        queries.append(
            sinks.console(running, os.path.join(checkpoint_dir, "running"), mode="update", rows=25,
                          name="running_windows", trigger=trig)
        )
    results = alert_decisions(readings, rule, idle_timeout_ms, clock, ("reading_count", "min_hr", "max_hr"))
    writers = [
        sinks.batch_writer(os.path.join(output_dir, "windows"), choose=closed_windows),
        sinks.batch_writer(os.path.join(output_dir, "alerts"), alert_rows if console else None, title="alerts",
                           choose=lambda batch: render(batch.where("alert"))),
    ]
    if late_rows:
        results = late.with_arrivals(results, readings, rule)
        writers.append(late.late_row_writer(spark, os.path.join(output_dir, "late"), os.path.join(checkpoint_dir, "watermarks"), rule))
    writer = (
        results.writeStream.outputMode("append")
        .foreachBatch(sinks.fan_out(*writers))
        .option("checkpointLocation", os.path.join(checkpoint_dir, "monitor"))
        .queryName("sustained_alerts")
    )
    queries.append((trig(writer) if trig else writer).start())
    return Monitor(queries, output_dir)


def closed_windows(decisions: DataFrame) -> DataFrame:
    """The windows behind a micro-batch's decisions, as the windowing query gave them."""
    mean = F.when(~F.isnan("avg_heart_rate"), F.col("avg_heart_rate"))
    return decisions.where("window_end IS NOT NULL").withColumn("avg_heart_rate", mean).select(WINDOW_SCHEMA.fieldNames())


def read_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The alert rows a monitor has written."""
    return sinks.read_batch_files(spark, os.path.join(output_dir, "alerts")).select(
        "patient_id", "window_end", "avg_heart_rate", "prev_avg_hr", "alert", "alert_message"
    )


def start_running_windows(readings: DataFrame, out_dir: str, checkpoint_dir: str, rule: AlertRule = HEART_RATE_RULE,
                          console_rows: int | None = 25, trigger=None):
    """Running window summaries in update mode: each micro-batch's changed windows are
    printed (up to ``console_rows``, untruncated) and stored per batch."""
    running = windows.windowed(readings, rule)
    writer = (
        running.writeStream.outputMode("update")
        .foreachBatch(versions.version_files(out_dir, ["patient_id", "window_end"], console_rows, "running windows"))
        .option("checkpointLocation", checkpoint_dir)
        .queryName("running_windows")
    )
    return (trigger(writer) if trigger else writer).start()


def latest_versions(stored: DataFrame) -> DataFrame:
    """The last emitted version of every window among stored update batches."""
    return versions.newest_rows(stored, ["patient_id", "window_end"])


def start_two_stage(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    input_format: str = "parquet",
    stage: str = "both",
    trigger=None,
    rule: AlertRule = HEART_RATE_RULE,
    batches_at_once: int = 100,
    catch_up: int = 1,
) -> list:
    """The monitor as two queries: closed windows to ``output_dir/windows``, then a second
    query that watches that folder and runs the per-patient detector.

    The first writes one file for each of its micro-batches, and the second takes up to
    ``batches_at_once`` whole files at a time, oldest first.  So a patient's windows reach
    the detector in order, however far it is behind, and its micro-batches stay bounded.
    """
    configure_streaming(spark)
    queries = []
    inter = os.path.join(output_dir, "windows")
    if stage in ("both", "windows"):
        readings = read_input(spark, input_dir, files_per_batch, input_format, catch_up, rule)
        queries.append(sinks.windows_to_files(windows.windowed(readings, rule).repartition(1), inter,
                                              os.path.join(checkpoint_dir, "windows"), "closed_windows", trigger))
    if stage in ("both", "alerts"):
        stored = sources.watch_windows(spark, inter, batches_at_once)
        alerts = render(detector.detect_stored(stored, rule.threshold).where(F.col("alert")))
        writer = (
            alerts.writeStream.outputMode("append")
            .foreachBatch(sinks.batch_files(os.path.join(output_dir, "alerts")))
            .option("checkpointLocation", os.path.join(checkpoint_dir, "detector"))
            .queryName("stored_window_alerts")
        )
        queries.append((trigger(writer) if trigger else writer).start())
    return queries


def main(argv: list[str] | None = None) -> None:
    """``python -m vitalwatch.streaming.monitor INPUT OUTPUT CHECKPOINT [--csv]``"""
    import argparse

    from vitalwatch.session import build_session

    p = argparse.ArgumentParser(description="Live vital-sign monitor")
    p.add_argument("input_dir")
    p.add_argument("output_dir")
    p.add_argument("checkpoint_dir")
    p.add_argument("--csv", action="store_true", help="input files are delivered CSV")
    p.add_argument("--files-per-batch", type=int, default=1)
    p.add_argument("--once", action="store_true", help="process what is there, then stop")
    p.add_argument("--forget-after-minutes", type=float, help="forget patients who are silent for this long (default: never)")
    p.add_argument("--alert-rows", type=int, default=20, help="alerts printed per micro-batch")
    p.add_argument("--late-rows", action="store_true", help="list readings that came too late in OUTPUT/late")
    args = p.parse_args(argv)
    spark = build_session()
    mon = start_monitor(spark, args.input_dir, args.output_dir, args.checkpoint_dir, args.files_per_batch,
                        "feed_csv" if args.csv else "parquet", available_now=args.once,
                        idle_timeout_ms=args.forget_after_minutes and round(args.forget_after_minutes * 60_000),
                        alert_rows=args.alert_rows, late_rows=args.late_rows, catch_up=CATCH_UP if args.once else 1)
    for q in mon.queries:
        print("running:", q.name)
    mon.wait()


if __name__ == "__main__":
    main()
