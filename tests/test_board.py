"""The live ward board, over made-up readings that arrive in several orders."""

import datetime as dt
import os

from vitalwatch.session import configure_streaming
from vitalwatch.streaming import board, sources

T = dt.datetime(2024, 1, 15, 8, tzinfo=dt.timezone.utc)


def reading(patient, seconds, heart_rate=80, spo2=98, temperature=37.0, bp=120, received=T):
    time = None if seconds is None else T + dt.timedelta(seconds=seconds)
    return (time, patient, heart_rate, spo2, temperature, bp, None, None, None, None, "f", received)


# Made-up readings: repairs, missing values, ties, a reset clock, no id, no time, a late and a repeated row.
FILES = [
    [reading("P1", 0, 120, 90), reading(" p1", 60, 255, None, 102.2), reading("P2", 0, None, None, None, None)],
    [reading("P1", 30, 45, 92), reading("P3", 10, 100), reading("P3", 10, 45), reading("P3", 10, 40), reading("", 5), reading(None, 5)],
    [reading("P1", 0, 120, 90), reading("P4", -40 * 86400), reading("P4", None), reading("P3", 5, 200, 80, 41.0, 250)],
]
BOARD = {
    "P1": (60, 45, 92, 39.0, 120, 1 + 2 + 1 + 0),
    "P2": (0, None, None, None, None, 0),
    "P3": (10, 40, 98, 37.0, 120, 3),
}


def shown(frame):
    return {r[0]: (int((r[1].astimezone(dt.timezone.utc) - T).total_seconds()), *r[2:]) for r in frame.collect()}


def follow(spark, scratch, files, runs):
    """The board after ``files`` arrived one by one, over so many runs of the query."""
    configure_streaming(spark)
    folder, out, checkpoint = (os.path.join(scratch, x) for x in ("in", "out", "checkpoint"))
    for n, rows in enumerate(files):
        spark.createDataFrame(rows, board.ARRIVAL_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, f"{n}"))
        if runs > 1 or n == len(files) - 1:
            readings = sources.watch_readings(spark, folder, 1, schema=board.ARRIVAL_SCHEMA)
            query = board.start_board(readings, out, checkpoint, None, lambda w: w.trigger(availableNow=True))
            query.awaitTermination()
    return board.read_board(spark, out)


def test_board_of_a_table(spark):
    rows = [row for rows in FILES for row in rows]
    assert shown(board.ward_board(spark.createDataFrame(rows, board.ARRIVAL_SCHEMA))) == BOARD


def test_board_follows_files_in_any_order(spark, scratch):
    assert shown(follow(spark, scratch, FILES[::-1], 1)) == BOARD


def test_board_resumes_after_each_restart(spark, scratch):
    assert shown(follow(spark, scratch, FILES, 3)) == BOARD


def test_board_before_the_first_reading(spark, scratch):
    found = board.read_board(spark, os.path.join(scratch, "none"))
    assert found.columns == board.BOARD_SCHEMA.fieldNames() and found.count() == 0
