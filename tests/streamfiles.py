"""Write hand-built readings as a folder of files that arrive in a given order."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq

BASE = dt.datetime(2024, 1, 15, 8, 0, 0)

_SCHEMA = pa.schema(
    [
        ("timestamp", pa.timestamp("us", tz="UTC")),
        ("patient_id", pa.string()),
        ("heart_rate", pa.int32()),
        ("spo2", pa.int32()),
        ("temperature", pa.float64()),
        ("bp_systolic", pa.int32()),
        ("bp_diastolic", pa.int32()),
        ("fall_detection", pa.string()),
        ("predicted_disease", pa.string()),
        ("heart_rate_alert", pa.string()),
        ("source_file", pa.string()),
    ]
)


def at(seconds: float) -> dt.datetime:
    return (BASE + dt.timedelta(seconds=seconds)).replace(tzinfo=dt.timezone.utc)


def write_files(folder: str, files: list[list[tuple]], start_index: int = 0) -> None:
    """Each inner list is one file of ``(patient_id, seconds_after_08:00, heart_rate)``."""
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 1000
    for i, rows in enumerate(files, start=start_index):
        name = f"f{i:04d}.parquet"
        table = pa.table(
            {
                "timestamp": [None if s is None else at(s) for _, s, _ in rows],
                "patient_id": [k for k, _, _ in rows],
                "heart_rate": [hr for _, _, hr in rows],
                "spo2": [98] * len(rows),
                "temperature": [36.6] * len(rows),
                "bp_systolic": [120] * len(rows),
                "bp_diastolic": [80] * len(rows),
                "fall_detection": ["No"] * len(rows),
                "predicted_disease": ["None"] * len(rows),
                "heart_rate_alert": ["Normal"] * len(rows),
                "source_file": [name] * len(rows),
            },
            schema=_SCHEMA,
        )
        path = os.path.join(folder, name)
        pq.write_table(table, path)
        os.utime(path, (base + i, base + i))


# Detector edge cases: (key, seconds after 08:00, heart rate, repeat count).
# Made-up readings for the test.
EDGE_CASES = [
    ("RUN", 0, 100, 1), ("RUN", 119, 120, 1), ("RUN", 120, 120, 1), ("RUN", 240, 130, 1),
    ("RUN", 360, 90, 1), ("RUN", 480, 140, 1), ("RUN", 600, 150, 1),
    ("SPIKE", 0, 80, 1), ("SPIKE", 120, 150, 1), ("SPIKE", 240, 80, 1),
    ("EQUAL", 0, 101, 1), ("EQUAL", 120, 100, 1), ("EQUAL", 240, 101, 1),
    ("GAP", 0, 110, 1), ("GAP", 1200, 115, 1),
    ("NULLS", 0, 110, 1), ("NULLS", 120, None, 1), ("NULLS", 240, 120, 1),
    ("TIE", 0, 100, 3), ("TIE", 1, 101, 1), ("TIE", 120, 100, 7), ("TIE", 121, 101, 1),
    ("NEAR", 0, 110, 1), ("NEAR", 120, 100, 249), ("NEAR", 121, 101, 1),
    ("CLOCK", 3600, 60, 1),
]


def edge_rows() -> list[tuple]:
    return [(k, s, hr) for k, s, hr, n in EDGE_CASES for _ in range(n)]
