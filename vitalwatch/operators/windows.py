"""Tumbling event-time windows per key.

Windows are ``[start, start + width)`` aligned to the Unix epoch and are
labelled by their end.  A row with a null time joins no window; a null key
is a key of its own; repeated rows count each time.

Plan shape: the scan reads only the key, time and value columns, a partial
aggregate combines rows map-side, and one exchange hashes on
(key, window).  A hot key spreads over all of its windows, so no single
task receives a third of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalwatch.functions.rounding import mean_half_up

VITALS = ["heart_rate", "spo2", "temperature", "bp_systolic", "bp_diastolic"]


_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
}


def width_micros(width: str) -> int:
    """A duration such as ``"2 minutes"`` in microseconds."""
    amount, unit = width.split()
    return int(amount) * _UNIT_MICROS[unit.lower().rstrip("s")]


def window_end(time: Column | str, width: str = "2 minutes") -> Column:
    """End of the epoch-aligned tumbling window that holds ``time``; null for a null time.

    The same arithmetic Catalyst generates for ``F.window``, without the
    implicit not-null filter that ``F.window`` adds to the plan.
    """
    t = F.col(time) if isinstance(time, str) else time
    us = F.unix_micros(t)
    w = F.lit(width_micros(width))
    return F.timestamp_micros(us - F.pmod(us, w) + w)


def _windowed(readings: DataFrame, key: str, time: str, width: str):
    return readings.where(F.col(time).isNotNull()).groupBy(
        F.col(key), window_end(time, width).alias("window_end")
    )


def window_stats(
    readings: DataFrame,
    key: str = "patient_id",
    time: str = "timestamp",
    value: str = "heart_rate",
    width: str = "2 minutes",
    mean_name: str = "avg_heart_rate",
    min_name: str = "min_hr",
    max_name: str = "max_hr",
) -> DataFrame:
    """Unrounded mean, row count, minimum and maximum of ``value`` per key and window.

    The mean, minimum and maximum skip null values and are null when a
    window has none; the count includes every row.
    """
    return _windowed(readings, key, time, width).agg(
        F.avg(value).alias(mean_name),
        F.count(F.lit(1)).alias("reading_count"),
        F.min(value).alias(min_name),
        F.max(value).alias(max_name),
    )


def window_mean(
    readings: DataFrame,
    key: str = "patient_id",
    time: str = "timestamp",
    value: str = "heart_rate",
    width: str = "2 minutes",
    scale: int = 2,
    mean_name: str = "avg_heart_rate",
) -> DataFrame:
    """Mean of ``value`` rounded half-up from the exact ratio, and row count.

    ``value`` must be integral so the sum is exact.
    """
    return _windowed(readings, key, time, width).agg(
        mean_half_up(F.sum(value), F.count(value), scale).alias(mean_name),
        F.count(F.lit(1)).alias("reading_count"),
    )


def vital_window_stats(
    readings: DataFrame,
    key: str = "patient_id",
    time: str = "timestamp",
    width: str = "2 minutes",
    vitals: list[str] | None = None,
) -> DataFrame:
    """Row count and the unrounded mean of every vital sign per key and window."""
    names = vitals or VITALS
    return _windowed(readings, key, time, width).agg(
        F.count(F.lit(1)).alias("reading_count"),
        *[F.avg(v).alias(f"avg_{v}") for v in names],
    )


def window_totals(
    readings: DataFrame,
    key: str = "patient_id",
    time: str = "timestamp",
    value: str = "heart_rate",
    width: str = "2 minutes",
    scale: int = 2,
) -> DataFrame:
    """Rounded window means plus the rows that join no window, in one pass.

    Rows with a null time form one extra group per key with a null
    ``window_end``, so the total row count comes from the same aggregate
    as the windows.
    """
    return readings.groupBy(F.col(key), window_end(time, width).alias("window_end")).agg(
        mean_half_up(F.sum(value), F.count(value), scale).alias("avg_heart_rate"),
        F.count(F.lit(1)).alias("reading_count"),
    )
