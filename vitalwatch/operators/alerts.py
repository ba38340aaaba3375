"""The sustained-threshold rule over a key's sequence of windows.

A window is *high* when its mean is strictly above the threshold (null and
NaN never are).  It *alerts* when it is high and the key's previous window
is high too.  "Previous" means the key's preceding window that had data,
however long ago, unless ``max_gap_seconds`` limits how far back it may lie
(``120`` for back-to-back windows, ``600`` to forget a key after ten
minutes of silence).  A run of n high windows gives n - 1 alerts.

``alert_count`` is the number of alerts in the current run: 0 at a window
that does not alert, and one more than the previous window's count at an
alert.

Plan shape: one exchange hashes on the key and one sort orders each key's
windows; every column below is computed by window functions over that
single ordering.  A key's windows number at most its time span divided by
the window width, however many readings it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalwatch.functions.rendering import alert_message, display_round, time_text
from vitalwatch.functions.rounding import is_high


def with_previous(
    windows: DataFrame,
    key: str = "patient_id",
    order: str = "window_end",
    value: str = "avg_heart_rate",
    prev_value: str = "prev_avg_hr",
    prev_order: str = "prev_window_end",
    gap_name: str | None = "gap_seconds",
) -> DataFrame:
    """Attach the key's previous window's value and end, and the gap in seconds."""
    w = Window.partitionBy(key).orderBy(order)
    out = windows.withColumn(prev_value, F.lag(value).over(w)).withColumn(prev_order, F.lag(order).over(w))
    if gap_name:
        out = out.withColumn(
            gap_name,
            (F.unix_micros(F.col(order)) - F.unix_micros(F.col(prev_order))) / F.lit(1_000_000),
        ).withColumn(gap_name, F.col(gap_name).cast("long"))
    return out


def decide(
    windows: DataFrame,
    key: str = "patient_id",
    order_by: list[str] | None = None,
    value: str = "avg_heart_rate",
    threshold: float = 100.0,
    prev_value: str = "prev_avg_hr",
    max_gap_seconds: int | None = None,
    end: str = "window_end",
) -> DataFrame:
    """Add ``prev_value``, ``alert`` and ``alert_count`` to every window.

    ``order_by`` defaults to the window end; stored windows may instead be
    taken in the order they were written, such as ``["batch_id", "window_end"]``.
    With ``max_gap_seconds``, a previous window that ends longer ago than
    that does not count: the key starts afresh and ``prev_value`` is null.
    """
    order = order_by or [end]
    # A null end (rows without a time, see window_totals) sorts last, so it
    # is never the previous window of a real one.
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    staged = (
        windows.withColumn("_high", is_high(F.col(value), threshold))
        .withColumn(prev_value, F.lag(value).over(w))
        .withColumn("_prev_high", F.lag("_high").over(w))
        .withColumn("_prev_end", F.lag(end).over(w))
        .withColumn("_rn", F.row_number().over(w))
    )
    linked = F.col("_prev_high").isNotNull()
    if max_gap_seconds is not None:
        gap = F.unix_micros(F.col(end)) - F.unix_micros(F.col("_prev_end"))
        linked = linked & (gap <= F.lit(max_gap_seconds * 1_000_000))
        staged = staged.withColumn(prev_value, F.when(linked, F.col(prev_value)))
    staged = staged.withColumn(
        "alert",
        F.col("_high") & F.coalesce(F.col("_prev_high"), F.lit(False)) & linked & F.col(end).isNotNull(),
    )
    last_break = F.max(F.when(~F.col("alert"), F.col("_rn"))).over(running)
    return staged.withColumn("alert_count", (F.col("_rn") - F.coalesce(last_break, F.lit(0))).cast("int")).drop(
        "_high", "_prev_high", "_prev_end", "_rn"
    )


def render(
    decisions: DataFrame,
    key: str = "patient_id",
    end: str = "window_end",
    value: str = "avg_heart_rate",
    prev_value: str = "prev_avg_hr",
    keep: list[str] | None = None,
) -> DataFrame:
    """Decisions as the monitor prints them.

    Window end as text, both means rounded to 2 decimals (ties to even on
    the exact double, null for null or NaN), and the alert message when
    the window alerts.
    """
    extra = [F.col(c) for c in (keep or [])]
    return decisions.select(
        F.col(key).alias("patient_id"),
        time_text(F.col(end)).alias("window_end"),
        display_round(F.col(value)).alias("avg_heart_rate"),
        display_round(F.col(prev_value)).alias("prev_avg_hr"),
        F.coalesce(F.col("alert"), F.lit(False)).alias("alert"),
        alert_message(F.col("alert"), F.col(key), F.col(value), F.col(prev_value), F.col(end)).alias("alert_message"),
        *extra,
    )


def decide_segmented(
    windows: DataFrame,
    key: str = "patient_id",
    end: str = "window_end",
    value: str = "avg_heart_rate",
    threshold: float = 100.0,
    prev_value: str = "prev_avg_hr",
    segment: str = "1 day",
) -> DataFrame:
    """``prev_value`` and ``alert`` for keys with very long window sequences.

    ``decide`` orders all of a key's windows in one task.  That is right
    when a key's windows are bounded by its time span, but a feed that
    folds every record into a few keys on a synthetic clock gives each key
    a sequence that grows with the data.  Here each key's windows are cut
    into time segments: the previous window is looked up inside the
    segment, and only a segment's first window takes it from the last
    window of the key's preceding non-empty segment (one row per key and
    segment).  The result equals ``decide`` without ``alert_count``.
    """
    from vitalwatch.operators.windows import width_micros

    seg = F.floor(F.unix_micros(F.col(end)) / F.lit(width_micros(segment))).cast("long")
    segmented = windows.where(F.col(end).isNotNull()).withColumn("_seg", seg)
    local = Window.partitionBy(key, "_seg").orderBy(end)
    inner = segmented.withColumn("_prev", F.lag(value).over(local)).withColumn("_first", F.row_number().over(local) == 1)

    lasts = segmented.groupBy(key, "_seg").agg(F.max_by(value, end).alias("_last"))
    across = Window.partitionBy(key).orderBy("_seg")
    carried = lasts.select(
        F.col(key).alias("_key"), F.col("_seg").alias("_cseg"), F.lag("_last").over(across).alias("_carry"),
        F.lag("_seg").over(across).isNotNull().alias("_has_prev"),
    )
    joined = inner.join(carried, inner[key].eqNullSafe(carried["_key"]) & (inner["_seg"] == carried["_cseg"]), "left")
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    has_prev = F.when(F.col("_first"), F.coalesce(F.col("_has_prev"), F.lit(False))).otherwise(F.lit(True))
    high = is_high(F.col(value), threshold)
    return (
        joined.withColumn(prev_value, prev)
        .withColumn("alert", high & has_prev & is_high(F.col(prev_value), threshold))
        .drop("_seg", "_prev", "_first", "_key", "_cseg", "_carry", "_has_prev")
    )
