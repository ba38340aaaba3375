"""Exact window means and the threshold test."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mean_half_up(total: Column, count: Column, scale: int = 2) -> Column:
    """Mean ``total / count`` rounded half away from zero to ``scale`` places.

    Computed from the exact integer ratio with integer division, so no
    binary fraction is rounded twice: 100.125 gives 100.13 and a ratio just
    below a half stays below.  ``total`` must be an integral sum; a zero
    count gives null.
    """
    factor = 10 ** scale
    t = total.cast("long")
    n = count.cast("long")
    # floor((|t| * 10^scale + n/2) / n), kept integral by doubling.
    scaled = F.abs(t) * F.lit(2 * factor) + n
    magnitude = F.call_function("div", scaled, n * F.lit(2))
    signed = F.when(t < 0, -magnitude).otherwise(magnitude)
    return F.when(n > 0, signed.cast("double") / F.lit(float(factor)))


def is_high(value: Column, threshold: float) -> Column:
    """True when ``value`` is strictly above ``threshold``; null and NaN are not high.

    Spark orders NaN above every number, so NaN must be excluded explicitly.
    """
    return F.coalesce((value > F.lit(threshold)) & ~F.isnan(value), F.lit(False))
