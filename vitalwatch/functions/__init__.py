"""Column expressions used across batch and streaming jobs."""
from vitalwatch.functions.rounding import is_high, mean_half_up

__all__ = [
    "is_high",
    "mean_half_up",
]
