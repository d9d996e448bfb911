"""Column builders used across operators. All are native Spark expressions (no Python UDFs)."""

from railpulse.functions.delays import bottleneck_flag, departure_delay_minutes, floor_minutes
from railpulse.functions.random import seeded_exponential, seeded_normal, seeded_uniform
from railpulse.functions.time import hour_as_written, peak_flag, weekday_monday0

__all__ = [
    "bottleneck_flag",
    "departure_delay_minutes",
    "floor_minutes",
    "hour_as_written",
    "peak_flag",
    "seeded_exponential",
    "seeded_normal",
    "seeded_uniform",
    "weekday_monday0",
]
