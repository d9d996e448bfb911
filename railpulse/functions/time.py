"""Hour and weekday helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railpulse.config import PEAK_RANGES


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def hour_as_written(when) -> Column:
    """Hour of an ISO timestamp string as written, ignoring any offset or ``Z``.

    0 when the text is null or empty, 12 when it is not a timestamp. Parsing as
    ``timestamp_ntz`` keeps the wall-clock hour instead of converting to UTC.
    """
    w = _c(when)
    parsed = F.hour(w.try_cast("timestamp_ntz"))
    return (
        F.when(w.isNull() | (w == ""), F.lit(0))
        .otherwise(F.coalesce(parsed, F.lit(12)))
        .cast("int")
    )


def peak_flag(hour, ranges=PEAK_RANGES) -> Column:
    """1 when the hour lies in one of the peak ranges (ends included), else 0; null stays null."""
    h = _c(hour)
    cond = None
    for lo, hi in ranges:
        term = h.between(lo, hi)
        cond = term if cond is None else (cond | term)
    return cond.cast("int")


def weekday_monday0(ts) -> Column:
    """Weekday with Monday = 0."""
    return F.weekday(_c(ts)).cast("int")
