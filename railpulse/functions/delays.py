"""Delay arithmetic and the bottleneck flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from railpulse.config import BOTTLENECK_KEYWORDS


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def floor_minutes(seconds) -> Column:
    """Whole minutes rounded down, as Python's ``// 60`` does (-90 seconds gives -2)."""
    return F.floor(_c(seconds) / F.lit(60)).cast("bigint")


def departure_delay_minutes(delay_seconds, delay_in_minutes) -> Column:
    """``floor(delay / 60)``, else ``delayInMinutes``, else 0; then at least 0."""
    raw = F.coalesce(floor_minutes(delay_seconds).cast("double"), _c(delay_in_minutes).cast("double"), F.lit(0.0))
    return F.when(raw < 0, F.lit(0.0)).otherwise(raw)


def bottleneck_flag(direction, keywords=BOTTLENECK_KEYWORDS) -> Column:
    """1 when the lower-cased direction contains a keyword; null gives 0. No Unicode normalising."""
    d = F.lower(F.coalesce(_c(direction), F.lit("")))
    cond = None
    for k in keywords:
        term = d.contains(k)
        cond = term if cond is None else (cond | term)
    return cond.cast("int")
