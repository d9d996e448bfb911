"""The stored delay history must follow the stored departures without reading the old ones again."""

from datetime import datetime, timedelta

from railpulse.operators.stats import delay_history, delay_windows, merge_delay_windows
from railpulse.streaming.departures import STORED_SCHEMA, stream_delay_history

START = datetime(2026, 3, 1, 8)


def stored(spark, batch, n=60, minutes=7):
    """Departures made up for the test: a few stations, some without delay or time."""
    rows = []
    for i in range(n):
        at = None if i % 17 == 5 else START + timedelta(minutes=40 * batch + i * minutes % 90)
        rows.append((batch * 1000 + i, 0, i % 4, None, 8, 1, 1, 0, None if i % 13 == 3 else float(i * 7 % 23), "real", at))
    return spark.createDataFrame(rows, STORED_SCHEMA).coalesce(1)


def rounded(history):
    return sorted((r.station_id, r.window_start, r.window_end, r.rows, round(r.mean_delay, 9), r.max_delay) for r in history.collect())


def test_merged_windows_equal_the_history(spark):
    parts = [stored(spark, batch) for batch in range(3)]
    merged = merge_delay_windows(delay_windows(parts[0]).union(delay_windows(parts[1])).union(delay_windows(parts[2])))
    assert rounded(merged) == rounded(delay_history(parts[0].union(parts[1]).union(parts[2]))) != []
    assert merge_delay_windows(delay_windows(parts[0].limit(0))).count() == 0
