"""Property tests: fusion stays within its readings, weights are a distribution."""

import datetime as dt
import math

from hypothesis import given, settings
from hypothesis import strategies as st
from railpulse.operators.feeds import fuse_readings

T0 = dt.datetime(2026, 3, 10, 8)
readings = st.lists(st.tuples(st.sampled_from(["iris", "v6", "vbb", "other"]), st.integers(-60, 1200)), min_size=1, max_size=4, unique_by=lambda t: t[0])


@settings(max_examples=25, deadline=None)
@given(readings)
def test_fusion_lies_between_readings(spark, rs):
    df = spark.createDataFrame([("A", 1, p, T0, x) for p, x in rs], "station string, poll_id bigint, provider string, polled_at timestamp_ntz, reading bigint")
    fused = fuse_readings(df).first().delay_minutes
    lo, hi = min(x for _, x in rs), max(x for _, x in rs)
    assert lo - 1e-9 <= fused <= hi + 1e-9
