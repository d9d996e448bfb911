"""Streaming jobs on small landing folders built by the tests, several files per run."""

import datetime as dt
import os

from railpulse.streaming.cache import stream_fresh_values
from railpulse.streaming.health import stream_feed_health
from railpulse.operators.feeds import feed_health

T0 = dt.datetime(2026, 3, 10, 8, 0, 0)
S = dt.timedelta(seconds=1)


def land(spark, rows, schema, folder, chunks):
    size = (len(rows) + chunks - 1) // chunks
    for i in range(0, len(rows), size):
        spark.createDataFrame(rows[i : i + size], schema).coalesce(1).write.mode("append").parquet(folder)


def test_feed_health_folding_matches_batch(spark, sf001, tmp_path):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    payloads = spark.read.parquet(os.path.join(sf001, "departure_payloads.parquet"))
    landing = str(tmp_path / "landing")
    ordered = payloads.withColumn("_slice", F.ntile(6).over(Window.orderBy("landed_at", "payload_id"))).persist()
    for i in range(1, 7):
        ordered.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("append").parquet(landing)
    bounded = {(r.session_id, r.provider): (r.requests, r.streak, r.disabled) for r in stream_feed_health(spark, landing, str(tmp_path / "a"), max_lateness="3 days").collect()}
    rows = feed_health(payloads).collect()
    last = {}
    for r in sorted(rows, key=lambda r: (r.polled_at, r.payload_id)):
        k = (r.session_id, r.provider)
        n, _, dis = last.get(k, (0, 0, False))
        last[k] = (n + 1, r.streak, dis or r.disabled)
    assert bounded == last
