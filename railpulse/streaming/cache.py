"""Streaming value cache: the latest fresh value per key, expiring after the time-to-live."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from railpulse.config import CACHE_TTL
from railpulse.operators.common import interval_micros
from railpulse.streaming.common import CACHE_SCHEMA, read_landing, read_sink, run_to_end, write_batch

VALUE_SCHEMA = "key string, value string, set_ts timestamp_ntz, set_seq bigint"
_OUT = "key string, value string, set_us bigint, set_seq bigint, seen_us bigint"
_STATE = "value string, set_us bigint, set_seq bigint, set_ms bigint"


def stream_fresh_values(spark: SparkSession, landing_dir: str, out_dir: str, ttl: str = CACHE_TTL, files_per_trigger: int | None = 1) -> DataFrame:
    """Keep the latest ``set`` per key; the final table holds keys still fresh at the stream's end.

    State holds one value per key and is dropped by an event-time timeout once the value is
    older than ``ttl``. The end time is the latest operation time seen.
    """
    ttl_us = interval_micros(ttl)
    sink = os.path.join(out_dir, "values")
    ops = read_landing(spark, landing_dir, CACHE_SCHEMA, files_per_trigger).withColumn(
        "ts_us", F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("ts"))
    )

    def fn(key, pdfs, state: GroupState):
        (k,) = key
        if state.hasTimedOut:
            state.remove()
            return
        best = state.get if state.exists else None
        seen = None
        for pdf in pdfs:
            seen = max(seen or 0, int(pdf["ts_us"].max()))
            sets = pdf[pdf["op"] == "set"].sort_values(["ts_us", "seq"])
            if len(sets):
                last = sets.iloc[-1]
                cand = (last["value"], int(last["ts_us"]), int(last["seq"]), int(last["_event_ms"]))
                if best is None or (cand[1], cand[2]) > (best[1], best[2]):
                    best = cand
        if best is None:
            yield pd.DataFrame({"key": [k], "value": [None], "set_us": [None], "set_seq": [None], "seen_us": [seen]})
            return
        expiry_ms = best[3] + ttl_us // 1000 + 1
        if expiry_ms <= state.getCurrentWatermarkMs():
            if state.exists:
                state.remove()
        else:
            state.update(best)
            state.setTimeoutTimestamp(expiry_ms)
        yield pd.DataFrame({"key": [k], "value": [best[0]], "set_us": [best[1]], "set_seq": [best[2]], "seen_us": [seen]})

    out = (
        ops.withColumn("_event", F.col("ts").cast("timestamp"))
        .withWatermark("_event", "0 seconds")
        .withColumn("_event_ms", F.unix_millis(F.col("_event")))
        .groupBy("key")
        .applyInPandasWithState(fn, _OUT, _STATE, "update", GroupStateTimeout.EventTimeTimeout)
    )
    q = (
        out.writeStream.outputMode("update")
        .foreachBatch(lambda b, i: write_batch(b.withColumn("_batch", F.lit(int(i))), sink, i))
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint", "values"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    rows = read_sink(spark, sink, _OUT + ", _batch bigint")
    latest = rows.groupBy("key").agg(
        F.max_by("value", "_batch").alias("value"), F.max_by("set_us", "_batch").alias("set_us"), F.max_by("set_seq", "_batch").alias("set_seq")
    )
    end = rows.agg(F.max("seen_us").alias("_end"))
    fresh = latest.crossJoin(F.broadcast(end)).filter(F.col("set_us").isNotNull() & ((F.col("_end") - F.col("set_us")) < F.lit(ttl_us)))
    return fresh.select(
        "key",
        "value",
        F.timestamp_add("MICROSECOND", F.col("set_us"), F.lit("1970-01-01").cast("timestamp_ntz")).alias("set_ts"),
        "set_seq",
    )
