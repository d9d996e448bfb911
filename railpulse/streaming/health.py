"""Streaming feed health: each provider's failure streak, from summaries of short stretches of time."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from railpulse.operators.common import interval_micros
from railpulse.operators.feeds import carried_streaks
from railpulse.streaming.common import PAYLOAD_SCHEMA, read_landing, read_sink, run_to_end, write_batch

CHUNK_SCHEMA = "session_id bigint, provider string, chunk bigint, requests bigint, has_s boolean, f0 int, tail int, max_after int"
_STATE = "polled_us array<bigint>, payload_ids array<bigint>, statuses array<int>"


def summarise_chunk(provider: str, statuses: list[int]) -> tuple[bool, int, int, int]:
    """What the ordered request statuses of one stretch do to any streak carried into it.

    Whether there was a success, the failures before it, the streak at the end, and the highest one
    after a success.
    """
    has_success, before, streak, highest = False, 0, 0, 0
    for status in statuses:
        if status == 200:
            has_success, streak = True, 0
        elif status != 429 or provider not in ("v6", "iris"):
            streak += 1
        if has_success:
            highest = max(highest, streak)
        else:
            before = streak
    return has_success, before, streak, highest


def stream_feed_health(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    files_per_trigger: int | None = 1,
    threshold: int = 3,
    max_lateness: str | None = None,
    chunk: str = "1 hour",
) -> DataFrame:
    """Streak and disabled state per (session, provider), whatever the arrival order.

    Requests may land late and none is dropped. They are kept in state by the hour in which they were
    polled, so a late one changes the summary of its hour and no group grows with its session.
    The summaries are put together when the result is read. With ``max_lateness``, a promise that
    no request lands later than that after a newer one, hours leave the state once nothing can
    come for them. The sink has the summaries that each batch changed; the latest one counts.
    """
    sink = os.path.join(out_dir, "health")
    width = interval_micros(chunk)
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    requests = read_landing(spark, landing_dir, PAYLOAD_SCHEMA, files_per_trigger).select(
        "session_id",
        "provider",
        "payload_id",
        "status",
        F.timestamp_diff("MICROSECOND", epoch, F.col("polled_at")).alias("polled_us"),
        F.col("polled_at").cast("timestamp").alias("_event"),
    )
    if max_lateness:
        requests = requests.withWatermark("_event", max_lateness)
    # Timeouts are set in the watermark's own clock, whatever the session time zone is.
    requests = requests.withColumn("chunk", F.floor(F.col("polled_us") / width)).withColumn("event_ms", F.unix_millis("_event"))

    def changed(key, batches, state: GroupState):
        if state.hasTimedOut:
            state.remove()
            return
        session_id, provider, hour = key
        held = dict(zip(state.get[1], zip(state.get[0], state.get[2]))) if state.exists else {}
        latest = 0
        for batch in batches:
            held |= dict(zip(batch["payload_id"].tolist(), zip(batch["polled_us"].tolist(), batch["status"].tolist())))
            latest = max(latest, int(batch["event_ms"].max()))
        ids = sorted(held, key=lambda i: (held[i][0], i))
        times, statuses = [held[i][0] for i in ids], [held[i][1] for i in ids]
        state.update((times, ids, statuses))
        if max_lateness:
            state.setTimeoutTimestamp(latest + width // 1000)
        row = (session_id, provider, hour, len(ids), *summarise_chunk(provider, statuses))
        yield pd.DataFrame([row], columns=["session_id", "provider", "chunk", "requests", "has_s", "f0", "tail", "max_after"])

    timeout = GroupStateTimeout.EventTimeTimeout if max_lateness else GroupStateTimeout.NoTimeout
    summaries = requests.groupBy("session_id", "provider", "chunk").applyInPandasWithState(changed, CHUNK_SCHEMA, _STATE, "update", timeout)
    query = (
        summaries.writeStream.outputMode("update")
        .foreachBatch(lambda b, i: write_batch(b.withColumn("_batch", F.lit(int(i))), sink, i))
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint", "health"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(query)
    figures = F.struct("requests", "has_s", "f0", "tail", "max_after")
    latest = read_sink(spark, sink, CHUNK_SCHEMA + ", _batch bigint").groupBy("session_id", "provider", "chunk").agg(F.max_by(figures, "_batch").alias("s"))
    carried = carried_streaks(latest.select("session_id", "provider", "chunk", "s.*"), threshold)
    return carried.groupBy("session_id", "provider").agg(
        F.sum("requests").alias("requests"), F.max_by("end", "chunk").cast("int").alias("streak"), F.max("reached").alias("disabled")
    )
