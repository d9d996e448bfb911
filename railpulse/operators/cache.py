"""Value-cache log operators: as-of lookup of the latest fresh value."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railpulse.config import CACHE_TTL
from railpulse.operators.common import epoch_seconds_ntz, interval_micros, micros_between


def fresh_value_lookup(ops: DataFrame, ttl: str = CACHE_TTL) -> DataFrame:
    """Answer each ``get`` with the key's last earlier ``set`` if it is strictly younger than ``ttl``.

    Only a set within ``ttl`` before the get can answer it, so the log is cut into time
    buckets of one ``ttl``: a get's candidate is the last set earlier in its own
    ``(key, bucket)``, else the last set of the key's previous bucket. The window runs per
    ``(key, bucket)``, so a busy key is spread over its buckets instead of one task.
    """
    ttl_us = interval_micros(ttl)
    bucket = F.floor(epoch_seconds_ntz("ts") * F.lit(1_000_000) / F.lit(ttl_us)).cast("bigint")
    o = ops.select("seq", "key", "op", "value", "ts").withColumn("bucket", bucket)
    setv = F.when(F.col("op") == "set", F.struct(F.col("ts").alias("s_ts"), F.col("seq").alias("s_seq"), F.col("value").alias("s_value")))
    w = Window.partitionBy("key", "bucket").orderBy("ts", "seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inb = o.withColumn("cand", F.last(setv, ignorenulls=True).over(w)).filter(F.col("op") == "get")
    last_in_bucket = (
        o.filter(F.col("op") == "set")
        .groupBy("key", "bucket")
        .agg(F.max_by(F.struct(F.col("ts").alias("s_ts"), F.col("seq").alias("s_seq"), F.col("value").alias("s_value")), F.struct("ts", "seq")).alias("prev"))
        .withColumn("bucket", F.col("bucket") + 1)
    )
    j = inb.join(last_in_bucket, ["key", "bucket"], "left")
    cand = F.coalesce(F.col("cand"), F.col("prev"))
    fresh = cand.isNotNull() & (micros_between(cand["s_ts"], F.col("ts")) < F.lit(ttl_us))
    return j.select(
        "seq",
        "key",
        "ts",
        F.when(fresh, cand["s_value"]).alias("value"),
        F.when(fresh, cand["s_seq"]).alias("set_seq"),
    )
