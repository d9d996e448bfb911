"""Corrections of the streamed delay store for payloads that landed too late for the stream."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.config import WATERMARK
from railpulse.operators import feeds as ops
from railpulse.sources import payloads as parse
from railpulse.sources.paths import child_names
from railpulse.streaming.common import read_sink
from railpulse.streaming.departures import STORED_COLUMNS, STORED_SCHEMA

KEY = ["payload_id", "pos"]
CHANGE_SCHEMA = f"{STORED_SCHEMA}, change string, run int"


def late_departure_changes(payloads: DataFrame, stored: DataFrame, stations: DataFrame, routes: DataFrame, watermark: str = WATERMARK) -> DataFrame:
    """What to ``add`` to the stored departures and what to ``remove``, so that late payloads count as if they had come in time.

    Only collection rounds with a late payload can differ, so only their bodies are parsed again. A late
    response of the primary provider withdraws the departures that the backup provider had given.
    """
    late = payloads.filter(ops.late_payload(watermark=watermark)).select("station", "poll_id").distinct()
    touched = payloads.join(late, ["station", "poll_id"], "left_semi")
    wanted, _ = ops.normalize_departures(ops.departure_failover(parse.parse_departure_payloads(touched)), stations, routes)
    wanted = wanted.select(*STORED_COLUMNS)
    present = stored.join(touched.select("payload_id").distinct(), "payload_id", "left_semi").select(*STORED_COLUMNS)
    added = wanted.join(present.select(*KEY), KEY, "left_anti").withColumn("change", F.lit("add"))
    removed = present.join(wanted.select(*KEY), KEY, "left_anti").withColumn("change", F.lit("remove"))
    return added.unionByName(removed)


def corrected_departures(spark: SparkSession, out_dir: str) -> DataFrame:
    """The departures that a stream has stored below ``out_dir``, with all corrections applied.

    Corrections are kept beside the store, whose files stay as they are; the last one of a departure counts.
    """
    stored, corrections = read_sink(spark, os.path.join(out_dir, "delays"), STORED_SCHEMA), os.path.join(out_dir, "corrections")
    if not _runs(spark, corrections):
        return stored
    changes = spark.read.schema(CHANGE_SCHEMA).parquet(corrections)
    last = changes.groupBy(*KEY).agg(F.max_by(F.struct("change", *[c for c in STORED_COLUMNS if c not in KEY]), "run").alias("last")).select(*KEY, "last.*")
    return stored.join(last.select(*KEY), KEY, "left_anti").unionByName(last.filter("change = 'add'").drop("change"))


def _runs(spark: SparkSession, folder: str) -> list[int]:
    return [int(name.removeprefix("run=")) for name in child_names(spark, folder) if name.startswith("run=")]


def backfill_late_departures(
    spark: SparkSession, payloads: DataFrame, stations: DataFrame, routes: DataFrame, out_dir: str, watermark: str = WATERMARK
) -> DataFrame:
    """Bring a streamed store up to what a batch run over all ``payloads`` gives, and return the changes.

    The changes are computed against the corrected store and added to its corrections as a folder of
    their own, so a repeated run finds nothing left to change.
    """
    changes = late_departure_changes(payloads, corrected_departures(spark, out_dir), stations, routes, watermark)
    folder = os.path.join(out_dir, "corrections")
    path = os.path.join(folder, f"run={max(_runs(spark, folder), default=0) + 1}")
    changes.write.parquet(path)
    return spark.read.parquet(path).select(*KEY, "change", *[c for c in STORED_COLUMNS if c not in KEY])
