"""Streaming ingest of landed departure responses, and 15-minute delay history over its output.

Payloads are read in landing order; a payload that landed more than the watermark after it
was polled is late and dropped. Responses are held per (station, poll) until the round is
complete, because the provider failover decision needs every provider's answer; complete
rounds are then parsed and normalised by the batch operators and appended per micro-batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railpulse.config import WATERMARK
from railpulse.operators import feeds as ops
from railpulse.operators.stations import learnt_station_ids
from railpulse.operators.stats import delay_windows, merge_delay_windows
from railpulse.sources import payloads as parse
from railpulse.sources.paths import child_names
from railpulse.streaming.common import (
    CLOSED_SCHEMA, OPEN_BATCH, PAYLOAD_SCHEMA, closed_rounds, hold_until_complete, open_rounds, read_landing, read_sink, run_batches, run_to_end, write_batch,
)

STORED_SCHEMA = (
    "payload_id bigint, pos int, station_id bigint, distance_km double, time_of_day int, day_of_week int, "
    "is_peak_hour int, is_cologne_bottleneck int, delay_minutes double, source string, api_timestamp timestamp_ntz"
)
LEARNT_SCHEMA = "id bigint, name string, eva string, ds100 string, latitude double, longitude double"
SEEN_SCHEMA = "station string, departures bigint"
REJECT_SCHEMA = "payload_id bigint, pos int, station string, poll_id bigint, polled_at timestamp_ntz, reason string"
STORED_COLUMNS = [c.split()[0] for c in STORED_SCHEMA.split(", ")]


def _on_time(payloads: DataFrame, watermark: str) -> DataFrame:
    return payloads.filter(~ops.late_payload(watermark=watermark))


def _store_rounds(payloads: DataFrame, batch_id: int, stations: DataFrame, routes: DataFrame, out_dir: str, ensemble=None, directory: DataFrame | None = None) -> None:
    """Parse, fail over, normalise and store complete rounds as the folders of one batch, replacing an earlier attempt."""
    folder = lambda name: os.path.join(out_dir, name)
    parsed = parse.parse_payload_bodies(payloads).persist()
    kept = ops.departure_failover(parse.explode_departures(parsed)).persist()
    if directory is not None:
        seen = kept.groupBy("station").agg(F.count("*").alias("departures")).persist()
        learnt = learnt_station_ids(seen.select("station"), stations, directory).persist()
        write_batch(seen, folder("seen"), batch_id)
        new = learnt.filter("match = 'new'").select(F.col("station_id").alias("id"), F.col("station").alias("name"), "eva", "ds100", "latitude", "longitude")
        write_batch(new, folder("learnt_stations"), batch_id)
        stations = learnt.select(F.col("station_id").alias("id"), F.col("station").alias("name"))
    obs, unknown = ops.normalize_departures(kept, stations, routes)
    obs = obs.select(*STORED_COLUMNS).persist()
    write_batch(obs, folder("delays"), batch_id)
    if ensemble is not None:
        write_batch(score_departures(ensemble, obs), folder("scored"), batch_id)
    unreadable = parse.body_rejects(parsed).withColumn("pos", F.lit(None).cast("int"))
    write_batch(unknown.unionByName(unreadable.select(*unknown.columns)), folder("rejects"), batch_id)
    for stored in [obs, kept, parsed] if directory is None else [obs, learnt, seen, kept, parsed]:
        stored.unpersist()


def stream_departures(
    spark: SparkSession,
    landing_dir: str,
    stations: DataFrame,
    routes: DataFrame,
    out_dir: str,
    watermark: str = WATERMARK,
    files_per_trigger: int | None = 1,
    drain: bool = True,
    ensemble=None,
    directory: DataFrame | None = None,
) -> DataFrame:
    """Run the ingest stream over everything landed so far and return the stored rows.

    ``out_dir`` holds ``checkpoint/``, the sink ``delays/``, the closed ``rounds/`` and the
    quarantine ``rejects/``. Rerunning resumes from the checkpoint. Every batch depends on its own
    rows alone and replaces its folders, so a repeated one stores the same rows. With ``drain`` the
    rounds still open at the end of the input are added as far as they have come.
    With an ``ensemble`` (a :class:`railpulse.ensemble.DelayEnsemble`) every stored departure is
    also scored in the same micro-batch and written to ``scored/``. With a ``directory`` of looked-up
    stations, those that ``stations`` lacks are learnt (see :func:`stream_learn_stations`).
    """
    rounds_dir = os.path.join(out_dir, "rounds")
    stations = stations.cache()
    routes = routes.cache()
    if directory is not None:
        directory = directory.cache()  # else every batch would parse the lookups again
    landed = _on_time(read_landing(spark, landing_dir, PAYLOAD_SCHEMA, files_per_trigger), watermark)
    held = hold_until_complete(landed, ["station", "poll_id"], "polled_at", watermark)

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _store_rounds(batch, batch_id, stations, routes, out_dir, ensemble, directory)
        write_batch(closed_rounds(batch), rounds_dir, batch_id)
        batch.unpersist()

    run_batches(held, process, os.path.join(out_dir, "checkpoint", "departures"))
    if drain:
        drain_departures(spark, landing_dir, stations, routes, out_dir, watermark, ensemble, directory)
    return read_sink(spark, os.path.join(out_dir, "delays"), STORED_SCHEMA, with_open=drain)


def score_departures(ensemble, stored: DataFrame) -> DataFrame:
    """Forecast delay of each stored departure from its own features, with its recommended action."""
    from railpulse.operators.datasets import engineer_features
    from railpulse.operators.journeys import recommend_action

    feats = engineer_features(stored.drop("delay_minutes").withColumnRenamed("api_timestamp", "_ts"))
    scored = ensemble.transform(feats)
    return scored.select(
        "payload_id", "pos", "station_id", F.col("_ts").alias("api_timestamp"), "forecast", recommend_action(F.col("forecast")).alias("action")
    )


def drain_departures(
    spark: SparkSession, landing_dir: str, stations, routes, out_dir: str, watermark: str = WATERMARK, ensemble=None, directory: DataFrame | None = None
) -> None:
    """Store the rounds that are still open when the landed input ends, as far as they have come.

    They aren't marked as closed: a later run replaces them, and its stream stores them again once
    they are complete.
    """
    payloads = _on_time(spark.read.schema(PAYLOAD_SCHEMA).parquet(landing_dir), watermark)
    recent, closed = open_rounds(payloads, read_sink(spark, os.path.join(out_dir, "rounds"), CLOSED_SCHEMA), watermark)
    todo = recent.join(closed, ["station", "poll_id"], "left_anti")
    _store_rounds(todo, OPEN_BATCH, stations, routes, out_dir, ensemble, directory)


def stream_learn_stations(
    spark: SparkSession,
    landing_dir: str,
    stations: DataFrame,
    directory: DataFrame,
    routes: DataFrame,
    out_dir: str,
    watermark: str = WATERMARK,
    files_per_trigger: int | None = 1,
) -> DataFrame:
    """Store departures as they arrive, those of stations new to the dimension included.

    New stations go to ``learnt_stations/`` with what the ``directory`` of looked-up stations knows of
    them (see :func:`learnt_stations`), and their departures to ``delays/`` under their ids. The ids follow from
    the stations alone, so batches may be cut in any way and repeated.

    Returns one row per station with departures: ``station``, ``match``, ``stored_id``, ``station_id`` and ``departures``.
    """
    stream_departures(spark, landing_dir, stations, routes, out_dir, watermark, files_per_trigger, directory=directory)
    seen = read_sink(spark, os.path.join(out_dir, "seen"), SEEN_SCHEMA).groupBy("station").agg(F.sum("departures").alias("departures"))
    ids = learnt_station_ids(seen.select("station"), stations, directory).select("station", "match", "stored_id", "station_id")
    return ids.join(seen, "station")


def learnt_stations(spark: SparkSession, out_dir: str) -> DataFrame:
    """The stations that a stream has learnt, one row per id; of several names the first one."""
    rows = read_sink(spark, os.path.join(out_dir, "learnt_stations"), LEARNT_SCHEMA)
    first = F.min_by(F.struct("name", "eva", "ds100", "latitude", "longitude"), "name").alias("first")
    return rows.groupBy("id").agg(first).select("id", "first.*")


HISTORY_SCHEMA = "station_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, rows bigint, mean_delay double, max_delay double"
WINDOW_SCHEMA = "station_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, rows bigint, total double, max_delay double"


def _store_windows(spark: SparkSession, delays_dir: str, windows_dir: str, width: str):
    """Keep the delay windows of each stored batch beside the others, replacing those of a batch written again."""

    def process(new: DataFrame, _: int) -> None:
        changed = [r["batch_id"] for r in new.select("batch_id").distinct().collect()]
        stored = spark.read.schema(f"{STORED_SCHEMA}, batch_id bigint").parquet(delays_dir).filter(F.col("batch_id").isin(changed))
        windows = delay_windows(stored, "batch_id", width=width)
        windows.write.partitionBy("batch_id").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(windows_dir)

    return process


def stream_delay_history(
    spark: SparkSession, delays_dir: str, out_dir: str, watermark: str = WATERMARK, width: str = "15 minutes", files_per_trigger: int = 40
) -> DataFrame:
    """15-minute rows, mean and max delay per station over the stored-delay stream.

    A window is appended once the watermark passes its end. Number, sum and maximum of each
    stored batch are kept in ``windows/``, from which the windows still open when the input ends,
    or changed by later rows, are completed (the final flush). A restart therefore reads the
    departures stored since, not the old ones.
    """
    sink, windows_dir = os.path.join(out_dir, "history"), os.path.join(out_dir, "windows")
    closed, schema = F.coalesce("batch_id", F.lit(0)) < OPEN_BATCH, f"{STORED_SCHEMA}, batch_id bigint"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(delays_dir).filter(closed)
    agg = (
        stream.filter(F.col("api_timestamp").isNotNull() & F.col("delay_minutes").isNotNull())
        .withColumn("_event", F.col("api_timestamp").cast("timestamp"))
        .withWatermark("_event", watermark)
        .groupBy("station_id", F.window("_event", width).alias("w"))
        .agg(F.count("*").alias("rows"), F.avg("delay_minutes").alias("mean_delay"), F.max("delay_minutes").alias("max_delay"))
        .select(
            "station_id",
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            F.col("w.end").cast("timestamp_ntz").alias("window_end"),
            "rows",
            "mean_delay",
            "max_delay",
        )
    )
    q = (
        agg.writeStream.outputMode("append")
        .foreachBatch(lambda b, i: write_batch(b, sink, i))
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint", "history"))
        .trigger(availableNow=True)
        .start()
    )
    new = spark.readStream.schema(schema).parquet(delays_dir).filter(closed)
    windows = (
        new.writeStream.foreachBatch(_store_windows(spark, delays_dir, windows_dir, width))
        .option("checkpointLocation", os.path.join(out_dir, "checkpoint", "windows"))
        .trigger(availableNow=True)
        .start()
    )
    run_to_end(q)
    run_to_end(windows)

    columns = [c.split()[0] for c in HISTORY_SCHEMA.split(", ")]
    emitted = read_sink(spark, sink, HISTORY_SCHEMA, with_open=False)
    parts, still_open = read_sink(spark, windows_dir, WINDOW_SCHEMA), f"batch_id={OPEN_BATCH}"
    if still_open in child_names(spark, delays_dir):
        parts = parts.unionByName(delay_windows(spark.read.schema(STORED_SCHEMA).parquet(os.path.join(delays_dir, still_open)), width=width))
    now = merge_delay_windows(parts).select(*columns)
    same = [F.col(f"now.{c}") == F.col(f"emitted.{c}") for c in ("station_id", "window_start", "rows", "max_delay")]
    same.append(F.abs(F.col("now.mean_delay") - F.col("emitted.mean_delay")) < 1e-6)  # sums may differ in their last digits
    write_batch(now.alias("now").join(emitted.alias("emitted"), same, "left_anti").select(*columns), sink, OPEN_BATCH)
    flushed = spark.read.schema(HISTORY_SCHEMA).parquet(os.path.join(sink, f"batch_id={OPEN_BATCH}"))
    return emitted.join(flushed, ["station_id", "window_start"], "left_anti").select(*columns).unionByName(flushed)
