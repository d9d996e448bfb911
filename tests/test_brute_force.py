"""Jobs checked against pandas re-computations on the sf0.01 tables."""

import math
import os

import numpy as np

from railpulse.operators import feeds as ops
from railpulse.plans import feeds, stats
from railpulse.plans import datasets as dplans


def test_approx_quantile_ranks(spark, sf001):
    pdf = spark.read.parquet(os.path.join(sf001, "real_delays.parquet")).select("station_id", "delay_minutes").toPandas().dropna(subset=["delay_minutes"])
    got = {r.station_id: r for r in stats.approx_delay_quantiles(spark, sf001).collect()}
    for sid, part in pdf.groupby("station_id"):
        vals = np.sort(part["delay_minutes"].astype(float).to_numpy())
        n = len(vals)
        r = got[int(sid)]
        assert r.rows == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = np.nonzero(vals == v)[0] + 1
            assert len(ranks) and min(abs(ranks - target)) <= 0.01 * n + 1e-9


def test_approx_distinct_directions(spark, sf001):
    deps = feeds.parse_departure_payloads(spark, sf001).select("station", "direction").toPandas()
    got = {r.station: r for r in feeds.approx_distinct_directions(spark, sf001).collect()}
    for st, part in deps.groupby("station"):
        exact = part["direction"].dropna().nunique()
        assert got[st].departures == len(part)
        assert abs(got[st].directions - exact) <= 0.05 * max(exact, 1)


def test_provider_reliability(spark, sf001):
    p = spark.read.parquet(os.path.join(sf001, "departure_payloads.parquet"))
    readings = ops.provider_readings(p).toPandas()
    fused = ops.fuse_readings(ops.provider_readings(p)).select("station", "poll_id", "delay_minutes").toPandas()
    j = readings.merge(fused, on=["station", "poll_id"])
    got = {r.provider: r for r in feeds.provider_reliability(spark, sf001).collect()}
    for prov, part in j.groupby("provider"):
        r = got[prov]
        assert r.polls == len(fused) and r.readings == len(part)
        assert math.isclose(r.coverage, len(part) / len(fused))
        assert math.isclose(r.mean_abs_dev, float(np.mean(np.abs(part["reading"] - part["delay_minutes"]))), rel_tol=1e-9)


def test_real_quota_is_the_first_rows(spark, sf001):
    fused = feeds.fused_observations(spark, sf001).toPandas().sort_values(["poll_time", "station", "poll_id"])
    got = dplans.real_quota(spark, sf001, n_samples=500, real_ratio=0.3).orderBy("rank").toPandas()
    want = fused.head(150)
    assert list(got["rank"]) == list(range(1, 151))
    assert list(zip(got["station"], got["poll_id"])) == list(zip(want["station"], want["poll_id"]))


def test_departure_board(spark, sf001):
    p = spark.read.parquet(os.path.join(sf001, "departure_payloads.parquet")).toPandas()
    first3 = p.sort_values("payload_id").drop_duplicates("station")["station"].head(3).tolist()
    board = feeds.live_departure_board(spark, sf001).toPandas()
    assert sorted(board["Station"].unique()) == sorted(first3)
    for st, part in board.groupby("Station"):
        assert list(part.sort_values("slot")["slot"]) == list(range(1, len(part) + 1))
        assert len(part) <= 3 and part["Time"].between(0, 23).all() and (part["Delay"] >= 0).all()
        assert part["source"].nunique() == 1
    ghost = feeds.live_departure_board(spark, sf001, stations=["No Such Station"]).toPandas()
    assert list(ghost["slot"]) == [1, 2, 3] and set(ghost["source"]) == {"synthetic"}
    assert all(round(d, 1) == d for d in ghost["Delay"])
