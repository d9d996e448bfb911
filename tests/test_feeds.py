"""Feed operators against hand-worked results and a brute-force re-computation."""

import datetime as dt
import math

from pyspark.sql import functions as F

from railpulse.operators import feeds as ops
from railpulse.sources import payloads as parse
from tests.compare import same_rows
from tests.test_payloads import SCHEMA, T0

MIN = dt.timedelta(minutes=1)


def test_fusion_examples(spark):
    schema = "station string, poll_id bigint, provider string, polled_at timestamp_ntz, reading bigint"
    rows = [("A", 1, "v6", T0, 20), ("A", 1, "vbb", T0, 15), ("B", 1, "iris", T0, 10), ("B", 1, "v6", T0, 20), ("B", 1, "vbb", T0, 15)]
    got = {r.station: r.delay_minutes for r in ops.fuse_readings(spark.createDataFrame(rows, schema)).collect()}
    assert math.isclose(got["A"], 18.333333333333332) and math.isclose(got["B"], 12.5)
    zero = ops.fuse_readings(spark.createDataFrame([("C", 1, "v6", T0, 5)], schema), weights={"v6": 0.0}, other=0.0).first()
    assert zero.delay_minutes == 0.0


def test_readings_first_departure_only(spark):
    rows = [
        (1, 1, 1, "v6", "A", T0, T0, 200, '{"departures":[{"delay":null},{"delay":600}]}'),
        (2, 1, 1, "vbb", "A", T0, T0, 200, '[{"delay":-90},{"delay":600}]'),
        (3, 1, 1, "iris", "A", T0, T0, 200, '<timetable><s><ar tl="125"/></s></timetable>'),
        (4, 1, 1, "iris", "A", T0 + MIN, T0, 200, '<timetable><s><ar tl="999"/></s></timetable>'),
    ]
    got = {r.provider: r.reading for r in ops.provider_readings(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {"vbb": -2, "iris": 2}


def test_failover(spark):
    rows = [
        (1, 1, 1, "v6", "A", T0, T0, 200, "[]"),
        (2, 1, 1, "vbb", "A", T0, T0, 200, '[{"delay":60},{"delay":120}]'),
        (3, 1, 2, "v6", "A", T0, T0, 200, '[{"delay":30}]'),
        (4, 1, 2, "vbb", "A", T0, T0, 200, '[{"delay":60}]'),
        (5, 1, 3, "v6", "A", T0, T0, 503, '[{"delay":30}]'),
        (6, 1, 3, "iris", "A", T0, T0, 200, '<timetable><s><ar tl="60"/></s></timetable>'),
    ]
    kept = ops.departure_failover(parse.parse_departure_payloads(spark.createDataFrame(rows, SCHEMA)))
    assert sorted((r.poll_id, r.provider, r.pos) for r in kept.collect()) == [(1, "vbb", 0), (1, "vbb", 1), (2, "v6", 0)]


def test_feed_health_examples(spark):
    def run(provider, statuses):
        rows = [(i + 1, 7, i, provider, "A", T0 + i * MIN, T0, s, "") for i, s in enumerate(statuses)]
        out = ops.feed_health(spark.createDataFrame(rows, SCHEMA)).orderBy("polled_at").collect()
        return [r.streak for r in out], [r.disabled for r in out]

    assert run("v6", [503, 503, 200, 503]) == ([1, 2, 0, 1], [False] * 4)
    assert run("v6", [503, 429, 503, 503]) == ([1, 1, 2, 3], [False, False, False, True])
    assert run("vbb", [503, 429, 503, 200, 200]) == ([1, 2, 3, 0, 0], [False, False, True, True, True])


def brute_force_ingest(payloads, stations, routes):
    """Plain-Python re-statement of the stored-row rules for small inputs."""
    import json
    from datetime import datetime

    seen, deps = set(), {}
    for p in payloads:
        if p["payload_id"] in seen or p["status"] != 200 or p["provider"] not in ("v6", "vbb"):
            continue
        seen.add(p["payload_id"])
        body = p["body"].lstrip()
        try:
            j = json.loads(body)
        except ValueError:
            continue
        arr = j.get("departures") if isinstance(j, dict) else j
        for pos, d in enumerate(arr or []):
            deps.setdefault((p["station"], p["poll_id"]), []).append((p, pos, d))
    out = []
    for (station, poll), items in deps.items():
        v6 = [x for x in items if x[0]["provider"] == "v6"]
        keep = v6 if v6 else [x for x in items if x[0]["provider"] == "vbb"]
        for p, pos, d in keep:
            if station not in stations:
                continue
            raw = d.get("delay") // 60 if d.get("delay") is not None else (d.get("delayInMinutes") if d.get("delayInMinutes") is not None else 0)
            w = d.get("when")
            if not w:
                hour = 0
            else:
                try:
                    hour = datetime.fromisoformat(w.replace("Z", "+00:00")).hour
                except ValueError:
                    hour = 12
            direction = d.get("direction")
            low = (direction or "").lower()
            km = routes.get((station, direction.lower()), 50.0) if direction is not None else 50.0
            out.append((p["payload_id"], pos, stations[station], km, hour, p["polled_at"].weekday(), int(7 <= hour <= 9 or 16 <= hour <= 18), int("köln" in low or "cologne" in low), float(max(0, raw)), "real", p["polled_at"]))
    return sorted(out)


def test_ingest_matches_brute_force(spark):
    bodies = [
        ("v6", "Varnholt Hbf", 200, ' {"departures":[{"delay":125,"when":"2026-03-10T17:05:00+01:00","direction":"Ründorf"},{"delay":null,"delayInMinutes":4,"when":"","direction":"KÖLN Hbf"}]}'),
        ("vbb", "Varnholt Hbf", 200, '[{"delay":900,"when":"2026-03-10T08:00:00","direction":"x"}]'),
        ("vbb", "Ründorf Hbf", 200, '[{"delay":-90,"when":"--:--","direction":"Varnholt"},{"when":"2026-03-10T07:59:00Z","direction":null}]'),
        ("v6", "Ründorf Hbf", 200, '{"departures":[]}'),
        ("vbb", "Nowhere", 200, '[{"delay":60}]'),
        ("v6", "Varnholt Hbf", 200, '{"departures":[{"delay":6'),
    ]
    rows = [(i + 1, 1, 1, prov, st, T0 + i * MIN, T0, status, b) for i, (prov, st, status, b) in enumerate(bodies)]
    rows.append(rows[0])
    p = spark.createDataFrame(rows, SCHEMA)
    st = spark.createDataFrame([(1, "Varnholt Hbf"), (3, "Ründorf Hbf")], "id bigint, name string")
    rt = spark.createDataFrame([("Varnholt Hbf", "ründorf", 53.0)], "from_station string, to_city string, distance_km double")
    kept = ops.departure_failover(parse.parse_departure_payloads(p))
    obs, unknown = ops.normalize_departures(kept, st, rt)
    got = sorted(tuple(r) for r in obs.select("payload_id", "pos", "station_id", "distance_km", "time_of_day", "day_of_week", "is_peak_hour", "is_cologne_bottleneck", "delay_minutes", "source", "api_timestamp").collect())
    want = brute_force_ingest([r.asDict() for r in p.collect()], {"Varnholt Hbf": 1, "Ründorf Hbf": 3}, {("Varnholt Hbf", "ründorf"): 53.0})
    assert got == want
    assert [r.station for r in unknown.collect()] == ["Nowhere"]
    assert F is not None


def single_window_feed_health(payloads):
    """Direct re-statement with one window per (session, provider), for comparison."""
    from pyspark.sql import Window

    reqs = payloads.select("payload_id", "session_id", "provider", "polled_at", "status").dropDuplicates(["payload_id"])
    fail = F.when(F.col("status") == 200, 0).when((F.col("status") == 429) & F.col("provider").isin("v6", "iris"), 0).otherwise(1)
    w = Window.partitionBy("session_id", "provider").orderBy("polled_at", "payload_id").rowsBetween(Window.unboundedPreceding, 0)
    s = reqs.withColumn("f", fail).withColumn("isl", F.sum((F.col("status") == 200).cast("int")).over(w))
    wi = Window.partitionBy("session_id", "provider", "isl").orderBy("polled_at", "payload_id").rowsBetween(Window.unboundedPreceding, 0)
    s = s.withColumn("streak", F.sum("f").over(wi).cast("int"))
    return s.withColumn("disabled", F.max(F.col("streak") >= 3).over(w)).select("payload_id", "session_id", "provider", "polled_at", "status", "streak", "disabled")


def test_chunked_feed_health_equals_single_window(spark, sf001):
    p = spark.read.parquet(f"{sf001}/departure_payloads.parquet")
    want = single_window_feed_health(p)
    for chunk in ("1 minute", "7 minutes", "1 hour", "1 day"):
        got = ops.feed_health(p, chunk=chunk)
        assert same_rows(got, want), chunk
