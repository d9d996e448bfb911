"""Body-level results on the real landed payloads against Python's own JSON and XML parsers."""

import json
import os
import xml.etree.ElementTree as ET

import pyarrow.parquet as pq
import pytest

from railpulse.operators import feeds as ops
from railpulse.sources import payloads as parse


def _rows(base):
    t = pq.read_table(os.path.join(base, "departure_payloads.parquet")).to_pylist()
    seen, out = set(), []
    for r in t:
        if r["payload_id"] not in seen:
            seen.add(r["payload_id"])
            out.append(r)
    return t, out


def _xml(body):
    try:
        return ET.fromstring(body.lstrip())
    except ET.ParseError:
        return None


def _xml_delay(body):
    root = _xml(body)
    if root is None:
        return None
    for ar in root.iter("ar"):
        tl = ar.get("tl")
        if tl:
            try:
                return int(tl) // 60
            except ValueError:
                return None
    return None


def _json(body):
    b = body.lstrip()
    if not b[:1] in ("{", "["):
        return None, True
    try:
        return json.loads(b), False
    except ValueError:
        return None, True


def _departures(j):
    if isinstance(j, dict):
        d = j.get("departures")
        return d if isinstance(d, list) else []
    return j if isinstance(j, list) else []


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip("table folder missing")
    return path


def test_xml_delay(spark, base):
    _, rows = _rows(base)
    want = {r["payload_id"]: _xml_delay(r["body"]) for r in rows if r["provider"] == "iris" and r["status"] == 200}
    got = {r.payload_id: r.delay_minutes for r in parse.extract_xml_delay(spark.read.parquet(os.path.join(base, "departure_payloads.parquet"))).collect()}
    assert got == want


def test_provider_readings(spark, base):
    _, rows = _rows(base)
    first = {}
    for r in sorted(rows, key=lambda r: r["payload_id"]):
        if r["status"] != 200:
            continue
        first.setdefault((r["station"], r["poll_id"], r["provider"]), r)
    want = {}
    for k, r in first.items():
        if r["provider"] == "iris":
            reading = _xml_delay(r["body"])
        else:
            j, _ = _json(r["body"])
            deps = _departures(j)
            d = deps[0].get("delay") if deps and isinstance(deps[0], dict) else None
            reading = d // 60 if isinstance(d, int) else None
        if reading is not None:
            want[k] = reading
    got = {(r.station, r.poll_id, r.provider): r.reading for r in ops.provider_readings(spark.read.parquet(os.path.join(base, "departure_payloads.parquet"))).collect()}
    assert got == want


def test_quality_report(spark, base):
    table, rows = _rows(base)
    want = {}
    copies = {}
    for r in table:
        copies[r["payload_id"]] = copies.get(r["payload_id"], 0) + 1
    for r in rows:
        key = (r["provider"], r["status"])
        w = want.setdefault(key, [0, 0, 0, 0, 0, 0])
        w[0] += 1
        w[1] += copies[r["payload_id"]] - 1
        body = r["body"] or ""
        if not body.strip():
            w[2] += 1
        elif r["provider"] == "iris":
            root = _xml(body)
            if root is None:
                w[3] += 1
            elif not list(root.iter("s")):
                w[4] += 1
        else:
            j, bad = _json(body)
            if bad:
                w[3] += 1
            elif not _departures(j):
                w[4] += 1
        if (r["landed_at"] - r["polled_at"]).total_seconds() > 600:
            w[5] += 1
    got = {(r.provider, r.status): [r.payloads, r.duplicate_rows, r.empty, r.unparseable, r.no_departures, r.late] for r in ops.payload_quality_report(spark.read.parquet(os.path.join(base, "departure_payloads.parquet"))).collect()}
    assert got == {k: v for k, v in want.items()}
