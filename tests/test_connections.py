"""Connections to hold, against Python's XML parser over every landed timetable."""

import datetime as dt
import os
import re
import xml.etree.ElementTree as ET

import pytest

from railpulse.operators.connections import connections_to_hold
from railpulse.plans import feeds


def _time(text):
    try:
        return dt.datetime.strptime(text, "%y%m%d%H%M") if text and re.fullmatch("[0-9]{10}", text) else None
    except ValueError:
        return None


def _late(ar):
    text = ar.get("tl", "") if ar is not None else ""
    return int(text) if re.fullmatch("[+-]?[0-9]+", text) else 0


def _missed(body):
    try:
        trains = list(ET.fromstring(body.strip()).iter("s"))
    except ET.ParseError:
        return
    stops = [(s.find("ar"), s.find("dp")) for s in trains]
    for i, (ar, _) in enumerate(stops):
        arrival = _time(ar.get("pt")) if ar is not None else None
        if arrival is None or _late(ar) <= 600:
            continue
        expected = arrival + dt.timedelta(seconds=_late(ar))
        for j, (other, dp) in enumerate(stops):
            departure = _time(dp.get("pt")) if dp is not None else None
            if i == j or departure is None or departure < arrival:
                continue
            leaves = departure + dt.timedelta(seconds=max(_late(other), 0))
            if leaves < expected:
                line = other.get("l") if other is not None else None
                yield i, j, ar.get("l"), line, dp.get("ppth"), expected, leaves, (expected - leaves).total_seconds() / 60


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_connections_match_python(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    if not os.path.isdir(folder):
        pytest.skip("table folder missing")
    rows = spark.read.parquet(os.path.join(folder, "departure_payloads.parquet")).where("status = 200 and provider = 'iris' and body is not null")
    want = {(r.payload_id, *found) for r in rows.collect() for found in _missed(r.body)}
    columns = ["payload_id", "late_train", "held_train", "late_line", "held_line", "destination", "arrival", "departure", "hold_minutes"]
    got = [tuple(r) for r in feeds.connections_to_hold(spark, folder).select(*columns).collect()]
    assert len(got) == len(set(got)) and set(got) == want
    assert want


def test_bodies_are_whole_and_text_is_as_written(spark):
    # Timetables are made up for the test.
    body = '<timetable><s><ar pt="2603100800" tl="1200" l=" RE 1 "/></s><s><dp pt="2603100810" ppth="Köln|Bonn"/></s></timetable>'
    rows = [(i, "A", "iris", 200, text) for i, text in enumerate([body, body + "<x>", body + "junk"])]
    found = connections_to_hold(spark.createDataFrame(rows, "payload_id bigint, station string, provider string, status int, body string")).collect()
    assert [(r.payload_id, r.late_line, r.hold_minutes) for r in found] == [(0, " RE 1 ", 10.0)]
