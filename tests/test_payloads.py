"""Payload parsing on small invented bodies, including broken ones."""

import datetime as dt

from railpulse.sources import payloads as parse

T0 = dt.datetime(2026, 3, 10, 8, 0, 0)
SCHEMA = "payload_id bigint, session_id bigint, poll_id bigint, provider string, station string, polled_at timestamp_ntz, landed_at timestamp_ntz, status int, body string"


def payloads(spark, rows):
    full = [(i + 1, 1, poll, prov, st, T0, T0, status, body) for i, (poll, prov, st, status, body) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMA)


def test_departure_bodies(spark):
    rows = [
        (1, "v6", "A", 200, '  \n{"departures":[{"delay":60,"when":"2026-03-10T08:05:00+01:00","direction":"Köln","line":{"name":"S 1"}},{"delay":null,"delayInMinutes":3}]}'),
        (1, "vbb", "A", 200, '[{"delay":-90,"when":"","direction":null}]'),
        (2, "v6", "A", 200, '{"departures":[{"delay":60},{"del'),
        (2, "vbb", "A", 200, "<html>busy</html>"),
        (3, "v6", "A", 200, ""),
        (3, "vbb", "A", 503, '[{"delay":60}]'),
        (4, "v6", "A", 200, '{"departures":[]}'),
        (4, "iris", "A", 200, "<timetable/>"),
    ]
    p = payloads(spark, rows)
    got = sorted((r.payload_id, r.pos, r.delay, r.delay_in_minutes, r.when_text, r.direction, r.line) for r in parse.parse_departure_payloads(p).collect())
    assert got == [
        (1, 0, 60, None, "2026-03-10T08:05:00+01:00", "Köln", "S 1"),
        (1, 1, None, 3.0, None, None, None),
        (2, 0, -90, None, "", None, None),
    ]
    rejects = sorted(r.payload_id for r in parse.departure_rejects(p).collect())
    assert rejects == [3, 4, 5]


def test_duplicate_landing_counts_once(spark):
    body = '[{"delay":120}]'
    rows = [(1, 1, 1, "vbb", "A", T0, T0, 200, body), (1, 1, 1, "vbb", "A", T0, T0, 200, body)]
    p = spark.createDataFrame(rows, SCHEMA)
    assert parse.parse_departure_payloads(p).count() == 1


def test_timetable_delay(spark):
    rows = [
        (1, "iris", "A", 200, '<?xml version="1.0"?><timetable><s><ar tl=""/></s><s><ar tl="-90"/></s><s><ar tl="600"/></s></timetable>'),
        (1, "iris", "B", 200, '<timetable><s><ar tl="318"/></s><s i'),
        (1, "iris", "C", 200, '<timetable><s><ar pt="1"/></s></timetable>'),
        (1, "iris", "D", 200, '<timetable><s><ar tl="abc"/></s><s><ar tl="60"/></s></timetable>'),
        (1, "iris", "E", 200, ""),
        (1, "iris", "F", 500, '<timetable><s><ar tl="60"/></s></timetable>'),
    ]
    got = {r.station: r.delay_minutes for r in parse.extract_xml_delay(payloads(spark, rows)).collect()}
    assert got == {"A": -2, "B": None, "C": None, "D": None, "E": None}


def test_station_responses(spark):
    schema = "response_id bigint, provider string, query string, fetched_at timestamp_ntz, status int, body string"
    rows = [
        (1, "v6", "X Hbf", T0, 200, '[{"id":"9000001","name":"X Hbf","location":{"latitude":51.1,"longitude":7.2}},{"id":"9000002","name":"X Süd","location":null}]'),
        (2, "v6", "Y Hbf", T0, 200, "[]"),
        (3, "v6", "Z Hbf", T0, 429, '[{"id":"1","name":"Z"}]'),
        (4, "iris", "X Hbf", T0, 200, '<stations><station name="X &amp; Y Hbf" eva="8000001" ds100="EX"/><station name="other"/></stations>'),
        (5, "iris", "Y Hbf", T0, 200, "<stations></stations>"),
        (6, "iris", "Y Hbf", T0, 200, "<stations><station name="),
    ]
    r = spark.createDataFrame(rows, schema)
    hits = sorted((x.response_id, x.pos, x.id, x.name, x.latitude) for x in parse.parse_station_json(r).collect())
    assert hits == [(1, 0, "9000001", "X Hbf", 51.1), (1, 1, "9000002", "X Süd", None)]
    xml = [(x.response_id, x.name, x.eva, x.ds100) for x in parse.parse_station_xml(r).collect()]
    assert xml == [(4, "X & Y Hbf", "8000001", "EX")]


def test_text_behind_a_body_is_refused(spark):
    bodies = ['{"departures":[{"delay":60}]} trailing', '[{"delay":60}] trailing', "{'departures':[{'delay':60}]}", '{"departures":"none"}', '"closed"', '{"departures":[{"delay":60}]}']
    rows = payloads(spark, [(i, "v6", "A", 200, body) for i, body in enumerate(bodies)])
    assert [r.payload_id for r in parse.parse_departure_payloads(rows).collect()] == [6]
    assert sorted(r.payload_id for r in parse.departure_rejects(rows).collect()) == [1, 2, 3]


def test_keys_behind_a_body_are_refused(spark):
    bodies = ['{"departures":[{"delay":60}]},"x":1', '[{"delay":60}],"x":{}', '{"departures":[{"delay":60}]},"body":{}', '[{"delay":60}]\n']
    rows = payloads(spark, [(i, "v6", "A", 200, body) for i, body in enumerate(bodies)])
    assert [r.payload_id for r in parse.parse_departure_payloads(rows).collect()] == [4]
    assert sorted(r.payload_id for r in parse.departure_rejects(rows).collect()) == [1, 2, 3]
    hits = spark.createDataFrame([(i, "v6", "X", T0, 200, '[{"id":"1","name":"X"}]' + end) for i, end in enumerate([',"x":1', ""])], "response_id bigint, provider string, query string, fetched_at timestamp_ntz, status int, body string")
    assert [r.response_id for r in parse.parse_station_json(hits).collect()] == [1]


def test_whole_xml_bodies_count(spark):
    bodies = ['<timetable><x><ar tl="120"/></x><s><ar tl="60"/></s></timetable>', '<timetable><s><ar tl="60"/></s></timetable><more/>', '<ar tl="180"/>', '<timetable><s><ar tl="60"/></s></timetable> text']
    rows = payloads(spark, [(i, "iris", "A", 200, body) for i, body in enumerate(bodies)])
    assert {r.poll_id: r.delay_minutes for r in parse.extract_xml_delay(rows).collect()} == {0: 2, 1: None, 2: 3, 3: None}

    schema = "response_id bigint, provider string, query string, fetched_at timestamp_ntz, status int, body string"
    bodies = ['<a><b><station name="deep" eva="1"/></b><station name="next"/></a>', '<a><station name="x"/></a><a/>']
    rows = spark.createDataFrame([(i, "iris", "X", T0, 200, body) for i, body in enumerate(bodies)], schema)
    assert [(r.response_id, r.name, r.eva, r.ds100) for r in parse.parse_station_xml(rows).collect()] == [(0, "deep", "1", None)]
