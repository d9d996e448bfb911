"""Parsers for landed provider responses.

Landed responses are rows ``(payload_id, provider, station, poll_id, polled_at, status, body)``.
JSON bodies are parsed with Spark's native ``from_json``, XML bodies with ``from_xml`` or, where the
whole body must be well-formed, in Arrow batches; a malformed body never fails a job. Parsing is
narrow (per row), so it runs before any shuffle; de-duplication of landed copies is done on
the small parsed rows rather than on raw bodies.
"""

from __future__ import annotations

from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEPARTURE = "struct<delay:bigint,delayInMinutes:double,when:string,direction:string,line:struct<name:string>,tripId:string>"
DEPARTURE_ENVELOPE = f"struct<body:struct<departures:array<{DEPARTURE}>>,_corrupt_record:string>"
STATION_HIT = "struct<id:string,name:string,location:struct<latitude:double,longitude:double>>"
STATION_HITS_ENVELOPE = f"struct<hits:array<{STATION_HIT}>,_corrupt_record:string>"
TIMETABLE = "struct<s:array<struct<ar:array<struct<_tl:string>>>>,_corrupt_record:string>"

_CORRUPT = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false"}


def trimmed_body(body: str | Column = "body") -> Column:
    """The body with leading white space removed."""
    b = F.col(body) if isinstance(body, str) else body
    return F.regexp_replace(b, r"^\s+", "")


def _stands_alone(text: Column) -> Column:
    """Whether a text is one JSON value with nothing behind it, which would add a key to an object around it."""
    return F.size(F.json_object_keys(F.concat(F.lit('{"body":'), text, F.lit("}")))) == 1


def parse_departure_body(body: str | Column = "body") -> Column:
    """Struct ``(body.departures, _corrupt_record)`` of a departure-board JSON body.

    A body starting with ``[`` is the array of departures itself; any other is an object with a
    top-level ``departures`` array. Both are put into one more object before parsing, so they share
    a schema and text behind the body breaks the parse instead of being ignored. Null for anything
    else than one JSON value.
    """
    t = trimmed_body(body)
    bare = F.concat(F.lit('{"body":{"departures":'), t, F.lit("}}"))
    wrapped = F.concat(F.lit('{"body":'), t, F.lit("}"))
    return F.when(_stands_alone(t), F.from_json(F.when(F.substring(t, 1, 1) == "[", bare).otherwise(wrapped), DEPARTURE_ENVELOPE, _CORRUPT))


def departure_body_malformed(parsed: Column) -> Column:
    """True when a departure body is not well-formed JSON, whatever it holds."""
    corrupt = parsed["_corrupt_record"]
    return parsed.isNull() | (corrupt.isNotNull() & parsed["body"]["departures"].isNull() & F.try_parse_json(corrupt).isNull())


def parse_timetable_body(body: str | Column = "body", schema: str = TIMETABLE) -> Column:
    """Struct of the ``s`` elements of an IRIS timetable XML body, by default with their ``ar`` delays."""
    return F.from_xml(trimmed_body(body), schema, {**_CORRUPT, "ignoreSurroundingSpaces": "false"})


def first_element(body: str | Column, tag: str, attributes: tuple[str, ...], filled: str | None = None) -> Column:
    """Attributes of the first ``tag`` element at any depth of an XML body, in document order.

    With ``filled``, elements without a value for that attribute are passed over. The array is
    empty if there is no such element and null if the body is not well-formed to its end, which
    Spark's own XML functions either overlook or fail on.
    """

    @F.pandas_udf("array<string>")
    def found(bodies: pd.Series) -> pd.Series:
        def first(text: str | None) -> list[str | None] | None:
            try:
                elements = ElementTree.fromstring(text or "").iter(tag)
            except (ElementTree.ParseError, ValueError):
                return None
            return next(([e.get(name) for name in attributes] for e in elements if filled is None or e.get(filled)), [])

        return bodies.map(first)

    return found(trimmed_body(body))


def first_timetable_delay(body: str | Column = "body") -> Column:
    """``floor(tl / 60)`` of the first ``ar`` in document order whose ``tl`` is present and non-empty.

    Null when the body is malformed, no ``ar`` carries a ``tl``, or that ``tl`` is not an integer.
    """
    tl = F.try_element_at(first_element(body, "ar", ("tl",), filled="tl"), F.lit(1))
    return F.floor(tl.try_cast("bigint") / F.lit(60)).cast("bigint")


def parse_station_hits(body: str | Column = "body") -> Column:
    """Struct ``(hits, _corrupt_record)`` of a station-search JSON array body; null for non-arrays."""
    t = trimmed_body(body)
    wrapped = F.from_json(F.concat(F.lit('{"hits":'), t, F.lit("}")), STATION_HITS_ENVELOPE, _CORRUPT)
    return F.when((F.substring(t, 1, 1) == "[") & _stands_alone(t), wrapped)


# ---------------------------------------------------------------------------------------------
# Table-level parsers


def parse_payload_bodies(payloads: DataFrame, providers=("v6", "vbb")) -> DataFrame:
    """One row per status-200 JSON departure payload with its parsed body ``p`` (raw body dropped)."""
    from railpulse.operators.common import spread_for_parsing

    ok = spread_for_parsing(payloads.filter((F.col("status") == 200) & F.col("provider").isin(*providers)))
    return ok.select("payload_id", "provider", "station", "poll_id", "polled_at", parse_departure_body("body").alias("p"))


def explode_departures(parsed: DataFrame, with_trips: bool = False) -> DataFrame:
    """Departure rows of parsed payloads, landed copies removed, hash-partitioned by round.

    Columns: payload_id, provider, station, poll_id, polled_at, pos (0-based), delay (seconds),
    delay_in_minutes, when_text, direction, line and, with ``with_trips``, trip_id.
    """
    rows = parsed.select("payload_id", "provider", "station", "poll_id", "polled_at", F.posexplode(F.col("p.body.departures"))).select(
        "payload_id",
        "provider",
        "station",
        "poll_id",
        "polled_at",
        F.col("pos").cast("int").alias("pos"),
        F.col("col.delay").alias("delay"),
        F.col("col.delayInMinutes").alias("delay_in_minutes"),
        F.col("col.when").alias("when_text"),
        F.col("col.direction").alias("direction"),
        F.col("col.line.name").alias("line"),
        *([F.col("col.tripId").alias("trip_id")] if with_trips else []),
    )
    # Landed copies are identical rows, so a full-row distinct (a hash aggregate) removes them.
    # Partitioning by (station, poll_id) first lets the failover window reuse this shuffle.
    return rows.repartition("station", "poll_id").distinct()


def body_rejects(parsed: DataFrame) -> DataFrame:
    """Parsed payloads whose body is not usable JSON, one row per payload_id."""
    return (
        parsed.filter(departure_body_malformed(F.col("p")))
        .select("payload_id", "provider", "station", "poll_id", "polled_at", F.lit("unparseable_body").alias("reason"))
        .dropDuplicates(["payload_id"])
    )


def parse_departure_payloads(payloads: DataFrame, providers=("v6", "vbb"), with_trips: bool = False) -> DataFrame:
    """One row per departure of status-200 JSON departure bodies (see :func:`explode_departures`)."""
    return explode_departures(parse_payload_bodies(payloads, providers), with_trips)


def departure_rejects(payloads: DataFrame, providers=("v6", "vbb")) -> DataFrame:
    """Status-200 departure payloads whose body cannot be parsed, one row per payload_id."""
    return body_rejects(parse_payload_bodies(payloads, providers))


def extract_xml_delay(payloads: DataFrame) -> DataFrame:
    """One row per distinct status-200 IRIS payload with its first timetable delay in minutes."""
    from railpulse.operators.common import spread_for_parsing

    return (
        spread_for_parsing(payloads.filter((F.col("status") == 200) & (F.col("provider") == "iris")))
        .select("payload_id", "station", "poll_id", first_timetable_delay("body").alias("delay_minutes"))
        .dropDuplicates(["payload_id"])
    )


def parse_station_json(responses: DataFrame) -> DataFrame:
    """One row per hit of status-200 v6 station-search responses (pos 0 is the answer)."""
    return (
        responses.filter((F.col("status") == 200) & (F.col("provider") == "v6"))
        .select("response_id", "query", "fetched_at", F.posexplode(parse_station_hits("body")["hits"]))
        .select(
            "response_id",
            "query",
            "fetched_at",
            F.col("pos").cast("int").alias("pos"),
            F.col("col.id").alias("id"),
            F.col("col.name").alias("name"),
            F.col("col.location.latitude").alias("latitude"),
            F.col("col.location.longitude").alias("longitude"),
        )
    )


def parse_station_xml(responses: DataFrame) -> DataFrame:
    """The first station element's name, eva and ds100 of each status-200 IRIS lookup response."""
    fields = ("name", "eva", "ds100")
    found = responses.filter((F.col("status") == 200) & (F.col("provider") == "iris")).select(
        "response_id", "query", "fetched_at", first_element("body", "station", fields).alias("found")
    )
    values = [F.col("found")[i].alias(name) for i, name in enumerate(fields)]
    return found.filter(F.size("found") > 0).select("response_id", "query", "fetched_at", *values)
