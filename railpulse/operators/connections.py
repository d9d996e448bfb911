"""Connecting trains at a station, read from its landed timetables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.operators.common import spread_for_parsing
from railpulse.sources.payloads import first_element, parse_timetable_body

STOP = "struct<_pt:string,_tl:string,_l:string,_ppth:string>"
TRAINS = f"struct<s:array<struct<ar:array<{STOP}>,dp:array<{STOP}>>>,_corrupt_record:string>"


def timetable_time(text: Column) -> Column:
    """A time written as ``yyMMddHHmm``; null if it can't be read."""
    part = [F.substring(text, at, 2).try_cast("int") for at in (1, 3, 5, 7, 9)]
    time = F.try_make_timestamp_ntz(part[0] + 2000, *part[1:], F.lit(0).cast("decimal(16,6)"))
    return F.when(text.rlike("^[0-9]{10}$"), time)


def _train(s: Column) -> Column:
    """Planned and expected times of one train, an unreadable delay counting as none."""
    ar, dp = F.try_element_at(s["ar"], F.lit(1)), F.try_element_at(s["dp"], F.lit(1))
    late = F.coalesce(F.when(ar["_tl"].rlike("^[+-]?[0-9]+$"), ar["_tl"].try_cast("bigint")), F.lit(0))
    return F.struct(
        timetable_time(ar["_pt"]).alias("planned_arrival"),
        timetable_time(dp["_pt"]).alias("planned_departure"),
        late.alias("late"),
        ar["_l"].alias("line"),
        dp["_ppth"].alias("destination"),
    )


def connections_to_hold(payloads: DataFrame, late_seconds: int = 600) -> DataFrame:
    """Departures that passengers of an arrival over ``late_seconds`` late would miss at its station.

    A connection counts if its planned departure is not before the late train's planned arrival,
    while the expected one is before the expected arrival. Trains are compared within their own
    timetable, so nothing is shuffled but the removal of payloads that landed twice.
    """
    iris = payloads.where("status = 200 and provider = 'iris'").select("payload_id", "station", "body")
    well_formed = spread_for_parsing(iris).where(first_element("body", "s", ()).isNotNull())
    timetable = well_formed.select("payload_id", "station", parse_timetable_body("body", TRAINS).alias("t"))
    trains = timetable.where("t._corrupt_record is null").select("payload_id", "station", F.transform("t.s", _train).alias("trains"))
    late = trains.select("*", F.posexplode("trains").alias("late_train", "a")).where(F.col("a.late") > late_seconds)
    pairs = late.select("payload_id", "station", "late_train", "a", F.posexplode("trains").alias("held_train", "b"))

    def after(time: Column, seconds: Column) -> Column:
        return time + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))

    times = pairs.withColumn("arrival", after(F.col("a.planned_arrival"), F.col("a.late")))
    times = times.withColumn("departure", after(F.col("b.planned_departure"), F.greatest(F.col("b.late"), F.lit(0))))
    missed = times.where("late_train != held_train and b.planned_departure >= a.planned_arrival and departure < arrival")
    return missed.select(
        "payload_id",
        "late_train",
        "held_train",
        "station",
        F.col("a.line").alias("late_line"),
        F.col("b.line").alias("held_line"),
        F.col("b.destination").alias("destination"),
        "arrival",
        "departure",
        (F.timestamp_diff("SECOND", "departure", "arrival") / 60).alias("hold_minutes"),
    ).dropDuplicates(["payload_id", "late_train", "held_train"])
