"""Journey helpers: distance from a route label and forecast post-processing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.config import BAND_MAE, DEFAULT_DISTANCE_KM, DEFAULT_Z, HOLD_ABOVE, MONITOR_ABOVE, ROUTE_LABEL_RULES, Z_VALUES


def route_rule_index(label: Column, rules=ROUTE_LABEL_RULES) -> Column:
    """0-based index of the first rule whose two cities both occur in the label, else null."""
    expr = None
    for i, (a, b, _) in enumerate(rules):
        cond = label.contains(F.lit(a)) & label.contains(F.lit(b))
        expr = F.when(cond, F.lit(i)) if expr is None else expr.when(cond, F.lit(i))
    return F.lit(None).cast("int") if expr is None else expr.cast("int")


def route_rule_km(index: Column, rules=ROUTE_LABEL_RULES, default_km: float = DEFAULT_DISTANCE_KM) -> Column:
    expr = F.lit(float(default_km))
    for i, (_, _, km) in reversed(list(enumerate(rules))):
        expr = F.when(index == i, F.lit(float(km))).otherwise(expr)
    return expr


def route_label_distance(requests: DataFrame, rules=ROUTE_LABEL_RULES, default_km: float = DEFAULT_DISTANCE_KM) -> DataFrame:
    """Distance of each labelled request by the ordered rule list, with the rule that matched."""
    idx = route_rule_index(F.col("route_label"), rules)
    return (
        requests.filter(F.col("route_label").isNotNull())
        .withColumn("rule_index", idx)
        .select("request_id", "route_label", route_rule_km(F.col("rule_index"), rules, default_km).alias("distance_km"), "rule_index")
    )


def z_value(level: Column, z_values=Z_VALUES, default: float = DEFAULT_Z) -> Column:
    expr = None
    for lv, z in z_values.items():
        expr = F.when(level == F.lit(lv), F.lit(z)) if expr is None else expr.when(level == F.lit(lv), F.lit(z))
    return F.coalesce(expr, F.lit(default)) if expr is not None else F.lit(default)


def error_band(forecast: Column, mae: float = BAND_MAE):
    low = forecast - F.lit(mae)
    return F.when(low < 0, F.lit(0.0)).otherwise(low), forecast + F.lit(mae)


def recommend_action(forecast: Column, hold_above: float = HOLD_ABOVE, monitor_above: float = MONITOR_ABOVE) -> Column:
    """Forecast rounded half-even to 0.1: above 10 hold connections, above 5 monitor, else normal."""
    r = F.bround(forecast, 1)
    return F.when(r > hold_above, F.lit("hold_connections")).when(r > monitor_above, F.lit("monitor")).otherwise(F.lit("normal"))


def target_date(requested_at: Column, time_of_day: Column, day_of_week: Column) -> Column:
    """The next date on the given weekday (Monday 0) whose given hour has not passed at ``requested_at``."""
    today = F.to_date(requested_at)
    ahead = F.pmod(day_of_week - F.weekday(today), F.lit(7))
    ahead = F.when((ahead == 0) & (time_of_day < F.hour(requested_at)), 7).otherwise(ahead)
    return F.when(day_of_week.between(0, 6) & time_of_day.between(0, 23), F.date_add(today, ahead.cast("int")))


def forecast_residuals(requests: DataFrame, forecasts: DataFrame, delays: DataFrame, stations: DataFrame) -> DataFrame:
    """Each forecast beside the mean delay of the departures later stored for its station and hour.

    Requests and departures of one station and hour are read newest first, with running sums of
    the departures. So each request finds those stored after it without being paired with them.
    """
    by_name = stations.groupBy(F.col("name").alias("station")).agg(F.min("id").alias("station_id"))
    date = target_date(F.col("requested_at"), F.col("time_of_day"), F.col("day_of_week"))
    asked = requests.join(by_name, "station", "left").select("request_id", "station_id", "time_of_day", date.alias("target_date"), F.col("requested_at").alias("at"))
    real = delays.filter((F.col("source").isNull() | (F.col("source") == "real")) & F.col("delay_minutes").isNotNull() & F.col("station_id").isNotNull())
    stored = real.select("station_id", "time_of_day", F.to_date("api_timestamp").alias("target_date"), F.col("created_at").alias("at"), "delay_minutes")
    answerable = F.col("station_id").isNotNull() & F.col("target_date").isNotNull()
    events = asked.filter(answerable).unionByName(stored.filter(answerable), allowMissingColumns=True)
    # At equal times requests come first, as only departures stored later count.
    later = Window.partitionBy("station_id", "time_of_day", "target_date").orderBy(F.col("at").desc(), F.col("request_id").isNull())
    later = later.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = events.select("request_id", F.count("delay_minutes").over(later).alias("departures"), F.sum("delay_minutes").over(later).alias("total"))
    found = found.filter(F.col("request_id").isNotNull() & (F.col("departures") > 0))
    actual = F.col("total").cast("double") / F.col("departures")
    return (
        asked.select("request_id", "target_date")
        .join(forecasts.select("request_id", "forecast", "lower", "upper"), "request_id", "left")
        .join(found, "request_id", "left")
        .select(
            "request_id",
            "target_date",
            "forecast",
            "lower",
            "upper",
            F.coalesce("departures", F.lit(0)).alias("departures"),
            actual.alias("actual_delay"),
            (actual - F.col("forecast")).alias("residual"),
            actual.between(F.col("lower"), F.col("upper")).alias("covered"),
        )
    )
