"""Delay statistics over training observations and the stored delay table.

Exact medians and quartiles bracket each target rank with a ``percentile_approx`` sketch and
rank only the distinct values inside the bracket (:func:`exact_percentiles`), so memory stays
bounded for any group size. Approximate quantiles use the sketches alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from railpulse.config import ON_TIME_MINUTES
from railpulse.operators.common import nan_to_null
from railpulse.operators.ranking import running_sums

NUMERIC_OBSERVATION_COLUMNS = ("distance_km", "time_of_day", "day_of_week", "is_peak_hour", "is_cologne_bottleneck", "delay_minutes")


def _ratio(a: Column, b: Column) -> Column:
    return F.when(a.isNull() | b.isNull() | (b == 0), F.lit(None).cast("double")).otherwise(a / b)


def exact_percentiles(
    df: DataFrame, value: str, quantiles, group_cols=(), prefix: str = "p", accuracy: int = 100_000, interpolate: bool = True
) -> DataFrame:
    """Exact percentiles of ``value`` per group, interpolated at position ``q * (n - 1)``.

    Without ``interpolate``, the smallest value that at least a share ``q`` of the rows does not exceed.
    Memory stays bounded however large, skewed or tied a group is:

    1. One aggregate gives each group's count and a ``percentile_approx`` sketch, whose rank
       error is at most ``n / accuracy``; sketch values three error widths either side of each
       quantile bracket the wanted order statistics. A group of at most ``accuracy`` rows is
       small enough to use whole as its bracket.
    2. Rows are reduced to distinct values with counts before the shuffle, so ties cost one row.
    3. Counts below the bracket are summed; only the values inside it are ranked, at most about
       ``6 n / accuracy`` per quantile.

    Returns the group columns plus one column per quantile named ``f"{prefix}{i}"``.
    """
    g = list(group_cols)
    qs = [float(q) for q in quantiles]
    k = len(qs)
    tagged = _bracketed_values(df.filter(F.col(value).isNotNull()).select(*g, F.col(value).cast("double").alias("_v")), qs, g, accuracy)
    below = tagged.groupBy(*g, "i").agg(F.sum(F.when(F.col("_v") < F.col("lo"), F.col("_c")).otherwise(0)).alias("_below"), F.sum("_c").alias("_n"))
    inside = tagged.filter((F.col("_v") >= F.col("lo")) & (F.col("_v") <= F.col("hi")))
    w = Window.partitionBy(*g, "i").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = _join_null_safe(inside.withColumn("_k", F.sum("_c").over(w)), below, [*g, "i"])
    # Rounding keeps q * n = 27.000000000000004 from moving to the next value.
    pos = F.col("q") * (F.col("_n") - 1) if interpolate else F.greatest(F.ceil(F.round(F.col("q") * F.col("_n"), 6)) - 1, F.lit(0)).cast("double")
    last = F.col("_below") + F.col("_k") - 1
    ranked = ranked.withColumn("_last", last).withColumn("_first", last - F.col("_c") + 1).withColumn("_pos", pos)
    low, high = (rank.between(F.col("_first"), F.col("_last")) for rank in (F.floor("_pos"), F.ceil("_pos")))
    picked = ranked.filter(low | high).groupBy(*g, "i").agg(
        F.max(F.when(low, F.col("_v"))).alias("_v0"), F.max(F.when(high, F.col("_v"))).alias("_v1"), F.first("_pos").alias("_pos")
    )
    frac = F.col("_pos") - F.floor(F.col("_pos"))
    value_at = F.when(frac == 0, F.col("_v0")).otherwise(F.col("_v0") + frac * (F.col("_v1") - F.col("_v0")))
    per = picked.select(*g, "i", value_at.alias("_x"))
    if not g:
        per = per.withColumn("_all", F.lit(1))
    wide = per.groupBy(*(g or ["_all"])).pivot("i", list(range(k))).agg(F.first("_x"))
    return wide.select(*g, *[F.col(str(i)).alias(f"{prefix}{i}") for i in range(k)])


def _bracketed_values(values: DataFrame, quantiles: list[float], g: list[str], accuracy: int) -> DataFrame:
    """The distinct values ``_v`` of each group with their count ``_c``, once per quantile with its bracket from ``lo`` to ``hi``.

    Only groups of more than ``accuracy`` rows need a bracket. There is at most one of them per ``accuracy`` rows of
    the table, so the brackets are broadcast and the values stay spread by value, however large their group is.
    """
    k, eps = len(quantiles), 3.0 / accuracy
    probes = [max(0.0, q - eps) for q in quantiles] + [min(1.0, q + eps) for q in quantiles]
    counts = values.groupBy(*g, "_v").agg(F.count("*").alias("_c"))
    sketch = values.groupBy(*g).agg(F.count("*").alias("_n"), F.percentile_approx("_v", probes, accuracy).alias("_b"))
    large = F.broadcast(sketch.filter(F.col("_n") > accuracy).drop("_n"))
    known = _join_null_safe(counts, large, g, "left") if g else counts.join(large, how="left")
    brackets = [
        F.struct(
            F.lit(i).alias("i"),
            F.lit(q).alias("q"),
            F.coalesce(F.col("_b")[i], F.lit(float("-inf"))).alias("lo"),
            F.coalesce(F.col("_b")[k + i], F.lit(float("inf"))).alias("hi"),
        )
        for i, q in enumerate(quantiles)
    ]
    return known.select(*g, "_v", "_c", F.inline(F.array(*brackets)))


def _join_null_safe(left: DataFrame, right: DataFrame, keys, how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null keys match each other (grouping treats nulls as equal)."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for c in keys:
        term = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in keys])


def analyze_delay_statistics(observations: DataFrame) -> DataFrame:
    """Overall delay statistics and the peak, bottleneck and combined impact ratios in one pass."""
    obs = observations.select(
        nan_to_null("delay_minutes").alias("d"), F.col("is_peak_hour").alias("peak"), F.col("is_cologne_bottleneck").alias("neck")
    )
    d = F.col("d")
    peak, neck = F.col("peak"), F.col("neck")
    main = obs.agg(
        F.count("*").alias("rows"),
        F.avg(d).alias("mean_delay"),
        F.max(d).alias("max_delay"),
        F.min(d).alias("min_delay"),
        F.avg(F.when(peak == 1, d)).alias("peak_mean"),
        F.avg(F.when(peak == 0, d)).alias("offpeak_mean"),
        F.avg(F.when(neck == 1, d)).alias("bottleneck_mean"),
        F.avg(F.when(neck == 0, d)).alias("clear_mean"),
        F.avg(F.when((peak == 1) & (neck == 1), d)).alias("both_mean"),
        F.avg(F.when((peak == 0) & (neck == 0), d)).alias("neither_mean"),
    )
    median = exact_percentiles(obs, "d", [0.5]).select(F.col("p0").alias("median_delay"))
    # Both sides are single-row aggregates; joining them is a scalar attach, not a pair expansion.
    out = main.crossJoin(median)
    return out.select(
        F.col("rows").cast("bigint").alias("rows"),
        "mean_delay",
        "median_delay",
        "max_delay",
        "min_delay",
        "peak_mean",
        "offpeak_mean",
        _ratio(F.col("peak_mean"), F.col("offpeak_mean")).alias("peak_ratio"),
        "bottleneck_mean",
        "clear_mean",
        _ratio(F.col("bottleneck_mean"), F.col("clear_mean")).alias("bottleneck_ratio"),
        "both_mean",
        "neither_mean",
        _ratio(F.col("both_mean"), F.col("neither_mean")).alias("combined_ratio"),
    )


def describe_observations(observations: DataFrame, columns=NUMERIC_OBSERVATION_COLUMNS) -> DataFrame:
    """Count, mean, sample deviation, min, exact interpolated quartiles and max per numeric column.

    The table is unpivoted to ``(column_name, value)`` so one grouped aggregate covers every column.
    """
    values = observations.select(
        *[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns]
    )
    long = values.unpivot([], list(columns), "column_name", "value")
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    quart = exact_percentiles(long, "value", [0.25, 0.5, 0.75], ["column_name"])
    total = F.broadcast(observations.agg(F.count("*").alias("total_rows")))
    names = observations.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    out = names.join(moments, "column_name", "left").join(quart, "column_name", "left").crossJoin(total)
    return out.select(
        "column_name",
        "total_rows",
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min",
        F.col("p0").alias("p25"),
        F.col("p1").alias("p50"),
        F.col("p2").alias("p75"),
        "max",
    )


def source_mix(observations: DataFrame) -> DataFrame:
    """Rows and share per source value, null its own group."""
    per = observations.groupBy("source").agg(F.count("*").alias("rows"))
    total = F.broadcast(observations.agg(F.count("*").alias("_all")))
    return per.crossJoin(total).select("source", "rows", (F.col("rows") / F.col("_all")).alias("share"))


def impact_cube(delays: DataFrame) -> DataFrame:
    """Mean and max delay for every combination of the two flags, subtotals included.

    A ``cube`` over the flags; groups that hold a null flag value without rolling it up are
    dropped, so rows with a null flag only reach the groups that roll that flag up.
    """
    d = delays.filter(F.col("delay_minutes").isNotNull()).select(
        "is_peak_hour", "is_cologne_bottleneck", F.col("delay_minutes").cast("double").alias("d")
    )
    cube = d.cube("is_peak_hour", "is_cologne_bottleneck").agg(
        F.grouping("is_peak_hour").alias("gp"),
        F.grouping("is_cologne_bottleneck").alias("gb"),
        F.count("*").alias("rows"),
        F.avg("d").alias("mean_delay"),
        F.max("d").alias("max_delay"),
    )
    keep = ((F.col("gp") == 1) | F.col("is_peak_hour").isNotNull()) & ((F.col("gb") == 1) | F.col("is_cologne_bottleneck").isNotNull())
    return cube.filter(keep).select(
        "is_peak_hour",
        "is_cologne_bottleneck",
        (F.col("gp") == 1).alias("all_peak"),
        (F.col("gb") == 1).alias("all_bottleneck"),
        "rows",
        "mean_delay",
        "max_delay",
    )


def punctuality_kpis(delays: DataFrame, on_time_minutes: float = ON_TIME_MINUTES, worst: int = 3) -> DataFrame:
    """Train count, on-time percentage, mean delay, bottleneck share of delay minutes, worst hours."""
    d = F.col("delay_minutes").cast("double")
    head = delays.agg(
        F.count("*").alias("trains"),
        F.count(d).alias("_n"),
        F.count_if(d <= on_time_minutes).alias("_on"),
        F.avg(d).alias("mean_delay"),
        F.sum(F.when(F.col("is_cologne_bottleneck"), d)).alias("_neck"),
        F.sum(d).alias("_sum"),
    )
    hourly = (
        delays.filter(d.isNotNull() & F.col("time_of_day").between(0, 23))
        .groupBy("time_of_day")
        .agg(F.avg(d).alias("m"))
    )
    # At most 24 hourly rows are ranked, so collecting them into one array is bounded.
    ranked = hourly.agg(F.sort_array(F.collect_list(F.struct((-F.col("m")).alias("k"), F.col("time_of_day").alias("h")))).alias("a"))
    worst_hours = ranked.select(F.transform(F.slice("a", 1, worst), lambda s: s["h"]).alias("worst_hours"))
    out = head.crossJoin(worst_hours)
    return out.select(
        "trains",
        F.when(F.col("_n") > 0, 100.0 * F.col("_on") / F.col("_n")).alias("on_time_pct"),
        "mean_delay",
        F.when(F.col("_sum") == 0, F.lit(None).cast("double")).otherwise(F.coalesce("_neck", F.lit(0.0)) / F.col("_sum")).alias("bottleneck_share"),
        F.coalesce("worst_hours", F.array().cast("array<int>")).alias("worst_hours"),
    )


def delay_history(delays: DataFrame, width: str = "15 minutes") -> DataFrame:
    """Rows, mean and max delay per station in tumbling windows of departure time."""
    d = delays.filter(F.col("api_timestamp").isNotNull() & F.col("delay_minutes").isNotNull())
    w = d.groupBy("station_id", F.window("api_timestamp", width).alias("w")).agg(
        F.count("*").alias("rows"),
        F.avg(F.col("delay_minutes").cast("double")).alias("mean_delay"),
        F.max(F.col("delay_minutes").cast("double")).alias("max_delay"),
    )
    return w.select(
        "station_id",
        F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"),
        "rows",
        "mean_delay",
        "max_delay",
    )


def delay_windows(delays: DataFrame, *keys: str, width: str = "15 minutes") -> DataFrame:
    """What :func:`merge_delay_windows` needs of some delays: their number, sum and maximum per station and window.

    Further ``keys`` keep the parts of several batches apart.
    """
    delay = F.col("delay_minutes").cast("double")
    known = delays.filter(F.col("api_timestamp").isNotNull() & delay.isNotNull())
    parts = known.groupBy(*keys, "station_id", F.window("api_timestamp", width).alias("w"))
    start, end = (F.col(f"w.{side}").cast("timestamp_ntz").alias(f"window_{side}") for side in ("start", "end"))
    return parts.agg(F.count("*").alias("rows"), F.sum(delay).alias("total"), F.max(delay).alias("max_delay")).select(
        *keys, "station_id", start, end, "rows", "total", "max_delay"
    )


def merge_delay_windows(parts: DataFrame) -> DataFrame:
    """The :func:`delay_history` of all delays whose windows are given in ``parts``, without the delays themselves."""
    return (
        parts.groupBy("station_id", "window_start", "window_end")
        .agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"), F.max("max_delay").alias("max_delay"))
        .select("station_id", "window_start", "window_end", "rows", (F.col("total") / F.col("rows")).alias("mean_delay"), "max_delay")
    )


def station_delay_profile(delays: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station: rows, mean, exact median, max and peak versus off-peak means, with the name."""
    d = F.col("delay_minutes").cast("double")
    base = delays.select("station_id", "is_peak_hour", d.alias("d"))
    agg = base.groupBy("station_id").agg(
        F.count("*").alias("rows"),
        F.avg("d").alias("mean_delay"),
        F.max("d").alias("max_delay"),
        F.avg(F.when(F.col("is_peak_hour"), F.col("d"))).alias("peak_mean"),
        F.avg(F.when(~F.col("is_peak_hour"), F.col("d"))).alias("offpeak_mean"),
    )
    med = exact_percentiles(base, "d", [0.5], ["station_id"]).select(F.col("station_id").alias("_mid"), F.col("p0").alias("median_delay"))
    names = stations.groupBy(F.col("id").alias("_nid")).agg(F.min("name").alias("name"))
    out = agg.join(med, agg["station_id"].eqNullSafe(med["_mid"]), "left").join(names, F.col("station_id") == F.col("_nid"), "left")
    return out.select("station_id", "name", "rows", "mean_delay", "median_delay", "max_delay", "peak_mean", "offpeak_mean")


def hourly_delay_profile(delays: DataFrame, over: float = 5.0) -> DataFrame:
    """Rows, mean delay and share of delays over ``over`` minutes per (weekday, hour)."""
    d = F.col("delay_minutes").cast("double")
    ok = delays.filter(d.isNotNull() & F.col("time_of_day").between(0, 23) & F.col("day_of_week").between(0, 6))
    return ok.groupBy("day_of_week", "time_of_day").agg(
        F.count("*").alias("rows"),
        F.avg(d).alias("mean_delay"),
        (F.count_if(d > over) / F.count("*")).alias("share_over_5"),
    )


def approx_delay_quantiles(delays: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact row count and sketch-based p50, p90, p99 per station (rank error about n / accuracy)."""
    d = F.col("delay_minutes").cast("double")
    q = delays.filter(d.isNotNull()).groupBy("station_id").agg(
        F.count("*").alias("rows"),
        F.percentile_approx(d, [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select("station_id", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def station_punctuality_trend(delays: DataFrame, stations: DataFrame, on_time_minutes: float = ON_TIME_MINUTES) -> DataFrame:
    """On-time percentage and mean delay per station and week (from Monday), with the station's trend.

    ``on_time_slope`` is the least-squares slope of the weekly percentage over the week number, in
    points per week; negative means getting worse. It is null for a station with a single week.
    """
    d = F.col("delay_minutes")
    known = delays.filter(F.col("station_id").isNotNull() & F.col("api_timestamp").isNotNull() & d.isNotNull())
    weekly = known.groupBy("station_id", F.trunc(F.to_date("api_timestamp"), "week").alias("week_start")).agg(
        F.count("*").alias("rows"), (100.0 * F.count_if(d <= on_time_minutes) / F.count("*")).alias("on_time_pct"), F.avg(d.cast("double")).alias("mean_delay")
    )
    # A station has one row per week here, so its window stays small.
    station = Window.partitionBy("station_id")
    week = F.date_diff("week_start", F.lit("1970-01-05").cast("date")) / 7
    slope = F.regr_slope(F.col("on_time_pct"), week).over(station)
    trend = F.when(F.count("*").over(station) > 1, F.when(F.abs(slope) < 1e-9, 0.0).otherwise(slope))
    names = stations.groupBy(F.col("id").alias("station_id")).agg(F.min("name").alias("name"))
    return weekly.withColumn("on_time_slope", trend).join(names, "station_id", "left").select(
        "station_id", "week_start", "name", "rows", "on_time_pct", "mean_delay", "on_time_slope"
    )


def synthetic_delay_gap(observations: DataFrame, delays: DataFrame) -> DataFrame:
    """How far synthetic delays are from stored real ones, per peak and bottleneck flag.

    ``gap`` is the largest difference between the two cumulative distributions: 0 for equal ones, 1
    for ones that don't overlap, null if a side has no rows. Both sides are reduced to counts per
    delay value; the running counts are spread over ranges of values, as there are only four groups.
    """
    flags = ["is_peak_hour", "is_cologne_bottleneck"]

    def side(rows: DataFrame, synthetic: int) -> DataFrame:
        return rows.select(*[F.col(c).cast("int").alias(c) for c in flags], F.col("delay_minutes").cast("double").alias("d"), F.lit(synthetic).alias("synthetic"))

    real = delays.filter(F.col("source").isNull() | (F.col("source") == "real"))
    both = side(observations.filter(F.col("source") == "synthetic"), 1).unionByName(side(real, 0))
    usable = both.filter(F.col("d").isNotNull() & ~F.isnan("d") & F.col(flags[0]).isin(0, 1) & F.col(flags[1]).isin(0, 1))
    values = usable.groupBy(*flags, "d").agg(F.count_if(F.col("synthetic") == 1).alias("s"), F.count_if(F.col("synthetic") == 0).alias("r"))
    totals = usable.groupBy(*flags).agg(
        F.count_if(F.col("synthetic") == 1).alias("synthetic_rows"),
        F.count_if(F.col("synthetic") == 0).alias("real_rows"),
        F.avg(F.when(F.col("synthetic") == 1, F.col("d"))).alias("synthetic_mean"),
        F.avg(F.when(F.col("synthetic") == 0, F.col("d"))).alias("real_mean"),
    )
    running = running_sums(values, flags, "d", ["s", "r"]).join(F.broadcast(totals), flags)
    apart = F.abs(F.try_divide("s_so_far", "synthetic_rows") - F.try_divide("r_so_far", "real_rows"))
    return running.groupBy(*flags, "synthetic_rows", "real_rows", "synthetic_mean", "real_mean").agg(F.max(apart).alias("gap"))
