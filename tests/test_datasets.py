import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from railpulse.operators import datasets as ds
from railpulse.operators.ranking import global_positions, top_k_per_group
from tests.compare import same_rows

OBS = "distance_km double, time_of_day int, day_of_week int, is_peak_hour int, is_cologne_bottleneck int, delay_minutes double, source string, timestamp timestamp_ntz"


def test_merge_is_distinct_and_idempotent(spark):
    nan = float("nan")
    rows = [(1.0, 1, 1, 0, 0, 2.0, None, None), (1.0, 1, 1, 0, 0, 2.0, None, None), (nan, 1, 1, 0, 0, 2.0, "s", None), (None, 1, 1, 0, 0, 2.0, "s", None)]
    m = ds.merge_observations(spark.createDataFrame(rows, OBS))
    assert m.count() == 2
    assert ds.merge_observations(m).count() == 2


def test_split_ignores_partitioning(sf001, spark):
    base = ds.merge_observations(spark.read.parquet(f"{sf001}/observations.parquet"))
    a = ds.split_dataset(base, 42)
    b = ds.split_dataset(base.repartition(13).orderBy(F.rand(7)), 42)
    assert same_rows(a, b)
    shares = {r.split: r.n for r in a.groupBy("split").agg(F.count("*").alias("n")).collect()}
    n = sum(shares.values())
    assert n >= 10_000
    for name, want in (("train", 0.70), ("validation", 0.15), ("test", 0.15)):
        assert abs(shares[name] / n - want) < 0.01
    assert not same_rows(ds.split_dataset(base, 43), a)


def test_synthetic_rows_follow_the_law(spark):
    syn = ds.synthetic_observations(spark, 40_000, seed=42)
    r = syn.agg(
        F.avg("is_peak_hour").alias("peak"),
        F.avg("is_cologne_bottleneck").alias("neck"),
        F.avg("delay_minutes").alias("mean"),
        F.min("distance_km").alias("dmin"),
        F.max("distance_km").alias("dmax"),
        F.min("delay_minutes").alias("delay_min"),
        F.max("time_of_day").alias("hmax"),
        F.max("day_of_week").alias("wmax"),
    ).first()
    assert abs(r.peak - 0.15) < 0.01 and abs(r.neck - 0.10) < 0.01
    # E[max(0, X + N)] with X = Exp(3) * 1.5^peak * 2^neck is close to E[X] = 3 * 1.075 * 1.1.
    assert abs(r.mean - 3 * 1.075 * 1.1) / (3 * 1.075 * 1.1) < 0.03
    assert 10 <= r.dmin and r.dmax <= 100 and r.delay_min >= 0 and r.hmax == 23 and r.wmax == 6
    again = ds.synthetic_observations(spark, 40_000, seed=42).repartition(5)
    assert same_rows(syn, again)


def test_augment_tops_up_to_n(spark):
    base = spark.createDataFrame([(1.0, 1, 1, 0, 0, 2.0, "real_fused", None)] * 3, OBS)
    out = ds.augment_training_set(base, 10, seed=1)
    assert out.count() == 10 and out.filter(F.col("source") == "synthetic").count() == 7
    assert ds.augment_training_set(base, 2, seed=1).count() == 3


def test_real_quota_order(spark):
    t = dt.datetime(2026, 2, 2, 8)
    rows = [("B", 2, t, 1.0), ("A", 3, t, 2.0), ("A", 1, t, 3.0), ("C", 9, t - dt.timedelta(minutes=1), 4.0)]
    fused = spark.createDataFrame(rows, "station string, poll_id bigint, poll_time timestamp_ntz, delay_minutes double")
    got = [(r.rank, r.station, r.poll_id) for r in ds.real_quota(fused, 10, 0.3).orderBy("rank").collect()]
    assert got == [(1, "C", 9), (2, "A", 1), (3, "A", 3)]


def test_global_positions_match_row_number(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("k"), F.col("id"), F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id") % 37).alias("t"))
    order = [F.col("t").asc_nulls_last(), F.col("id").asc()]
    got = global_positions(df, order, partitions=7)
    want = df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    assert same_rows(got.select("id", "position"), want.select("id", "position"))


def test_top_k_with_hot_group(spark):
    hot = spark.range(0, 20000).select(F.lit(4).alias("g"), F.col("id"), (F.col("id") * 7919 % 1000).cast("double").alias("v"))
    cold = spark.range(20000, 20100).select((F.col("id") % 10).alias("g"), F.col("id"), (F.col("id") % 13).cast("double").alias("v"))
    df = hot.unionByName(cold)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = top_k_per_group(df, ["g"], order, 5, salt_col="id")
    want = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order)).cast("int")).filter("rank <= 5")
    assert same_rows(got, want.select(*got.columns))


def test_csv_snapshots_of_different_age(spark, tmp_path):
    from railpulse.plans.datasets import load_training_csvs

    # Files made up for the test: six columns in another order, then all eight with a broken record.
    files = {
        "old": "time_of_day,distance_km,day_of_week,is_peak_hour,is_cologne_bottleneck,delay_minutes\n7,12.5,1,1,0,\n",
        "new": "distance_km,time_of_day,day_of_week,is_peak_hour,is_cologne_bottleneck,delay_minutes,source,timestamp\n"
        '1.25,8,2,0,1,3.5," a ""b"",\r\nc ",2026-03-01 10:00:00.123456\nfar,8,2,0,1,3.5,real,\n',
    }
    for name, text in files.items():
        (tmp_path / "csv" / f"snapshot={name}").mkdir(parents=True)
        (tmp_path / "csv" / f"snapshot={name}" / "part.csv").write_bytes(text.encode())
    got = {r.snapshot: r for r in load_training_csvs(spark, str(tmp_path / "csv"), out_dir=str(tmp_path / "out")).collect()}
    assert (got["old"].distance_km, got["old"].time_of_day, got["old"].delay_minutes, got["old"].source) == (12.5, 7, None, None)
    assert got["new"].source == ' a "b",\r\nc ' and got["new"].timestamp.microsecond == 123456
    assert [r.fields[0] for r in spark.read.parquet(str(tmp_path / "out" / "unread")).collect()] == ["far"]
    fresh = spark.createDataFrame([(1,)], "distance_km int")
    assert load_training_csvs(spark, str(tmp_path / "csv"), fresh) is fresh
