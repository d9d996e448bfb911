"""Jobs that write tables: idempotent appends, quarantines, exports and versions."""

import glob
import os

import pytest

from railpulse.plans import datasets, feeds, store
from railpulse.sources.versions import all_versions, current_table, publish, published_versions


def test_ingest_appends_once(spark, sf0001, tmp_path):
    root = str(tmp_path / "store")
    obs = feeds.ingest_departure_feeds(spark, sf0001, store_dir=root)
    n = obs.count()
    stored = spark.read.parquet(os.path.join(root, "real_delays"))
    assert stored.count() == n
    assert dict(stored.dtypes)["is_peak_hour"] == "boolean"
    feeds.ingest_departure_feeds(spark, sf0001, store_dir=root)
    assert spark.read.parquet(os.path.join(root, "real_delays")).count() == n
    reasons = {r.reason for r in spark.read.parquet(os.path.join(root, "quarantine")).select("reason").distinct().collect()}
    assert reasons <= {"unparseable_body", "unknown_station"} and reasons


def test_snapshot_written_and_current(spark, sf0001, tmp_path):
    root = str(tmp_path / "t")
    snap = datasets.collect_training_snapshot(spark, sf0001, n_samples=200, real_ratio=0.3, out_dir=root)
    assert snap.count() == 200
    assert snap.filter("source = 'real_fused'").count() <= 60
    assert len(glob.glob(os.path.join(root, "snapshots", "snapshot=training_data_*"))) == 1
    assert current_table(spark, os.path.join(root, "current")).count() == 200


def test_failed_writes_leave_the_published_version(spark, tmp_path):
    root = str(tmp_path / "table")
    assert all_versions(spark, root) is None and publish(spark.range(3), root) == 1
    with pytest.raises(Exception):
        publish(spark.range(3).selectExpr("raise_error('made to fail')"), root)
    os.makedirs(os.path.join(root, "version=5"))  # left by a writer that was killed
    assert current_table(spark, root).count() == 3
    assert publish(spark.range(4), root) == 6 and published_versions(spark, root) == [1, 6]
    assert current_table(spark, root).count() == 4 and all_versions(spark, root).count() == 7
