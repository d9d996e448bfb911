"""Streams that stop and go on must end where one uninterrupted run would."""

import shutil

import pytest

from railpulse.plans import feeds
from railpulse.sources.tables import read_table
from railpulse.streaming import departures


@pytest.fixture()
def landed(spark, sf0001, tmp_path):
    """The landed responses as three files in the order of landing, to be moved in one by one."""
    rows = read_table(spark, sf0001, "departure_payloads")
    rows.repartitionByRange(3, "landed_at").write.parquet(str(tmp_path / "parts"))
    return sorted((tmp_path / "parts").glob("*.parquet"))


def test_oversized_delay_goes_to_quarantine(spark, sf0001, tmp_path, monkeypatch):
    obs, rejects = feeds.ingest(spark, sf0001)
    large = obs.withColumn("delay_minutes", (obs["delay_minutes"] * 0 + 12_000).cast(obs.schema["delay_minutes"].dataType)).where("delay_minutes is not null").limit(1)
    monkeypatch.setattr(feeds, "ingest", lambda *a, **k: (obs.limit(5).unionByName(large), rejects))
    feeds.ingest_departure_feeds(spark, sf0001, str(tmp_path / "store"))
    assert spark.read.parquet(str(tmp_path / "store" / "quarantine")).where("reason = 'delay_out_of_range'").count() == 1
    assert spark.read.parquet(str(tmp_path / "store" / "real_delays")).count() == 5
