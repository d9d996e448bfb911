"""Dimensions from CSV files that the tests write."""

from railpulse.plans.dimensions import restore_dimensions


def test_odd_names_and_missing_stations(spark, tmp_path):
    (tmp_path / "zone_matrix.csv").write_text(",A,B\nA,0.0,0.5\nB,0.5,0.0\n")
    (tmp_path / "zone_features.csv").write_text("station_id,A,B\n1,0.1,0.2\n")
    found = restore_dimensions(spark, str(tmp_path))
    assert sorted((r.zone1, r.zone2, r.interaction_strength) for r in found.zone_interactions.collect()) == [("A", "A", 0.0), ("A", "B", 0.5), ("B", "A", 0.5), ("B", "B", 0.0)]
    assert sorted((r.id, r.name) for r in found.stations.select("name", "id").collect()) == [(None, "A Hbf"), (None, "B Hbf")]

    header = "id,name,eva,ds100,latitude,longitude,created_at,updated_at\n"
    (tmp_path / "stations.csv").write_text(header + '7," X ""1"",\nSüd ",0080,"",51.12345678,,2026-03-10 08:00:00.123456,2026-03-10 08:00:00\n')
    row = restore_dimensions(spark, str(tmp_path)).stations.first()
    assert (row.id, row.name, row.eva, row.ds100, str(row.latitude), row.longitude) == (7, ' X "1",\nSüd ', "0080", None, "51.12345678", None)
    assert row.created_at.microsecond == 123456
