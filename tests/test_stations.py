"""Station catalogue, outlier filter and distances on hand-built sightings."""

from decimal import Decimal

from builders import staged
from pedalcube.plans import stations


def test_canonical_station_mixes_attributes(spark):
    rows = [
        {"start_station_id": "7", "start_station_name": "Elm", "start_station_lat": "40.75095",
         "start_station_lon": "-73.9900"},
        {"start_station_id": "7", "start_station_name": "Elm N", "start_station_lat": "40.7500",
         "start_station_lon": "-73.99445"},
    ]
    cat = stations.station_catalog(staged(spark, rows)).filter("station_id = 7").first()
    assert (cat.station_name, cat.station_lat, cat.station_lon) == ("Elm N", Decimal("40.7510"), Decimal("-73.9945"))


def test_sighting_needs_id_and_coordinates(spark):
    rows = [{"start_station_id": "5", "start_station_lat": "NULL"}, {"end_station_id": "NULL"}]
    ids = {r.station_id for r in stations.station_variants(staged(spark, rows)).collect()}
    # station 5 never has a usable point; the end station of the second row has no id
    assert ids == {1, 2}


def test_variants_keep_names_exactly(spark):
    rows = [{"start_station_name": "First Ave "}, {"start_station_name": "First Ave"}, {}]
    names = sorted(r.station_name for r in stations.station_variants(staged(spark, rows)).filter("station_id = 1").collect())
    assert names == ["First Ave", "First Ave "]


def test_single_station_has_null_scores_and_is_kept(spark):
    rows = [{"end_station_id": "1"}]
    cat = stations.station_catalog(staged(spark, rows))
    kept = stations.accepted_stations(cat).collect()
    assert len(kept) == 1 and kept[0].z_score_lat is None and kept[0].z_score_lon is None


def test_outliers_and_accepted_partition_the_catalogue(spark, data_dir):
    from pedalcube.sources.tables import read_table

    raw = read_table(spark, f"{data_dir}/sf0.001", "ride_log")
    cat = stations.station_catalog(raw)
    ok = {r.station_id for r in stations.accepted_stations(cat).collect()}
    bad = {r.station_id for r in stations.rejected_stations(cat).collect()}
    assert not ok & bad
    assert ok | bad == {r.station_id for r in cat.collect()}


def test_distance_table_is_complete_and_symmetric(spark):
    rows = [
        {"start_station_id": str(i), "start_station_lat": f"40.{i:04d}", "end_station_id": "1"}
        for i in range(1, 8)
    ]
    table = stations.accepted_stations(stations.station_catalog(staged(spark, rows)))
    n = table.count()
    for block_rows in (2, 1000):
        from pedalcube.operators.pairs import all_pairs

        a = table.selectExpr("station_id AS from_station", "station_lat AS a_lat", "station_lon AS a_lon")
        b = table.selectExpr("station_id AS to_station", "station_lat AS b_lat", "station_lon AS b_lon")
        pairs = all_pairs(a, b, "from_station", "to_station", n, block_rows=block_rows)
        got = pairs.select("from_station", "to_station", stations.pair_miles().alias("d")).collect()
        assert len(got) == n * (n - 1)
        d = {(r.from_station, r.to_station): r.d for r in got}
        assert all(d[(x, y)] == d[(y, x)] and d[(x, y)] is not None for x, y in d)
    dist = stations.distance_table(table, n).collect()
    assert len(dist) == n * (n - 1)
