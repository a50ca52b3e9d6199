"""Values of reports and station audits on four trips between three stations."""

import datetime as dt

import pytest

from builders import staged
from pedalcube import jobs

NAMES = {"1": "First", "2": "Second", "3": "Third"}
LATITUDES = {"1": "40.70", "2": "40.71", "3": "40.72"}  # 0.69167 miles apart


def trip(start, end, at, bike, **fields):
    ends = {f"{side}_station_{what}": value for side, id in (("start", start), ("end", end)) for what, value in (("id", id), ("name", NAMES[id]), ("lat", LATITUDES[id]), ("lon", "-74.0"))}
    return ends | {"start_time": at, "stop_time": at, "bike_id": bike} | fields


TRIPS = [
    trip("1", "2", "2020-01-10 08:00:00", "100"),
    trip("1", "3", "2020-01-11 09:00:00", "100", start_station_name="1st"),
    trip("2", "1", "2020-02-01 08:30:00", "101", user_type="Customer", birth_year="1990"),
    trip("2", "2", "2019-07-01 08:00:00", "100"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("four-trips"))
    staged(spark, TRIPS).write.parquet(f"{folder}/ride_log.parquet")
    spark.createDataFrame([(1, "renamed"), (9, "gone")], "station_id int, note string").write.parquet(f"{folder}/station_watch.parquet")
    return folder


def values(df):
    plain = lambda v: float(v) if type(v).__name__ == "Decimal" else round(v, 6) if isinstance(v, float) else v
    return sorted((tuple(map(plain, row)) for row in df.collect()), key=repr)


YEAR = "7th yr Jun 2019 - May 2020"
SUMMER, TENTH, ELEVENTH, FEBRUARY = (dt.datetime(*at) for at in [(2019, 7, 1, 8), (2020, 1, 10, 8), (2020, 1, 11, 9), (2020, 2, 1, 8, 30)])
EXPECTED = {
    "monthly_mileage": [("202001", 2, 2.07502, 1.03751), ("202002", 1, 0.69167, 0.69167)],
    "top_bikes_by_mileage": [(1, 100, 2.07502, 2), (2, 101, 0.69167, 1)],
    "trip_distance_histogram": [(1, 2), (2, 1)],
    "miles_by_age": [(30, 1, 0.69167), (40, 2, 1.03751)],
    "operating_year_totals": [(YEAR, "Customer", 1), (YEAR, "Subscriber", 3)],
    "season_hour_by_user_type": [("Summer", 8, "Subscriber", 1), ("Winter", 8, "Customer", 1), ("Winter", 8, "Subscriber", 1), ("Winter", 9, "Subscriber", 1)],
    "station_popularity": [(1, "First", 40.7, -74.0, 2, 1), (2, "Second", 40.71, -74.0, 2, 2), (3, "Third", 40.72, -74.0, 0, 1)],
    "station_duplicate_audit": [(1, 2)],
    "watched_station_variants": [(1, "1st", 40.7, -74.0, "renamed"), (1, "First", 40.7, -74.0, "renamed")],
    "station_name_drift": [(1, 3, 2, 1), (2, 4, 1, 1), (3, 1, 1, 1)],
    "station_variant_history": [
        (1, "1st", 40.7, -74.0, ELEVENTH, ELEVENTH, 1),
        (1, "First", 40.7, -74.0, TENTH, FEBRUARY, 2),
        (2, "Second", 40.71, -74.0, SUMMER, FEBRUARY, 4),
        (3, "Third", 40.72, -74.0, ELEVENTH, ELEVENTH, 1),
    ],
    "station_coordinate_moments": [(3, 40.71, 0.01, -74.0, 0.0)],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_values(spark, tables, name):
    assert values(getattr(jobs, name)(spark, tables)) == EXPECTED[name]


def test_preview_and_variants_of_listed_stations(spark, tables):
    assert values(jobs.preview_trip_facts(spark, tables)) == values(jobs.build_trip_facts(spark, tables))
    assert values(jobs.station_variants(spark, tables, [3, 7])) == [(3, "Third", 40.72, -74.0)]


def test_reports_are_built_anew_when_the_trips_change(spark, scratch_dir):
    for n in (1, 3):
        staged(spark, TRIPS[:n]).write.mode("overwrite").parquet(f"{scratch_dir}/ride_log.parquet")
        assert jobs.preview_trip_facts(spark, scratch_dir).count() == n
