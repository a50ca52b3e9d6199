"""Small staged tables built row by row for tests."""

from pedalcube.schemas import STAGING_COLUMNS, STAGING_SCHEMA

DEFAULTS = {
    "trip_duration": "600",
    "start_time": "2019-07-01 08:00:00",
    "stop_time": "2019-07-01 08:10:00",
    "start_station_id": "1",
    "start_station_name": "First Ave",
    "start_station_lat": "40.7000",
    "start_station_lon": "-74.0000",
    "end_station_id": "2",
    "end_station_name": "Second Ave",
    "end_station_lat": "40.7100",
    "end_station_lon": "-74.0000",
    "bike_id": "100",
    "user_type": "Subscriber",
    "birth_year": "1980",
    "gender": "1",
    "file_name": "201907-trips.csv",
}


def staged(spark, rows):
    """A staged table; each row is a dict overriding the defaults (None is a real null)."""
    data = []
    for r in rows:
        full = dict(DEFAULTS)
        full.update(r)
        data.append(tuple(full[c] for c in STAGING_COLUMNS))
    return spark.createDataFrame(data, STAGING_SCHEMA)
