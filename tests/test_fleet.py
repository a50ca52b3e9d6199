"""Bikes out at once and bikes moved between rides, on trips built row by row."""

import datetime as dt
import random

from builders import staged
from pedalcube.plans.fleet import bike_relocations, peak_bikes_out


def trip(bike, start, end, **fields):
    return {"bike_id": str(bike), "start_time": start, "stop_time": end} | fields


def test_a_bike_out_over_midnights(spark):
    rows = staged(
        spark,
        [
            trip(1, "2019-07-01 22:00:00", "2019-07-03 00:00:00"),  # back at midnight: not out on the 3rd
            trip(1, "2019-07-01 23:00:00", "2019-07-01 23:30:00"),  # within its other trip
            trip(2, "2019-07-02 08:00:00", "2019-07-02 09:00:00"),
            trip(3, "2019-07-02 09:00:00", "2019-07-02 10:00:00"),  # starts as bike 2 comes back
            trip(4, "2019-07-05 10:00:00", "2019-07-05 10:00:00"),
            trip(5, "2019-07-06 10:00:00", "2019-07-06 09:00:00"),
        ],
    )
    at = dt.datetime
    assert sorted(map(tuple, peak_bikes_out(rows).collect())) == [
        (dt.date(2019, 7, 1), 1, at(2019, 7, 1, 22)),
        (dt.date(2019, 7, 2), 2, at(2019, 7, 2, 8)),
    ]


def test_peaks_equal_counting_at_every_moment(spark):
    pick = random.Random(3)
    start = dt.datetime(2019, 7, 1)
    trips = []
    for _ in range(500):
        out = start + dt.timedelta(hours=pick.randrange(240))
        back = out + dt.timedelta(hours=pick.choice([-1, 0, 1, 1, 2, 3, 5, 60]))
        trips.append((pick.choice([0, 0, 0, *range(12)]), out, back))
    want = {}
    for hour in range(400):
        moment = start + dt.timedelta(hours=hour)
        bikes = len({bike for bike, out, back in trips if out <= moment < back})
        if bikes > want.get(moment.date(), (0,))[0]:
            want[moment.date()] = (bikes, moment)
    found = peak_bikes_out(staged(spark, [trip(bike, str(out), str(back)) for bike, out, back in trips]))
    assert {row.ride_date: (row.peak_bikes, row.peak_at) for row in found.collect()} == want


def test_relocations(spark):
    rows = staged(
        spark,
        [
            trip(1, "2019-07-01 08:00:00", "2019-07-01 08:10:00", start_station_id="1", end_station_id="2"),
            trip(1, "2019-07-01 08:00:00", "2019-07-01 08:10:00", start_station_id="1", end_station_id="2"),
            trip(1, "2019-07-03 08:00:00", "2019-07-03 08:10:00", start_station_id="3", end_station_id="NULL"),
            trip(1, "2019-07-03 09:00:00", "2019-07-03 09:10:00", start_station_id="4", end_station_id="5"),
            trip(1, "2019-07-03 09:05:00", "2019-07-03 09:20:00", start_station_id="6", end_station_id="6"),
            trip(1, "2019-07-03 09:20:00", "2019-07-03 09:30:00", start_station_id=None, end_station_id="7"),
            trip(2, "2019-07-03 09:30:00", "2019-07-03 09:40:00", start_station_id="9", end_station_id="8"),
        ],
    )
    moved = [(1, 2, 3, dt.datetime(2019, 7, 1, 8, 10), dt.datetime(2019, 7, 3, 8))]
    assert list(map(tuple, bike_relocations(rows).collect())) == moved
    assert bike_relocations(rows.limit(0)).collect() == [] and peak_bikes_out(rows.limit(0)).collect() == []
