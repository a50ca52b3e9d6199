"""The demand forecast on trips with a weekly rhythm, built day by day."""

import datetime as dt
import random

from pyspark.sql import functions as F

from pedalcube.plans.demand import forecast_station_demand

LAST = dt.date(2020, 3, 31)


def facts(spark, departures):
    """One trip per departure of ``{(station, date): n}``."""
    rows = spark.createDataFrame([(s, str(d), n) for (s, d), n in departures.items()], "start_station_id int, day string, n int")
    trips = rows.select("start_station_id", F.col("day").cast("timestamp_ntz").alias("start_time"), F.explode(F.expr("sequence(1, n)")))
    return trips.drop("col")


def rhythm(seed):
    """Busy stations with their own weekdays, and quiet ones."""
    pick = random.Random(seed)
    departures = {}
    for station in range(1, 40):
        usual = [pick.choice([0.1, 0.3]) if station > 10 else pick.uniform(5, 40) for _ in range(7)]
        for back in range(200):
            day = LAST - dt.timedelta(back)
            n = sum(pick.random() < usual[day.weekday()] / 50 for _ in range(50))
            if n:
                departures[station, day] = n
    departures[1, LAST] = departures.get((1, LAST), 0) + 1
    return departures


def test_forecast_beats_the_mean_of_the_same_weekday(spark):
    departures = rhythm(1)
    found = forecast_station_demand(facts(spark, departures)).collect()
    stations = {s for s, day in departures if day < LAST - dt.timedelta(6)}
    days = [LAST + dt.timedelta(i) for i in range(-6, 8)]
    assert sorted((r.start_station_id, r.trip_date) for r in found) == sorted((s, d) for s in stations for d in days)
    ours = plain = 0
    for row in found:
        assert 0 <= row.forecast < 100
        if row.trip_date > LAST:
            assert row.no_trips is None
            continue
        n = departures.get((row.start_station_id, row.trip_date), 0)
        assert row.no_trips == n
        weeks = [departures.get((row.start_station_id, row.trip_date - dt.timedelta(7 * k)), 0) for k in range(1, 5)]
        ours, plain = ours + (row.forecast - n) ** 2, plain + (sum(weeks) / 4 - n) ** 2
    assert ours < plain


def test_the_last_week_does_not_shape_its_own_forecast(spark):
    departures = rhythm(2)
    changed = {key: n if key[1] < LAST - dt.timedelta(6) else 3 * n + 7 for key, n in departures.items()}
    week = lambda d: {(r[0], r[1]): r[3] for r in forecast_station_demand(facts(spark, d)).collect() if r[1] <= LAST}
    assert week(departures) == week(changed)


def test_short_and_empty_histories(spark):
    one_day = facts(spark, {(1, LAST): 2})
    assert forecast_station_demand(one_day).collect() == []
    assert forecast_station_demand(one_day.limit(0)).collect() == []
    two_weeks = forecast_station_demand(facts(spark, {(1, LAST - dt.timedelta(10)): 2, (2, LAST): 1})).collect()
    assert len(two_weeks) == 14 and {r.start_station_id for r in two_weeks} == {1}
