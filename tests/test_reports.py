"""Report semantics on hand-built trips: windows, labels, truncation, mileage matching."""

from builders import staged
from pedalcube.plans import reports, trips


def facts_of(spark, rows):
    return trips.trip_facts(staged(spark, rows))


def at(ts):
    return {"start_time": ts, "stop_time": ts}


def test_station_window_ends_at_midnight(spark):
    facts = facts_of(spark, [at("2020-05-31 00:00:00"), at("2020-05-31 00:00:01"), at("2019-06-01 00:00:00")])
    dep = reports.station_departures(facts).collect()
    arr = reports.station_arrivals(facts).collect()
    assert sum(r.no_trips for r in dep) == 2 and sum(r.no_trips for r in arr) == 2
    monthly = reports.monthly_ridership(facts).collect()
    assert sum(r.no_trips for r in monthly) == 3


def test_arrivals_use_the_start_time(spark):
    rows = [{"start_time": "2019-05-31 23:50:00", "stop_time": "2019-06-01 00:10:00"}]
    assert reports.station_arrivals(facts_of(spark, rows)).count() == 0


def test_operating_years_and_scope(spark):
    rows = [at("2015-05-10 10:00:00"), at("2015-06-10 10:00:00"), at("2020-06-10 10:00:00")]
    facts = facts_of(spark, rows)
    labels = sorted(r.real_period for r in reports.monthly_ridership(facts).collect())
    assert labels == ["2nd yr Jun 2014 - May 2015", "3th yr Jun 2015 - May 2016"]
    assert sum(r.no_trips for r in reports.season_hour_profile(facts).collect()) == 3


def test_duration_by_age_truncates_minutes(spark):
    rows = [{"trip_duration": "239"}, {"trip_duration": "241"}]
    assert [tuple(r) for r in reports.duration_by_age(facts_of(spark, rows)).collect()] == [(39, 3.5)]


def test_season_hour_keeps_wall_clock_hour(spark):
    facts = facts_of(spark, [at("3/8/2015 2:30")])
    assert [tuple(r) for r in reports.season_hour_profile(facts).collect()] == [("Spring", 2, 1)]


def test_busiest_stations_ranks_ties_by_id(spark):
    df = spark.createDataFrame(
        [("201906", 5, 3), ("201906", 2, 3), ("201906", 9, 7), ("201907", 1, 1)],
        "period string, start_station_id int, no_trips long",
    )
    got = [tuple(r) for r in reports.busiest_stations(df, 2).orderBy("period", "rank").collect()]
    assert got == [("201906", 1, 9, 7), ("201906", 2, 2, 3), ("201907", 1, 1, 1)]


def test_net_flow_sums_to_zero(spark, data_dir):
    from pedalcube.sources.tables import read_table

    facts = trips.trip_facts(read_table(spark, f"{data_dir}/sf0.001", "ride_log"))
    flow = reports.station_net_flow(facts)
    sums = flow.groupBy("period").sum("net_flow").collect()
    assert all(r[1] == 0 for r in sums)
