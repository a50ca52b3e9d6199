"""Physical plans: no cartesian products or Python in exact jobs, pruned scans."""

import pytest

from pedalcube import jobs


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


EXACT_JOBS = [
    "season_hour_profile",
    "station_departures",
    "route_counts",
    "trip_miles",
    "station_popularity",
    "cleaning_funnel",
    "duration_outliers",
    "file_row_counts",
    "station_net_flow",
    "busiest_stations_top10",
]


@pytest.mark.parametrize("name", EXACT_JOBS)
def test_no_cartesian_or_python(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan, bad


def test_typing_scan_reads_only_needed_columns(spark, data_dir):
    from pedalcube.plans import reports, trips
    from pedalcube.sources.tables import read_table

    enriched = trips.enrich_trips(trips.type_trips(read_table(spark, f"{data_dir}/sf0.001", "ride_log")))
    plan = plan_of(reports.season_hour_profile(enriched))
    assert "start_station_name" not in plan and "end_station_lat" not in plan
    assert "PushedFilters: [IsNotNull(start_station_id)" in plan


def test_stored_facts_are_pruned_by_period(spark, data_dir):
    from pedalcube.plans import reports

    facts = jobs.build_trip_facts(spark, f"{data_dir}/sf0.001")
    plan = plan_of(reports.station_departures(facts))
    assert "PartitionFilters: [isnotnull(period" in plan and "201906" in plan


def test_top_k_limits_before_the_shuffle(spark, data_dir):
    plan = plan_of(jobs.busiest_stations_top10(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan


def test_facts_parse_times_once(spark, data_dir):
    from pedalcube.plans import reports, trips
    from pedalcube.sources.tables import read_table

    facts = trips.trip_facts(read_table(spark, f"{data_dir}/sf0.001", "ride_log"))
    plan = plan_of(reports.monthly_ridership(facts))
    # the report reads stored typed trips: no text parsing left in its plan
    assert "regexp_replace" not in plan and "ride_log" not in plan
