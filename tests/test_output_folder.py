"""Jobs on a cluster whose session names no output folder."""

import pytest

from pedalcube import jobs, session, streaming_jobs

JOBS = [
    jobs.active_bikes_by_month,
    jobs.append_trip_files,
    jobs.audit_file_headers,
    jobs.approx_frequent_routes,
    jobs.approx_active_bikes_by_month,
    jobs.approx_duration_quantiles_by_age,
    jobs.build_distance_table,
    jobs.busiest_stations_top10,
    jobs.build_station_catalog,
    jobs.bike_monthly_usage,
    jobs.consolidate_trip_files,
    jobs.bike_mileage,
    jobs.build_trip_facts,
    jobs.daily_ridership,
    jobs.find_rider_trips,
    jobs.duration_by_age,
    jobs.duration_cutoff_history,
    jobs.gender_age_distribution,
    jobs.forecast_station_demand,
    streaming_jobs.ingest_trip_files_stream,
    jobs.merge_resent_files,
    jobs.monthly_mileage,
]


@pytest.fixture(scope="module")
def cluster_session(spark):
    """A session that behaves as on a cluster: only the warehouse and the checkpoints are shared."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(session, "_is_local", lambda _: False)
        fresh = spark.newSession()
        fresh.conf.unset(session.OUTPUT_DIR_CONF)
        yield fresh


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_store_tables_in_the_warehouse(cluster_session, data_dir, job):
    assert job(cluster_session, f"{data_dir}/sf0.001").count()
    assert session.output_root(cluster_session).startswith(cluster_session.conf.get("spark.sql.warehouse.dir"))
