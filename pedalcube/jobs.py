"""Ready-made jobs over a folder of stored input tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir`` (``ride_log``, ``feed_lines``, ``ride_resend``,
``station_watch``), and returns its result as a DataFrame.  Jobs that build
or publish tables also write them below the session's output folder
(``spark.pedalcube.output.dir``): stored tables under ``tables/`` and CSV exports
under ``exports/``; every rerun replaces what an earlier run wrote.  Reports read
the stored trip facts and stations; they are built when ``ride_log`` is new or
has changed.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcube.config import DEFAULT_RULES
from pedalcube.plans import (
    approx,
    areas,
    audits,
    cutoffs,
    demand,
    fleet,
    mileage,
    numbered,
    pipeline,
    profiles,
    rebalancing,
    redeliveries,
    reports,
    station_points,
    stations,
    trips,
    updates,
)
from pedalcube.schemas import ENRICHED_SCHEMA, STATION_SCHEMA
from pedalcube.session import output_root
from pedalcube.sources import csv_files, feed, resend, staging, store
from pedalcube.sources.tables import read_table, table_version

RULES = DEFAULT_RULES


# ---------------------------------------------------------------- inputs


def staged_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged trip records (``ride_log``)."""
    return read_table(spark, tables_dir, "ride_log")


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "feed_lines")


def _derived_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where a table derived from this ``ride_log`` by these rules is stored."""
    rules = hashlib.sha256(repr(RULES).encode()).hexdigest()[:8]
    return _path(spark, "tables", f"{name}-{table_version(spark, tables_dir, 'ride_log')}-{rules}")


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored trip facts that all reports read; the first report that needs them builds them."""
    stored = store.stored_table(spark, _derived_path(spark, tables_dir, "trip_facts"), ENRICHED_SCHEMA)
    return stored or build_trip_facts(spark, tables_dir)


def _stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored station table, built by the first job that needs it."""
    stored = store.stored_table(spark, _derived_path(spark, tables_dir, "stations"), STATION_SCHEMA)
    return stored or build_station_catalog(spark, tables_dir)


# ---------------------------------------------------------------- outputs


def _path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def store_table(
    df: DataFrame,
    name: str,
    partition_by: str | None = None,
    sort_by: list[str] | None = None,
) -> DataFrame:
    """Store ``df`` as ``tables/<name>`` below the output folder and read it back."""
    return store.store_table(df, _path(df.sparkSession, "tables", name), partition_by, sort_by)


def publish_report(df: DataFrame, name: str, order_by: list) -> DataFrame:
    """Store a report as ``tables/reports/<name>`` and export it to ``exports/<name>``."""
    spark = df.sparkSession
    return store.publish_report(
        df, _path(spark, "tables", "reports", name), _path(spark, "exports", name), order_by
    )


# ---------------------------------------------------------------- raw files


def consolidate_trip_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export lines to staged records, with header audit and quarantine written."""
    lines = _feed(spark, tables_dir)
    staging.write_csv(feed.file_headers(lines), _path(spark, "exports", "header_audit"))
    store_table(feed.ragged_lines(lines), "quarantine")
    out = _path(spark, "consolidated")
    staging.write_csv(feed.feed_records(lines), out)
    return staging.load_staging(spark, out)


def import_trip_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of monthly export files into the stored staging table, replacing an earlier import.

    Quoted fields may span lines.  Each record is tagged with its file; records
    with a wrong field count go to the table ``import_quarantine``.
    """
    scanned = csv_files.scan_csv_directory(spark, folder)
    store_table(csv_files.csv_quarantine(scanned), "import_quarantine")
    return store_table(csv_files.csv_records(scanned), "staging_import")


def audit_file_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header fields of every export file, written as CSV, to reveal schema drift."""
    headers = feed.file_headers(_feed(spark, tables_dir))
    path = _path(spark, "exports", "header_audit")
    staging.write_csv(headers, path)
    return spark.read.schema(headers.schema).options(**staging.DIALECT, mode="FAILFAST").csv(path)


def header_layouts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct header lines with how many files use each and the first such file."""
    return feed.header_layouts(_feed(spark, tables_dir))


def ragged_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record lines whose field count is not fifteen: the consolidation's quarantine."""
    return feed.ragged_lines(_feed(spark, tables_dir))


# ---------------------------------------------------------------- staging audits


def file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: staged rows, distinct rows and repeats, to validate loads."""
    return audits.file_row_counts(staged_trips(spark, tables_dir))


def duplicate_staging_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows occurring more than once, with their copies, to find re-appended file slices."""
    return audits.duplicate_rows(staged_trips(spark, tables_dir))


def late_file_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows filed under another month than their start month, per file and start month."""
    return audits.late_file_rows(staged_trips(spark, tables_dir))


def timestamp_format_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file, how many start times use each spelling."""
    return audits.timestamp_format_mix(staged_trips(spark, tables_dir))


def staging_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per staging column, real nulls, NULL texts and blank values."""
    return audits.staging_null_profile(staged_trips(spark, tables_dir))


def merge_resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged rows with re-delivered files replaced by their latest delivery.

    The merged table is stored file by file, and a rerun writes only files that have a new delivery.
    """
    path = _derived_path(spark, tables_dir, "staging_merged")
    return resend.store_merged(staged_trips(spark, tables_dir), read_table(spark, tables_dir, "ride_resend"), path)


def review_redeliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trip by trip, what re-delivered files add, drop or correct, to review them before they are merged."""
    return redeliveries.review_redeliveries(staged_trips(spark, tables_dir), read_table(spark, tables_dir, "ride_resend"))


# ---------------------------------------------------------------- trips


def type_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips: station ids present, times parsed, integers read strictly or as null."""
    return trips.type_trips(staged_trips(spark, tables_dir))


def enrich_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips with period, year, month and rider age."""
    return trips.enrich_trips(trips.type_trips(staged_trips(spark, tables_dir)))


def trip_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched trips numbered 1..n in start-time order, repeatable across reruns."""
    # The id sort samples its input before shuffling it; reading stored typed
    # trips keeps the time parsing to one pass.
    return trips.with_trip_ids(trips.stored_enriched(staged_trips(spark, tables_dir)))


def duration_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample deviation of trip duration behind the outlier cut-off."""
    return trips.duration_moments(trips.known_user_gender(enrich_trips(spark, tables_dir)), RULES)


def duration_cutoff_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each re-delivered file shifts the duration moments and the outlier cut-off."""
    path = _derived_path(spark, tables_dir, "duration_sums")
    return cutoffs.cutoff_history(*cutoffs.kept_sums(spark, path, staged_trips(spark, tables_dir), read_table(spark, tables_dir, "ride_resend")), RULES)


def append_trip_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The numbered trip table with the new export files appended; trips already stored keep their ids."""
    lines = _feed(spark, tables_dir)
    store_table(feed.ragged_lines(lines), "append_quarantine")
    return numbered.append_files(spark, _derived_path(spark, tables_dir, "numbered_trips"), staged_trips(spark, tables_dir), feed.feed_records(lines))


def find_rider_trips(
    spark: SparkSession, tables_dir: str, user_type: str = "Subscriber", birth_year: int = 1990, gender: int = 2
) -> DataFrame:
    """All cleaned trips of one rider group, from a table laid out for such lookups."""
    path = _derived_path(spark, tables_dir, "rider_trips")
    table = store.stored_table(spark, path, ENRICHED_SCHEMA)
    table = table or store.store_for_lookup(_facts(spark, tables_dir), path, ["birth_year", "gender", "user_type"])
    return table.filter((F.col("user_type") == user_type) & (F.col("birth_year") == birth_year) & (F.col("gender") == gender))


def duration_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips the cleaning removes for a duration z-score above the limit, with the score."""
    return trips.duration_outliers(enrich_trips(spark, tables_dir), RULES)


def build_trip_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned trip fact table, stored partitioned by period and sorted by start time."""
    facts = trips.trip_facts(staged_trips(spark, tables_dir), RULES)
    return store.store_table(facts, _derived_path(spark, tables_dir, "trip_facts"), "period", ["start_time"])


def file_load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file, rows staged, typed and left after cleaning, to find files that load badly."""
    return trips.file_load_summary(staged_trips(spark, tables_dir), RULES)


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left and removed after each stage from staging to the fact table."""
    return trips.cleaning_funnel(staged_trips(spark, tables_dir), RULES)


def preview_trip_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to 100 rows of the cleaned trip table, for a quick look."""
    return trips.preview(_facts(spark, tables_dir), 100)


def refresh_trip_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table rebuilt after merging re-delivered files; stored."""
    merged = merge_resent_files(spark, tables_dir)
    return store_table(trips.trip_facts(merged, RULES), "trip_facts", "period", ["start_time"])


def trip_duration_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips per whole minute of duration, before cleaning."""
    return profiles.trip_duration_histogram(type_trips(spark, tables_dir))


# ---------------------------------------------------------------- stations


def station_variants(spark: SparkSession, tables_dir: str, station_ids: list[int] | None = None) -> DataFrame:
    """Every distinct spelling (name and point) of a station at either trip end, or of the suspect stations listed."""
    return stations.station_variants(staged_trips(spark, tables_dir), station_ids)


def station_duplicate_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station ids with more than one variant, and how many."""
    return stations.station_duplicate_audit(station_variants(spark, tables_dir))


def watched_station_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variants of the stations on the watch list, with the reason they are watched."""
    return stations.watched_variants(
        station_variants(spark, tables_dir), read_table(spark, tables_dir, "station_watch")
    )


def station_name_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station id: sightings, distinct names and distinct four-decimal points."""
    return stations.station_name_drift(staged_trips(spark, tables_dir))


def station_variant_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each station variant was first and last seen, and how often."""
    return stations.station_variant_history(staged_trips(spark, tables_dir))


def station_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One canonical row per station id from raw sightings."""
    return stations.station_catalog(staged_trips(spark, tables_dir))


def station_coordinate_moments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample deviation of catalogue coordinates, the basis of the outlier test."""
    return stations.coordinate_moments(station_catalog(spark, tables_dir))


def station_point_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far apart each station's recorded points lie, to tell moved stations from rounded coordinates."""
    staged = staged_trips(spark, tables_dir)
    return station_points.station_point_spread(stations.station_variants(staged), stations.station_catalog(staged), RULES)


def build_station_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station table (coordinate z-scores within the limit); stored."""
    accepted = stations.station_table(staged_trips(spark, tables_dir), RULES)
    return store.store_table(accepted, _derived_path(spark, tables_dir, "stations"))


def station_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue stations the coordinate z-score test rejects, with their scores."""
    catalog = stations.stored_catalog(staged_trips(spark, tables_dir))
    return stations.rejected_stations(catalog, RULES)


def build_distance_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Great-circle miles for every ordered pair of stations in the station table; stored."""
    table = _stations(spark, tables_dir)
    return store_table(stations.distance_table(table, table.count(), RULES), "distances")


# ---------------------------------------------------------------- reports


def monthly_ridership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per month, operating year, user type and gender; stored and exported sorted."""
    report = reports.monthly_ridership(_facts(spark, tables_dir), RULES)
    order = [F.col(c).asc_nulls_last() for c in ("period", "real_period", "user_type", "gender")]
    return publish_report(report, "monthly_ridership", order)


def season_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per season and start hour; stored and exported."""
    report = reports.season_hour_profile(_facts(spark, tables_dir))
    order = [F.col("season").asc(), F.col("no_trips").desc(), F.col("hour").asc()]
    return publish_report(report, "season_hour_profile", order)


def station_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per month and start station over the final operating year; stored and exported."""
    report = reports.station_departures(_facts(spark, tables_dir), RULES)
    order = [F.col("no_trips").desc(), F.col("period").asc(), F.col("start_station_id").asc()]
    return publish_report(report, "station_departures", order)


def station_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per month and end station over the final operating year; stored and exported."""
    report = reports.station_arrivals(_facts(spark, tables_dir), RULES)
    order = [F.col("no_trips").desc(), F.col("period").asc(), F.col("end_station_id").asc()]
    return publish_report(report, "station_arrivals", order)


def duration_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean whole minutes per rider age; stored and exported."""
    report = reports.duration_by_age(_facts(spark, tables_dir))
    return publish_report(report, "duration_by_age", [F.col("age").asc_nulls_last()])


def bike_mileage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Miles per bike since the end of 2019; stored and exported by total miles."""
    report = mileage.bike_mileage(*_facts_and_stations(spark, tables_dir), RULES)
    order = [F.col("total_aprox_miles").desc(), F.col("bike_id").asc()]
    return publish_report(report, "bike_mileage", order)


def operating_year_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per operating year and user type, rolled up from monthly ridership."""
    return reports.operating_year_totals(
        reports.monthly_ridership(_facts(spark, tables_dir), RULES)
    )


def season_hour_by_user_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per season, start hour and user type."""
    return reports.season_hour_by_user_type(_facts(spark, tables_dir))


def station_net_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and station of the final operating year: departures, arrivals, net flow."""
    return reports.station_net_flow(_facts(spark, tables_dir), RULES)


def busiest_stations_top10(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest start stations of each month of the final operating year, ranked."""
    departures = reports.station_departures(_facts(spark, tables_dir), RULES)
    return reports.busiest_stations(departures, RULES.top_stations_per_month)


# ---------------------------------------------------------------- mileage


def _facts_and_stations(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return _facts(spark, tables_dir), _stations(spark, tables_dir)


def route_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per ordered station pair with the pair's stored distance."""
    return mileage.route_counts(*_facts_and_stations(spark, tables_dir), RULES)


def monthly_mileage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched trips, exact total miles and mean miles per month."""
    return mileage.monthly_mileage(*_facts_and_stations(spark, tables_dir), RULES)


def top_bikes_by_mileage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty bikes with the most miles since the end of 2019, ranked."""
    facts, table = _facts_and_stations(spark, tables_dir)
    return mileage.top_bikes_by_mileage(mileage.bike_mileage(facts, table, RULES), RULES.top_bikes)


def trip_distance_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched trips per half-mile distance bucket."""
    return mileage.distance_histogram(*_facts_and_stations(spark, tables_dir), RULES)


def round_trips_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trips per station."""
    return mileage.round_trips_by_station(_facts(spark, tables_dir))


def mileage_exclusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips since the mileage cut-off by why they do or do not get a distance."""
    return mileage.mileage_exclusions(*_facts_and_stations(spark, tables_dir), RULES)


def miles_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched trips and mean miles per rider age."""
    return mileage.miles_by_age(*_facts_and_stations(spark, tables_dir), RULES)


def trip_miles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cleaned trip with its distance (null when none is stored); stored by period."""
    table = mileage.trip_miles(*_facts_and_stations(spark, tables_dir), RULES)
    return store_table(table, "trip_miles", "period", ["start_time"])


def station_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time departures and arrivals of every station in the station table."""
    facts, table = _facts_and_stations(spark, tables_dir)
    return mileage.station_popularity(facts, table)


# ---------------------------------------------------------------- fleet and profiles


def active_bikes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct bikes and trips per month."""
    return profiles.active_bikes_by_month(_facts(spark, tables_dir))


def bike_monthly_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and riding seconds per bike and month."""
    return profiles.bike_monthly_usage(_facts(spark, tables_dir))


def daily_ridership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per calendar day, with subscriber and customer counts."""
    return profiles.daily_ridership(_facts(spark, tables_dir))


def weekday_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per ISO weekday and start hour."""
    return profiles.weekday_hour_profile(_facts(spark, tables_dir))


def gender_age_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per rider age and gender label."""
    return profiles.gender_age_distribution(_facts(spark, tables_dir))


def station_hour_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures per start station and start hour."""
    return profiles.station_hour_profile(_facts(spark, tables_dir))


def peak_bikes_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar day, the most bikes out on trips at one moment, to size the fleet."""
    return fleet.peak_bikes_out(staged_trips(spark, tables_dir))


def bike_relocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes moved between two rides, to trace rebalancing."""
    return fleet.bike_relocations(staged_trips(spark, tables_dir))


def forecast_station_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected departures per station for the coming week, tested on the last known one."""
    return demand.forecast_station_demand(_facts(spark, tables_dir))


def plan_bike_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cheapest truck moves that undo each day's drift of bikes, to plan nightly rebalancing."""
    return rebalancing.plan_bike_moves(*_facts_and_stations(spark, tables_dir), RULES)


def station_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas of stations that riders mostly stay within, to plan service zones."""
    return areas.station_areas(_facts(spark, tables_dir))


# ---------------------------------------------------------------- approximate


def approx_active_bikes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct bikes per month (HyperLogLog)."""
    return approx.approx_active_bikes(_facts(spark, tables_dir))


def approx_duration_quantiles_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact trips and estimated median and 90th percentile duration per age."""
    return approx.approx_duration_quantiles(_facts(spark, tables_dir))


def approx_frequent_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter routes with estimated counts (Misra-Gries summaries)."""
    return approx.frequent_routes(_facts(spark, tables_dir))


# ---------------------------------------------------------------- end to end


def run_trip_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw export lines to stored tables and six CSV reports; one row per output."""
    return pipeline.run_pipeline(spark, _feed(spark, tables_dir), _path(spark, "pipeline"), RULES)


def update_trip_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take in new and re-delivered export files, rebuild all tables and reports, and count what changed.

    One row per report.  Files taken in by an earlier run are not written again.
    """
    path = _derived_path(spark, tables_dir, "staging")
    new = feed.feed_records(_feed(spark, tables_dir))
    staged = resend.store_merged(staged_trips(spark, tables_dir), read_table(spark, tables_dir, "ride_resend"), path, new)
    built = {name: df for name, _, df in pipeline.build_tables(spark, staged, _path(spark, "updated"), RULES)}
    facts, table = _facts_and_stations(spark, tables_dir)
    before = pipeline.six_reports(facts, table, RULES)
    before["duration_by_age"] = updates.exact_duration_by_age(facts)
    built["duration_by_age"] = updates.exact_duration_by_age(built["trip_facts"])
    return updates.all_changes(before, built)


# ---------------------------------------------------------------- further reports


def station_daily_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and station of the final operating year: departures, arrivals, net flow."""
    return reports.station_daily_balance(_facts(spark, tables_dir), RULES)


def rider_age_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean whole minutes per ten-year age band and user type."""
    return reports.rider_age_bands(_facts(spark, tables_dir))
