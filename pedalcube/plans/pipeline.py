"""End-to-end run: raw export lines to stored tables and six CSV reports.

Stages and outputs below ``out_dir`` (each rerun replaces all of them):

* ``exports/header_audit``  header fields of every export file (CSV)
* ``tables/quarantine``     record lines with a wrong field count
* ``consolidated``          staged records, one CSV dataset with headers
* ``tables/stations``       the station table (z-score filtered catalogue)
* ``tables/distances``      miles for every ordered pair of stations
* ``tables/trip_facts``     cleaned trips, partitioned by period
* ``tables/reports/*`` and ``exports/*``  the six reports, stored and as CSV

The run starts either from feed lines (one row per text line of each export
file) or from a folder of the export CSV files themselves.  The consolidated
CSV is loaded back through the strict staging loader, the
station table is materialised once and shared by the distance table and
the mileage report, and all reports read the stored fact table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalcube.config import DEFAULT_RULES, Rules
from pedalcube.plans import mileage, reports, stations, trips
from pedalcube.schemas import STATION_SCHEMA
from pedalcube.sources import csv_files, feed, staging
from pedalcube.sources.store import publish_report, store_table


def _report_specs(rules: Rules):
    asc = [F.col(c).asc_nulls_last() for c in ("period", "real_period", "user_type", "gender")]
    return [
        ("monthly_ridership", lambda f, s: reports.monthly_ridership(f, rules), asc),
        (
            "season_hour_profile",
            lambda f, s: reports.season_hour_profile(f),
            [F.col("season").asc(), F.col("no_trips").desc(), F.col("hour").asc()],
        ),
        (
            "station_departures",
            lambda f, s: reports.station_departures(f, rules),
            [F.col("no_trips").desc(), F.col("period").asc(), F.col("start_station_id").asc()],
        ),
        (
            "station_arrivals",
            lambda f, s: reports.station_arrivals(f, rules),
            [F.col("no_trips").desc(), F.col("period").asc(), F.col("end_station_id").asc()],
        ),
        ("duration_by_age", lambda f, s: reports.duration_by_age(f), [F.col("age").asc_nulls_last()]),
        (
            "bike_mileage",
            lambda f, s: mileage.bike_mileage(f, s, rules),
            [F.col("total_aprox_miles").desc(), F.col("bike_id").asc()],
        ),
    ]


def run_pipeline(
    spark: SparkSession, lines: DataFrame, out_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run every stage from feed lines; return one row per output with its row count."""
    return _run(
        spark, feed.file_headers(lines), feed.ragged_lines(lines), feed.feed_records(lines), out_dir, rules
    )


def run_pipeline_from_csv(
    spark: SparkSession, input_dir: str, out_dir: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Run every stage from a folder of export CSV files."""
    scanned = csv_files.scan_csv_directory(spark, input_dir)
    return _run(
        spark,
        csv_files.audit_headers(spark, input_dir),
        csv_files.csv_quarantine(scanned),
        csv_files.csv_records(scanned),
        out_dir,
        rules,
    )


def _run(
    spark: SparkSession,
    headers: DataFrame,
    quarantined: DataFrame,
    records: DataFrame,
    out_dir: str,
    rules: Rules,
) -> DataFrame:
    outputs: list[tuple[str, str, DataFrame]] = []

    staging.write_csv(headers, f"{out_dir}/exports/header_audit")
    quarantine = store_table(quarantined, f"{out_dir}/tables/quarantine")
    outputs.append(("quarantine", f"{out_dir}/tables/quarantine", quarantine))

    consolidated = f"{out_dir}/consolidated"
    staging.write_csv(records, consolidated)
    staged = staging.load_staging(spark, consolidated)
    outputs.append(("consolidated", consolidated, staged))

    outputs += build_tables(spark, staged, out_dir, rules)
    summary = [(name, path, df.count()) for name, path, df in outputs]
    return spark.createDataFrame(summary, "output string, path string, no_rows long")


def build_tables(
    spark: SparkSession, staged: DataFrame, out_dir: str, rules: Rules = DEFAULT_RULES
) -> list[tuple[str, str, DataFrame]]:
    """Replace the stored station, distance and trip tables and the six reports made from them.

    Returns name, path and content of each.
    """
    outputs: list[tuple[str, str, DataFrame]] = []

    accepted = stations.station_table(staged, rules)
    store_table(accepted, f"{out_dir}/tables/stations")
    station_table = spark.read.schema(STATION_SCHEMA).parquet(f"{out_dir}/tables/stations")
    n_stations = station_table.count()
    outputs.append(("stations", f"{out_dir}/tables/stations", station_table))

    distances = store_table(
        stations.distance_table(station_table, n_stations, rules), f"{out_dir}/tables/distances"
    )
    outputs.append(("distances", f"{out_dir}/tables/distances", distances))

    facts = store_table(
        trips.trip_facts(staged, rules), f"{out_dir}/tables/trip_facts", "period", ["start_time"]
    )
    outputs.append(("trip_facts", f"{out_dir}/tables/trip_facts", facts))

    for name, build, order in _report_specs(rules):
        report = publish_report(
            build(facts, station_table),
            f"{out_dir}/tables/reports/{name}",
            f"{out_dir}/exports/{name}",
            order,
        )
        outputs.append((name, f"{out_dir}/exports/{name}", report))
    return outputs


def six_reports(facts: DataFrame, station_table: DataFrame, rules: Rules = DEFAULT_RULES) -> dict[str, DataFrame]:
    """The six reports over stored tables, without storing or exporting them."""
    return {name: build(facts, station_table) for name, build, _ in _report_specs(rules)}
