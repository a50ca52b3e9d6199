"""Streaming jobs over a folder of stored input tables.

Each job streams one input table of ``tables_dir`` (new Parquet files of the
same table name are picked up as they arrive), runs until all available
input is processed, and returns the result table.  Progress and output live
below the session's output folder, in a subfolder keyed by the input folder,
so rerunning a job resumes instead of reprocessing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from pedalcube.session import output_root
from pedalcube.streaming import counts, ingest


def _state_dir(spark: SparkSession, job: str, tables_dir: str) -> str:
    key = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{output_root(spark)}/streams/{job}-{key}"


def ingest_trip_files_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consolidated records of every feed-line file that has arrived."""
    out = _state_dir(spark, "ingest", tables_dir)
    lines = ingest.feed_line_stream(spark, tables_dir, "feed_lines*.parquet")
    for q in ingest.start_ingest(lines, out):
        q.awaitTermination()
    return ingest.ingested_records(spark, out)


def stream_period_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trips per start month and user type over all arrived records."""
    out = _state_dir(spark, "period_counts", tables_dir)
    staged = counts.staged_stream(spark, tables_dir, "ride_log*.parquet")
    counts.start_changelog(counts.period_user_counts(staged), out).awaitTermination()
    keys, schema = ["period", "user_type"], "period string, user_type string, no_trips long"
    counts.compact_changelog(spark, out, keys, schema)
    return counts.current_rows(spark, out, keys, schema)


def stream_hourly_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures per start station and hour window over all arrived records."""
    out = _state_dir(spark, "hourly_departures", tables_dir)
    staged = counts.staged_stream(spark, tables_dir, "ride_log*.parquet")
    counts.start_changelog(counts.hourly_departures(staged), out).awaitTermination()
    keys = ["start_station_id", "window_start"]
    schema = "start_station_id int, window_start timestamp_ntz, no_trips long"
    counts.compact_changelog(spark, out, keys, schema)
    return counts.current_rows(spark, out, keys, schema)


def stream_bike_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each bike was last parked and since when, over all arrived records."""
    out = _state_dir(spark, "bike_positions", tables_dir)
    staged = counts.staged_stream(spark, tables_dir, "ride_log*.parquet")
    counts.start_changelog(counts.bike_positions(staged), out).awaitTermination()
    keys, schema = ["bike_id"], "bike_id int, station_id int, parked_at timestamp_ntz"
    counts.compact_changelog(spark, out, keys, schema)
    return counts.current_rows(spark, out, keys, schema)
