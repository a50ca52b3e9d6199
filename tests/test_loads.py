"""Short distances, streams over tables stored as folders, ordered files and the load summary."""

from builders import staged
from pyspark.sql import functions as F

from pedalcube import streaming_jobs
from pedalcube.plans import trips
from pedalcube.schemas import STAGING_SCHEMA
from pedalcube.sources.staging import load_staging, write_csv
from pedalcube.sources.store import store_table


def test_load_summary(spark):
    rows = staged(
        spark,
        [
            {"file_name": "a"},
            {"file_name": "a", "trip_duration": "100"},
            {"file_name": "a", "start_station_id": "NULL"},
            {"file_name": "a", "user_type": None},
            {"file_name": "b", "birth_year": None},
            {"file_name": "c", "end_station_id": None},
        ],
    )
    found = trips.file_load_summary(rows).orderBy("file_name").collect()
    assert [tuple(r) for r in found] == [("a", 4, 3, 1), ("b", 1, 1, 0), ("c", 1, 0, 0)]


def test_counts_over_a_table_stored_as_a_folder(spark, scratch_dir):
    rows = staged(spark, [{"user_type": "Customer"}, {}, {}, {"start_time": "2019-08-02 10:00:00"}])
    rows.repartition(3).write.parquet(f"{scratch_dir}/ride_log.parquet")
    found = streaming_jobs.stream_period_counts(spark, scratch_dir)
    assert sorted(tuple(r) for r in found.collect()) == [
        ("201907", "Customer", 1), ("201907", "Subscriber", 2), ("201908", "Subscriber", 1)
    ]


def test_carriage_returns_survive_staging(spark, scratch_dir):
    rows = staged(spark, [{"gender": "1\r"}, {"user_type": "a\rb"}])
    write_csv(rows, f"{scratch_dir}/csv")
    assert sorted(map(tuple, load_staging(spark, f"{scratch_dir}/csv").collect())) == sorted(map(tuple, rows.collect()))


def test_files_of_a_large_period_do_not_overlap(spark, scratch_dir):
    table = spark.range(4000).select(F.lit("201907").alias("period"), F.xxhash64("id").alias("start_time"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stored = store_table(table, f"{scratch_dir}/facts", "period", ["start_time"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = stored.groupBy(F.input_file_name()).agg(F.min("start_time").alias("low"), F.max("start_time").alias("high"))
    files = files.orderBy("low").collect()
    assert len(files) > 1 and all(a["high"] < b["low"] for a, b in zip(files, files[1:]))


def test_staging_values_with_line_breaks(spark, scratch_dir):
    values = ["first\nsecond", "\r\n", 'a "quoted"\n,line', None, "", "plain"]
    rows = spark.createDataFrame([(str(i), v, *["x"] * 14) for i, v in enumerate(values)], STAGING_SCHEMA)
    write_csv(rows, f"{scratch_dir}/breaks")
    loaded = load_staging(spark, f"{scratch_dir}/breaks", multi_line=True)
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, rows.collect()))
