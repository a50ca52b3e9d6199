"""Streaming jobs fed in several arrivals, with a restart, against the batch results."""

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from pedalcube import jobs, streaming_jobs


def split_into_files(src: str, folder: str, stem: str, parts: int) -> list[str]:
    table = pq.read_table(src)
    n = table.num_rows
    os.makedirs(folder, exist_ok=True)
    paths = []
    # reversed so that later months arrive first
    for i in reversed(range(parts)):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = f"{folder}/{stem}-{i:03d}.parquet"
        paths.append(path)
        pq.write_table(piece, path)
    return paths


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_ingest_stream_equals_batch_across_restarts(spark, data_dir, scratch_dir):
    src = f"{data_dir}/sf0.001/feed_lines.parquet"
    arrivals = f"{scratch_dir}/arrivals"
    table = pq.read_table(src)
    # whole files arrive together: split by file name
    names = sorted(set(table.column("file_name").to_pylist()))
    os.makedirs(arrivals)
    half = len(names) // 2
    in_first = pc.is_in(table.column("file_name"), value_set=pa.array(names[:half]))
    first, second = table.filter(in_first), table.filter(pc.invert(in_first))
    pq.write_table(second, f"{arrivals}/feed_lines-001.parquet")
    part1 = streaming_jobs.ingest_trip_files_stream(spark, arrivals).count()
    pq.write_table(first, f"{arrivals}/feed_lines-002.parquet")
    result = streaming_jobs.ingest_trip_files_stream(spark, arrivals)
    again = streaming_jobs.ingest_trip_files_stream(spark, arrivals)
    batch = jobs.consolidate_trip_files(spark, f"{data_dir}/sf0.001")
    assert 0 < part1 < batch.count()
    assert rows(result) == rows(batch) == rows(again)


def test_count_streams_equal_batch_with_late_rows(spark, data_dir, scratch_dir):
    arrivals = f"{scratch_dir}/rides"
    split_into_files(f"{data_dir}/sf0.001/ride_log.parquet", arrivals, "ride_log", 4)
    periods = streaming_jobs.stream_period_counts(spark, arrivals)
    hourly = streaming_jobs.stream_hourly_departures(spark, arrivals)
    from pyspark.sql import functions as F

    from pedalcube.functions import period_key

    typed = jobs.type_trips(spark, f"{data_dir}/sf0.001")
    want_p = typed.groupBy(period_key("start_time").alias("period"), "user_type").agg(
        F.count(F.lit(1)).alias("no_trips")
    )
    want_h = typed.groupBy(
        "start_station_id", F.date_trunc("hour", "start_time").cast("timestamp_ntz").alias("window_start")
    ).agg(F.count(F.lit(1)).alias("no_trips"))
    assert rows(periods) == rows(want_p)
    assert rows(hourly) == rows(want_h)
    # a rerun over the same arrivals changes nothing
    assert rows(streaming_jobs.stream_period_counts(spark, arrivals)) == rows(want_p)


def test_late_rows_update_earlier_groups_across_batches(spark, data_dir, scratch_dir):
    from pyspark.sql import functions as F

    from pedalcube.functions import period_key
    from pedalcube.streaming import counts

    arrivals = f"{scratch_dir}/rides"
    # reversed slices: later months arrive first, earlier months arrive late
    split_into_files(f"{data_dir}/sf0.001/ride_log.parquet", arrivals, "ride_log", 5)
    out = f"{scratch_dir}/state"
    stream = counts.staged_stream(spark, arrivals, "ride_log*.parquet", files_per_batch=1)
    counts.start_changelog(counts.period_user_counts(stream), out).awaitTermination()
    changes = spark.read.parquet(f"{out}/changes")
    assert changes.select("batch_id").distinct().count() == 5
    got = counts.current_rows(spark, out, ["period", "user_type"], "period string, user_type string, no_trips long")
    typed = jobs.type_trips(spark, f"{data_dir}/sf0.001")
    want = typed.groupBy(period_key("start_time").alias("period"), "user_type").agg(
        F.count(F.lit(1)).alias("no_trips")
    )
    assert rows(got) == rows(want)


def test_compaction_keeps_counts_and_later_batches(spark, data_dir, scratch_dir):
    import shutil

    from pedalcube.streaming import counts

    src = f"{scratch_dir}/all"
    split_into_files(f"{data_dir}/sf0.001/ride_log.parquet", src, "ride_log", 4)
    arrivals = f"{scratch_dir}/arrivals"
    os.makedirs(arrivals)
    files = sorted(os.listdir(src))
    keys, schema = ["period", "user_type"], "period string, user_type string, no_trips long"
    out = f"{scratch_dir}/state"

    def run():
        stream = counts.staged_stream(spark, arrivals, "ride_log*.parquet", files_per_batch=1)
        counts.start_changelog(counts.period_user_counts(stream), out).awaitTermination()

    for f in files[:2]:
        shutil.copy(f"{src}/{f}", arrivals)
    run()
    before = rows(counts.current_rows(spark, out, keys, schema))
    assert counts.compact_changelog(spark, out, keys, schema) == 1
    assert rows(counts.current_rows(spark, out, keys, schema)) == before
    for f in files[2:]:
        shutil.copy(f"{src}/{f}", arrivals)
    run()
    full = rows(counts.current_rows(spark, out, keys, schema))
    counts.compact_changelog(spark, out, keys, schema)
    assert rows(counts.current_rows(spark, out, keys, schema)) == full
    assert sum(r[2] for r in full) == jobs.type_trips(spark, f"{data_dir}/sf0.001").count()


def test_late_trips_leave_bikes_where_they_are(spark, scratch_dir):
    """Each file is a batch; the run stops after every one and goes on from its checkpoint."""
    from builders import staged
    from pedalcube.streaming import counts

    def arrive(*trips):
        made = [{"bike_id": "7", "start_time": f"2019-07-{day} 08:00:00", "stop_time": f"2019-07-{day} 09:00:00", "end_station_id": end} for day, end in trips]
        staged(spark, made).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/rides")
        stream = counts.staged_stream(spark, f"{scratch_dir}/rides")
        counts.start_changelog(counts.bike_positions(stream), f"{scratch_dir}/state").awaitTermination()
        found = counts.current_rows(spark, f"{scratch_dir}/state", ["bike_id"], "bike_id int, station_id int, parked_at timestamp_ntz")
        return [(row.station_id, row.parked_at.day) for row in found.collect()]

    assert arrive(("05", "1"), ("04", "2")) == [(1, 5)]
    assert arrive(("03", "3"), ("05", "1")) == [(1, 5)]
    assert arrive(("06", "NULL")) == [(None, 6)]
    assert arrive(("06", "4"), ("01", "9")) == [(4, 6)]
