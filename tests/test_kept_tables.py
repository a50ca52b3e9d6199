"""Tables that are added to instead of being built anew: duration sums, numbered trips, and the lookup layout."""

import glob

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from builders import staged
from pedalcube import jobs
from pedalcube.plans import cutoffs, numbered, trips
from pedalcube.sources import resend, store
from pedalcube.sources.tables import read_table


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cutoff_history_equals_full_recounts(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    found = jobs.duration_cutoff_history(spark, tables).orderBy("delivery_no").collect()
    log, again = read_table(spark, tables, "ride_log"), read_table(spark, tables, "ride_resend")
    batches = again.select("delivered_at", "batch_id", "file_name").distinct().orderBy("delivered_at", "batch_id").collect()
    assert [(r.delivery_no, r.batch_id, r.file_name) for r in found] == [(i + 1, b.batch_id, b.file_name) for i, b in enumerate(batches)]
    for upto in {0, len(batches) // 2, len(batches) - 1}:
        so_far = again.filter(F.col("batch_id").isin([b.batch_id for b in batches[: upto + 1]]))
        held, _ = resend.merge_resent(log, so_far)
        assert tuple(found[upto])[3:] == tuple(trips.duration_moments(trips.known_user_gender(trips.type_trips(held))).first())


def test_deliveries_are_summed_up_once(spark, data_dir, scratch_dir):
    tables = f"{data_dir}/sf0.001"
    log, again = read_table(spark, tables, "ride_log"), read_table(spark, tables, "ride_resend")
    some = again.filter("batch_id % 2 = 0")
    cutoffs.kept_sums(spark, f"{scratch_dir}/sums", log, some)
    files = set(glob.glob(f"{scratch_dir}/sums/*/part-*"))
    cutoffs.kept_sums(spark, f"{scratch_dir}/sums", log, some)
    assert set(glob.glob(f"{scratch_dir}/sums/*/part-*")) == files
    later = cutoffs.cutoff_history(*cutoffs.kept_sums(spark, f"{scratch_dir}/sums", log, again))
    assert rows(later) == rows(jobs.duration_cutoff_history(spark, tables))


def test_inserting_by_position(spark, scratch_dir):
    declared = trips.type_trips(staged(spark, [{}])).schema
    query = spark.createDataFrame([("60", "2019-07-01 08:00:00", "2019-07-01 08:01:00", 1, 2, 3, "x", None, "1")], "a string, b string, c string, d int, e int, f int, g string, h int, i string")
    numbered.insert_by_position(query, f"{scratch_dir}/typed", declared)
    stored = spark.read.parquet(f"{scratch_dir}/typed")
    assert stored.schema == declared and stored.first().trip_duration_sec == 60
    with pytest.raises(ValueError):
        numbered.insert_by_position(query.drop("a"), f"{scratch_dir}/typed", declared)


def test_a_lookup_can_pass_over_most_row_groups(spark, scratch_dir):
    riders = spark.range(200_000).select(
        (1930 + F.col("id") % 70).cast("int").alias("birth_year"), (1 + F.col("id") % 2).cast("int").alias("gender"), F.xxhash64("id").alias("trip")
    )
    table = store.store_for_lookup(riders, f"{scratch_dir}/riders", ["birth_year", "gender"], group_bytes=1 << 16)
    groups = [
        file.metadata.row_group(i).column(0).statistics
        for name in glob.glob(f"{scratch_dir}/riders/part-*")
        for file in [pq.ParquetFile(name)]
        for i in range(file.num_row_groups)
    ]
    holding = [group for group in groups if group.min <= 1990 <= group.max]
    assert len(groups) > 20 and 0 < len(holding) <= len(groups) / 10
    found = table.filter("birth_year = 1990 and gender = 1")
    assert rows(found) == rows(riders.filter("birth_year = 1990 and gender = 1"))
    assert "EqualTo(birth_year,1990)" in found._jdf.queryExecution().executedPlan().toString()


def test_rider_trips(spark, data_dir):
    tables = f"{data_dir}/odd"
    wanted = jobs._facts(spark, tables).filter("user_type = 'Subscriber' and birth_year = 1990 and gender = 2")
    for _ in range(2):
        found = jobs.find_rider_trips(spark, tables)
        assert found.columns == wanted.columns and rows(found) == rows(wanted) != []
