"""Reruns replace stored outputs, and re-applied deliveries change nothing."""

from pedalcube import jobs
from pedalcube.sources import resend
from pedalcube.sources.tables import read_table


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_is_idempotent(spark, data_dir):
    tables = f"{data_dir}/odd"
    staged = read_table(spark, tables, "ride_log")
    deliveries = read_table(spark, tables, "ride_resend")
    once, _ = resend.merge_resent(staged, deliveries)
    twice, _ = resend.merge_resent(once, deliveries)
    assert rows(once) == rows(twice)


def test_latest_delivery_wins(spark):
    import datetime as dt

    from builders import DEFAULTS, staged

    from pedalcube.schemas import STAGING_COLUMNS

    base = staged(spark, [{"file_name": "a.csv", "bike_id": "1"}, {"file_name": "b.csv", "bike_id": "2"}])
    # made-up deliveries: batch 2 arrives last although batch 3 has the larger id
    deliveries = []
    for batch, day, bike in [(3, 1, "30"), (2, 2, "20"), (2, 2, "21")]:
        row = dict(DEFAULTS, file_name="a.csv", bike_id=bike)
        deliveries.append((batch, dt.datetime(2020, 9, day), *[row[c] for c in STAGING_COLUMNS]))
    schema = "batch_id long, delivered_at timestamp, " + ", ".join(f"{c} string" for c in STAGING_COLUMNS)
    merged, _ = resend.merge_resent(base, spark.createDataFrame(deliveries, schema))
    got = sorted((r.file_name, r.bike_id) for r in merged.collect())
    assert got == [("a.csv", "20"), ("a.csv", "21"), ("b.csv", "2")]


def test_rebuilds_replace_stored_tables(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    first = jobs.build_trip_facts(spark, tables).count()
    second = jobs.build_trip_facts(spark, tables).count()
    assert first == second > 0
    a = jobs.build_station_catalog(spark, tables).count()
    assert jobs.build_station_catalog(spark, tables).count() == a


def test_monthly_export_is_sorted_and_complete(spark, data_dir):
    import glob

    from pedalcube.session import output_root

    stored = jobs.monthly_ridership(spark, f"{data_dir}/sf0.001")
    path = f"{output_root(spark)}/exports/monthly_ridership"
    back = spark.read.schema(stored.schema).options(header="true", escape='"').csv(path)
    assert rows(back) == rows(stored)
    lines = []
    for part in sorted(glob.glob(f"{path}/part-*.csv")):
        with open(part, encoding="utf-8") as fh:
            lines += fh.read().splitlines()[1:]
    # an empty field is a null, which the export sorts after every text
    keys = [tuple(x if x != "" else "\uffff" for x in ln.split(",")[:4]) for ln in lines]
    assert keys == sorted(keys)
