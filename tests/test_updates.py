"""Deliveries replace only their own files, and updates tell what they change in the reports."""

import datetime as dt
from pathlib import Path

from builders import DEFAULTS, staged
from pedalcube.plans import  trips, updates
from pedalcube.schemas import STAGING_COLUMNS
from pedalcube.sources import resend
from pedalcube.sources.tables import read_table


def deliveries(spark, rows):
    """Made-up deliveries: (batch, day of September 2020, file, bike)."""
    full = [(batch, dt.datetime(2020, 9, day), *[dict(DEFAULTS, file_name=file, bike_id=bike)[c] for c in STAGING_COLUMNS]) for batch, day, file, bike in rows]
    return spark.createDataFrame(full, "batch_id long, delivered_at timestamp, " + ", ".join(f"{c} string" for c in STAGING_COLUMNS))


def stored_files(path):
    return {str(p.relative_to(path)) for p in Path(path).glob("*/part-*")}


def bikes(df):
    return sorted((r.file_name, r.bike_id) for r in df.collect())


def test_only_files_with_a_new_delivery_are_written(spark, scratch_dir):
    path = f"{scratch_dir}/staging"
    base = staged(spark, [{"file_name": f, "bike_id": "1"} for f in ("a.csv", "b c+.csv", "c.csv")])
    first = deliveries(spark, [(7, 1, "a.csv", "2"), (7, 1, "a.csv", "2")])
    assert bikes(resend.store_merged(base, first, path)) == [("a.csv", "2"), ("a.csv", "2"), ("b c+.csv", "1"), ("c.csv", "1")]
    before = stored_files(path)
    assert len(before) == 3
    resend.store_merged(base, first, path)
    assert stored_files(path) == before
    later = first.union(deliveries(spark, [(3, 2, "a.csv", "3"), (9, 1, "c.csv", "4")]))
    assert bikes(resend.store_merged(base, later, path)) == [("a.csv", "3"), ("b c+.csv", "1"), ("c.csv", "4")]
    assert len(stored_files(path) & before) == 1 and len(stored_files(path)) == 3


def test_new_files_are_added_once(spark, scratch_dir):
    base = staged(spark, [{"file_name": "a.csv", "bike_id": "1"}])
    again = deliveries(spark, [(1, 1, "b.csv", "2")])
    new = staged(spark, [{"file_name": f, "bike_id": "9"} for f in ("a.csv", "b.csv", "c.csv", "c.csv")])
    for _ in range(2):
        found = resend.store_merged(base, again, f"{scratch_dir}/staging", new)
        assert bikes(found) == [("a.csv", "1"), ("b.csv", "2"), ("c.csv", "9"), ("c.csv", "9")]


def test_changes_match_nulls_and_compare_fractions(spark):
    table = lambda rows, columns: spark.createDataFrame(rows, columns)
    schema = "season string, hour int, no_trips long"
    before = table([("Spring", 1, 5), (None, 1, 5), ("Winter", None, 1), ("Summer", 2, 1)], schema)
    after = table([("Spring", 1, 5), (None, 1, 6), ("Winter", None, 1), ("Autumn", 2, 1), ("Autumn", 3, 1)], schema)
    assert tuple(updates.report_changes("season_hour_profile", before, after).first()) == ("season_hour_profile", 4, 5, 2, 1, 1)
    schema = "age int, minutes long, no_trips long"
    large = 10**17
    means = lambda rows: table(rows, schema).selectExpr("age", "cast(minutes as decimal(38,0)) minutes", "no_trips")
    before, after = means([(20, 10, 4), (21, large, large // 3), (None, 1, 1)]), means([(20, 5, 2), (21, large + 1, large // 3), (None, 1, 1)])
    assert tuple(updates.report_changes("duration_by_age", before, after).first()) == ("duration_by_age", 3, 3, 0, 0, 1)
