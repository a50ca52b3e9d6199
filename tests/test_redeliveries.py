"""Review of re-delivered files, on trips built row by row."""

import datetime as dt

from builders import staged
from pyspark.sql import functions as F
from pedalcube.plans.redeliveries import review_redeliveries


def test_trips_added_dropped_and_corrected(spark):
    def delivery(batch, day, rows):
        return staged(spark, rows).select(F.lit(batch).cast("long").alias("batch_id"), F.lit(dt.datetime(2020, 9, day)).alias("delivered_at"), "*")

    before = staged(spark, [{"bike_id": b} for b in ("same", "dropped", "twice", "fixed", "fixed", "null")] + [{"file_name": "other.csv"}])
    old = delivery(9, 1, [{"bike_id": "superseded"}])
    fixed = {"bike_id": "fixed", "end_station_id": "7", "gender": "2"}
    new = delivery(3, 2, [{"bike_id": "same"}, {"bike_id": "added"}, {"bike_id": "twice"}, {"bike_id": "twice"}, fixed, {"bike_id": "null", "birth_year": None}])
    found = {row.bike_id: (row.rows_before, row.rows_after, row.corrected_columns) for row in review_redeliveries(before, old.union(new)).collect()}
    assert found == {
        "dropped": (1, 0, []),
        "added": (0, 1, []),
        "twice": (1, 2, []),
        "fixed": (2, 1, ["end_station_id", "gender"]),
        "null": (1, 1, ["birth_year"]),
    }
    assert review_redeliveries(before, old.limit(0)).collect() == []
