"""Raw feed lines: CSV splitting against Python's csv module, consolidation and loading."""

import csv
import os

import pytest
from pyspark.sql import functions as F

from pedalcube.schemas import STAGING_COLUMNS, STAGING_SCHEMA
from pedalcube.sources import staging
from pedalcube.sources.tables import read_table


def python_records(rows):
    """Brute-force consolidation of (file_name, line_no, line) rows with the csv module."""
    good, bad = [], []
    for file_name, line_no, line in rows:
        if line_no <= 1 or line == "":
            continue
        fields = next(csv.reader([line]))
        if len(fields) == 15:
            good.append(tuple(f if f != "" else None for f in fields) + (file_name,))
        else:
            bad.append((file_name, line_no, len(fields)))
    return sorted(good, key=repr), sorted(bad)


def test_csv_round_trip_keeps_every_value(spark, data_dir, scratch_dir):
    raw = read_table(spark, f"{data_dir}/sf0.001", "ride_log")
    # made-up values that stress quoting, white space and empty text
    extra = spark.createDataFrame(
        [tuple(['"q" , x', "", " lead", "trail ", None, "NULL", "ü,é", "a\"\"b"] + ["1"] * 8)],
        STAGING_SCHEMA,
    )
    table = raw.unionByName(extra)
    path = f"{scratch_dir}/staging"
    staging.write_csv(table.repartition(3), path)
    staging.write_csv(table.repartition(3), path)  # a rerun replaces, never appends
    loaded = staging.load_staging(spark, path)
    assert loaded.columns == STAGING_COLUMNS
    assert sorted(map(tuple, loaded.collect()), key=repr) == sorted(map(tuple, table.collect()), key=repr)


def test_load_fails_on_wrong_field_count(spark, scratch_dir):
    path = f"{scratch_dir}/ragged"
    os.makedirs(path)
    header = ",".join(STAGING_COLUMNS)
    with open(f"{path}/part-0.csv", "w") as fh:
        fh.write(header + "\n" + ",".join(["1"] * 16) + "\n" + ",".join(["1"] * 15) + "\n")
    with pytest.raises(Exception):
        staging.load_staging(spark, path).select("file_name").collect()
    with pytest.raises(Exception):
        staging.load_staging(spark, path).agg(F.count(F.lit(1))).collect()
