"""Generic operators against brute-force versions on small made-up tables."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from pedalcube.operators import (
    all_pairs,
    assign_row_ids,
    delete_where,
    duplicate_keys,
    filter_range,
    scalar_row,
)
from pedalcube.operators.topk import top_n, top_n_per_group


def test_delete_where_keeps_unknown(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    assert sorted(r.x or 0 for r in delete_where(df, F.col("x") == 1).collect()) == [0, 3]


def test_assign_row_ids_matches_row_number(spark):
    rnd = random.Random(7)
    # repeated rows and a dominant key on purpose
    data = [(rnd.choice([1, 1, 1, 2, 3, None]), rnd.choice(["a", "b", None])) for _ in range(400)]
    df = spark.createDataFrame(data, "k int, s string").repartition(5)
    order = [F.col("k").asc_nulls_last(), F.col("s").asc_nulls_last()]
    got = sorted(tuple(r) for r in assign_row_ids(df, order).collect())
    want = sorted(
        tuple(r)
        for r in df.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("id"), "k", "s").collect()
    )
    assert got == want
    assert [r[0] for r in got] == list(range(1, 401))


def test_all_pairs_counts(spark):
    a = spark.range(30).selectExpr("CAST(id AS INT) AS l")
    b = spark.range(30).selectExpr("CAST(id AS INT) AS r")
    for block_rows in (4, 100):
        got = {(x.l, x.r) for x in all_pairs(a, b, "l", "r", 30, block_rows=block_rows).collect()}
        assert got == {(i, j) for i in range(30) for j in range(30) if i != j}


def test_duplicate_keys(spark):
    df = spark.createDataFrame([(1,), (1,), (2,), (None,), (None,)], "k int")
    assert sorted((r.k or 0, r["count"]) for r in duplicate_keys(df, ["k"]).collect()) == [(0, 2), (1, 2)]


def test_filter_range_bounds(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (TIMESTAMP_NTZ'2019-12-31 00:00:00'), (TIMESTAMP_NTZ'2019-12-31 00:00:01') AS t(ts)"
    )
    assert filter_range(df, "ts", lo="2019-12-31", lo_inclusive=False).count() == 1
    assert filter_range(df, "ts", hi="2019-12-31 00:00:00").count() == 1


def test_scalar_row_attaches_statistics(spark):
    df = spark.range(10)
    s = scalar_row(df.agg(F.avg("id").alias("m"), F.max("id").alias("x")))
    got = df.select((F.col("id") - s["m"]).alias("d"), s["x"].alias("x")).collect()
    assert got[0].d == -4.5 and got[0].x == 9


def test_top_n_per_group_and_overall(spark):
    rows = [(g, v) for g in ("a", "b") for v in range(12)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = top_n_per_group(df, ["g"], [F.col("v").desc()], 3).collect()
    assert sorted((r.g, r.v, r["rank"]) for r in got) == [
        ("a", 9, 3), ("a", 10, 2), ("a", 11, 1), ("b", 9, 3), ("b", 10, 2), ("b", 11, 1)
    ]
    top = top_n(df, [F.col("v").desc(), F.col("g").asc()], 3).collect()
    assert [(r.g, r.v, r["rank"]) for r in top] == [("a", 11, 1), ("b", 11, 2), ("a", 10, 3)]
