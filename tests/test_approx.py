"""Approximate jobs within their stated error bounds, checked against exact counts."""

import math


from pedalcube import jobs


def test_approx_active_bikes_within_five_percent(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    exact = {r.period: r.active_bikes for r in jobs.active_bikes_by_month(spark, tables).collect()}
    approx = {r.period: r.approx_active_bikes for r in jobs.approx_active_bikes_by_month(spark, tables).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[p] - exact[p]) <= 0.05 * exact[p] for p in exact)


def test_approx_quantiles_rank_error(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    facts = jobs.build_trip_facts(spark, tables)
    by_age = {}
    for r in facts.select("age", "trip_duration_sec").collect():
        by_age.setdefault(r.age, []).append(r.trip_duration_sec)
    for r in jobs.approx_duration_quantiles_by_age(spark, tables).collect():
        values = sorted(by_age[r.age])
        n = len(values)
        assert r.n_trips == n
        for q, got in ((0.5, r.p50_sec), (0.9, r.p90_sec)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


def test_frequent_routes_guarantees(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    exact = {(r.start_station_id, r.end_station_id): r.no_trips for r in jobs.route_counts(spark, tables).collect()}
    n = sum(exact.values())
    got = {(r.start_station_id, r.end_station_id): r.est_trips for r in jobs.approx_frequent_routes(spark, tables).collect()}
    assert {k for k, v in exact.items() if v >= 0.001 * n} <= got.keys()
    assert all(exact[k] >= 0.0005 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.0005 * n for k in got)


def test_frequent_routes_with_small_counters(spark):
    from pedalcube.plans.approx import frequent_routes

    # made-up skewed routes: one route holds a third of all trips
    rows = [(1, 2)] * 300 + [(i % 40, i % 7) for i in range(600)]
    df = spark.createDataFrame(rows, "start_station_id int, end_station_id int").repartition(4)
    exact = {}
    for k in rows:
        exact[k] = exact.get(k, 0) + 1
    n = len(rows)
    got = {(r.start_station_id, r.end_station_id): r.est_trips for r in frequent_routes(df, 0.02, 100).collect()}
    bound = n / 101
    assert {k for k, v in exact.items() if v >= 0.02 * n} <= got.keys()
    assert all(0 <= exact[k] - got[k] <= bound for k in got)
