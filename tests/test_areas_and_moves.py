"""Service areas and rebalancing plans against trying out every way."""

import collections
import datetime as dt
import itertools
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalcube.operators.transport import cheapest_moves
from pedalcube.plans.areas import station_areas
from pedalcube.plans.rebalancing import plan_bike_moves


@pytest.mark.parametrize("seed", range(30))
def test_moves_cost_as_little_as_the_best_pairing_of_bikes(seed):
    rng = np.random.default_rng(seed)
    bikes, rows, columns = 7, rng.integers(1, 6), rng.integers(1, 6)
    deal = lambda n: np.bincount(np.concatenate([np.arange(n), rng.integers(0, n, bikes - n)]), minlength=n)
    surplus, need = deal(rows), deal(columns)
    cost = rng.integers(0, 9, (rows, columns)).astype(float)
    moved = cheapest_moves(surplus, need, cost)
    assert (moved >= 0).all() and (moved.sum(1) == surplus).all() and (moved.sum(0) == need).all()
    given, wanted = np.repeat(np.arange(rows), surplus), np.repeat(np.arange(columns), need)
    assert (moved * cost).sum() == min(cost[given, list(order)].sum() for order in set(itertools.permutations(wanted)))


def test_plan_moves_bikes_back(spark):
    stations = spark.createDataFrame([(i, 40.0 + i / 100, -74.0) for i in range(1, 5)], "station_id int, station_lat double, station_lon double")
    day = dt.datetime(2019, 7, 1, 8)
    trips = [(day, 1, 2), (day, 1, 2), (day, 4, 3), (day, 2, 2), (day, 1, 99), (day + dt.timedelta(1), 1, 4), (day + dt.timedelta(1), 4, 1), (dt.datetime(2018, 7, 1), 1, 2)]
    facts = spark.createDataFrame(trips, "start_time timestamp_ntz, start_station_id int, end_station_id int")
    facts = facts.withColumn("period", F.date_format("start_time", "yyyyMM").cast("int"))
    assert sorted(map(tuple, plan_bike_moves(facts, stations).collect())) == [(day.date(), 2, 1, 2), (day.date(), 3, 4, 1)]
    assert plan_bike_moves(facts.limit(0), stations).collect() == []


def plain_merging(trips):
    """Every pair of areas scored anew at every step, in exact numbers."""
    areas = [{s} for s in sorted({s for trip in trips for s in trip})]
    ends = collections.Counter(s for trip in trips for s in trip)

    def gain(a, b):
        between = sum((s in a and e in b) or (s in b and e in a) for s, e in trips)
        return Fraction(between, len(trips)) - Fraction(sum(ends[s] for s in a) * sum(ends[s] for s in b), 2 * len(trips) ** 2)

    while len(areas) > 1:
        best, a, b = max(((gain(a, b), a, b) for a, b in itertools.combinations(areas, 2)), key=lambda found: (found[0], -min(found[1]), -min(found[2])))
        if best <= 0:
            break
        areas = sorted([x for x in areas if x not in (a, b)] + [a | b], key=min)
    return sorted((s, min(area)) for area in areas for s in area)


def test_areas_equal_plain_merging(spark):
    pick = random.Random(4)
    near = lambda s: pick.choice([s // 5 * 5 + pick.randrange(5), pick.randrange(20)])
    trips = [(s, near(s)) for s in (pick.randrange(20) for _ in range(400))]
    facts = spark.createDataFrame(trips, "start_station_id int, end_station_id int")
    want = plain_merging([trip for trip in trips if trip[0] != trip[1]])
    assert sorted(map(tuple, station_areas(facts).collect())) == want and 1 < len({area for _, area in want}) < 20
    assert station_areas(facts.limit(0)).collect() == []
