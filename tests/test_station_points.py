"""Farthest points of stations against comparing all pairs."""

import math

import numpy as np

from pedalcube.plans.station_points import farthest_points, station_point_spread

RADIUS = 3963.0


def miles(a, b):
    """Distances of each row of ``a`` to each row of ``b``, by the half-angle formula."""
    a, b = np.radians(a)[:, None], np.radians(b)[None]
    half = np.sin((a - b) / 2) ** 2
    return 2 * RADIUS * np.arcsin(np.sqrt(np.minimum(half[..., 0] + np.cos(a[..., 0]) * np.cos(b[..., 0]) * half[..., 1], 1)))


def test_farthest_points_equal_comparing_all_pairs(spark):
    random = np.random.default_rng(8)
    near = lambda n, spread: np.round([40.7, -74] + random.normal(0, spread, (n, 2)), 6)
    angle = random.uniform(0, 2 * math.pi, 3000)
    stations = {
        1: near(1, 0),
        2: near(2, 0.01),
        3: near(3000, 0.001),
        4: np.vstack([near(2000, 1e-5), [[0, 0]], near(500, 1e-5) * [1, -1]]),  # the other side of the earth
        5: np.round(np.c_[40.7 + 0.01 * np.cos(angle), -74 + 0.01 * np.sin(angle)], 9),  # a ring: every point is extreme
        6: np.array([[40.7, -74.0], [40.7, -74.1], [40.7, -74.05]]),
        7: np.c_[random.uniform(-90, 90, 500), random.uniform(-180, 180, 500)],
    }
    rows = [(station, float(lat), float(lon)) for station, points in stations.items() for lat, lon in np.unique(points, axis=0)]
    found = dict(map(tuple, farthest_points(spark.createDataFrame(rows, "station_id int, lat double, lon double")).collect()))
    assert found.keys() == stations.keys()
    for station, points in stations.items():
        assert math.isclose(found[station], miles(points, points).max(), abs_tol=1e-9, rel_tol=1e-9), station


def test_a_station_with_100000_points(spark):
    random = np.random.default_rng(9)
    points = np.unique(np.round([40.7, -74] + random.normal(0, 0.001, (100_000, 2)), 12), axis=0)
    table = spark.createDataFrame([(1, *map(float, point)) for point in points], "station_id int, lat double, lon double")
    away = np.linalg.norm(points - [40.7, -74], axis=1) / 0.001
    outer = points[away > 2.5]  # two points within 2.5 deviations of the middle are closer than the outermost pair
    assert math.isclose(farthest_points(table).first().miles, miles(outer, outer).max(), rel_tol=1e-9)


def test_spread_of_variants(spark):
    variants = spark.createDataFrame(
        [(1, "a", "40.70", "-74.0"), (1, "b", "40.70", "-74.0"), (1, "a", "40.71", "-74.0"), (2, None, "40.0", "-74.0")],
        "station_id int, station_name string, station_lat string, station_lon string",
    )
    catalog = spark.createDataFrame([(1, "40.71", "-74.0"), (2, "40.0", "-74.0")], "station_id int, station_lat string, station_lon string")
    degree = RADIUS * math.pi / 180
    found = station_point_spread(variants, catalog).orderBy("station_id").collect()
    assert [(r[0], r[1], float(r[2]), float(r[3])) for r in found] == [(1, 2, round(degree / 100, 5), round(degree / 100, 5)), (2, 1, 0, 0)]
