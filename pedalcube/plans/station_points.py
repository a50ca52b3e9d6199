"""How far apart the recorded points of each station lie."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcube.config import DEFAULT_RULES, Rules
from pedalcube.functions import great_circle_miles
from pedalcube.operators import materialize

SPLIT = 16
MOST_COMPARED = 10_000


def _miles(a: str, b: str, rules: Rules) -> Column:
    return great_circle_miles(f"{a}.lat", f"{a}.lon", f"{b}.lat", f"{b}.lon", radius=rules.earth_radius_miles)


def _cells(points: DataFrame, width: int, rules: Rules) -> DataFrame:
    """Points gathered in ``width`` x ``width`` cells of their station's bounding box.

    ``point`` is one of the cell's points, ``reach`` a distance that no other
    point of the cell exceeds from there: along the parallel, then north or south.
    """
    at = lambda share: F.least(F.floor(F.col(share) * width), F.lit(width - 1))
    gathered = points.withColumn("cell", F.struct(at("x").alias("x"), at("y").alias("y"))).groupBy("station_id", "cell").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("lat", "lon")).alias("point"),
        (F.max("lat") - F.min("lat")).alias("height"),
        (F.max("lon") - F.min("lon")).alias("length"),
    )
    reach = F.radians(F.col("height") + F.col("length") * F.cos(F.radians("point.lat"))) * rules.earth_radius_miles
    return gathered.select("station_id", F.struct("cell", "n", "point", reach.alias("reach")).alias("cell"))


def _parent(side: str) -> Column:
    cell = F.col(f"{side}.cell")
    return F.struct(F.floor(cell["x"] / SPLIT).alias("x"), F.floor(cell["y"] / SPLIT).alias("y"))


def farthest_points(points: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Greatest distance in miles between two points of each station.

    ``points`` has distinct rows station_id, lat, lon (doubles).  Returns
    station_id and miles, 0 for a single point.

    Cells of a grid are compared instead of points.  Two cells can hold the
    farthest pair only if the distance of one point of each, plus the reach of
    both cells, is no less than the greatest distance known.  Such pairs of cells
    are split again until few points are left in them, and only those are compared.
    """
    box = points.groupBy("station_id").agg(*[f(c).alias(f"{n}_{c}") for c in ("lat", "lon") for n, f in (("low", F.min), ("high", F.max))])
    share = lambda c: F.coalesce(F.try_divide(F.col(c) - F.col(f"low_{c}"), F.col(f"high_{c}") - F.col(f"low_{c}")), F.lit(0.0))
    points = materialize(points.join(box, "station_id").select("station_id", "lat", "lon", share("lat").alias("x"), share("lon").alias("y")))
    width, pairs = SPLIT, None
    while True:
        cells = materialize(_cells(points, width, rules))
        a, b = cells.withColumnRenamed("cell", "a"), cells.withColumnRenamed("cell", "b")
        if pairs is None:  # at most SPLIT * SPLIT cells a station
            compared = a.join(b, "station_id").filter("a.cell <= b.cell")
        else:
            parents = pairs.select("station_id", F.col("a.cell").alias("of_a"), F.col("b.cell").alias("of_b"))
            compared = parents.join(a.withColumn("of_a", _parent("a")), ["station_id", "of_a"]).join(b.withColumn("of_b", _parent("b")), ["station_id", "of_b"])
        compared = compared.select("station_id", "a", "b", _miles("a.point", "b.point", rules).alias("miles"))
        known = compared.groupBy("station_id").agg(F.max("miles").alias("known"))
        # A millionth of a mile covers the rounding of both sides.
        possible = compared.join(known, "station_id").filter("miles + a.reach + b.reach + 1e-6 >= known")
        pairs = materialize(possible.select("station_id", "a", "b"))
        if pairs.filter(F.col("a.n") * F.col("b.n") > MOST_COMPARED).isEmpty():
            break
        width *= SPLIT
    at = lambda share: F.least(F.floor(F.col(share) * width), F.lit(width - 1))
    placed = points.select("station_id", F.struct(at("x").alias("x"), at("y").alias("y")).alias("cell"), F.struct("lat", "lon").alias("point"))
    cells = pairs.select("station_id", F.col("a.cell").alias("cell_a"), F.col("b.cell").alias("cell_b"))
    both = cells.join(placed.toDF("station_id", "cell_a", "p"), ["station_id", "cell_a"]).join(placed.toDF("station_id", "cell_b", "q"), ["station_id", "cell_b"])
    return both.groupBy("station_id").agg(F.max(_miles("p", "q", rules)).alias("miles"))


def station_point_spread(variants: DataFrame, catalog: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per station: its recorded points, how far they lie apart, and how far from the catalogue point.

    A wide spread tells a station that was moved, or mistaken for another, from
    one whose coordinates were only rounded differently.
    """
    points = materialize(
        variants.select("station_id", F.col("station_lat").cast("double").alias("lat"), F.col("station_lon").cast("double").alias("lon")).distinct()
    )
    official = catalog.select("station_id", F.struct(F.col("station_lat").cast("double").alias("lat"), F.col("station_lon").cast("double").alias("lon")).alias("official"))
    offsets = points.withColumn("point", F.struct("lat", "lon")).join(official, "station_id").groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.max(_miles("point", "official", rules)).alias("offset")
    )
    return offsets.join(farthest_points(points, rules), "station_id").select(
        "station_id", "n_points", F.col("miles").cast("decimal(15,5)").alias("spread_miles"), F.col("offset").cast("decimal(15,5)").alias("catalog_offset_miles")
    )
