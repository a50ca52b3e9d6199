"""Station catalogue, outlier filter and distance table from raw sightings.

A sighting is one trip end (start or end side of a staged record) whose id,
latitude and longitude are each present and not the text ``NULL``.  Both
sides come out of one scan with ``inline``.  Catalogue tables are small (one
row per station), so they are aggregated with map-side partial aggregation
and then materialised; the distance table is quadratic in stations and is
built by a blocked pair join over the materialised station table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcube.config import DEFAULT_RULES, Rules
from pedalcube.functions import great_circle_miles, parse_trip_time, strict_decimal, strict_int
from pedalcube.operators import all_pairs, canonicalize, filter_in_list, materialize, scalar_row
from pedalcube.operators.moments import exact_mean, exact_moment_sums, exact_sd

_SIDE_FIELDS = ["station_id", "station_name", "station_lat", "station_lon"]


def raw_sightings(staged: DataFrame, with_start_time: bool = False) -> DataFrame:
    """Station sightings as text: one row per usable trip end, repeats kept.

    With ``with_start_time`` each sighting carries its row's parsed start
    time; the time is parsed once per row, before the two trip ends are
    unrolled.
    """
    extra = []
    if with_start_time:
        staged = staged.withColumn("start_ts", parse_trip_time("start_time"))
        extra = [F.col("start_ts").alias("start_time")]
    sides = []
    for side in ("start", "end"):
        fields = [
            F.col(f"{side}_{f}").alias(f)
            for f in ("station_id", "station_name", "station_lat", "station_lon")
        ]
        sides.append(F.struct(*fields, *extra))
    exploded = staged.select(F.inline(F.array(*sides)))
    cond = F.lit(True)
    for c in ("station_id", "station_lat", "station_lon"):
        cond = cond & F.col(c).isNotNull() & (F.col(c) != "NULL")
    return exploded.filter(cond)


def typed_sightings(staged: DataFrame, precision: int, scale: int, with_start_time=False):
    """Sightings with an integer id and decimal coordinates (rounding half up)."""
    s = raw_sightings(staged, with_start_time)
    cols = [
        strict_int("station_id", "station id").alias("station_id"),
        F.col("station_name"),
        strict_decimal("station_lat", precision, scale, "latitude").alias("station_lat"),
        strict_decimal("station_lon", precision, scale, "longitude").alias("station_lon"),
    ]
    if with_start_time:
        cols.append(F.col("start_time"))
    return s.select(*cols)


def station_variants(staged: DataFrame, station_ids: list[int] | None = None) -> DataFrame:
    """Every distinct (id, name, latitude, longitude) at 12 decimals, of all stations or of those listed."""
    sightings = typed_sightings(staged, 15, 12)
    if station_ids is not None:
        sightings = filter_in_list(sightings, "station_id", station_ids)
    return sightings.distinct()


def station_variant_history(staged: DataFrame) -> DataFrame:
    """First and last start time and number of sightings of each variant."""
    s = typed_sightings(staged, 15, 12, with_start_time=True)
    return s.groupBy(*_SIDE_FIELDS).agg(
        F.min("start_time").alias("first_seen"),
        F.max("start_time").alias("last_seen"),
        F.count(F.lit(1)).alias("sightings"),
    )


def station_duplicate_audit(variants: DataFrame) -> DataFrame:
    """Ids with more than one variant, and how many."""
    return (
        variants.groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("n_variants"))
        .filter(F.col("n_variants") > 1)
    )


def watched_variants(variants: DataFrame, watch: DataFrame) -> DataFrame:
    """Variants of the stations on a watch list, with the reason they are watched.

    The watch list is a small fixed table; Spark's size estimate of a
    few-row Parquet file lets it broadcast on its own.
    """
    return variants.join(watch.select("station_id", "note"), "station_id")


def station_name_drift(staged: DataFrame) -> DataFrame:
    """Per id: sightings, distinct names and distinct four-decimal points."""
    s = typed_sightings(staged, 8, 4)
    return s.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.count_distinct("station_name").alias("n_names"),
        F.count_distinct("station_lat", "station_lon").alias("n_coordinates"),
    )


def station_catalog(staged: DataFrame) -> DataFrame:
    """One row per id: greatest name, greatest latitude, least longitude (4 decimals).

    A string ``max`` forces Spark into a sort-based aggregate, which would
    sort every sighting.  The sightings are first reduced with a hash
    aggregate per (id, name), which only needs fixed-width decimal buffers;
    the per-id maximum name is then taken over those few rows.
    """
    s = typed_sightings(staged, 8, 4)
    per_name = s.groupBy("station_id", "station_name").agg(
        F.max("station_lat").alias("station_lat"), F.min("station_lon").alias("station_lon")
    )
    return canonicalize(
        per_name, "station_id", {"station_name": "max", "station_lat": "max", "station_lon": "min"}
    )


def stored_catalog(staged: DataFrame) -> DataFrame:
    """The station catalogue, aggregated once and stored in the checkpoint folder.

    The outlier test reads the catalogue twice (for its moments and for the
    rows it scores); storing the one-row-per-station table keeps that to a
    single pass over the staged records.
    """
    return materialize(station_catalog(staged))


def station_table(staged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The accepted stations, from a stored catalogue."""
    return accepted_stations(stored_catalog(staged), rules)


def coordinate_moments(catalog: DataFrame) -> DataFrame:
    """Count, mean and sample deviation of catalogue latitudes and longitudes."""
    sums = catalog.agg(
        F.count(F.lit(1)).alias("n_stations"),
        *exact_moment_sums(F.col("station_lat"), 4, "lat_"),
        *exact_moment_sums(F.col("station_lon"), 4, "lon_"),
    )
    return sums.select(
        "n_stations",
        exact_mean("lat_", 4).alias("lat_mean"),
        exact_sd("lat_", 4).alias("lat_sd"),
        exact_mean("lon_", 4).alias("lon_mean"),
        exact_sd("lon_", 4).alias("lon_sd"),
    )


def scored_catalog(catalog: DataFrame) -> DataFrame:
    """Catalogue stations with their latitude and longitude z-scores."""
    m = scalar_row(coordinate_moments(catalog).select("lat_mean", "lat_sd", "lon_mean", "lon_sd"))

    def z(c: str, mean: str, sd: str):
        return F.when(m[sd] != 0, (F.col(c).cast("double") - m[mean]) / m[sd])

    return catalog.select(
        "station_id",
        "station_name",
        "station_lat",
        "station_lon",
        z("station_lat", "lat_mean", "lat_sd").alias("z_score_lat"),
        z("station_lon", "lon_mean", "lon_sd").alias("z_score_lon"),
    )


def _within(c: str, limit: float):
    return F.col(c).isNull() | F.col(c).between(-limit, limit)


def accepted_stations(catalog: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The station table: both z-scores within the limit, or undefined."""
    lim = rules.station_z_limit
    return scored_catalog(catalog).filter(_within("z_score_lat", lim) & _within("z_score_lon", lim))


def rejected_stations(catalog: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Catalogue stations that the z-score test rejects."""
    lim = rules.station_z_limit
    return scored_catalog(catalog).filter(
        ~(_within("z_score_lat", lim) & _within("z_score_lon", lim))
    )


def pair_miles(rules: Rules = DEFAULT_RULES):
    """Distance between the ``a_`` and ``b_`` station columns, rounded to 5 decimals."""
    return great_circle_miles(
        "a_lat", "a_lon", "b_lat", "b_lon", radius=rules.earth_radius_miles
    ).cast("decimal(15,5)")


def distance_table(
    stations: DataFrame, n_stations: int, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Miles for every ordered pair of different stations: n(n-1) rows.

    ``stations`` should be materialised and ``n_stations`` its row count.
    """
    a = stations.select(
        F.col("station_id").alias("from_station"),
        F.col("station_lat").alias("a_lat"),
        F.col("station_lon").alias("a_lon"),
    )
    b = stations.select(
        F.col("station_id").alias("to_station"),
        F.col("station_lat").alias("b_lat"),
        F.col("station_lon").alias("b_lon"),
    )
    pairs = all_pairs(a, b, "from_station", "to_station", n_stations)
    return pairs.select("from_station", "to_station", pair_miles(rules).alias("distance_miles"))
