"""From staged text records to the cleaned trip fact table.

Stages, each a DataFrame function:

1. ``type_trips``     drop records missing a station id; read times and
                      integers (strictly, or as null for birth year and gender).
2. ``enrich_trips``   add ``period`` (YYYYMM), ``yr``, ``mnt`` and ``age``.
3. ``clean_trips``    in this order: delete unknown user type or gender 0;
                      take the duration moments of what remains; delete
                      duration z-scores above the limit and short trips;
                      delete unknown or too high ages.

The deletes follow SQL semantics: a row whose delete predicate is unknown
(for example a null gender) survives.  The duration moments are a scalar
subquery, evaluated once and inlined into the filter; no join is needed.
Typing, enrichment and every delete fuse into one scan-side code-generated
stage, so the only extra cost of cleaning is the moments' aggregate pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalcube.config import DEFAULT_RULES, Rules
from pedalcube.functions import (
    age_at,
    digits_or_null,
    parse_trip_time,
    period_key,
    strict_int,
    z_score,
)
from pedalcube.operators import (
    assign_row_ids,
    delete_where,
    drop_sentinel_rows,
    materialize,
    scalar_row,
)
from pedalcube.operators.moments import exact_mean, exact_moment_sums, exact_sd
from pedalcube.schemas import TRIP_COLUMNS, TYPED_COLUMNS


def type_trips(staged: DataFrame, *also: str) -> DataFrame:
    """Typed trips from staged records; repeated records stay repeated.

    Records whose start or end station id is null or the text ``NULL`` are
    dropped.  Duration, station ids and bike id must read as integers, and
    both times as one of the known spellings; anything else is an error.
    Birth year and gender are integers only when they are plain digits.
    Staged columns named in ``also`` are kept as they are.
    """
    kept = drop_sentinel_rows(staged, ["start_station_id", "end_station_id"])
    return kept.select(
        strict_int("trip_duration", "trip duration").alias("trip_duration_sec"),
        parse_trip_time("start_time").alias("start_time"),
        parse_trip_time("stop_time").alias("end_time"),
        strict_int("start_station_id", "station id").alias("start_station_id"),
        strict_int("end_station_id", "station id").alias("end_station_id"),
        strict_int("bike_id", "bike id").alias("bike_id"),
        F.col("user_type"),
        digits_or_null("birth_year").alias("birth_year"),
        digits_or_null("gender").alias("gender"),
        *also,
    )


def enrich_trips(typed: DataFrame, *also: str) -> DataFrame:
    """Add calendar period, year and month text and rider age; keep the columns named in ``also``."""
    period = period_key("start_time")
    return typed.select(
        *TYPED_COLUMNS,
        period.alias("period"),
        F.substring(period, 1, 4).alias("yr"),
        age_at("start_time", "birth_year").alias("age"),
        F.substring(period, 5, 2).alias("mnt"),
        *also,
    )


def unknown_user_or_gender(df: DataFrame) -> Column:
    """Delete predicate of the first cleaning step (unknown when gender is null)."""
    return F.col("user_type").isNull() | (F.col("gender") == 0)


def known_user_gender(enriched: DataFrame) -> DataFrame:
    """Step 1: delete trips with a null user type or gender code 0."""
    return delete_where(enriched, unknown_user_or_gender(enriched))


def duration_moments(known: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row: n_trips, mean_sec, sd_sec (sample) and the z-score cut-off in seconds."""
    return moments_of_sums(known.agg(*exact_moment_sums(F.col("trip_duration_sec"))), rules)


def moments_of_sums(sums: DataFrame, rules: Rules = DEFAULT_RULES, *also: str) -> DataFrame:
    """Duration moments and cut-off from ``n``, ``sx`` and ``sxx`` of each row."""
    m = sums.select(
        *also,
        F.col("n").alias("n_trips"),
        exact_mean().alias("mean_sec"),
        exact_sd().alias("sd_sec"),
    )
    return m.withColumn(
        "cutoff_sec", F.col("mean_sec") + F.lit(rules.duration_z_limit) * F.col("sd_sec")
    )


def with_duration_z(known: DataFrame, moments: DataFrame) -> DataFrame:
    """Attach each trip's duration z-score against the given moments."""
    s = scalar_row(moments.select("mean_sec", "sd_sec"))
    return known.withColumn("z_score", z_score("trip_duration_sec", s["mean_sec"], s["sd_sec"]))


def duration_outliers(enriched: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Trips that step 3 removes for their z-score alone, with the score."""
    known = known_user_gender(enriched)
    scored = with_duration_z(known, duration_moments(known, rules))
    return scored.filter(F.col("z_score") > rules.duration_z_limit)


def _duration_delete(rules: Rules) -> Column:
    return (F.col("z_score") > rules.duration_z_limit) | (
        F.col("trip_duration_sec") < rules.min_duration_sec
    )


def _age_kept(rules: Rules) -> Column:
    # Deleting "age is null or age > max" keeps exactly the rows where
    # "age <= max" is true; written this way age is referenced once, so the
    # start-time parse behind it is not repeated in the filter.
    return F.col("age") <= rules.max_age


def clean_trips(enriched: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The cleaned trip fact table (the 13 enriched columns)."""
    known = known_user_gender(enriched)
    scored = with_duration_z(known, duration_moments(known, rules))
    kept = delete_where(scored, _duration_delete(rules))
    kept = kept.filter(_age_kept(rules))
    return kept.select(*TRIP_COLUMNS)


def stored_enriched(staged: DataFrame) -> DataFrame:
    """Typed and enriched trips, computed once and stored in the checkpoint folder.

    Parsing the time texts is the costliest step of the whole chain.  Every
    later filter on a time-derived column (cleaning by age, report windows,
    operating years) would otherwise be pushed below the typing projection
    and parse the texts again; the cleaning also reads the trips twice (for
    the duration moments and for the deletes).  Storing the typed trips cuts
    both: the texts are parsed exactly once per row.
    """
    return materialize(enrich_trips(type_trips(staged)))


def trip_facts(staged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Staged records to the cleaned fact table, computed once and stored in the checkpoint folder.

    The duration moments read three columns of the staged records; the time texts
    are parsed in the pass that writes the cleaned trips.
    """
    return materialize(clean_trips(enrich_trips(type_trips(staged)), rules))


def _cleaning_flags(enriched: DataFrame, rules: Rules) -> tuple[DataFrame, list[Column]]:
    """The trips with their z-score, and whether each is left after each cleaning step."""
    known_flag = ~F.coalesce(unknown_user_or_gender(enriched), F.lit(False))
    scored = with_duration_z(enriched, duration_moments(known_user_gender(enriched), rules))
    duration_flag = known_flag & ~F.coalesce(_duration_delete(rules), F.lit(False))
    return scored, [known_flag, duration_flag, duration_flag & F.coalesce(_age_kept(rules), F.lit(False))]


def file_load_summary(staged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per export file: staged rows, typed rows and rows left after cleaning.

    The duration moments are those of all files together.
    """
    typed = type_trips(staged, "file_name")
    typed = materialize(
        typed.select("file_name", "user_type", "gender", "trip_duration_sec", age_at("start_time", "birth_year").alias("age"))
    )
    scored, flags = _cleaning_flags(typed, rules)
    loaded = scored.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("typed_rows"), F.count_if(flags[-1]).alias("clean_rows")
    )
    files = staged.groupBy("file_name").agg(F.count(F.lit(1)).alias("staged_rows"))
    return files.join(loaded, "file_name", "left").select(
        "file_name",
        "staged_rows",
        F.coalesce("typed_rows", F.lit(0)).alias("typed_rows"),
        F.coalesce("clean_rows", F.lit(0)).alias("clean_rows"),
    )


def cleaning_funnel(staged: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Rows left and removed after each stage from staging to the fact table.

    All stage counts come from one aggregate over the typed trips (plus a
    row count of the staging table), using conditional counts instead of
    materialising each stage.
    """
    enriched = stored_enriched(staged)
    scored, (known_flag, dur_flag, age_flag) = _cleaning_flags(enriched, rules)
    counts = scored.agg(
        F.count(F.lit(1)).alias("typed"),
        F.count_if(known_flag).alias("known_user_gender"),
        F.count_if(dur_flag).alias("duration_ok"),
        F.count_if(age_flag).alias("age_ok"),
    )
    staged_count = scalar_row(staged.agg(F.count(F.lit(1)).alias("n")))["n"]
    stages = ["staged", "typed", "known_user_gender", "duration_ok", "age_ok"]
    values = [staged_count] + [F.col(c) for c in stages[1:]]
    rows = counts.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("step_no"),
                        F.lit(name).alias("step"),
                        v.cast("long").alias("rows_left"),
                        (
                            F.lit(0).cast("long")
                            if i == 0
                            else (values[i - 1].cast("long") - v.cast("long"))
                        ).alias("rows_removed"),
                    )
                    for i, (name, v) in enumerate(zip(stages, values))
                ]
            )
        )
    )
    return rows


# Order of trip ids: start time, then every other typed column, each
# ascending with nulls last, so only identical rows tie.
TRIP_ID_ORDER = [
    "start_time",
    "trip_duration_sec",
    "end_time",
    "start_station_id",
    "end_station_id",
    "bike_id",
    "user_type",
    "birth_year",
    "gender",
]


def with_trip_ids(enriched: DataFrame) -> DataFrame:
    """Dense ids 1..n in start-time order, repeatable across reruns."""
    return assign_row_ids(enriched, [F.col(c).asc_nulls_last() for c in TRIP_ID_ORDER])


def preview(df: DataFrame, n: int = 100) -> DataFrame:
    """Up to ``n`` rows of a table, for a quick look."""
    return df.limit(n)
