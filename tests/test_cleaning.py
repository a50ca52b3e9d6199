"""Typing and cleaning rules on hand-built staged rows."""

import pytest
from pyspark.sql import functions as F

from builders import staged
from pedalcube.operators.moments import exact_sd
from pedalcube.plans import trips


def facts_of(spark, rows):
    return trips.trip_facts(staged(spark, rows))


def test_missing_station_ids_drop_the_trip(spark):
    rows = [{"end_station_id": "NULL"}, {"end_station_id": None}, {"start_station_id": "NULL"}, {}]
    assert trips.type_trips(staged(spark, rows)).count() == 1


def test_user_type_spelled_null_survives(spark):
    assert facts_of(spark, [{"user_type": "NULL"}]).count() == 1


def test_delete_is_not_a_negated_filter(spark):
    rows = [
        {"user_type": "Subscriber", "gender": "0"},
        {"user_type": None, "gender": "1"},
        {"user_type": "Subscriber", "gender": None},
        {"user_type": "Subscriber", "gender": "3"},
    ]
    got = sorted((r.gender is None, r.gender) for r in facts_of(spark, rows).collect())
    assert got == [(False, 3), (True, None)]


def test_short_trips_and_ages(spark):
    rows = [
        {"trip_duration": "179"},
        {"trip_duration": "180"},
        {"birth_year": "1939"},  # age 80 in 2019: kept
        {"birth_year": "1938"},  # age 81: deleted
        {"birth_year": "abcd"},  # unknown age: deleted
        {"birth_year": "2020"},  # age -1: kept
    ]
    got = facts_of(spark, rows).select("trip_duration_sec", "age").collect()
    assert sorted((r.trip_duration_sec, r.age) for r in got) == [(180, 39), (600, -1), (600, 80)]


def long_trip_case(n_short):
    return [{"trip_duration": "600"}] * n_short + [{"trip_duration": "90000"}]


def has_long_trip(df):
    return df.filter(F.col("trip_duration_sec") == 90000).count() == 1


def test_ten_and_one_deletes_the_long_trip(spark):
    # z = 3.015 for the long trip
    assert not has_long_trip(facts_of(spark, long_trip_case(10)))


def test_nine_and_one_keeps_the_long_trip(spark):
    # z = 2.846
    assert has_long_trip(facts_of(spark, long_trip_case(9)))


def test_age_is_filtered_after_the_moments(spark):
    rows = long_trip_case(9) + [{"trip_duration": "600", "birth_year": "1930"}]
    facts = facts_of(spark, rows)
    assert not has_long_trip(facts)
    assert facts.count() == 9


def test_gender_is_filtered_before_the_moments(spark):
    rows = long_trip_case(9) + [{"trip_duration": "600", "gender": "0"}]
    assert has_long_trip(facts_of(spark, rows))


def test_duration_moments_values(spark):
    rows = [{"trip_duration": str(d)} for d in (100, 200, 300, 400)]
    m = trips.duration_moments(trips.enrich_trips(trips.type_trips(staged(spark, rows)))).first()
    assert m.n_trips == 4 and m.mean_sec == 250.0
    assert abs(m.sd_sec - 129.09944487358058) < 1e-12
    assert abs(m.cutoff_sec - (250.0 + 2.9 * m.sd_sec)) < 1e-9


def test_single_trip_has_no_deviation_and_is_kept(spark):
    rows = [{"trip_duration": "5000"}]
    assert trips.duration_moments(trips.enrich_trips(trips.type_trips(staged(spark, rows)))).first().sd_sec is None
    assert facts_of(spark, rows).count() == 1


def test_repeated_rows_stay_repeated(spark):
    assert facts_of(spark, [{}, {}, {}]).count() == 3


def test_cleaning_funnel_counts(spark):
    rows = long_trip_case(10) + [{"end_station_id": "NULL"}, {"gender": "0"}, {"birth_year": "1900"}]
    funnel = [tuple(r) for r in trips.cleaning_funnel(staged(spark, rows)).orderBy("step_no").collect()]
    assert funnel == [
        (1, "staged", 14, 0),
        (2, "typed", 13, 1),
        (3, "known_user_gender", 12, 1),
        (4, "duration_ok", 11, 1),
        (5, "age_ok", 10, 1),
    ]


def test_deviation_over_billions_of_rows(spark):
    # Sums of ten billion trips, half of 100 and half of 300 seconds: the deviation is 100.
    n = 10**10
    sums = spark.createDataFrame([(n, str(200 * n), str(50_000 * n))], "n long, sx string, sxx string")
    sums = sums.select("n", F.col("sx").cast("decimal(38,0)").alias("sx"), F.col("sxx").cast("decimal(38,0)").alias("sxx"))
    assert sums.select(exact_sd()).first()[0] == pytest.approx(100)
