"""Column expressions used across the trip and station dataflows.

Everything here returns a native Spark ``Column``: no Python runs per row, so
the expressions stay inside whole-stage code generation.
"""
from pedalcube.functions.labels import (
    OPERATING_YEAR_LABELS,
    gender_label,
    operating_year,
    season_of,
)
from pedalcube.functions.numbers import digits_or_null, strict_decimal, strict_int
from pedalcube.functions.stats import whole_minutes, z_score
from pedalcube.functions.timestamps import (
    age_at,
    is_month_first,
    parse_trip_time,
    period_key,
    strip_fraction,
)

__all__ = [
    "OPERATING_YEAR_LABELS",
    "age_at",
    "digits_or_null",
    "gender_label",
    "is_month_first",
    "operating_year",
    "parse_trip_time",
    "period_key",
    "season_of",
    "strict_decimal",
    "strict_int",
    "strip_fraction",
    "whole_minutes",
    "z_score",
]
