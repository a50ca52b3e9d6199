"""Thresholds and reporting windows, gathered in one frozen object.

The defaults reproduce the published reports: the 2.9 duration z-score, the
180-second minimum, the age limit of 80, the 1.5 station z-score, the 3963.0
mile earth radius, and the final operating year June 2019 to May 2020.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    # Trip cleaning.
    duration_z_limit: float = 2.9
    min_duration_sec: int = 180
    max_age: int = 80
    # Station cleaning.
    station_z_limit: float = 1.5
    # Great-circle distance, law of cosines, in miles.
    earth_radius_miles: float = 3963.0
    # Station reports: start_time between these two instants, both inclusive.
    station_window_lo: str = "2019-06-01 00:00:00"
    station_window_hi: str = "2020-05-31 00:00:00"
    # Mileage reports: start_time strictly after this instant.
    mileage_after: str = "2019-12-31 00:00:00"
    # Operating years run from June to May, starting June 2013, seven of them.
    first_operating_year: int = 2013
    first_operating_month: int = 6
    operating_years: int = 7
    # Top-k report sizes.
    top_bikes: int = 20
    top_stations_per_month: int = 10


DEFAULT_RULES = Rules()
