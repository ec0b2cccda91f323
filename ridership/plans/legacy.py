"""The top-station lines exactly as the original printed report computed them.

Kept for comparing with past printed results. The original report:

* dated every trip in 2017 when taking its weekday, so 29 February has no
  weekday and joins no weekday group;
* printed destination counts under "departures per weekday" and origin
  counts under "arrivals per weekday";
* counted origins for both user-type lines;
* reported a user-type or age group with fewer than two distinct stations as
  having no bikes (NULL station, 0 trips).

Ties go to the lowest station id, where the original depended on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridership.operators.sections import aggregate_sections, section_rows, top_section

ASSUMED_YEAR = 2017


def legacy_sections():
    return [
        top_section("departures_by_weekday", "weekday", "end_station", 1),
        top_section("arrivals_by_weekday", "weekday", "start_station", 1),
        top_section("departures_by_user_type", "user_type", "start_station", 2),
        top_section("arrivals_by_user_type", "user_type", "start_station", 2),
        top_section("departures_by_age", "age_range", "start_station", 2),
        top_section("arrivals_by_age", "age_range", "end_station", 2),
    ]


def legacy_top_stations(scoped_trips: DataFrame) -> DataFrame:
    """``(section, group_key, station, trips)`` for the six printed top-station lines."""
    agg = aggregate_sections(scoped_trips, legacy_sections(), assume_year=ASSUMED_YEAR)
    return section_rows(agg).select("section", "group_key", "station", "trips")
