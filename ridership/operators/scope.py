"""Scoping trips by district and season, and slicing them by one code.

Scopes are plain ``where`` clauses, so Catalyst pushes the station list into
the Parquet scan of the trip history.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridership.functions.calendar import season as season_of
from ridership.functions.calendar import weekday as weekday_of
from ridership.schema import DEFAULT_DISTRICT, check_season

ENDPOINT_COLUMNS = {"origin": "start_station", "destination": "end_station"}


def in_district(stations: Iterable[int] | None = DEFAULT_DISTRICT) -> Column:
    """True when the trip's origin is in ``stations`` (always true for None)."""
    if stations is None:
        return F.lit(True)
    return F.col("start_station").isin([int(s) for s in stations])


def in_season(season: str | None) -> Column:
    """True when the trip date falls in ``season`` (always true for None)."""
    check_season(season)
    if season is None:
        return F.lit(True)
    return season_of(F.col("trip_date")) == F.lit(season)


def scope_condition(stations: Iterable[int] | None = DEFAULT_DISTRICT, season: str | None = None) -> Column:
    """Both filters joined by AND; ``None`` turns a filter off."""
    return in_district(stations) & in_season(season)


def filter_district(trips: DataFrame, stations: Iterable[int] = DEFAULT_DISTRICT) -> DataFrame:
    """Trips whose origin is in the station list; destinations may lie anywhere."""
    return trips.where(in_district(stations))


def filter_season(trips: DataFrame, season: str = "Primavera") -> DataFrame:
    """Trips dated in one season; an unknown name is an error."""
    if season is None:
        raise ValueError("filter_season needs a season name")
    return trips.where(in_season(season))


def scope_trips(
    trips: DataFrame,
    stations: Iterable[int] | None = DEFAULT_DISTRICT,
    season: str | None = None,
) -> DataFrame:
    """Narrow trips by an optional origin list and an optional season."""
    check_season(season)
    return trips.where(scope_condition(stations, season))


def dimension_column(by: str) -> Column:
    """The code column of a slicing dimension of the trip shape."""
    if by == "weekday":
        return weekday_of(F.col("trip_date"))
    if by in ("user_type", "age_range"):
        return F.col(by)
    raise ValueError(f"unknown dimension {by!r}")


def slice_trips(trips: DataFrame, by: str, value: int, endpoint: str) -> DataFrame:
    """Trips with one code of ``by``, keyed by the ``endpoint`` station.

    Output: ``station`` (the chosen endpoint), ``user_day_code``,
    ``other_station`` (the other endpoint) and ``trip_date``; repeats kept.
    """
    station = ENDPOINT_COLUMNS[endpoint]
    other = ENDPOINT_COLUMNS["destination" if endpoint == "origin" else "origin"]
    return trips.where(dimension_column(by) == F.lit(value)).select(
        F.col(station).alias("station"),
        "user_day_code",
        F.col(other).alias("other_station"),
        "trip_date",
    )
