"""Counts, shares, mean durations and busiest stations over scoped trips.

Each function takes trips in the trip shape (already scoped) and returns a
small grouped table. Counts, shares and busiest stations go through the same
section engine as the full report, so a standalone answer always equals the
report's section.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridership.functions.calendar import season as season_of
from ridership.operators.scope import dimension_column
from ridership.operators.sections import (
    COUNT,
    DIMENSIONS,
    MONTHLY,
    SHARE,
    Section,
    aggregate_sections,
    section_rows,
    top_section,
)
from ridership.schema import (
    AGE_RANGE_CODES,
    MONTH_CODES,
    PAYING_USER_TYPES,
    SEASONS,
    USER_TYPE_CODES,
)

_DOMAINS = {"age_range": AGE_RANGE_CODES, "user_type": USER_TYPE_CODES, "month": MONTH_CODES}
_ENDPOINTS = {"origin": "start_station", "destination": "end_station"}


def _single_section(trips: DataFrame, section: Section) -> DataFrame:
    agg = aggregate_sections(trips, [section])
    return section_rows(agg)


def top_station(trips: DataFrame, by: str, endpoint: str, min_stations: int = 1) -> DataFrame:
    """Busiest ``endpoint`` station per code of ``by``: ``(by, station, trips)``.

    One row per domain code. Ties go to the lowest station id; a code without
    trips, or with fewer than ``min_stations`` distinct stations, has a NULL
    station and 0 trips.
    """
    section = top_section(f"top_{endpoint}_by_{by}", by, _ENDPOINTS[endpoint], min_stations)
    return _single_section(trips, section).select(
        F.col("group_key").alias(by), "station", "trips"
    )


def trip_counts(trips: DataFrame, by: str) -> DataFrame:
    """Trips per code of ``by``: the domain zero-filled plus other observed codes."""
    kind = MONTHLY if by == "month" else COUNT
    section = Section(f"trips_by_{by}", kind, by, _DOMAINS[by])
    return _single_section(trips, section).select(F.col("group_key").alias(by), "trips")


def trip_share(trips: DataFrame, by: str) -> DataFrame:
    """Percentage of trips per domain code, rounded half up to one decimal.

    For user types only the paying types 1-3 form the rows and the total.
    """
    domain = PAYING_USER_TYPES if by == "user_type" else _DOMAINS[by]
    section = Section(f"trip_share_by_{by}", SHARE, by, domain)
    return _single_section(trips, section).select(
        F.col("group_key").alias(by), "trips", F.col("value").alias("share_pct")
    )


def mean_duration(trips: DataFrame, by: str) -> DataFrame:
    """Mean trip duration per observed code, in seconds and minutes.

    The durations are summed as integers and divided once.
    """
    grouped = trips.groupBy(dimension_column(by).alias(by)).agg(
        F.sum("travel_time_s").alias("seconds"), F.count(F.lit(1)).alias("trips")
    )
    mean_seconds = F.col("seconds") / F.col("trips")
    return grouped.select(
        F.col(by).cast("int").alias(by),
        mean_seconds.alias("mean_seconds"),
        (mean_seconds / 60.0).alias("mean_minutes"),
    )


def station_counts(trips: DataFrame) -> DataFrame:
    """Trips per station within every weekday, user type and age range code.

    One row per ``(dimension, endpoint, group_key, station)`` with at least
    one trip, codes as observed. All six slices come from the section
    engine's single cell aggregate.
    """
    slices = [
        (dim, end_name, top_section(f"{dim}|{end_name}", dim, column))
        for dim in ("weekday", "user_type", "age_range")
        for end_name, column in _ENDPOINTS.items()
    ]
    agg = aggregate_sections(trips, [section for _, _, section in slices])
    name = F.split(F.col("_set"), r"\|")
    return agg.table.where(F.col("trips") > 0).select(
        name[0].alias("dimension"),
        name[1].alias("endpoint"),
        F.col("code").alias("group_key"),
        "station",
        "trips",
    )


def year_coverage(trips: DataFrame) -> DataFrame:
    """Whether the trips cover all twelve calendar months (years pooled).

    One row: ``months_present`` and ``is_full_year``; no trips give 0, false.
    """
    months = trips.agg(F.count_distinct(F.month("trip_date")).alias("months_present"))
    return months.select(
        F.col("months_present").cast("bigint"),
        (F.col("months_present") == 12).alias("is_full_year"),
    )


def trips_by_season(trips: DataFrame) -> DataFrame:
    """Trips per season, always four rows, zero-filled."""
    spark = trips.sparkSession
    counts = trips.groupBy(season_of(F.col("trip_date")).alias("season")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    names = spark.range(1).select(F.explode(F.array(*[F.lit(s) for s in SEASONS])).alias("season"))
    zeros = names.select("season", F.lit(0).cast("bigint").alias("trips"))
    return zeros.unionByName(counts).groupBy("season").agg(F.sum("trips").alias("trips"))


__all__ = [
    "DIMENSIONS",
    "mean_duration",
    "station_counts",
    "top_station",
    "trip_counts",
    "trip_share",
    "trips_by_season",
    "year_coverage",
]
