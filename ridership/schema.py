"""Schemas, code domains and fixed settings of the bike-share trip data.

The monthly feed delivers one JSON object per line. The typed trip history
(``trip_log``) keeps the feed's own field names; every report works on the
narrower *trip* shape below.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Default district of the report: origin stations 64 to 91 inclusive.
DEFAULT_DISTRICT: tuple[int, ...] = tuple(range(64, 92))

# Weekday names as the report prints them, Monday (0) to Sunday (6).
WEEKDAY_NAMES: tuple[str, ...] = (
    "Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo",
)

# Seasons with their inclusive bounds as (month, day) pairs. Invierno takes
# every date outside the other three, so it has no bounds of its own.
SEASON_BOUNDS: dict[str, tuple[tuple[int, int], tuple[int, int]] | None] = {
    "Primavera": ((3, 20), (6, 20)),
    "Verano": ((6, 21), (9, 21)),
    "Otoño": ((9, 22), (12, 20)),
    "Invierno": None,
}
SEASONS: tuple[str, ...] = tuple(SEASON_BOUNDS)

# User type codes and their labels (0 is "could not be determined").
USER_TYPE_LABELS: tuple[str, ...] = ("unknown", "annual pass", "occasional", "staff")

# Age range codes and their labels (0 is "could not be determined").
AGE_RANGE_LABELS: tuple[str, ...] = ("unknown", "0-16", "17-18", "19-26", "27-40", "41-65", "66+")

WEEKDAY_CODES: tuple[int, ...] = tuple(range(7))
USER_TYPE_CODES: tuple[int, ...] = tuple(range(len(USER_TYPE_LABELS)))
AGE_RANGE_CODES: tuple[int, ...] = tuple(range(len(AGE_RANGE_LABELS)))
MONTH_CODES: tuple[int, ...] = tuple(range(1, 13))
# User types that pay for the service; the share chart leaves out code 0.
PAYING_USER_TYPES: tuple[int, ...] = (1, 2, 3)

# Feed fields that must be integers; with user_day_code (which may be null)
# and unplug_hourTime they are the fields a line must carry to be a trip.
INTEGER_FEED_KEYS: tuple[str, ...] = (
    "ageRange", "idunplug_station", "idplug_station", "travel_time", "user_type",
)

# Read schema for the objects of one feed line. Leaves are strings so that 64
# and "64" both survive; the departure has to be a real object.
DATE_OBJECT_SCHEMA = T.StructType([T.StructField("$date", T.StringType())])
FEED_LINE_SCHEMA = T.ArrayType(T.StructType(
    [T.StructField(name, T.StringType()) for name in (
        "_id", "ageRange", "user_day_code", "idunplug_station", "idplug_station",
        "travel_time", "user_type",
    )]
    + [T.StructField("unplug_hourTime", DATE_OBJECT_SCHEMA)]
))
OID_SCHEMA = T.StructType([T.StructField("$oid", T.StringType())])

# Columns of a landed line: its file, 1-based line number and raw text.
LINE_COLUMNS: tuple[str, ...] = ("source_file", "line_no", "line")

# The trip shape every report reads.
TRIP_SCHEMA = T.StructType([
    T.StructField("trip_oid", T.StringType()),
    T.StructField("user_day_code", T.StringType()),
    T.StructField("start_station", T.LongType()),
    T.StructField("end_station", T.LongType()),
    T.StructField("trip_date", T.DateType()),
    T.StructField("travel_time_s", T.LongType()),
    T.StructField("age_range", T.IntegerType()),
    T.StructField("user_type", T.IntegerType()),
])
TRIP_COLUMNS: tuple[str, ...] = tuple(TRIP_SCHEMA.fieldNames())

# Columns of a parsed feed line: the trip plus where it came from.
PARSED_LINE_COLUMNS: tuple[str, ...] = ("source_file", "line_no") + TRIP_COLUMNS

# The typed trip history as the feed loader writes it.
TRIP_LOG_SCHEMA = T.StructType([
    T.StructField("trip_oid", T.StringType()),
    T.StructField("user_day_code", T.StringType()),
    T.StructField("idunplug_station", T.LongType()),
    T.StructField("idunplug_base", T.IntegerType()),
    T.StructField("idplug_station", T.LongType()),
    T.StructField("idplug_base", T.IntegerType()),
    T.StructField("unplug_hourTime", DATE_OBJECT_SCHEMA),
    T.StructField("travel_time", T.LongType()),
    T.StructField("ageRange", T.IntegerType()),
    T.StructField("user_type", T.IntegerType()),
    T.StructField("zip_code", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])
TRIP_LOG_COLUMNS: tuple[str, ...] = tuple(TRIP_LOG_SCHEMA.fieldNames())


def check_season(season: str | None) -> str | None:
    """Return ``season`` unchanged, or raise for a name that is not a season."""
    if season is not None and season not in SEASON_BOUNDS:
        raise ValueError(f"unknown season {season!r}; expected one of {', '.join(SEASONS)}")
    return season
