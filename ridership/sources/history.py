"""The typed trip history (``trip_log``) as trips.

A history row is a *valid trip* when origin, destination, duration, age range
and user type are non-null and the first ten characters of
``unplug_hourTime.$date`` form a real date (its trip date). Repeats are kept:
every valid row counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridership.functions.calendar import date_from_text, hour_from_text
from ridership.schema import TRIP_COLUMNS


def departure_text() -> Column:
    """The history's departure text, ``unplug_hourTime.$date``."""
    return F.col("unplug_hourTime").getField("$date")


def log_trips(log: DataFrame, *extra: Column | str) -> DataFrame:
    """Every history row in the trip shape (nulls kept), plus ``extra`` columns."""
    return log.select(
        "trip_oid",
        "user_day_code",
        F.col("idunplug_station").alias("start_station"),
        F.col("idplug_station").alias("end_station"),
        date_from_text(departure_text()).alias("trip_date"),
        F.col("travel_time").alias("travel_time_s"),
        F.col("ageRange").alias("age_range"),
        "user_type",
        *extra,
    )


def is_valid_trip() -> Column:
    """Validity of a row in the trip shape."""
    cond = F.lit(True)
    for name in ("start_station", "end_station", "trip_date", "travel_time_s", "age_range", "user_type"):
        cond = cond & F.col(name).isNotNull()
    return cond


def valid_trips(log: DataFrame, *extra: Column | str) -> DataFrame:
    """Valid history rows in the trip shape, repeats included."""
    return log_trips(log, *extra).where(is_valid_trip())


def with_hour(log: DataFrame) -> DataFrame:
    """Valid trips with the local departure ``hour`` as written (NULL when absent)."""
    return valid_trips(log, hour_from_text(departure_text()).alias("hour"))


def union_batches(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Concatenate history rows and parsed feed rows, keeping every duplicate.

    ``history`` is the raw trip log and ``feed`` the parsed lines; ``batch``
    tells them apart ('log' or 'feed').
    """
    left = log_trips(history).withColumn("batch", F.lit("log"))
    right = feed.select(*TRIP_COLUMNS).withColumn("batch", F.lit("feed"))
    return left.unionByName(right)
