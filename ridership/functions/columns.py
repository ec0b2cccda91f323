"""Adding calendar parts and code labels to trips in one select."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridership.functions.calendar import season, weekday, weekday_name
from ridership.functions.labels import age_range_label, user_type_label


def with_calendar(trips: DataFrame, assume_year: int | None = None) -> DataFrame:
    """Trips with ``weekday`` (Monday 0), ``day``, ``month``, ``year``, ``weekday_name`` and ``season``.

    With ``assume_year`` the weekday is taken as if the trip's month and day
    fell in that year (29 February then has none in a common year); the
    other parts keep the trip's own date.
    """
    d = F.col("trip_date")
    wd = weekday(d, assume_year)
    return trips.select(
        "*",
        wd.alias("weekday"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        weekday_name(wd).alias("weekday_name"),
        season(d).alias("season"),
    )


def with_labels(trips: DataFrame) -> DataFrame:
    """Trips with ``user_type_label`` and ``age_range_label``."""
    return trips.select(
        "*",
        user_type_label(F.col("user_type")).alias("user_type_label"),
        age_range_label(F.col("age_range")).alias("age_range_label"),
    )
