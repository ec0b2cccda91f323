"""Rider-day views.

A ``user_day_code`` stands for one rider on one day; codes compare exactly and
NULL codes are not riders. A single code may carry very many rows, so no job
here gathers a code's trips into one place: everything is an aggregate, and
the chained-trip test works on per-(code, station) counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rider_days_by_month(trips: DataFrame) -> DataFrame:
    """Trips, distinct rider-days and trips per rider-day for each year and month."""
    code = F.col("user_day_code")
    grouped = trips.groupBy(F.year("trip_date").alias("year"), F.month("trip_date").alias("month")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct(code).alias("rider_days"),
        F.count(code).alias("coded_trips"),
    )
    return grouped.select(
        "year", "month", "trips", F.col("rider_days").cast("bigint").alias("rider_days"),
        F.when(F.col("rider_days") > 0, F.col("coded_trips") / F.col("rider_days")).alias("trips_per_rider_day"),
    )


def trips_per_rider_day_histogram(trips: DataFrame) -> DataFrame:
    """Number of rider-days per count of trips in the day."""
    per_code = trips.where(F.col("user_day_code").isNotNull()).groupBy("user_day_code").agg(
        F.count(F.lit(1)).alias("trips_in_day")
    )
    return per_code.groupBy("trips_in_day").agg(F.count(F.lit(1)).alias("rider_days"))


def rider_day_summary(trips: DataFrame) -> DataFrame:
    """Per rider-day code: trips, seconds ridden, first and last date and stations touched."""
    coded = trips.where(F.col("user_day_code").isNotNull())
    sides = F.array(
        F.struct(F.col("start_station").alias("station"), F.lit(1).alias("trip"), F.col("travel_time_s").alias("seconds")),
        F.struct(F.col("end_station").alias("station"), F.lit(0).alias("trip"), F.lit(0).cast("bigint").alias("seconds")),
    )
    rows = coded.select("user_day_code", "trip_date", F.inline(sides))
    return rows.groupBy("user_day_code").agg(
        F.sum("trip").cast("bigint").alias("trips"),
        F.sum("seconds").cast("bigint").alias("total_seconds"),
        F.min("trip_date").alias("first_date"),
        F.max("trip_date").alias("last_date"),
        F.count_distinct("station").cast("bigint").alias("stations"),
    )


def linked_rider_days(trips: DataFrame) -> DataFrame:
    """Per month of a rider-day's first trip: rider-days, multi-trip days and chained days.

    A day is *linked* when some trip starts where a different trip of the
    same code ended. At a station ``s`` with ``o`` departures, ``d`` arrivals
    and ``b`` round trips of the code, there are ``o * d - b`` ordered pairs of
    different trips that chain there, so a day is linked when any station has
    a positive count. Two aggregates, first by (code, station), then by code,
    keep a heavy code spread over tasks.
    """
    coded = trips.where(F.col("user_day_code").isNotNull())
    sides = F.array(
        F.struct(
            F.col("start_station").alias("station"),
            F.lit(1).alias("o"),
            F.lit(0).alias("d"),
            (F.col("start_station") == F.col("end_station")).cast("int").alias("b"),
        ),
        F.struct(F.col("end_station").alias("station"), F.lit(0).alias("o"), F.lit(1).alias("d"), F.lit(0).alias("b")),
    )
    per_station = coded.select("user_day_code", "trip_date", F.inline(sides)).groupBy("user_day_code", "station").agg(
        F.sum("o").alias("o"), F.sum("d").alias("d"), F.sum("b").alias("b"), F.min("trip_date").alias("first_date")
    )
    per_code = per_station.groupBy("user_day_code").agg(
        F.sum("o").alias("rows"),
        F.min("first_date").alias("first_date"),
        F.max((F.col("o") * F.col("d") - F.col("b") > 0).cast("int")).alias("linked"),
    )
    monthly = per_code.groupBy(F.year("first_date").alias("year"), F.month("first_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rider_days"),
        F.count_if(F.col("rows") >= 2).alias("multi"),
        F.sum("linked").cast("bigint").alias("linked"),
    )
    return monthly.withColumn(
        "linked_share", F.when(F.col("multi") > 0, F.col("linked") / F.col("multi"))
    )


def zip_code(value: Column) -> Column:
    """Postal code with outer white space removed; empty becomes NULL."""
    trimmed = F.regexp_replace(value, r"^\s+|\s+$", "")
    return F.when(trimmed != "", trimmed)


def zip_code_trips(trips: DataFrame) -> DataFrame:
    """Trips per normalised postal code (NULL is its own group) and each code's share.

    The grouped table is written once, so the total comes from it without
    rescanning the trips.
    """
    from ridership.session import materialize

    grouped = trips.groupBy(zip_code(F.col("zip_code")).alias("zip")).agg(F.count(F.lit(1)).alias("trips"))
    grouped = materialize(grouped, "zip-code-trips")
    total = grouped.agg(F.sum("trips").alias("n")).first()["n"] or 0
    return grouped.select(
        "zip", "trips",
        (F.col("trips") * 100.0 / F.lit(total)).alias("share_pct") if total else F.lit(None).cast("double").alias("share_pct"),
    )
