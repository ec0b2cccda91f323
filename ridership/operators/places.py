"""Stations near each other, and what riders do where one is missing or empty."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridership.operators.docks import station_levels, station_empty_time
from ridership.session import broadcast_if_small, materialize

EARTH_METRES = 6_371_000
WALK_METRES = 400


def metres_between(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance on a sphere; the same both ways."""
    half = lambda a, b: F.pow(F.sin(F.radians(a - b) / 2), 2)
    root = F.sqrt(half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2))
    return 2 * EARTH_METRES * F.asin(F.least(root, F.lit(1.0)))


def station_neighbours(stations: DataFrame, within: float = WALK_METRES) -> DataFrame:
    """Ordered pairs of different stations at most ``within`` metres apart: station, other, metres.

    Stations are put into cubes of that size around the globe, so each is only
    compared with those in its own cube and the ones next to it, at any latitude.
    """
    places = stations.dropDuplicates(["station_id"]).select("station_id", "latitude", "longitude")
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    cubes = places.select("*", *[F.floor(a * EARTH_METRES / within).alias(n) for n, a in axes.items()])
    around = cubes
    for name in axes:
        around = around.withColumn(name, F.explode(F.sequence(F.col(name) - 1, F.col(name) + 1)))
    other = around.select("x", "y", "z", *[F.col(c).alias(f"other_{c}") for c in places.columns])
    metres = metres_between(F.col("latitude"), F.col("longitude"), F.col("other_latitude"), F.col("other_longitude"))
    pairs = cubes.join(other, ["x", "y", "z"]).where("station_id != other_station_id")
    return pairs.select(F.col("station_id").alias("station"), F.col("other_station_id").alias("other"), metres.alias("metres")).where(
        F.col("metres") <= within
    )


def stations_within_walk(trips: DataFrame, stations: DataFrame, within: float = WALK_METRES) -> DataFrame:
    """For each station the others within a walk, and the trips that they could take over.

    ``trips`` are valid trips. departures and arrivals count those of the
    station, a round trip in both; 0 if it has none.
    """
    ends = trips.select(F.inline(F.array(
        F.struct(F.col("start_station").alias("station"), F.lit(1).alias("departure")),
        F.struct(F.col("end_station").alias("station"), F.lit(0).alias("departure")),
    )))
    used = ends.groupBy("station").agg(F.count_if(F.col("departure") == 1).alias("departures"), F.count_if(F.col("departure") == 0).alias("arrivals"))
    status = stations.dropDuplicates(["station_id"]).select(F.col("station_id").alias("other"), F.col("status").alias("other_status"))
    return station_neighbours(stations, within).join(status, "other").join(used, "station", "left").select(
        "station", "other", "metres", "other_status",
        F.coalesce("departures", F.lit(0)).alias("departures"), F.coalesce("arrivals", F.lit(0)).alias("arrivals"),
    )


def rides_during_nearby_outage(rides: DataFrame, stations: DataFrame, within: float = WALK_METRES) -> DataFrame:
    """Per pair of neighbours: the rides that left from one while no bike stood at the other.

    empty_station, neighbour, empty_hours, rides_then and rides_total. Each ride
    looks up the other station's latest level of the day it left on, so no
    departures are compared with spells one by one.
    """
    pairs = station_neighbours(stations, within).select(F.col("station").alias("empty_station"), F.col("other").alias("neighbour"))
    pairs = broadcast_if_small(materialize(pairs, "neighbours"))
    levels = materialize(station_levels(rides), "station-levels")
    first, last = levels.agg(F.min("at"), F.max("until")).first()
    at = F.unix_micros("started_at")
    left = rides.dropDuplicates(["ride_id"]).select(F.col("start_station").alias("neighbour"), at.alias("at"))
    day = F.floor((F.col("at") - (first or 0)) / (24 * 3_600_000_000)).alias("day")
    leaving = left.join(pairs, "neighbour").select("empty_station", "neighbour", "at", day, F.lit(None).cast("long").alias("bikes"))
    changes = levels.withColumnRenamed("station", "empty_station").join(pairs, "empty_station").select(
        "empty_station", "neighbour", "at", "day", "bikes"
    )
    so_far = Window.partitionBy("empty_station", "neighbour", "day").orderBy("at", F.col("bikes").isNull())
    seen = changes.unionByName(leaving).withColumn("standing", F.last("bikes", ignorenulls=True).over(so_far))
    then = F.col("bikes").isNull() & (F.col("standing") == 0) & (F.col("at") < (last or 0))
    counted = seen.groupBy("empty_station", "neighbour").agg(
        F.count_if(then).alias("rides_then"), F.count_if(F.col("bikes").isNull()).alias("rides_total")
    )
    hours = station_empty_time(rides).select(F.col("station").alias("empty_station"), "empty_hours")
    return pairs.join(hours, "empty_station").join(counted, ["empty_station", "neighbour"], "left").select(
        "empty_station", "neighbour", "empty_hours",
        F.coalesce("rides_then", F.lit(0)).alias("rides_then"), F.coalesce("rides_total", F.lit(0)).alias("rides_total"),
    )
