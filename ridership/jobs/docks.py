"""Jobs on the docks' ride log of a data folder: each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridership.operators import docks, places
from ridership.sources import history, tables


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes carried to another station between two rides, to account for the vans' work."""
    return docks.bike_relocations(tables.load_rides(spark, data_dir))


def station_empty_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long each station stood without a bike."""
    return docks.station_empty_time(tables.load_rides(spark, data_dir))


def bike_idle_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long a returned bike stands at each station before its next ride."""
    return docks.bike_idle_survival(tables.load_rides(spark, data_dir))


def frequent_bike_tours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station sequences that many bikes follow from ride to ride."""
    return docks.frequent_bike_tours(tables.load_rides(spark, data_dir))


def stations_within_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station the others within 400 metres and the trips they could take over if it closed."""
    trips = history.valid_trips(tables.load_trip_log(spark, data_dir))
    return places.stations_within_walk(trips, tables.load_stations(spark, data_dir))


def rides_during_nearby_outage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rides that left from a station while its neighbour stood empty."""
    return places.rides_during_nearby_outage(tables.load_rides(spark, data_dir), tables.load_stations(spark, data_dir))
