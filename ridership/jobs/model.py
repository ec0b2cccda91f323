"""Learned jobs over a data folder: each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridership.operators import demand, models
from ridership.sources import history, tables


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted durations of held-out trips (trip ids ending in '0')."""
    return models.predict_trip_duration(tables.load_trip_log(spark, data_dir), tables.load_stations(spark, data_dir))


def forecast_daily_station_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily departures per station for the four weeks after the history ends."""
    return models.forecast_daily_departures(history.valid_trips(tables.load_trip_log(spark, data_dir)))


def station_clusters_by_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations clustered by the shape of their hourly departure and arrival profiles."""
    return models.station_clusters(history.with_hour(tables.load_trip_log(spark, data_dir)))


def station_demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a station's share of the city's departures changed for good."""
    return demand.station_demand_shifts(history.valid_trips(tables.load_trip_log(spark, data_dir)))
