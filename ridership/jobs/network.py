"""Flow network jobs over a data folder: each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridership.operators import network
from ridership.sources import history, tables


def station_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of stations in the trip flow network."""
    return network.flow_rank(history.valid_trips(tables.load_trip_log(spark, data_dir)))


def station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of stations that mostly exchange trips among themselves."""
    return network.communities(history.valid_trips(tables.load_trip_log(spark, data_dir)))
