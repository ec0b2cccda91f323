"""Loading the project's Parquet tables from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_trip_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed trip history."""
    return _table(spark, data_dir, "trip_log")


def load_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed feed lines: ``source_file``, ``line_no``, ``line``."""
    return _table(spark, data_dir, "trip_lines")


def load_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The docks' own ride log, with exact times."""
    return _table(spark, data_dir, "rides")


def load_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station master."""
    return _table(spark, data_dir, "stations")
