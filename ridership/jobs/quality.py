"""History hygiene jobs over a data folder: each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridership.operators import versions
from ridership.plans.report import write_table
from ridership.session import run_folder
from ridership.sources import export, feed, lines, tables


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.parse_trip_lines(lines.select_trip_files(tables.load_trip_lines(spark, data_dir)))


def latest_trip_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivered version of every trip id."""
    return versions.latest_trip_versions(tables.load_trip_log(spark, data_dir))


def redelivered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip ids delivered more than once and how many versions they carry."""
    return versions.redelivered_trips(tables.load_trip_log(spark, data_dir))


def data_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row, repeat, missing-field and invalid-row counts per feed file."""
    return versions.data_quality_by_file(tables.load_trip_log(spark, data_dir))


def late_loads_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late rows were loaded after their month closed."""
    return versions.late_loads_by_month(tables.load_trip_log(spark, data_dir))


def merge_trip_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed feed into the history and write one row per trip id."""
    merged = versions.merge_trip_feed(tables.load_trip_log(spark, data_dir), _feed(spark, data_dir))
    return write_table(merged, run_folder(spark, "merged-trips"))


def export_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hand the corrected history on as monthly files in the feed's own format."""
    return export.export_trip_files(merge_trip_feed(spark, data_dir), run_folder(spark, "exported-trips"))


def feed_log_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many fields each landed trip changes against its history version."""
    return versions.feed_log_diff(tables.load_trip_log(spark, data_dir), _feed(spark, data_dir))
