"""The monthly run: new feed files into the history, then the report over current trips."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridership.operators.versions import merge_trip_feed, update_trips
from ridership.plans.report import report_from_trips, valid_lines, write_table
from ridership.schema import DEFAULT_DISTRICT
from ridership.session import run_folder

_NEEDED = ("start_station", "end_station", "trip_date", "travel_time_s", "age_range", "user_type")


def monthly_refresh(
    log: DataFrame,
    lines: DataFrame,
    stations: Iterable[int] | None = DEFAULT_DISTRICT,
    output: str | None = None,
    current: str | None = None,
    quarantine: str | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Merge landed feed lines into the history and report on every trip once.

    Writes rejected lines to ``quarantine``, the current version of every trip
    to ``current`` and the report to ``output``, and returns the report. A trip
    whose current version lacks a field doesn't count. Running it again on the
    same lines gives the same tables.

    ``earlier`` is the current table of the run before. With it only trips that
    the new lines name are replaced, and ``log`` is not read.
    """
    spark = log.sparkSession
    feed = valid_lines(lines, quarantine or run_folder(spark, "monthly-quarantine"))
    merged = merge_trip_feed(log, feed) if earlier is None else update_trips(earlier, feed)
    trips = write_table(merged, current or run_folder(spark, "current-trips"))
    report = report_from_trips(trips.dropna(subset=list(_NEEDED)), stations)
    return write_table(report, output or run_folder(spark, "monthly-report"))
