"""Report jobs over a data folder: each takes ``(spark, data_dir)``.

``data_dir`` holds the project's Parquet tables (``trip_log``,
``trip_lines``, ``stations``). Report scopes use the default district,
stations 64-91.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.functions import calendar, labels
from ridership.operators import aggregates, scope
from ridership.plans import known, legacy, refresh
from ridership.plans import report as report_plan
from ridership.session import run_folder
from ridership.sources import feed, history, lines, tables


def _scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    return scope.filter_district(history.valid_trips(tables.load_trip_log(spark, data_dir)))


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.valid_trips(tables.load_trip_log(spark, data_dir))


# --- feed lines -----------------------------------------------------------

def scan_trip_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the landed trip files (top-level, names ending in '.json')."""
    return lines.select_trip_files(tables.load_trip_lines(spark, data_dir))


def parse_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid landed lines as typed trips."""
    return feed.parse_trip_lines(scan_trip_files(spark, data_dir))


def quarantine_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines of trip files that fail validation, with a reason."""
    return feed.quarantine_trip_lines(scan_trip_files(spark, data_dir))


def feed_quality_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid and rejected lines per landed trip file, rejected ones by cause."""
    return feed.feed_quality_by_file(scan_trip_files(spark, data_dir))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip history plus newly parsed feed lines, duplicates kept."""
    return history.union_batches(tables.load_trip_log(spark, data_dir), parse_trip_lines(spark, data_dir))


# --- calendar and labels --------------------------------------------------

def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip date, weekday (Monday 0), day, month and year of every history row."""
    trips = history.log_trips(tables.load_trip_log(spark, data_dir))
    d = F.col("trip_date")
    return trips.select(
        "trip_oid", "trip_date",
        calendar.weekday(d).alias("weekday"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
    )


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spanish weekday name of every history row's trip date."""
    trips = history.log_trips(tables.load_trip_log(spark, data_dir))
    wd = calendar.weekday(F.col("trip_date"))
    return trips.select("trip_oid", "trip_date", wd.alias("weekday"), calendar.weekday_name(wd).alias("weekday_name"))


def season_of_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season of every history row's trip date."""
    trips = history.log_trips(tables.load_trip_log(spark, data_dir))
    return trips.select("trip_oid", "trip_date", calendar.season(F.col("trip_date")).alias("season"))


def user_type_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """User type label of every history row."""
    log = tables.load_trip_log(spark, data_dir)
    return log.select("trip_oid", "user_type", labels.user_type_label(F.col("user_type")).alias("user_type_label"))


def age_range_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age range label of every history row."""
    log = tables.load_trip_log(spark, data_dir)
    return log.select(
        "trip_oid", F.col("ageRange").alias("age_range"),
        labels.age_range_label(F.col("ageRange")).alias("age_range_label"),
    )


# --- scopes and slices ----------------------------------------------------

def filter_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips starting in the default district."""
    return _scoped(spark, data_dir)


def filter_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips dated in spring (Primavera), any station."""
    return scope.filter_season(_valid(spark, data_dir), "Primavera")


def scope_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trips starting in the default district and dated in spring."""
    return scope.scope_trips(_valid(spark, data_dir), season="Primavera")


def departures_for_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped trips of age range 4, keyed by origin."""
    return scope.slice_trips(_scoped(spark, data_dir), "age_range", 4, "origin")


def arrivals_for_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped trips of age range 4, keyed by destination."""
    return scope.slice_trips(_scoped(spark, data_dir), "age_range", 4, "destination")


def departures_for_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped trips of user type 2, keyed by origin."""
    return scope.slice_trips(_scoped(spark, data_dir), "user_type", 2, "origin")


def arrivals_for_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped trips of user type 2, keyed by destination."""
    return scope.slice_trips(_scoped(spark, data_dir), "user_type", 2, "destination")


def departures_for_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped Saturday trips, keyed by origin."""
    return scope.slice_trips(_scoped(spark, data_dir), "weekday", 5, "origin")


def arrivals_for_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped Saturday trips, keyed by destination."""
    return scope.slice_trips(_scoped(spark, data_dir), "weekday", 5, "destination")


# --- counts and rankings --------------------------------------------------

def station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped trips per station within every weekday, user type and age range."""
    return aggregates.station_counts(_scoped(spark, data_dir))


def year_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether all valid trips cover twelve calendar months."""
    return aggregates.year_coverage(_valid(spark, data_dir))


def trips_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped trips per season."""
    return aggregates.trips_by_season(_scoped(spark, data_dir))


def top_origin_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest origin per weekday among scoped trips."""
    return aggregates.top_station(_scoped(spark, data_dir), "weekday", "origin")


def top_destination_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest destination per weekday among scoped trips."""
    return aggregates.top_station(_scoped(spark, data_dir), "weekday", "destination")


def top_origin_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest origin per user type among scoped trips."""
    return aggregates.top_station(_scoped(spark, data_dir), "user_type", "origin")


def top_destination_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest destination per user type among scoped trips."""
    return aggregates.top_station(_scoped(spark, data_dir), "user_type", "destination")


def top_origin_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest origin per age range among scoped trips."""
    return aggregates.top_station(_scoped(spark, data_dir), "age_range", "origin")


def top_destination_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest destination per age range among scoped trips."""
    return aggregates.top_station(_scoped(spark, data_dir), "age_range", "destination")


def trips_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped trips per age range."""
    return aggregates.trip_counts(_scoped(spark, data_dir), "age_range")


def trips_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped trips per user type."""
    return aggregates.trip_counts(_scoped(spark, data_dir), "user_type")


def trips_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoped trips per calendar month, years pooled."""
    return aggregates.trip_counts(_scoped(spark, data_dir), "month")


def trip_share_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of scoped trips per age range."""
    return aggregates.trip_share(_scoped(spark, data_dir), "age_range")


def trip_share_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of scoped trips per paying user type."""
    return aggregates.trip_share(_scoped(spark, data_dir), "user_type")


def mean_duration_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean scoped trip duration per age range."""
    return aggregates.mean_duration(_scoped(spark, data_dir), "age_range")


def mean_duration_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean scoped trip duration per user type."""
    return aggregates.mean_duration(_scoped(spark, data_dir), "user_type")


# --- whole reports --------------------------------------------------------

def printed_usage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usage report over landed lines, every code spelled out."""
    return report_plan.with_group_labels(report_plan.report_from_lines(scan_trip_files(spark, data_dir)))


def usage_report_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rejected lines that the usage report writes beside the report."""
    landed, path = scan_trip_files(spark, data_dir), run_folder(spark, "rejected-lines")
    report_plan.report_from_lines(landed, quarantine=path)
    return spark.read.schema("source_file string, line_no long, line string, reason string").parquet(path)


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month's whole run: merge the landed lines into the history and report on current trips."""
    return refresh.monthly_refresh(tables.load_trip_log(spark, data_dir), scan_trip_files(spark, data_dir))


def usage_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usage report over the typed trip history, written as a table."""
    return report_plan.usage_report_history(tables.load_trip_log(spark, data_dir))


def usage_report_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usage report once per season, as one table."""
    return report_plan.report_by_season(_valid(spark, data_dir))


def usage_report_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usage report once per district of the station master."""
    return report_plan.report_by_district(_valid(spark, data_dir), tables.load_stations(spark, data_dir))


def usage_report_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usage report once per calendar year."""
    return report_plan.report_by_year(_valid(spark, data_dir))


def legacy_top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-station lines as the original printed report computed them."""
    return legacy.legacy_top_stations(_scoped(spark, data_dir))


def trips_as_known_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """The usage report as it would have read at each month's end, before later rows came in."""
    return known.trips_as_known_on(tables.load_trip_log(spark, data_dir))
