"""The usage report and its per-season, per-district and per-year variants.

The report answers, for the scoped trips (origin in a station list, and
optionally one season): which station has most departures or arrivals per
weekday, user type and age range; how many trips and what share each age
range and user type makes; the mean trip duration per code; and, when the
input covers all twelve months, trips per month.

Output rows: ``(section, group_key, station, trips, value)``; ``value`` holds
the share or the mean minutes, unused columns are NULL.

Each report is one scan of the trips: a single grouping-sets aggregate that
also counts months over the unscoped trips for the full-year check. That
aggregate is tiny (stations x codes) and is written once to the shared folder
before the sections are derived from it.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.functions.calendar import season as season_of
from ridership.functions.calendar import weekday_name
from ridership.functions.labels import age_range_label, user_type_label
from ridership.operators.districts import normalized_district, station_districts
from ridership.operators.scope import scope_condition
from ridership.operators.sections import aggregate_sections, report_sections, section_rows
from ridership.schema import DEFAULT_DISTRICT, SEASONS, check_season
from ridership.session import broadcast_if_small, run_folder
from ridership.sources.feed import check_lines
from ridership.sources.lines import number_placed, place_lines, raw_file_lines

REPORT_COLUMNS = ("section", "group_key", "station", "trips", "value")
QUARANTINE_COLUMNS = ("source_file", "line_no", "line", "reason")
MONTHLY = "trips_by_month"


def _full_year(agg) -> bool:
    row = agg.months_present(()).first()
    return row is not None and row["months_present"] == 12


def report_from_trips(
    trips: DataFrame,
    stations: Iterable[int] | None = DEFAULT_DISTRICT,
    season: str | None = None,
    min_stations: int = 1,
    assume_year: int | None = None,
) -> DataFrame:
    """The report over valid trips (trip shape), scoped by ``stations`` and ``season``.

    The monthly section appears only when all the given trips, before
    scoping, cover twelve calendar months. ``min_stations`` gives a group
    with fewer distinct stations a NULL busiest station; ``assume_year``
    takes weekdays as if every trip fell in that year.
    """
    check_season(season)
    agg = aggregate_sections(
        trips,
        report_sections(min_stations),
        in_scope=scope_condition(stations, season),
        coverage_keys=[()],
        assume_year=assume_year,
        materialize_as="usage-report-aggregate",
    )
    rows = section_rows(agg)
    if not _full_year(agg):
        rows = rows.where(F.col("section") != MONTHLY)
    return rows.select(*REPORT_COLUMNS)


def report_by_season(
    trips: DataFrame,
    stations: Iterable[int] | None = DEFAULT_DISTRICT,
    min_stations: int = 1,
) -> DataFrame:
    """The report once per season (season filter on), as one table keyed by ``season``."""
    spark = trips.sparkSession
    keyed = trips.withColumn("season", season_of(F.col("trip_date")))
    agg = aggregate_sections(
        keyed,
        report_sections(min_stations),
        keys=["season"],
        in_scope=scope_condition(stations, None),
        coverage_keys=[()],
        materialize_as="usage-report-by-season-aggregate",
    )
    seasons = spark.range(1).select(F.explode(F.array(*[F.lit(s) for s in SEASONS])).alias("season"))
    rows = section_rows(agg, seasons)
    if not _full_year(agg):
        rows = rows.where(F.col("section") != MONTHLY)
    return rows.select("season", *REPORT_COLUMNS)


def report_by_district(trips: DataFrame, stations_master: DataFrame, min_stations: int = 1) -> DataFrame:
    """The report once per district of the station master, keyed by ``district``.

    A trip belongs to the district of its origin (name trimmed and
    upper-cased); destinations may lie anywhere.
    """
    districts = broadcast_if_small(station_districts(stations_master))
    keyed = trips.join(
        districts.select(F.col("station_id").alias("start_station"), "district"),
        "start_station",
        "left",
    )
    agg = aggregate_sections(
        keyed,
        report_sections(min_stations),
        keys=["district"],
        in_scope=F.col("district").isNotNull(),
        coverage_keys=[()],
        materialize_as="usage-report-by-district-aggregate",
    )
    names = stations_master.select(normalized_district(F.col("district")).alias("district")).where(
        F.col("district").isNotNull()
    ).distinct()
    rows = section_rows(agg, names)
    if not _full_year(agg):
        rows = rows.where(F.col("section") != MONTHLY)
    return rows.select("district", *REPORT_COLUMNS)


def report_by_year(
    trips: DataFrame,
    stations: Iterable[int] | None = DEFAULT_DISTRICT,
    min_stations: int = 1,
) -> DataFrame:
    """The report once per calendar year with scoped trips, keyed by ``year``.

    The monthly section appears for a year when that year's trips, before
    scoping, cover twelve months.
    """
    keyed = trips.withColumn("year", F.year("trip_date"))
    agg = aggregate_sections(
        keyed,
        report_sections(min_stations),
        keys=["year"],
        in_scope=scope_condition(stations, None),
        coverage_keys=[("year",)],
        materialize_as="usage-report-by-year-aggregate",
    )
    years = (
        agg.table.where(F.col("_set") == MONTHLY)
        .groupBy("year")
        .agg(F.sum("trips").alias("scoped"))
        .where(F.col("scoped") > 0)
        .select("year")
    )
    coverage = agg.months_present(("year",))
    rows = section_rows(agg, years).join(F.broadcast(coverage), "year", "left")
    rows = rows.where((F.col("section") != MONTHLY) | (F.col("months_present") == 12))
    return rows.select("year", *REPORT_COLUMNS)


def write_table(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> DataFrame:
    """Write ``df`` as a new Parquet table at ``path`` and return the written table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_group_labels(report: DataFrame) -> DataFrame:
    """The report with ``group_label``, which spells out each weekday, user type, age or month code."""
    section, key = F.col("section"), F.col("group_key")
    label = (
        F.when(section.endswith("_weekday"), weekday_name(key))
        .when(section.endswith("_user_type"), user_type_label(key))
        .when(section.endswith("_age"), age_range_label(key))
        .when(section == MONTHLY, key.cast("string"))
    )
    return report.select("section", "group_key", label.alias("group_label"), "station", "trips", "value")


def valid_lines(lines: DataFrame, quarantine: str, placed: bool = False) -> DataFrame:
    """Valid trips of landed lines; rejected lines are written to ``quarantine`` with a reason.

    With ``placed`` the lines come from :func:`~ridership.sources.lines.place_lines`;
    then only the rejected ones get a line number.

    One pass over the text: trips and rejected lines land in one table split
    by ``rejected``; only rejected lines keep their raw text.
    """
    spark = lines.sparkSession
    checked = check_lines(lines).select(
        "*", F.col("reason").isNotNull().alias("rejected")
    ).withColumn("line", F.when(F.col("rejected"), F.col("line")))
    path = run_folder(spark, "checked-lines")
    checked.write.partitionBy("rejected").parquet(path)
    checked = spark.read.schema(checked.schema).parquet(path)
    rejected = checked.where("rejected").select(*QUARANTINE_COLUMNS)
    rejected = number_placed(rejected, among=checked) if placed else rejected
    rejected.write.mode("errorifexists").parquet(quarantine)
    return checked.where("NOT rejected")


def usage_report(
    spark: SparkSession,
    folder: str,
    stations: Iterable[int] | None = DEFAULT_DISTRICT,
    season: str | None = None,
    output: str | None = None,
    quarantine: str | None = None,
    min_stations: int = 1,
    assume_year: int | None = None,
) -> DataFrame:
    """Run the whole report over the JSON trip files of a landing folder.

    Reads the folder's top-level ``*.json`` files, writes rejected lines with
    file, line number and reason to ``quarantine``, reports on the valid
    trips starting at ``stations`` (and in ``season``), writes the report to
    ``output`` and returns it. An unknown season is rejected before anything
    is read. Output paths default to new folders under the shared folder.
    """
    check_season(season)
    lines = place_lines(raw_file_lines(spark, folder))
    trips = valid_lines(lines, quarantine or run_folder(spark, "usage-report-quarantine"), placed=True)
    report = report_from_trips(trips, stations, season, min_stations, assume_year)
    return write_table(report, output or run_folder(spark, "usage-report"))


def report_from_lines(
    lines: DataFrame,
    stations: Iterable[int] | None = DEFAULT_DISTRICT,
    season: str | None = None,
    output: str | None = None,
    quarantine: str | None = None,
    min_stations: int = 1,
    assume_year: int | None = None,
) -> DataFrame:
    """:func:`usage_report` over lines that are already in a table."""
    check_season(season)
    spark = lines.sparkSession
    trips = valid_lines(lines, quarantine or run_folder(spark, "usage-report-quarantine"))
    report = report_from_trips(trips, stations, season, min_stations, assume_year)
    return write_table(report, output or run_folder(spark, "usage-report"))


def usage_report_history(
    log: DataFrame,
    stations: Iterable[int] | None = DEFAULT_DISTRICT,
    season: str | None = None,
    output: str | None = None,
    min_stations: int = 1,
) -> DataFrame:
    """The report over the typed trip history, written as a table."""
    from ridership.sources.history import valid_trips

    check_season(season)
    spark = log.sparkSession
    output = output or run_folder(spark, "usage-report-history")
    report = report_from_trips(valid_trips(log), stations, season, min_stations)
    return write_table(report, output)
