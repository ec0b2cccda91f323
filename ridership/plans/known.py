"""The usage report as it would have read at each month's end.

Late and corrected rows change figures that were published before. A trip's
version is known from the month's end after it was loaded until a newer one is.
The report only needs counts and sums, so each version is added at the first
date and taken away at the second, and running totals give every report in
one pass over the history.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridership.operators.scope import scope_condition
from ridership.operators.sections import aggregate_sections, coverage_set_name, report_sections, section_rows
from ridership.plans.report import MONTHLY, REPORT_COLUMNS
from ridership.schema import DEFAULT_DISTRICT
from ridership.session import materialize
from ridership.sources.history import is_valid_trip, log_trips


def known_versions(log: DataFrame) -> DataFrame:
    """Each trip's version at the month's ends at which it was known: trip columns, since and until.

    ``until`` is the date from which a newer version counts, or null. The latest
    loaded row counts, then the greatest source file, then a valid one. Dates
    are first days of months and mean midnight UTC, before which a row was loaded.
    """
    since = F.add_months(F.trunc(F.to_date(F.to_utc_timestamp("loaded_at", F.current_timezone())), "month"), 1)
    rows = log_trips(log, "loaded_at", "source_file").withColumn("since", since).withColumn("valid", is_valid_trip())
    version = F.struct(
        "loaded_at", "source_file", "valid", "start_station", "end_station", "trip_date", "travel_time_s", "age_range", "user_type"
    )
    latest = rows.groupBy("trip_oid", "since").agg(F.max(version).alias("v"))
    newer = F.lead("since").over(Window.partitionBy("trip_oid").orderBy("since"))
    return latest.withColumn("until", newer).where("v.valid").select("trip_oid", "since", "until", "v.*").drop("valid")


def trips_as_known_on(
    log: DataFrame, stations: Iterable[int] | None = DEFAULT_DISTRICT, min_stations: int = 1
) -> DataFrame:
    """The usage report per ``as_of``, the first day of each month from the first load to after the last.

    Rows loaded later never change an earlier report. The monthly section
    appears where the trips known by then cover all twelve months.
    """
    span = log.select(F.to_utc_timestamp("loaded_at", F.current_timezone()).alias("at"))
    month = lambda at: F.add_months(F.trunc(F.to_date(at), "month"), 1)
    dates = materialize(
        span.agg(month(F.min("at")).alias("a"), month(F.max("at")).alias("b")).where("a IS NOT NULL").select(
            F.explode(F.sequence("a", "b", F.expr("INTERVAL 1 MONTH"))).alias("as_of")
        ), "report-dates",
    )
    end = dates.agg(F.max("as_of")).first()[0]
    change = lambda date, sign: F.struct(F.col(date).alias("from_date"), F.lit(sign).alias("sign"))
    changes = known_versions(log).withColumn("c", F.explode(F.array(change("since", 1), change("until", -1))))
    changes = changes.where("c.from_date IS NOT NULL").select("*", "c.*").drop("c", "since", "until")
    keys = ("from_date", "sign")
    agg = aggregate_sections(
        changes, report_sections(min_stations), keys=keys, in_scope=scope_condition(stations, None),
        coverage_keys=[keys], materialize_as="known-trip-changes",
    )
    # Few cells are left: stations and codes by month. Each counts from its date on.
    on = F.explode(F.sequence("from_date", F.lit(end).cast("date"), F.expr("INTERVAL 1 MONTH"))).alias("as_of")
    name = F.when(F.col("_set") == coverage_set_name(keys), coverage_set_name(("as_of",))).otherwise(F.col("_set"))
    totals = agg.table.select(on, name.alias("_set"), "code", "station", "sign", "trips", "seconds").groupBy(
        "as_of", "_set", "code", "station"
    ).agg(F.sum(F.col("sign") * F.col("trips")).alias("trips"), F.sum(F.col("sign") * F.col("seconds")).alias("seconds"))
    known = replace(agg, table=materialize(totals, "known-trips"), keys=("as_of",), coverage_keys=(("as_of",),))
    rows = section_rows(known, dates).join(known.months_present(("as_of",)), "as_of", "left")
    rows = rows.where((F.col("section") != MONTHLY) | (F.col("months_present") == 12))
    return rows.select("as_of", *REPORT_COLUMNS)
