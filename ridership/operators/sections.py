"""Report sections computed from one aggregate over trip cells.

Every section of the usage report is a small table keyed by a code: the
busiest station per weekday, user type or age range; trips, shares and mean
durations per code; and trips per month. All of them need only a trip count
and a duration sum per grouping, so the trips are scanned and shuffled once:
each trip emits a handful of ``(grouping, code, station)`` cells, and one
hash aggregate whose map side pre-aggregates counts them. Its output grows
with the number of stations and codes, never with trips.
Sections are then derived from that small table with one more aggregate
(domain zero-filling and top-1 selection) and one window (share totals).

Report keys (season, district, year) are part of every cell, so one pass
also serves a report per key.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridership.functions.calendar import weekday as weekday_of
from ridership.schema import (
    AGE_RANGE_CODES,
    MONTH_CODES,
    PAYING_USER_TYPES,
    USER_TYPE_CODES,
    WEEKDAY_CODES,
)
from ridership.session import materialize

DIMENSIONS: tuple[str, ...] = ("weekday", "user_type", "age_range", "month")
ENDPOINTS: tuple[str, ...] = ("start_station", "end_station")

TOP, COUNT, SHARE, MEAN, MONTHLY = "top", "count", "share", "mean", "monthly"


@dataclass(frozen=True)
class Section:
    """One section of a report.

    ``kind`` is one of: ``top`` (busiest ``endpoint`` station per code of
    ``dim``, domain codes only), ``count`` (trips per code, domain zero-filled
    plus other observed codes), ``share`` (percentage of trips over the domain
    codes only), ``mean`` (mean duration per observed code) and ``monthly``
    (trips per month 1-12, zero-filled).
    """

    name: str
    kind: str
    dim: str
    domain: tuple[int, ...] = ()
    endpoint: str | None = None
    min_stations: int = 1


def top_section(name: str, dim: str, endpoint: str, min_stations: int = 1) -> Section:
    domain = {"weekday": WEEKDAY_CODES, "user_type": USER_TYPE_CODES, "age_range": AGE_RANGE_CODES}[dim]
    return Section(name, TOP, dim, domain, endpoint, min_stations)


def report_sections(min_stations: int = 1) -> list[Section]:
    """The sections of the usage report, in report order."""
    return [
        top_section("top_origin_by_weekday", "weekday", "start_station", min_stations),
        top_section("top_destination_by_weekday", "weekday", "end_station", min_stations),
        top_section("top_origin_by_user_type", "user_type", "start_station", min_stations),
        top_section("top_destination_by_user_type", "user_type", "end_station", min_stations),
        top_section("top_origin_by_age", "age_range", "start_station", min_stations),
        top_section("top_destination_by_age", "age_range", "end_station", min_stations),
        Section("trips_by_age", COUNT, "age_range", AGE_RANGE_CODES),
        Section("trips_by_user_type", COUNT, "user_type", USER_TYPE_CODES),
        Section("trip_share_by_age", SHARE, "age_range", AGE_RANGE_CODES),
        Section("trip_share_by_user_type", SHARE, "user_type", PAYING_USER_TYPES),
        Section("mean_duration_by_age", MEAN, "age_range"),
        Section("mean_duration_by_user_type", MEAN, "user_type"),
        Section("trips_by_month", MONTHLY, "month", MONTH_CODES),
    ]


def _dimension_columns(trip_date: Column, assume_year: int | None) -> dict[str, Column]:
    return {
        "weekday": weekday_of(trip_date, assume_year),
        "user_type": F.col("user_type"),
        "age_range": F.col("age_range"),
        "month": F.month(trip_date),
    }


@dataclass
class SectionAggregate:
    """The aggregate behind a set of sections.

    ``table`` has the key columns, ``_set`` (a section name or a coverage
    check), ``code``, ``station``, ``trips`` and ``seconds``.
    """

    table: DataFrame
    keys: tuple[str, ...]
    sections: tuple[Section, ...]
    coverage_keys: tuple[tuple[str, ...], ...]

    def months_present(self, coverage_keys: tuple[str, ...] = ()) -> DataFrame:
        """Distinct months among all trips (in scope or not), per ``coverage_keys``."""
        rows = self.table.where(F.col("_set") == coverage_set_name(coverage_keys))
        return rows.groupBy(*coverage_keys).agg(
            F.count_if((F.col("trips") > 0) & F.col("code").isNotNull()).alias("months_present")
        )


def coverage_set_name(keys: tuple[str, ...]) -> str:
    return "coverage:" + ",".join(keys)


def aggregate_sections(
    trips: DataFrame,
    sections: Sequence[Section],
    keys: Sequence[str] = (),
    in_scope: Column | None = None,
    coverage_keys: Sequence[Sequence[str]] = (),
    assume_year: int | None = None,
    materialize_as: str | None = None,
) -> SectionAggregate:
    """Count trips and sum durations for every cell the sections need, in one pass.

    ``trips`` are valid trips in the trip shape plus the ``keys`` columns.
    Each trip emits one small cell per distinct grouping the sections use —
    ``(set, code, station)`` — but only when it is ``in_scope``; every trip
    also emits one month cell per entry of ``coverage_keys`` (a tuple of key
    columns, ``()`` for all trips), for the full-year check. The cells are
    then counted by one hash aggregate with map-side partial aggregation, so
    out-of-scope trips cost one cell each and the shuffled table is bounded
    by keys x codes x stations. With ``materialize_as`` that small table is
    written to the shared folder once, so the sections read it back instead
    of rescanning the trips.
    """
    keys = tuple(keys)
    coverage_keys = tuple(tuple(k) for k in coverage_keys)
    dims = _dimension_columns(F.col("trip_date"), assume_year)
    scope = F.coalesce(F.lit(True) if in_scope is None else in_scope, F.lit(False))

    groupings: dict[tuple[str, str | None], list[str]] = {}
    for sec in sections:
        groupings.setdefault((sec.dim, sec.endpoint if sec.kind == TOP else None), []).append(sec.name)
    used_dims = sorted({dim for dim, _ in groupings} | ({"month"} if coverage_keys else set()))
    used_ends = sorted({end for _, end in groupings if end})
    prepared = trips.select(
        *keys, "travel_time_s", *used_ends,
        *[dims[d].alias(f"_{d}") for d in used_dims],
        scope.alias("_in_scope"),
    )
    key_types = {k: trips.schema[k].dataType.simpleString() for k in keys}

    # The cells are written as one SQL expression: building them column by
    # column costs a round trip to the JVM per call.
    def cell(set_id: int, key_cols: Sequence[str], dim: str, endpoint: str | None) -> str:
        parts = [f"'_set_id', {set_id}"]
        for k in keys:
            value = f"`{k}`" if k in key_cols else f"CAST(NULL AS {key_types[k]})"
            parts.append(f"'{k}', {value}")
        parts.append(f"'code', CAST(`_{dim}` AS INT)")
        parts.append(f"'station', CAST({f'`{endpoint}`' if endpoint else 'NULL'} AS BIGINT)")
        return f"named_struct({', '.join(parts)})"

    set_names: list[list[str]] = []
    cells = []
    for (dim, endpoint), names in groupings.items():
        cells.append(f"IF(_in_scope, {cell(len(set_names), keys, dim, endpoint)}, NULL)")
        set_names.append(names)
    for ck in coverage_keys:
        cells.append(cell(len(set_names), ck, "month", None))
        set_names.append([coverage_set_name(ck)])

    expanded = prepared.select(
        "travel_time_s", F.expr(f"inline(array_compact(array({', '.join(cells)})))")
    )
    grouped = expanded.groupBy("_set_id", *keys, "code", "station").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("travel_time_s").alias("seconds")
    )
    names = " ".join(
        f"WHEN {set_id} THEN array({', '.join(_quote(m) for m in members)})"
        for set_id, members in enumerate(set_names)
    )
    table = grouped.select(
        *keys, F.explode(F.expr(f"CASE _set_id {names} END")).alias("_set"),
        "code", "station", "trips", "seconds",
    )
    if materialize_as:
        table = materialize(table, materialize_as)
    return SectionAggregate(table, keys, tuple(sections), coverage_keys)


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _domain_rows(key_frame: DataFrame | None, keys: tuple[str, ...], sections: Sequence[Section]) -> DataFrame | None:
    pairs = [(s.name, code) for s in sections if s.kind != MEAN for code in s.domain]
    if not pairs:
        return None
    cells = ", ".join(
        f"named_struct('section', {_quote(name)}, 'group_key', CAST({code} AS INT))" for name, code in pairs
    )
    return key_frame.select(*keys, F.expr(f"inline(array({cells}))"))


def section_rows(
    agg: SectionAggregate,
    key_frame: DataFrame | None = None,
) -> DataFrame:
    """Turn the aggregate into rows ``(*keys, section, group_key, station, trips, value)``.

    ``key_frame`` lists the report keys that get zero-filled domain rows; with
    no keys it may be left out. Unused columns are NULL.
    """
    keys = agg.keys
    sections = agg.sections
    spark = agg.table.sparkSession
    if key_frame is None:
        if keys:
            raise ValueError("key_frame is required when the report has keys")
        key_frame = spark.range(1)

    by_name = {s.name: s for s in sections}
    observed = agg.table.where(F.col("_set").isin(list(by_name)) & (F.col("trips") > 0))
    cells = observed.select(
        *keys,
        F.col("_set").alias("section"),
        F.col("code").alias("group_key"),
        F.col("station"),
        F.col("trips"),
        F.col("seconds"),
        F.lit(False).alias("in_domain"),
    )
    domain = _domain_rows(key_frame, keys, sections)
    if domain is not None:
        cells = cells.unionByName(domain.select(
            *keys, "section", "group_key",
            F.lit(None).cast("bigint").alias("station"),
            F.lit(0).cast("bigint").alias("trips"),
            F.lit(None).cast("bigint").alias("seconds"),
            F.lit(True).alias("in_domain"),
        ))

    def by_section(attr) -> Column:
        branches = " ".join(f"WHEN {_quote(sec.name)} THEN {_quote(str(attr(sec)))}" for sec in sections)
        return F.expr(f"CASE section {branches} END")

    grouped = cells.groupBy(*keys, "section", "group_key").agg(
        F.max("in_domain").alias("in_domain"),
        F.max(F.struct(F.col("trips"), (-F.col("station")).alias("neg_station"))).alias("best"),
        F.count("station").alias("n_stations"),
        F.sum("trips").alias("sum_trips"),
        F.sum("seconds").alias("sum_seconds"),
    )
    kind = by_section(lambda s: s.kind)
    min_stations = by_section(lambda s: s.min_stations).cast("int")
    keep = F.when(kind.isin(TOP, SHARE, MONTHLY), F.col("in_domain")).otherwise(F.lit(True))
    grouped = grouped.withColumn("_kind", kind).withColumn("_min", min_stations).where(keep)

    enough = (F.col("n_stations") >= F.col("_min")) & (F.col("best.trips") > 0)
    top_station = F.when(enough, -F.col("best.neg_station"))
    top_trips = F.when(enough, F.col("best.trips")).otherwise(F.lit(0))
    total = F.sum(F.when(F.col("_kind") == SHARE, F.col("sum_trips"))).over(
        Window.partitionBy(*keys, "section")
    )
    share = F.floor(F.col("sum_trips") * 1000.0 / total + 0.5) / 10.0
    mean_minutes = F.col("sum_seconds") / F.col("sum_trips") / 60.0

    k = F.col("_kind")
    return grouped.select(
        *keys,
        "section",
        "group_key",
        F.when(k == TOP, top_station).cast("bigint").alias("station"),
        F.when(k == TOP, top_trips)
        .when(k.isin(COUNT, SHARE, MONTHLY), F.col("sum_trips"))
        .cast("bigint").alias("trips"),
        F.when(k == SHARE, F.when(total > 0, share))
        .when(k == MEAN, mean_minutes)
        .cast("double").alias("value"),
    )
