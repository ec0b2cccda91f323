"""Golden results of the report's operators on twelve hand-written trips.

The trips are made up for the test. They hold ties, empty groups, trips just
outside the default district and dates on season bounds.
"""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from ridership.operators import aggregates
from ridership.operators.scope import filter_district, scope_trips, slice_trips
from ridership.plans.legacy import legacy_top_stations
from ridership.plans.report import report_by_season, report_by_year, report_from_trips
from ridership.schema import TRIP_SCHEMA

GOLDEN = """\
u01,64,10,2019-03-04,600,4,1
u02,64,20,2019-03-04,300,4,1
u03,91,20,2019-03-04,900,5,1
u04,63,64,2019-03-05,120,3,2
u05,92,91,2019-03-05,240,3,2
u06,70,30,2019-03-19,1200,0,0
u07,71,30,2019-03-20,60,0,3
u08,80,80,2019-06-20,180,5,3
u09,80,10,2019-06-21,420,6,2
u10,75,40,2019-09-21,480,4,1
u11,85,20,2019-09-22,360,2,2
u12,74,41,2019-12-21,720,4,1
"""


@pytest.fixture(scope="module")
def trips(spark):
    rows = []
    for line in GOLDEN.splitlines():
        code, start, end, day, secs, age, kind = line.split(",")
        rows.append((code, code, int(start), int(end), datetime.date.fromisoformat(day), int(secs), int(age), int(kind)))
    return spark.createDataFrame(rows, TRIP_SCHEMA)


@pytest.fixture(scope="module")
def scoped(trips):
    return filter_district(trips)


def _top(df, by):
    return {r[by]: (r["station"], r["trips"]) for r in df.collect()}


def test_district_drops_trips_from_outside(scoped):
    assert scoped.count() == 10


def test_top_stations(scoped):
    assert _top(aggregates.top_station(scoped, "weekday", "origin"), "weekday") == {
        0: (64, 2), 1: (70, 1), 2: (71, 1), 3: (80, 1), 4: (80, 1), 5: (74, 1), 6: (85, 1)}
    assert _top(aggregates.top_station(scoped, "weekday", "destination"), "weekday") == {
        0: (20, 2), 1: (30, 1), 2: (30, 1), 3: (80, 1), 4: (10, 1), 5: (40, 1), 6: (20, 1)}
    assert _top(aggregates.top_station(scoped, "user_type", "origin"), "user_type") == {
        0: (70, 1), 1: (64, 2), 2: (80, 1), 3: (71, 1)}
    assert _top(aggregates.top_station(scoped, "user_type", "destination"), "user_type") == {
        0: (30, 1), 1: (20, 2), 2: (10, 1), 3: (30, 1)}
    assert _top(aggregates.top_station(scoped, "age_range", "origin"), "age_range") == {
        0: (70, 1), 1: (None, 0), 2: (85, 1), 3: (None, 0), 4: (64, 2), 5: (80, 1), 6: (80, 1)}
    assert _top(aggregates.top_station(scoped, "age_range", "destination"), "age_range") == {
        0: (30, 2), 1: (None, 0), 2: (20, 1), 3: (None, 0), 4: (10, 1), 5: (20, 1), 6: (10, 1)}


def test_min_stations_guard(scoped):
    top = _top(aggregates.top_station(scoped, "age_range", "destination", min_stations=2), "age_range")
    assert top[0] == (None, 0)
    assert top[4] == (10, 1)


def test_counts_shares_and_means(scoped):
    counts = {r["age_range"]: r["trips"] for r in aggregates.trip_counts(scoped, "age_range").collect()}
    assert [counts[c] for c in range(7)] == [2, 0, 1, 0, 4, 2, 1]
    kinds = {r["user_type"]: r["trips"] for r in aggregates.trip_counts(scoped, "user_type").collect()}
    assert [kinds[c] for c in range(4)] == [1, 5, 2, 2]
    months = {r["month"]: r["trips"] for r in aggregates.trip_counts(scoped, "month").collect()}
    assert [months[m] for m in range(1, 13)] == [0, 0, 5, 0, 0, 2, 0, 0, 2, 0, 0, 1]
    shares = {r["age_range"]: r["share_pct"] for r in aggregates.trip_share(scoped, "age_range").collect()}
    assert [shares[c] for c in range(7)] == [20.0, 0.0, 10.0, 0.0, 40.0, 20.0, 10.0]
    paying = {r["user_type"]: r["share_pct"] for r in aggregates.trip_share(scoped, "user_type").collect()}
    assert paying == {1: 55.6, 2: 22.2, 3: 22.2}
    ages = {r["age_range"]: r["mean_minutes"] for r in aggregates.mean_duration(scoped, "age_range").collect()}
    assert ages == pytest.approx({0: 10.5, 2: 6.0, 4: 8.75, 5: 9.0, 6: 7.0})
    types = {r["user_type"]: r["mean_minutes"] for r in aggregates.mean_duration(scoped, "user_type").collect()}
    assert types == pytest.approx({0: 20.0, 1: 10.0, 2: 6.5, 3: 2.0})
    seasons = {r["season"]: r["trips"] for r in aggregates.trips_by_season(scoped).collect()}
    assert seasons == {"Primavera": 2, "Verano": 2, "Otoño": 1, "Invierno": 5}


def test_year_coverage(trips):
    row = aggregates.year_coverage(trips).first()
    assert (row["months_present"], row["is_full_year"]) == (4, False)


def test_report_equals_its_parts(trips, scoped):
    report = report_from_trips(trips)
    rows = {(r["section"], r["group_key"]): r for r in report.collect()}
    assert "trips_by_month" not in {s for s, _ in rows}
    top = _top(aggregates.top_station(scoped, "weekday", "origin"), "weekday")
    for day, (station, n) in top.items():
        assert (rows[("top_origin_by_weekday", day)]["station"], rows[("top_origin_by_weekday", day)]["trips"]) == (station, n)
    assert rows[("trip_share_by_user_type", 1)]["value"] == 55.6
    assert rows[("mean_duration_by_age", 4)]["value"] == pytest.approx(8.75)
    assert rows[("trips_by_user_type", 3)]["trips"] == 2
    assert ("mean_duration_by_age", 1) not in rows


def test_season_scope_leaves_weekdays_empty(trips):
    summer = scope_trips(trips, season="Verano")
    top = _top(aggregates.top_station(summer, "weekday", "origin"), "weekday")
    assert sum(1 for station, n in top.values() if station is None and n == 0) == 5


def test_report_by_season_matches_scoped_report(trips):
    by_season = report_by_season(trips)
    for season in ("Verano", "Invierno"):
        alone = {(r["section"], r["group_key"]): tuple(r) for r in report_from_trips(trips, season=season).collect()}
        keyed = {(r["section"], r["group_key"]): tuple(r)[1:] for r in by_season.where(F.col("season") == season).collect()}
        assert keyed == alone


def test_report_by_year_keys(trips):
    years = {r["year"] for r in report_by_year(trips).collect()}
    assert years == {2019}


def test_slices(scoped):
    saturday = slice_trips(scoped, "weekday", 5, "destination").collect()
    assert sorted((r["station"], r["other_station"]) for r in saturday) == [(40, 75), (41, 74)]
    age4 = slice_trips(scoped, "age_range", 4, "origin").collect()
    assert len(age4) == 4


def test_legacy_lines(scoped):
    legacy = {(r["section"], r["group_key"]): (r["station"], r["trips"]) for r in legacy_top_stations(scoped).collect()}
    # Printed "departures" per weekday count destinations, on 2017's calendar.
    assert legacy[("departures_by_weekday", 5)] == (20, 2)
    # Both user-type lines count origins.
    assert legacy[("arrivals_by_user_type", 1)] == legacy[("departures_by_user_type", 1)] == (64, 2)
    # One distinct station reads as no bikes.
    assert legacy[("arrivals_by_age", 0)] == (None, 0)
