"""Exported trip files are read back as exactly the trips they were written from."""

from __future__ import annotations

import os

import pytest

from ridership.jobs.quality import merge_trip_feed
from ridership.schema import TRIP_COLUMNS
from ridership.session import local_path, run_folder
from ridership.sources.export import export_trip_files
from ridership.sources.feed import parse_trip_lines
from ridership.sources.lines import read_trip_files


def _read_back(spark, folder):
    parsed = parse_trip_lines(read_trip_files(spark, folder), strict=True)
    return sorted(map(repr, parsed.select(*TRIP_COLUMNS).collect()))


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_files_give_the_same_trips(spark, data_root, data):
    trips = merge_trip_feed(spark, os.path.join(data_root, data)).select(*TRIP_COLUMNS)
    folder = run_folder(spark, "test-export")
    written = export_trip_files(trips, folder)
    whole = trips.dropna(subset=[c for c in TRIP_COLUMNS if c not in ("trip_oid", "user_day_code")])
    assert _read_back(spark, folder) == sorted(map(repr, whole.collect()))
    assert written.count() == whole.count()
    names = {r.source_file for r in written.select("source_file").distinct().collect()}
    assert {n for n in os.listdir(local_path(folder)) if not n.startswith(".")} == names

    # Written again with fewer months: nothing is repeated and nothing old is left.
    kept = whole.where("trip_date >= '2020-01-01'")
    export_trip_files(kept, folder)
    assert _read_back(spark, folder) == sorted(map(repr, kept.collect()))


def test_text_keeps_its_characters(spark):
    # Made up for the test.
    rows = [('a"\\\n é😀', " x\t", 64, 1, None, 5, 1, 1), ("b", None, 64, 1, None, -5, 0, 0)]
    trips = spark.createDataFrame(rows, "trip_oid string, user_day_code string, start_station long, end_station long, "
                                        "trip_date date, travel_time_s long, age_range int, user_type int")
    folder = run_folder(spark, "test-export")
    assert export_trip_files(trips, folder).count() == 0
    trips = trips.selectExpr(*[c if c != "trip_date" else "DATE'2019-03-31' AS trip_date" for c in trips.columns])
    export_trip_files(trips, folder)
    assert os.listdir(local_path(folder)).count("trips_201903.json") == 1
    assert _read_back(spark, folder) == sorted(map(repr, trips.collect()))


def test_text_is_written_once(spark):
    """Only the monthly files hold the trips as text; no other copy of them is stored on the way."""
    trips = spark.range(200).selectExpr(
        "string(id) AS trip_oid", "'c' AS user_day_code", "1L AS start_station", "2L AS end_station",
        "DATE'2019-01-31' + INT(id) AS trip_date", "60L AS travel_time_s", "1 AS age_range", "1 AS user_type")
    folder = run_folder(spark, "test-export")
    jobs = os.path.dirname(local_path(folder))
    os.makedirs(jobs, exist_ok=True)
    before = set(os.listdir(jobs))
    lines = export_trip_files(trips, folder)
    made = {name.rpartition("-")[0] for name in set(os.listdir(jobs)) - before}
    assert made == {"test-export", "trip-files"}
    assert sorted(int(r.trip_oid) for r in lines.collect()) == list(range(200))
