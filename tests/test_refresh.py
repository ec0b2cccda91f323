"""The monthly run and the printed report on lines made up for the test."""

from __future__ import annotations

import json

from ridership.plans.refresh import monthly_refresh
from ridership.plans.report import report_from_lines, with_group_labels
from ridership.schema import TRIP_LOG_SCHEMA
from ridership.session import run_folder
from ridership.sources.tables import load_trip_log


def _line(oid, minutes, day="2019-03-04"):
    return json.dumps({
        "_id": {"$oid": oid}, "user_day_code": "a", "idunplug_station": 64, "idplug_station": 70, "ageRange": 4,
        "user_type": 1, "travel_time": 60 * minutes, "unplug_hourTime": {"$date": f"{day}T07:00:00.000+0100"},
    })


def _lines(spark, *texts, file="trips.json"):
    rows = [(file, n, text) for n, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "source_file string, line_no long, line string")


def test_a_trip_delivered_again_counts_once(spark):
    lines = _lines(spark, _line("a", 10), _line("a", 20), _line("b", 40), "no trip")
    log = spark.createDataFrame([], TRIP_LOG_SCHEMA)
    quarantine = run_folder(spark, "test-quarantine")
    report = monthly_refresh(log, lines, quarantine=quarantine)
    found = {(r.section, r.group_key): r for r in report.collect()}
    assert found["trips_by_age", 4].trips == 2
    assert found["mean_duration_by_age", 4].value == 30
    assert [(r.line_no, r.line) for r in spark.read.parquet(quarantine).collect()] == [(4, "no trip")]


def test_a_later_run_starts_from_the_earlier_result(spark, small_dir):
    log = load_trip_log(spark, small_dir)
    known = log.select("trip_oid").where("trip_oid IS NOT NULL").first()[0]
    march = _lines(spark, _line("a", 10), _line("b", 20), file="trips_201903.json")
    april = _lines(spark, _line("b", 30), _line(known, 40), _line("c", 50), _line("c", 60), file="trips_201904.json")
    first, second, whole = (run_folder(spark, "test-current") for _ in range(3))
    monthly_refresh(log, march, current=first)
    report = monthly_refresh(log.limit(0), april, current=second, earlier=spark.read.parquet(first))
    expected = monthly_refresh(log, march.union(april), current=whole)
    rows = lambda table: sorted(map(repr, table.collect()))
    assert rows(spark.read.parquet(second)) == rows(spark.read.parquet(whole))
    assert rows(report) == rows(expected)


def test_printed_report_spells_codes_out(spark):
    printed = with_group_labels(report_from_lines(_lines(spark, _line("a", 10)))).collect()
    labels = {(r.section, r.group_key): r.group_label for r in printed}
    assert labels["top_origin_by_weekday", 2] == "Miércoles"
    assert labels["trips_by_user_type", 1] == "annual pass"
    assert labels["top_origin_by_age", 6] == "66+"
