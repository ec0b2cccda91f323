"""File-based jobs on a landing folder the test builds from the smallest history.

The feed files are written by the test from valid history trips, plus a file
of made-up broken lines and files that must be skipped.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ridership.plans.report import report_from_trips, usage_report
from ridership.sources import history, tables
from ridership.streaming.ingest import ingest_trip_files, read_quarantine

# Made up for the test: lines that are not trips.
BROKEN = ['{"ageRange": 4', "", "   ", '{"user_type": 1}', "[1, 2]"]


@pytest.fixture(scope="module")
def landing(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="ridership-files-")
    valid = history.valid_trips(tables.load_trip_log(spark, small_dir))
    lines = valid.select(
        F.to_json(F.struct(
            F.struct(F.col("trip_oid").alias("$oid")).alias("_id"),
            F.col("user_day_code"),
            F.col("start_station").alias("idunplug_station"),
            F.col("end_station").alias("idplug_station"),
            F.struct(F.concat(F.date_format("trip_date", "yyyy-MM-dd"), F.lit("T07:00:00.000+0100")).alias("$date")).alias("unplug_hourTime"),
            F.col("travel_time_s").alias("travel_time"),
            F.col("age_range").alias("ageRange"),
            F.col("user_type"),
        ), {"ignoreNullFields": "false"}).alias("value")
    )
    staging = os.path.join(folder, "staging")
    lines.coalesce(2).write.text(staging)
    files = sorted(n for n in os.listdir(staging) if n.startswith("part-"))
    for i, name in enumerate(files):
        with open(os.path.join(staging, name), encoding="utf-8") as src, \
                open(os.path.join(folder, f"trips_{i:03d}.json"), "w", encoding="utf-8", newline="") as dst:
            dst.write(src.read())
    with open(os.path.join(folder, "broken.json"), "w", encoding="utf-8", newline="") as handle:
        handle.write("\n".join(BROKEN) + "\n")
    with open(os.path.join(folder, "skipped.JSON"), "w", encoding="utf-8") as handle:
        handle.write(BROKEN[0] + "\n")
    return folder, valid


def test_ingest_is_exactly_once(spark, landing):
    folder, valid = landing
    table = tempfile.mkdtemp(prefix="ridership-ingest-")
    first = ingest_trip_files(spark, folder, table).count()
    again = ingest_trip_files(spark, folder, table)
    assert first == again.count() == valid.count()
    assert again.drop("source_file", "line_no", "year", "month").exceptAll(valid).count() == 0
    rejected = read_quarantine(spark, table).collect()
    assert sorted(r["line_no"] for r in rejected) == list(range(1, len(BROKEN) + 1))
    assert {r["source_file"] for r in rejected} == {"broken.json"}


def test_file_report_equals_report_on_the_same_trips(spark, landing):
    folder, valid = landing
    from_files = usage_report(spark, folder)
    expected = report_from_trips(valid)
    assert from_files.exceptAll(expected).count() == 0
    assert expected.exceptAll(from_files).count() == 0


def test_unknown_season_is_rejected_before_reading(spark):
    with pytest.raises(ValueError):
        usage_report(spark, "/nonexistent/folder", season="Monsoon")


def test_command_line_report(spark, landing, capsys):
    from ridership.__main__ import main

    folder, _ = landing
    output = os.path.join(tempfile.mkdtemp(prefix="ridership-cli-"), "report")
    assert main(["report", folder, "--stations", "64-91", "--season", "Verano", "--output", output]) == 0
    written = spark.read.parquet(output)
    assert set(written.columns) == {"section", "group_key", "station", "trips", "value"}
    assert "top_origin_by_weekday" in capsys.readouterr().out
