"""Feed lines: file selection, line numbering and the validity rules.

The validity rules are checked against an independent line-by-line Python
implementation over the odd-rows data, and against hand-made irregular lines.
"""

from __future__ import annotations

import datetime
import json
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from ridership.sources.feed import check_lines, parse_trip_lines, quarantine_trip_lines
from ridership.sources.lines import read_trip_files, select_trip_files
from ridership.sources.tables import load_trip_lines

REQUIRED = ("ageRange", "user_day_code", "idunplug_station", "idplug_station", "travel_time", "user_type", "unplug_hourTime")
INTEGERS = ("ageRange", "idunplug_station", "idplug_station", "travel_time", "user_type")


def _integer(value):
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, int):
        return value
    if isinstance(value, str) and re.fullmatch(r"-?[0-9]+", value):
        return int(value)
    return None


def brute_force_parse(line: str):
    """The validity rule, written directly in Python: the trip tuple or None."""
    text = line[1:] if line.startswith("﻿") else line
    text = text.strip(" \t\n\r\x0b\x0c")
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict) or any(k not in obj for k in REQUIRED):
        return None
    ints = {k: _integer(obj[k]) for k in INTEGERS}
    if any(v is None for v in ints.values()):
        return None
    if not (-(2**31) <= ints["ageRange"] < 2**31 and -(2**31) <= ints["user_type"] < 2**31):
        return None
    when = obj["unplug_hourTime"]
    if not isinstance(when, dict) or not isinstance(when.get("$date"), str):
        return None
    head = when["$date"][:10]
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", head):
        return None
    try:
        day = datetime.date.fromisoformat(head)
    except ValueError:
        return None
    code = obj["user_day_code"]
    oid = obj.get("_id", {}).get("$oid") if isinstance(obj.get("_id"), dict) else None
    return (oid, code, ints["idunplug_station"], ints["idplug_station"], day, ints["travel_time"],
            ints["ageRange"], ints["user_type"])


def test_parse_matches_brute_force_on_odd_lines(spark, odd_dir):
    lines = select_trip_files(load_trip_lines(spark, odd_dir))
    rows = lines.collect()
    expected = {}
    for r in rows:
        parsed = brute_force_parse(r["line"])
        if parsed is not None:
            expected[(r["source_file"], r["line_no"])] = parsed
    got = {
        (r["source_file"], r["line_no"]): (
            r["trip_oid"], r["user_day_code"], r["start_station"], r["end_station"], r["trip_date"],
            r["travel_time_s"], r["age_range"], r["user_type"],
        )
        for r in parse_trip_lines(lines).collect()
    }
    assert got == expected
    rejected = {(r["source_file"], r["line_no"]) for r in quarantine_trip_lines(lines).collect()}
    assert rejected == {(r["source_file"], r["line_no"]) for r in rows} - set(expected)


# Made-up lines for the test: the base record and single-field variations of it.
BASE = {
    "user_day_code": "u01", "idunplug_station": 64, "idplug_station": 10,
    "unplug_hourTime": {"$date": "2019-03-04T00:00:00.000+0100"}, "travel_time": 600,
    "ageRange": 4, "user_type": 1, "_id": {"$oid": "abc"},
}


def _variant(**changes):
    record = dict(BASE)
    for key, value in changes.items():
        if value is _DROP:
            record.pop(key)
        else:
            record[key] = value
    return json.dumps(record)


_DROP = object()

CASES = [
    (_variant(idunplug_station="64"), True),
    (_variant(extra={"nested": {"k": [1, 2]}}), True),
    (_variant(travel_time=-5), True),
    (_variant(unplug_hourTime={"$date": "2020-02-29T10:00:00Z"}), True),
    (_variant(user_day_code=None), True),
    ("﻿" + _variant(), True),
    (_variant() + "\r", True),
    ("  " + _variant() + "  ", True),
    (_variant(user_type=_DROP), False),
    (_variant()[:40], False),
    ("", False),
    ("   ", False),
    (_variant(unplug_hourTime="2019-03-04T00:00:00.000+0100"), False),
    (_variant(travel_time=None), False),
    (_variant(idunplug_station="x"), False),
    (_variant(travel_time=600.5), False),
    (_variant(user_day_code=_DROP), False),
    (_variant(unplug_hourTime={"$date": "2019-02-29T10:00:00Z"}), False),
    (_variant(unplug_hourTime={"date": "2019-03-04"}), False),
    (_variant(ageRange=None), False),
    ("[1, 2]", False),
]


def test_irregular_lines(spark):
    lines = spark.createDataFrame(
        [("f.json", i + 1, line) for i, (line, _) in enumerate(CASES)], "source_file string, line_no bigint, line string"
    )
    checked = {r["line_no"]: r for r in check_lines(lines).collect()}
    for i, (line, valid) in enumerate(CASES):
        row = checked[i + 1]
        assert (row["reason"] is None) == valid, (line, row["reason"])
        assert (brute_force_parse(line) is not None) == valid, line
    quoted = checked[1]
    assert quoted["start_station"] == 64 and quoted["trip_date"] == datetime.date(2019, 3, 4)
    assert checked[4]["trip_date"] == datetime.date(2020, 2, 29)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as handle:
        handle.write(text)


def test_file_selection_and_numbering(spark):
    folder = tempfile.mkdtemp(prefix="ridership-landing-")
    body = "".join(f'{{"n": {i}}}\n' for i in range(1, 6)) + "\n" + '{"n": 7}\n'
    _write(os.path.join(folder, "a.json"), body)
    _write(os.path.join(folder, "a (copy).json"), body)
    _write(os.path.join(folder, "n.txt"), body)
    _write(os.path.join(folder, "B.JSON"), body)
    _write(os.path.join(folder, "sub", "c.json"), body)
    rows = read_trip_files(spark, folder).collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r["source_file"], []).append((r["line_no"], r["line"]))
    assert set(by_file) == {"a.json", "a (copy).json"}
    expected = [(i + 1, text) for i, text in enumerate(body.split("\n")[:-1])]
    for name in by_file:
        assert sorted(by_file[name]) == expected


def test_line_numbers_span_file_splits(spark):
    folder = tempfile.mkdtemp(prefix="ridership-split-")
    lines = [f'{{"n": {i}, "pad": "{"x" * (i % 50)}"}}' for i in range(1, 20001)]
    _write(os.path.join(folder, "big.json"), "\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_trip_files(spark, folder)
        assert got.rdd.getNumPartitions() >= 1
        rows = sorted((r["line_no"], r["line"]) for r in got.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert rows == [(i + 1, text) for i, text in enumerate(lines)]


def test_empty_folder_gives_no_rows(spark):
    folder = tempfile.mkdtemp(prefix="ridership-empty-")
    assert read_trip_files(spark, folder).count() == 0


def test_table_selection_rule(spark):
    lines = spark.createDataFrame(
        [("a.json", 1, "x"), ("b.JSON", 1, "x"), ("archive/c.json", 1, "x"), ("r.txt", 1, "x"), ("d (copy).json", 2, "")],
        "source_file string, line_no bigint, line string",
    )
    assert sorted(r["source_file"] for r in select_trip_files(lines).collect()) == ["a.json", "d (copy).json"]


@pytest.mark.parametrize("season", ["Spring", "primavera", ""])
def test_unknown_season_rejected(spark, season):
    from ridership.operators.scope import scope_trips

    with pytest.raises(ValueError):
        scope_trips(spark.range(1), season=season)


def test_strict_parse_raises_on_bad_lines(spark):
    from ridership.sources.feed import InvalidLinesError

    good = spark.createDataFrame([("f.json", 1, _variant())], "source_file string, line_no bigint, line string")
    assert parse_trip_lines(good, strict=True).count() == 1
    # Made up for the test: a truncated feed line.
    bad = spark.createDataFrame([("f.json", 1, _variant()), ("f.json", 2, _variant()[:30])],
                                "source_file string, line_no bigint, line string")
    with pytest.raises(InvalidLinesError, match="f.json:2"):
        parse_trip_lines(bad, strict=True)


def test_station_list_argument():
    from ridership.__main__ import station_list

    assert station_list("64-66,70") == [64, 65, 66, 70]
    assert station_list("all") is None


def test_feed_quality_by_file_adds_up(spark, odd_dir):
    from collections import Counter

    from ridership.sources.feed import feed_quality_by_file

    lines = select_trip_files(load_trip_lines(spark, odd_dir))
    quality = {r["source_file"]: r for r in feed_quality_by_file(lines).collect()}
    valid = Counter(r["source_file"] for r in parse_trip_lines(lines).select("source_file").collect())
    rejected = Counter(r["source_file"] for r in quarantine_trip_lines(lines).select("source_file").collect())
    total = Counter(r["source_file"] for r in lines.select("source_file").collect())
    assert set(quality) == set(total)
    for name, row in quality.items():
        assert row["lines"] == total[name]
        assert row["valid_lines"] == valid.get(name, 0)
        assert row["rejected_lines"] == rejected.get(name, 0)
        causes = row["blank"] + row["not_json"] + row["missing_field"] + row["not_integer"] + row["bad_date"]
        assert causes == row["rejected_lines"]
