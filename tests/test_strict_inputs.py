"""Lines that only look like trips, empty landing folders, and several feeds into one table."""

from __future__ import annotations

import os
import tempfile

import pytest

from ridership.operators import network
from ridership.operators.districts import normalized_district
from ridership.operators.network import communities
from ridership.plans.report import usage_report
from ridership.session import materialize
from ridership.sources.feed import check_lines
from ridership.sources.hidden import hidden_files, lines_of_split, read_hidden_lines
from ridership.sources.lines import number_lines, read_trip_files
from ridership.streaming.ingest import ingest_trip_files

# Made-up feed lines.
GOOD = (
    '{"_id":{"$oid":"a1"},"ageRange":4,"user_day_code":"r","idunplug_station":"64","idplug_station":65,'
    '"travel_time":60,"user_type":1,"unplug_hourTime":{"$date":"2019-03-04T07:00:00.000+0100"}}'
)
BAD = {
    "two objects": GOOD + GOOD,
    "two objects with a comma": GOOD + "," + GOOD,
    "junk behind": GOOD + " junk }",
    "another key behind": GOOD + ',"z":{}',
    "single quotes": GOOD.replace('"', "'"),
    "date object as text": GOOD.replace('{"$date":"2019-03-04T07:00:00.000+0100"}', '"{\\"$date\\":\\"2019-03-04\\"}"'),
    "line break in a number": GOOD.replace('"64"', '"64\\n"'),
    "array": "[" + GOOD + "]",
    "a closed array and an object": GOOD + "],{}",
    "a closed array and another": GOOD + '],[{"a":1}',
    "a closed object behind": GOOD + '],"a":{}',
}


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="ridership-strict-")


def test_only_trips_are_accepted(spark):
    # A valid line may hold brackets of its own, in text too.
    track = GOOD.replace('"ageRange"', '"track":[{"a":[1]},{"b":"}],{"}],"ageRange"')
    assert check_lines(spark.createDataFrame([("f", 1, track)], "source_file string, line_no long, line string")).first().reason is None
    rows = [("f", i, line) for i, line in enumerate([GOOD, *BAD.values()])]
    checked = check_lines(spark.createDataFrame(rows, "source_file string, line_no long, line string"))
    reasons = {r.line_no: r.reason for r in checked.collect()}
    assert reasons.pop(0) is None
    assert [name for i, name in enumerate(BAD, 1) if reasons[i] is None] == []


@pytest.mark.parametrize("files", [(), ("a.json", "b.json")])
def test_report_on_a_month_without_lines(spark, folder, files):
    for name in files:
        open(os.path.join(folder, name), "w").close()
    rows = usage_report(spark, folder).collect()
    assert rows and not any(r["trips"] for r in rows)


def test_files_with_hidden_names_are_in_the_report(spark, folder):
    for name in ("_march.json", ".april.json", "may.json", "_notes.txt", "_.JSON"):
        with open(os.path.join(folder, name), "w") as out:
            out.write(GOOD + "\n")
    total = usage_report(spark, folder).where("section = 'trips_by_age'").agg({"trips": "sum"}).first()[0]
    assert total == 3
    assert sorted((r.source_file, r.line_no) for r in read_trip_files(spark, folder).collect()) == [
        (".april.json", 1), ("_march.json", 1), ("may.json", 1)]


@pytest.mark.parametrize("text", ["", "a", "a\n", "\n\nab\r\n\nc", "é\nlonger line\nend"])
def test_splits_of_a_hidden_file_hold_every_line_once(spark, folder, text):
    path = os.path.join(folder, "_a.json")
    with open(path, "w", newline="") as out:
        out.write(text)
    size, want = os.path.getsize(path), text.split("\n")[: -1 if text.endswith("\n") or not text else None]
    for step in range(1, size + 1):
        assert [x for a in range(0, size, step) for x in lines_of_split(path, a, min(size, a + step))] == want
    if size:
        numbered = number_lines(read_hidden_lines(spark, hidden_files(spark, folder, ".json"), split_bytes=3))
        assert [r.line for r in numbered.orderBy("line_no").collect()] == want


def test_two_folders_into_one_table(spark, folder):
    for name, station in (("x", 64), ("y", 70)):
        os.mkdir(os.path.join(folder, name))
        with open(os.path.join(folder, name, "f.json"), "w") as out:
            out.write(GOOD.replace('"64"', str(station)) + "\n")
    table = os.path.join(folder, "table")
    for name in ("x", "y", "x"):
        trips = ingest_trip_files(spark, os.path.join(folder, name), table, os.path.join(folder, f"checkpoint-{name}"))
    assert sorted(r.start_station for r in trips.collect()) == [64, 70]


def test_district_loses_any_white_space(spark):
    rows = spark.createDataFrame([("centro\t",), (" Centro \n",), (None,)], "name string")
    assert [r[0] for r in rows.select(normalized_district(rows.name)).collect()] == ["CENTRO", "CENTRO", None]


def test_communities_recover_planted_groups(spark):
    trips = [(a, b) for a in range(12) for b in range(12) for _ in range(10 if a // 4 == b // 4 else 1)]
    rows = communities(spark.createDataFrame(trips, "start_station long, end_station long")).collect()
    assert {r.station: r.community for r in rows} == {s: s // 4 * 4 for s in range(12)}
    assert {r.community_size for r in rows} == {4}


def test_a_round_of_merges_writes_one_table(spark, monkeypatch):
    written = []
    monkeypatch.setattr(network, "materialize", lambda frame, name: written.append(name) or materialize(frame, name))
    trips = spark.createDataFrame([(1, 2)] * 5 + [(3, 4)] * 5 + [(2, 3)], "start_station long, end_station long")
    assert {(r.station, r.community, r.community_size) for r in communities(trips).collect()} == {(1, 1, 2), (2, 1, 2), (3, 3, 2), (4, 3, 2)}
    # The links, the stations, a round that merges and one that finds nothing left to merge.
    assert len(written) == 4
