"""Micro-batch tables, history streams, event-time windows and matched rides.

All rows here are made up for the test and written to fresh temporary folders.
"""

from __future__ import annotations

import datetime
import os
import tempfile
import time

import pytest

from ridership.schema import TRIP_LOG_SCHEMA
from ridership.streaming import history as streams
from ridership.streaming.batches import read_batches, start_summaries, write_batch
from ridership.streaming.stock import start_return_match


def _folder(prefix):
    return tempfile.mkdtemp(prefix=f"ridership-{prefix}-")


def test_replayed_batch_is_written_once(spark):
    table = _folder("batches")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    assert read_batches(spark, table, "part", rows.schema).count() == 0
    for stream, batch, written in (("x", 0, rows), ("x", 0, rows), ("x", 1, rows.limit(1)), ("y", 0, rows.limit(0)), ("y", 1, rows)):
        write_batch(written, table, "part", stream, batch)
    assert sorted(r["k"] for r in read_batches(spark, table, "part", rows.schema).collect()) == [1, 1, 1, 2, 2]


def _log_rows(loaded_day, trips):
    out = []
    for i, (oid, start, end, text, seconds) in enumerate(trips):
        out.append((oid, f"rider{i}", start, 1, end, 1, {"$date": text}, seconds, 4, 1, "", f"trips_{loaded_day}.json",
                    datetime.datetime(2019, 3, loaded_day, 12, 0)))
    return out


def _land(spark, folder, name, rows):
    spark.createDataFrame(rows, TRIP_LOG_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def test_counts_survive_a_restart(spark):
    landing = _folder("history-stream")
    table = _folder("hourly")
    checkpoint = _folder("hourly-checkpoint")
    first = _log_rows(5, [("a", 64, 1, "2019-03-04T07:00:00.000+0100", 600), ("b", 64, 2, "2019-03-04T07:00:00.000+0100", 300)])
    second = _log_rows(6, [("c", 64, 3, "2019-03-04T07:00:00.000+0100", 100), ("d", 70, 3, "2019-03-04T08:00:00.000+0100", 100)])
    _land(spark, landing, "part1", first)

    def run():
        stream = streams.history_stream(spark, os.path.join(landing, "*"))
        start_summaries(stream, {streams.HOURLY: streams.departures_by_hour}, table, checkpoint, available_now=True).awaitTermination()

    run()
    _land(spark, landing, "part2", second)
    run()
    run()
    got = {(r["station"], r["hour"]): r["departures"] for r in streams.read_departures_by_hour(spark, table).collect()}
    assert got == {(64, 7): 3, (70, 8): 1}


def test_late_rows_are_dropped_after_their_window_closed(spark):
    landing = _folder("windowed-stream")
    sink = _folder("windowed-sink")
    _land(spark, landing, "part1", _log_rows(5, [("a", 64, 1, "2019-03-01T07:10:00Z", 60), ("b", 64, 1, "2019-03-03T07:10:00Z", 60)]))
    time.sleep(1.2)
    _land(spark, landing, "part2", _log_rows(6, [("c", 64, 1, "2019-03-04T07:00:00Z", 60)]))
    time.sleep(1.2)
    # Arrives after the 1 March window was closed and written: dropped.
    _land(spark, landing, "part3", _log_rows(7, [("d", 64, 1, "2019-03-01T07:20:00Z", 60)]))
    stream = streams.history_stream(spark, os.path.join(landing, "*"), max_files_per_trigger=1)
    streams.start_windowed_departures(stream, sink, lateness="1 day", available_now=True).awaitTermination()
    got = {r["window_start"].replace(tzinfo=None): r["departures"] for r in spark.read.parquet(sink).collect()}
    assert got == {datetime.datetime(2019, 3, 1, 7, 0): 1}
    # The watermark stops at 4 March 07:00 minus a day, so the 3 and 4 March
    # windows are still open and not yet written.


def test_corrections_replace_earlier_versions(spark):
    landing, table = _folder("versions-stream"), _folder("versions")

    def run():
        stream = streams.history_stream(spark, os.path.join(landing, "*"))
        start_summaries(stream, {streams.VERSIONS: streams.latest_versions}, table, available_now=True).awaitTermination()

    _land(spark, landing, "part1", _log_rows(5, [("a", 64, 1, "2019-03-04T07:00:00Z", 600), ("b", 65, 2, "2019-03-04T07:00:00Z", 300)]))
    run()
    # A later load corrects trip "a".
    _land(spark, landing, "part2", _log_rows(6, [("a", 64, 1, "2019-03-04T07:00:00Z", 700)]))
    run()
    got = {r["trip_oid"]: r["travel_time"] for r in streams.read_latest_versions(spark, table).collect()}
    assert got == {"a": 700, "b": 300}


@pytest.mark.parametrize("ahead", ["departures", "returns"])
def test_returns_meet_their_departures_whichever_stream_runs_ahead(spark, ahead):
    at = lambda hour: datetime.datetime(2021, 3, 1) + datetime.timedelta(hours=hour)
    # Ride 2 comes back a day and an hour later, ride 3 never; ride 1 is reported twice.
    reports = {
        "departures": ([(1, 1, 10, at(0)), (1, 1, 10, at(0)), (2, 2, 10, at(1)), (3, 3, 11, at(2)), (4, 1, 12, at(24)), (5, 1, 12, at(120))],
                       "ride_id long, bike_id long, start_station long, started_at timestamp"),
        "returns": ([(1, 12, at(0)), (1, 12, at(0)), (4, 10, at(48)), (2, 13, at(26)), (5, 12, at(121))],
                    "ride_id long, end_station long, ended_at timestamp"),
    }
    folder, path = _folder("reports"), os.path.join(_folder("matched"), "rides")
    for name, (rows, schema) in reports.items():
        spark.createDataFrame(rows[:0], schema).write.parquet(os.path.join(folder, name))

    def run():
        streams_of = [spark.readStream.schema(schema).parquet(os.path.join(folder, name)) for name, (_, schema) in reports.items()]
        start_return_match(*streams_of, path, available_now=True).awaitTermination()

    def land(name, last):
        rows, schema = reports[name]
        spark.createDataFrame([r for r in rows if (r[0] == 5) == last], schema).write.mode("append").parquet(os.path.join(folder, name))

    for name in sorted(reports, key=lambda name: name != ahead):
        land(name, last=False)
        run()
    # Time passes once both docks have reported again.
    for name in reports:
        land(name, last=True)
    run()
    found = sorted((r.ride_id, r.end_station) for r in spark.read.parquet(path).collect())
    assert found == [(1, 12), (2, None), (3, None), (4, 10), (5, 12)]
