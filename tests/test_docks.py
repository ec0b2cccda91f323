"""Rides of the docks' log: moved bikes, empty stations and the stock kept by a stream."""

from __future__ import annotations

import datetime as dt

import pytest

from ridership.operators.docks import bike_relocations, station_empty_time
from ridership.session import run_folder
from ridership.streaming.stock import RIDE_SCHEMA, read_station_stock, ride_stream, start_station_stock


def _at(hour, day=1):
    return dt.datetime(2021, 3, day, hour)


# Made up for the test: bike 1 is carried from station 20 to 30; bike 2's last ride never ends.
RIDES = [
    (1, 1, 10, 20, _at(0), _at(1)),
    (1, 1, 10, 20, _at(0), _at(1)),
    (2, 1, 30, 10, _at(5), _at(6)),
    (3, 2, 10, 20, _at(2), _at(5)),
    (4, 2, 20, None, _at(8), None),
    (5, 1, 10, 10, _at(8, day=3), _at(9, day=3)),
]


@pytest.fixture
def rides(spark):
    return spark.createDataFrame(RIDES, RIDE_SCHEMA)


def test_a_move_needs_two_known_stations(rides):
    moves = [(r.ride_id, r.from_station, r.to_station, r.left_at, r.found_at) for r in bike_relocations(rides).collect()]
    assert moves == [(1, 20, 30, _at(1), _at(5))]


def test_empty_time_counts_from_first_to_last_departure(rides):
    found = {r.station: (r.bike_hours, r.empty_hours, r.empty_spells) for r in station_empty_time(rides).collect()}
    # The log spans 56 hours. At station 20 bike 2 arrives as bike 1's stay ends, which leaves no gap.
    assert found == {10: (2 + 50, 4, 1), 20: (7, 49, 2), 30: (0, 56, 1)}


def test_no_rides_give_no_rows(spark):
    empty = spark.createDataFrame([], RIDE_SCHEMA)
    assert bike_relocations(empty).count() == station_empty_time(empty).count() == 0


def test_stock_survives_a_restart_and_repeated_rows(spark):
    folder, table = run_folder(spark, "test-rides"), run_folder(spark, "test-stock")
    for part in (RIDES[:4], RIDES[3:]):
        spark.createDataFrame(part, RIDE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        start_station_stock(ride_stream(spark, folder), table, available_now=True).awaitTermination()
    assert {r.station: r.bikes for r in read_station_stock(spark, table).collect()} == {10: 1, 20: 0, 30: 0}
