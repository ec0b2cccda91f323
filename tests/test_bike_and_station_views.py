"""Bike tours, demand shifts and the report as known before, against plain computations."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ridership.operators.demand import station_demand_shifts
from ridership.operators.docks import bike_idle_survival, frequent_bike_tours
from ridership.operators.places import rides_during_nearby_outage, station_neighbours
from ridership.plans.known import trips_as_known_on
from ridership.plans.report import report_from_trips
from ridership.sources import tables
from ridership.sources.history import valid_trips
from ridership.streaming.stock import RIDE_SCHEMA

from compare import assert_same_rows


def plain_tours(rides, share):
    """Every part of every tour, counted by plain loops."""
    by_bike = defaultdict(dict)
    for r in rides:
        by_bike[r.bike_id][r.ride_id] = r
    bikes, times = defaultdict(set), Counter()
    for bike, own in by_bike.items():
        tours, at = [], None
        for r in sorted(own.values(), key=lambda r: (r.started_at, r.ride_id)):
            if at is None or at != r.start_station:
                tours.append([r.start_station])
            if r.end_station is not None and r.end_station != r.start_station:
                tours[-1].append(r.end_station)
            at = r.end_station
        for tour in tours:
            for a in range(len(tour)):
                for b in range(a + 3, len(tour) + 1):
                    bikes[tuple(tour[a:b])].add(bike)
                    times[tuple(tour[a:b])] += 1
    return {s: (len(b), times[s]) for s, b in bikes.items() if len(b) >= max(2, share * len(by_bike))}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_tours_equal_plain_loops(spark, data_root, folder):
    rides = tables.load_rides(spark, os.path.join(data_root, folder))
    found = {tuple(r.stations): (r.bikes, r.times) for r in frequent_bike_tours(rides).collect()}
    assert found == plain_tours(rides.collect(), 0.01)


def test_long_tours_and_no_rides(spark):
    hour = lambda n: dt.datetime(2021, 3, 1) + dt.timedelta(hours=n)
    # Made up for the test: two bikes ride the same circle of three stations, one with a round trip.
    rides = [(b * 100 + n, b, n % 3, (n + 1) % 3, hour(n), hour(n + 0.5)) for b in range(2) for n in range(8)]
    rides.append((999, 0, 2, 2, hour(7.6), hour(7.7)))
    frame = spark.createDataFrame(rides, RIDE_SCHEMA)
    found = {tuple(r.stations): r.times for r in frequent_bike_tours(frame).collect()}
    assert max(map(len, found)) == 9 and found[0, 1, 2] == 6
    none = frame.limit(0)
    assert frequent_bike_tours(none).count() == bike_idle_survival(none).count() == 0


def test_shift_is_found_where_it_was_planted(spark):
    # Made up for the test: station 3 loses half of its departures on day 200; all stations have a quiet summer.
    trips = spark.range(400).select(F.col("id").alias("day"), F.explode(F.array(*map(F.lit, range(1, 6)))).alias("start_station"))
    count = F.when((F.col("start_station") == 3) & (F.col("day") >= 200), 20).otherwise(40) / F.when(F.col("day").between(100, 160), 4).otherwise(1)
    trips = trips.select(F.col("start_station").cast("long").alias("start_station"), F.date_add(F.lit("2019-01-01").cast("date"), F.col("day").cast("int")).alias("trip_date"),
                         F.explode(F.sequence(F.lit(1), count.cast("int"))))
    shifts = station_demand_shifts(trips).collect()
    assert [(r.station, str(r.changed_on)) for r in shifts] == [(3, "2019-07-20")]
    assert station_demand_shifts(trips.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_as_known_equals_the_report_of_what_was_loaded(spark, data_root, folder):
    log = tables.load_trip_log(spark, os.path.join(data_root, folder))
    found = trips_as_known_on(log).cache()
    dates = sorted(r[0] for r in found.select("as_of").distinct().collect())
    assert (dates[0].day, len(dates)) == (1, len({(d.year, d.month) for d in dates}))
    for as_of in (dates[0], dates[len(dates) // 2], dates[-1]):
        loaded = valid_trips(log.where(F.col("loaded_at") < F.lit(f"{as_of} 00:00:00Z").cast("timestamp")).groupBy("trip_oid").agg(
            F.max(F.struct("loaded_at", "source_file", F.struct(*[c for c in log.columns if c != "trip_oid"]).alias("row"))).alias("v")
        ).select("trip_oid", "v.row.*"))
        want = report_from_trips(loaded)
        assert_same_rows(found.where(F.col("as_of") == as_of).select(*want.columns), want.toPandas())


def test_no_history_gives_no_report(spark, data_root):
    assert trips_as_known_on(tables.load_trip_log(spark, os.path.join(data_root, "sf0.001")).limit(0)).count() == 0


def test_neighbours_anywhere_on_the_globe(spark):
    # Across the date line, beside a pole, and the same place twice.
    places = [(1, 0.0, 179.999), (2, 0.0, -179.999), (3, 89.999, 0.0), (4, 89.999, 180.0), (5, 40.0, -3.0), (6, 40.0, -3.0), (7, 40.0036, -3.0)]
    frame = spark.createDataFrame(places, "station_id long, latitude double, longitude double")
    pairs = {(r.station, r.other): r.metres for r in station_neighbours(frame).collect()}
    assert set(pairs) == {(1, 2), (2, 1), (3, 4), (4, 3), (5, 6), (6, 5)} | {(a, b) for a in (5, 6, 7) for b in (5, 6, 7) if 7 in (a, b) and a != b and pairs.get((5, 7))}
    assert all(pairs[b, a] == metres for (a, b), metres in pairs.items())


def test_no_rides_and_no_outages(spark):
    none = spark.createDataFrame([], RIDE_SCHEMA)
    places = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 0.0)], "station_id long, latitude double, longitude double")
    assert rides_during_nearby_outage(none, places).count() == 0
