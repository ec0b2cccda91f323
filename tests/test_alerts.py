"""Alerts for empty stations, against a plain replay of the same rides."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from ridership.session import run_folder
from ridership.streaming.alerts import BIKE_GROUPS, start_empty_station_alerts
from ridership.streaming.stock import RIDE_SCHEMA, ride_stream

START = dt.datetime(2021, 3, 27, 22)  # the clocks change in the night that follows
WAIT = dt.timedelta(minutes=30)


@pytest.fixture(autouse=True)
def few_partitions(spark):
    """Every partition of a stateful step starts Python workers of its own."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def _plain_alerts(rides):
    """Every station's level, moment by moment."""
    by_bike, change = defaultdict(list), defaultdict(lambda: defaultdict(int))
    for ride in sorted(set(rides), key=lambda r: (r[4], r[0])):
        by_bike[ride[1]].append(ride)
    for own in by_bike.values():
        for ride, following in zip(own, own[1:] + [None]):
            if ride[3] is None or ride[5] is None or (following and following[4] <= ride[5]):
                continue
            change[ride[3]][ride[5]] += 1
            if following:
                change[ride[3]][following[4]] -= 1
    last, found = max(r[4] for r in rides), set()
    for station, changes in change.items():
        level, times = 0, sorted(changes)
        for i, at in enumerate(times):
            before, level = level, level + changes[at]
            later = [t for t in times[i + 1:] if changes[t]]
            if before > 0 and level == 0 and at + WAIT <= last and not (later and later[0] < at + WAIT):
                found.add((station, at, at + WAIT))
    return found


def _made_up_rides(seed, n=400):
    """Random rides in steps of five minutes, so that many moments coincide; some are repeated or never end."""
    draw, rides = random.Random(seed), []
    for ride_id in range(n):
        started = START + dt.timedelta(minutes=5 * draw.randrange(200))
        ended = started + dt.timedelta(minutes=5 * draw.randrange(1, 9))
        back = draw.random() > 0.03
        rides.append((ride_id, draw.randrange(12), 1, draw.randrange(1, 9) if back else None, started, ended if back else None))
    return sorted(rides + draw.sample(rides, 10), key=lambda r: r[4])


def _streamed_alerts(spark, waves):
    folder, path = run_folder(spark, "test-alert-rides"), run_folder(spark, "test-alerts")
    for wave in waves:
        spark.createDataFrame(wave, RIDE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        start_empty_station_alerts(ride_stream(spark, folder), path, available_now=True).awaitTermination()
    rows = [tuple(r) for r in spark.read.parquet(path).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_alerts_over_restarts_equal_a_plain_replay(spark):
    rides = _made_up_rides(7)
    expected = _plain_alerts(rides)
    assert len(expected) > 20
    # The cuts fall between rides that leave at the same moment.
    assert _streamed_alerts(spark, [rides[:150], rides[150:151], rides[151:]]) == expected


def test_an_alert_needs_no_further_ride_at_its_station(spark):
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    first = [(1, 1, 5, 10, at(0), at(10)), (2, 1, 10, 20, at(20), at(25))]
    # Station 10 is empty from minute 20; a bike that leaves elsewhere at minute 50 shows that the time is up.
    assert _streamed_alerts(spark, [first, [(3, 2, 7, 10, at(49), at(50))], [(4, 3, 7, 8, at(50), at(70))]]) == {(10, at(20), at(50))}


def test_many_bikes_share_their_state(spark):
    # Made-up rides of 1,500 bikes, two each.
    rides = [
        (n, n % 1_500, 1, n % 7 + 1, START + dt.timedelta(seconds=5 * n), START + dt.timedelta(seconds=5 * n + 60))
        for n in range(3_000)
    ]
    folder, path = run_folder(spark, "test-many-bikes"), run_folder(spark, "test-many-bikes-alerts")
    spark.createDataFrame(rides, RIDE_SCHEMA).coalesce(1).write.parquet(folder)
    stream = start_empty_station_alerts(ride_stream(spark, folder), path, available_now=True)
    stream.awaitTermination()
    kept = [step.numRowsTotal for progress in stream.recentProgress for step in progress.stateOperators]
    assert kept and max(kept) <= BIKE_GROUPS
    assert {tuple(r) for r in spark.read.parquet(path).collect()} == _plain_alerts(rides)
