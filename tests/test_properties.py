"""Properties of the report operators on the smallest data folder, and a JSON round trip."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ridership.functions.calendar import season
from ridership.operators import aggregates
from ridership.operators.scope import filter_district
from ridership.plans.report import report_from_trips
from ridership.schema import SEASONS
from ridership.sources import history, tables
from ridership.sources.feed import parse_trip_lines
from ridership.sources.lines import read_trip_files


@pytest.fixture(scope="module")
def valid(spark, small_dir):
    return history.valid_trips(tables.load_trip_log(spark, small_dir))


@pytest.fixture(scope="module")
def scoped(valid):
    return filter_district(valid)


def _as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_counts_sum_to_scoped_total(scoped):
    total = scoped.count()
    for by in ("age_range", "user_type", "month"):
        assert sum(_as_dict(aggregates.trip_counts(scoped, by), by, "trips").values()) == total
    assert sum(_as_dict(aggregates.trips_by_season(scoped), "season", "trips").values()) == total
    counts = aggregates.station_counts(scoped)
    for dim in ("weekday", "user_type", "age_range"):
        for end in ("origin", "destination"):
            part = counts.where((F.col("dimension") == dim) & (F.col("endpoint") == end))
            assert part.agg(F.sum("trips")).first()[0] == total


def test_seasons_partition_the_trips(valid):
    named = valid.select(season(F.col("trip_date")).alias("s"))
    assert named.where(F.col("s").isNull()).count() == 0
    assert {r["s"] for r in named.distinct().collect()} <= set(SEASONS)


def test_repartitioning_changes_nothing(scoped):
    base = report_from_trips(scoped, stations=None)
    shuffled = report_from_trips(scoped.repartition(13, "trip_oid"), stations=None)
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0


def test_doubling_doubles_counts_and_keeps_means(scoped):
    doubled = scoped.unionByName(scoped)
    once = _as_dict(aggregates.trip_counts(scoped, "user_type"), "user_type", "trips")
    twice = _as_dict(aggregates.trip_counts(doubled, "user_type"), "user_type", "trips")
    assert twice == {k: 2 * v for k, v in once.items()}
    means = _as_dict(aggregates.mean_duration(scoped, "age_range"), "age_range", "mean_seconds")
    means2 = _as_dict(aggregates.mean_duration(doubled, "age_range"), "age_range", "mean_seconds")
    assert means2 == pytest.approx(means)
    shares = _as_dict(aggregates.trip_share(scoped, "age_range"), "age_range", "share_pct")
    assert _as_dict(aggregates.trip_share(doubled, "age_range"), "age_range", "share_pct") == shares


def test_trips_survive_a_json_round_trip(spark, valid):
    folder = tempfile.mkdtemp(prefix="ridership-roundtrip-")
    feed = valid.select(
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
    feed.coalesce(3).write.text(os.path.join(folder, "landing"))
    landing = os.path.join(folder, "landing")
    for name in os.listdir(landing):
        if name.endswith(".txt"):
            os.rename(os.path.join(landing, name), os.path.join(landing, name[: -len(".txt")] + ".json"))
    parsed = parse_trip_lines(read_trip_files(spark, landing)).drop("source_file", "line_no")
    assert parsed.exceptAll(valid).count() == 0
    assert valid.exceptAll(parsed).count() == 0
