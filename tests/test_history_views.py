"""Queries without reference SQL, checked against brute force on the odd-rows data.

Covers trip versions (where ties may resolve either way), sketches within
their stated error, the stratified sample, the flow rank against a dense
solver and the station communities.
"""

from __future__ import annotations

import datetime
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridership.jobs import city, network, quality, report
from ridership.sources import history, tables


@pytest.fixture(scope="module")
def log_rows(spark, odd_dir):
    return tables.load_trip_log(spark, odd_dir).collect()


def _fields(row):
    d = row.asDict(recursive=True)
    return tuple(sorted((k, str(v)) for k, v in d.items()))


def test_latest_trip_versions(spark, odd_dir, log_rows):
    groups = defaultdict(list)
    for r in log_rows:
        groups[r["trip_oid"]].append(r)
    got = {r["trip_oid"]: r for r in quality.latest_trip_versions(spark, odd_dir).collect()}
    assert set(got) == set(groups)
    for oid, rows in groups.items():
        best = max((r["loaded_at"], r["source_file"]) for r in rows)
        allowed = {_fields(r) for r in rows if (r["loaded_at"], r["source_file"]) == best}
        assert _fields(got[oid]) in allowed


def test_merge_prefers_feed_then_latest(spark, odd_dir, log_rows):
    feed = {}
    for r in report.parse_trip_lines(spark, odd_dir).collect():
        if r["trip_oid"] is None:
            continue
        key = (r["source_file"], r["line_no"])
        if r["trip_oid"] not in feed or key > feed[r["trip_oid"]][0]:
            feed[r["trip_oid"]] = (key, r)
    merged = {r["trip_oid"]: r for r in quality.merge_trip_feed(spark, odd_dir).collect()}
    assert set(merged) == {r["trip_oid"] for r in log_rows} | set(feed)
    for oid, (_, row) in feed.items():
        assert merged[oid]["origin_table"] == "feed"
        assert merged[oid]["travel_time_s"] == row["travel_time_s"]
        assert merged[oid]["end_station"] == row["end_station"]
    assert all(merged[oid]["origin_table"] == "log" for oid in set(merged) - set(feed))


def test_feed_log_diff_counts_fields(spark, odd_dir, log_rows):
    feed = {}
    for r in report.parse_trip_lines(spark, odd_dir).collect():
        if r["trip_oid"] is None:
            continue
        key = (r["source_file"], r["line_no"])
        if r["trip_oid"] not in feed or key > feed[r["trip_oid"]][0]:
            feed[r["trip_oid"]] = (key, r)
    versions = defaultdict(list)
    for r in log_rows:
        versions[r["trip_oid"]].append(r)

    def log_date(row):
        text = (row["unplug_hourTime"] or {})["$date"] if row["unplug_hourTime"] else None
        try:
            return datetime.date.fromisoformat(text[:10]) if text and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text[:10]) else None
        except ValueError:
            return None

    def changed(log_row, f):
        pairs = [
            (log_row["user_day_code"], f["user_day_code"]), (log_row["idunplug_station"], f["start_station"]),
            (log_row["idplug_station"], f["end_station"]), (log_date(log_row), f["trip_date"]),
            (log_row["travel_time"], f["travel_time_s"]), (log_row["ageRange"], f["age_range"]),
            (log_row["user_type"], f["user_type"]),
        ]
        return sum(a != b for a, b in pairs)

    got = {r["trip_oid"]: r for r in quality.feed_log_diff(spark, odd_dir).collect()}
    assert set(got) == set(feed) & set(versions)
    for oid, row in got.items():
        rows = versions[oid]
        best = max((r["loaded_at"], r["source_file"]) for r in rows)
        tied = [r for r in rows if (r["loaded_at"], r["source_file"]) == best]
        f = feed[oid][1]
        assert (row["changed_fields"], row["log_seconds"]) in {(changed(r, f), r["travel_time"]) for r in tied}
        assert row["feed_seconds"] == f["travel_time_s"]


def test_quantiles_within_rank_error(spark, odd_dir):
    valid = history.valid_trips(tables.load_trip_log(spark, odd_dir))
    values = defaultdict(list)
    for r in valid.select("user_type", "travel_time_s").collect():
        values[r["user_type"]].append(r["travel_time_s"])
    for r in city.duration_quantiles_by_user_type(spark, odd_dir).collect():
        xs = sorted(values[r["user_type"]])
        n = len(xs)
        assert r["trips"] == n
        for q, col in ((0.5, "p50_seconds"), (0.9, "p90_seconds"), (0.99, "p99_seconds")):
            v = r[col]
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks, (col, v)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_distinct_riders_within_error(spark, odd_dir):
    valid = history.valid_trips(tables.load_trip_log(spark, odd_dir))
    exact = defaultdict(set)
    for r in valid.select("trip_date", "user_day_code").collect():
        if r["user_day_code"] is not None:
            exact[r["trip_date"]].add(r["user_day_code"])
    rows = city.approx_distinct_riders_by_day(spark, odd_dir).collect()
    misses = 0
    for r in rows:
        e = len(exact.get(r["trip_date"], ()))
        assert abs(r["riders"] - e) <= 0.15 * e + 2
        misses += abs(r["riders"] - e) > 0.05 * e + 2
    assert misses <= 0.01 * len(rows)


def test_heavy_hitters_bounds(spark, odd_dir):
    valid = history.valid_trips(tables.load_trip_log(spark, odd_dir))
    counts = Counter((r["start_station"], r["end_station"]) for r in valid.select("start_station", "end_station").collect())
    n = sum(counts.values())
    got = {(r["start_station"], r["end_station"]): r["trips"] for r in city.approx_route_heavy_hitters(spark, odd_dir).collect()}
    for route, c in counts.items():
        if c >= 0.005 * n:
            assert route in got
    for route, c in got.items():
        assert counts[route] >= 0.004 * n
        assert abs(c - counts[route]) <= 0.001 * n


def test_stratified_sample_bounds(spark, odd_dir):
    valid = history.valid_trips(tables.load_trip_log(spark, odd_dir))
    sizes = Counter(r["user_type"] for r in valid.select("user_type").collect())
    sample = Counter(r["user_type"] for r in city.stratified_trip_sample(spark, odd_dir).select("user_type").collect())
    for code, n in sizes.items():
        assert abs(sample.get(code, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_flow_rank_matches_dense_solution(spark, small_dir):
    valid = history.valid_trips(tables.load_trip_log(spark, small_dir))
    edges = Counter((r["start_station"], r["end_station"]) for r in valid.select("start_station", "end_station").collect())
    nodes = sorted({s for s, _ in edges} | {t for _, t in edges})
    index = {s: i for i, s in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (s, t), c in edges.items():
        w[index[s], index[t]] += c
    out = w.sum(axis=1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (r @ p + r[out == 0].sum() / n)
    got = {row["station"]: row["flow_rank"] for row in network.station_flow_rank(spark, small_dir).collect()}
    assert set(got) == set(nodes)
    for s in nodes:
        assert got[s] == pytest.approx(r[index[s]], rel=1e-4)
    assert sum(got.values()) == pytest.approx(1.0, rel=1e-9)


def test_communities_partition_stations(spark, small_dir):
    rows = network.station_communities(spark, small_dir).collect()
    stations = [r["station"] for r in rows]
    assert len(stations) == len(set(stations))
    sizes = Counter(r["community"] for r in rows)
    assert all(sizes[r["community"]] == r["community_size"] for r in rows)
    assert all(r["community"] in set(stations) for r in rows)
