"""Generated feed lines: the Spark parser agrees with the brute-force rule on every line.

Every line here is made up by the generator for the test.
"""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridership.sources.feed import check_lines
from test_feed import brute_force_parse

INTEGER_VALUES = st.one_of(
    st.integers(min_value=-5, max_value=400),
    st.integers(min_value=-5, max_value=400).map(str),
    st.sampled_from(["x", "", " 64", "600.5", "1e3", None, True, [1], {"a": 1}]),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
)
DATES = st.one_of(
    st.dates().map(lambda d: d.isoformat() + "T07:00:00.000+0100"),
    st.dates().map(lambda d: d.isoformat() + "T07:00:00Z"),
    st.sampled_from(["2019-02-29T10:00:00Z", "2019-3-04", "", "x", "2020-02-29"]),
)
DATE_OBJECTS = st.one_of(
    DATES.map(lambda t: {"$date": t}),
    DATES,
    st.sampled_from([None, {"date": "2019-03-04"}, {"$date": None}, {"$date": 20190304}]),
)
KEYS = ("ageRange", "user_day_code", "idunplug_station", "idplug_station", "travel_time", "user_type", "unplug_hourTime")


@st.composite
def feed_lines(draw):
    record = {
        "_id": draw(st.one_of(st.just({"$oid": "abc"}), st.none(), st.just("abc"))),
        "user_day_code": draw(st.one_of(st.text(min_size=0, max_size=5), st.none())),
        "unplug_hourTime": draw(DATE_OBJECTS),
    }
    for key in ("ageRange", "idunplug_station", "idplug_station", "travel_time", "user_type"):
        record[key] = draw(INTEGER_VALUES)
    for key in draw(st.sets(st.sampled_from(KEYS), max_size=2)):
        if draw(st.booleans()):
            record.pop(key, None)
    text = json.dumps(record, ensure_ascii=draw(st.booleans()))
    if draw(st.integers(0, 9)) == 0:
        text = text[: draw(st.integers(0, len(text)))]
    pad = draw(st.sampled_from(["", " ", "\t", "\r", "  "]))
    bom = "﻿" if draw(st.integers(0, 9)) == 0 else ""
    return bom + pad + text + pad


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow])
@given(lines=st.lists(feed_lines(), min_size=30, max_size=120))
def test_spark_parser_agrees_with_brute_force(spark, lines):
    frame = spark.createDataFrame(
        [("g.json", i + 1, line) for i, line in enumerate(lines)], "source_file string, line_no bigint, line string"
    )
    got = {
        r["line_no"]: None if r["reason"] is not None else (
            r["trip_oid"], r["user_day_code"], r["start_station"], r["end_station"], r["trip_date"],
            r["travel_time_s"], r["age_range"], r["user_type"],
        )
        for r in check_lines(frame).collect()
    }
    for i, line in enumerate(lines):
        assert got[i + 1] == brute_force_parse(line), line
