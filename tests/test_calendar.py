"""Calendar columns: dates read as written, season bounds, weekdays and the 2017 override."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from ridership.functions import calendar, labels

BOUNDS = [
    ("2019-03-04", "Invierno", 0, 5),
    ("2019-03-19", "Invierno", 1, 6),
    ("2019-03-20", "Primavera", 2, 0),
    ("2019-06-20", "Primavera", 3, 1),
    ("2019-06-21", "Verano", 4, 2),
    ("2019-09-21", "Verano", 5, 3),
    ("2019-09-22", "Otoño", 6, 4),
    ("2019-12-20", "Otoño", 4, 2),
    ("2019-12-21", "Invierno", 5, 3),
    ("2020-02-29", "Invierno", 5, None),
]


def test_bounds_and_weekdays(spark):
    df = spark.createDataFrame([(d + "T00:00:00.000+0100",) for d, *_ in BOUNDS], "text string")
    date = calendar.date_from_text(F.col("text"))
    rows = df.select(
        date.alias("d"), calendar.season(date).alias("s"), calendar.weekday(date).alias("w"),
        calendar.weekday(date, 2017).alias("w2017"),
    ).collect()
    for row, (day, season, wd, wd2017) in zip(rows, BOUNDS):
        assert row["d"] == datetime.date.fromisoformat(day)
        assert (row["s"], row["w"], row["w2017"]) == (season, wd, wd2017)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_date_ignores_session_time_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.range(1).select(
            calendar.date_from_text(F.lit("2019-03-04T00:00:00.000+0100")).alias("d")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row["d"] == datetime.date(2019, 3, 4)


def test_bad_dates_and_hours(spark):
    texts = ["2019-02-29T10:00:00Z", "2019-3-04T10", "x", None, "2019-03-04", "2019-03-04T25:00:00Z", "2019-03-04T07:00:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select(calendar.date_from_text(F.col("text")).alias("d"), calendar.hour_from_text(F.col("text")).alias("h")).collect()
    assert [r["d"] for r in rows[:4]] == [None, None, None, None]
    assert rows[4]["d"] == datetime.date(2019, 3, 4) and rows[4]["h"] is None
    assert rows[5]["h"] is None and rows[6]["h"] == 7


def test_days_in_month_days_split(spark):
    days = spark.range(1).select(F.explode(F.sequence(F.lit(datetime.date(2019, 1, 1)), F.lit(datetime.date(2019, 12, 31)))).alias("d"))
    counts = {r["s"]: r["n"] for r in days.groupBy(calendar.season(F.col("d")).alias("s")).agg(F.count("*").alias("n")).collect()}
    assert counts == {"Primavera": 93, "Verano": 93, "Otoño": 90, "Invierno": 89}


def test_labels(spark):
    df = spark.createDataFrame([(c,) for c in (0, 1, 3, 4, 6, 7, -1, None)], "code int")
    rows = df.select(labels.user_type_label(F.col("code")).alias("u"), labels.age_range_label(F.col("code")).alias("a"),
                     calendar.weekday_name(F.col("code")).alias("w")).collect()
    assert [r["u"] for r in rows] == ["unknown", "annual pass", "staff", None, None, None, None, None]
    assert [r["a"] for r in rows] == ["unknown", "0-16", "19-26", "27-40", "66+", None, None, None]
    assert [r["w"] for r in rows] == ["Lunes", "Martes", "Jueves", "Viernes", "Domingo", None, None, None]


def test_with_calendar_and_labels(spark):
    from ridership.functions import with_calendar, with_labels

    df = spark.createDataFrame([(datetime.date(2019, 3, 4), 1, 4)], "trip_date date, user_type int, age_range int")
    row = with_labels(with_calendar(df)).first()
    assert (row["weekday"], row["day"], row["month"], row["year"]) == (0, 4, 3, 2019)
    assert (row["weekday_name"], row["season"]) == ("Lunes", "Invierno")
    assert (row["user_type_label"], row["age_range_label"]) == ("annual pass", "27-40")
    assert with_calendar(df, assume_year=2017).first()["weekday"] == 5
