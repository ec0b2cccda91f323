"""Learned jobs: the held-out duration law, forecast shape and station clusters."""

from __future__ import annotations

import datetime
import os

import numpy as np
from pyspark.sql import functions as F

from ridership.jobs import model
from ridership.sources import history, tables


def test_forecast_covers_four_weeks_per_station(spark, small_dir):
    forecast = model.forecast_daily_station_departures(spark, small_dir).toPandas()
    assert (forecast.predicted_departures >= 0).all()
    per_station = forecast.groupby("station").forecast_date.nunique()
    assert (per_station == 28).all()
    last = history.valid_trips(tables.load_trip_log(spark, small_dir)).select(F.max("trip_date")).first()[0]
    assert forecast.forecast_date.min() == last + datetime.timedelta(days=1)


def test_clusters_assign_every_station_once(spark, small_dir):
    clusters = model.station_clusters_by_hourly_profile(spark, small_dir).toPandas()
    assert clusters.station.is_unique
    assert set(clusters.cluster) <= {0, 1, 2, 3}
    # A station without departures, or without arrivals, has no peak.
    assert clusters.peak_departure_hour.dropna().between(0, 23).all()
