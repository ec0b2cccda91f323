"""City-wide jobs over a data folder: each takes ``(spark, data_dir)``.

These read all valid trips of the history (no district scope).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridership.operators import districts, flows, riders, sketches
from ridership.sources import history, tables


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.valid_trips(tables.load_trip_log(spark, data_dir))


def _with_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.with_hour(tables.load_trip_log(spark, data_dir))


def trips_by_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trips and mean minutes per calendar year, gaps zero-filled."""
    return flows.trips_by_year_month(_valid(spark, data_dir))


def station_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean seconds per origin-destination pair."""
    return flows.station_flow_matrix(_valid(spark, data_dir))


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty busiest routes of the city."""
    return flows.top_routes(_valid(spark, data_dir), 20)


def station_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and net flow per station and day."""
    return flows.station_daily_activity(_valid(spark, data_dir))


def station_pair_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips each way and net imbalance for every station pair."""
    return flows.station_pair_imbalance(_valid(spark, data_dir))


def station_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall departures, arrivals, net flow and service status per station."""
    return flows.station_balance(_valid(spark, data_dir), tables.load_stations(spark, data_dir))


def hourly_departure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per weekday and departure hour."""
    return flows.hourly_departure_profile(_with_hour(spark, data_dir))


def season_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean minutes per season and weekday."""
    return flows.season_weekday_profile(_valid(spark, data_dir))


def round_trip_share_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each origin's departures that come back to it."""
    return flows.round_trip_share_by_station(_valid(spark, data_dir))


def duration_outliers_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implausible durations per origin."""
    return flows.duration_outliers_by_station(_valid(spark, data_dir))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per five-minute duration bin."""
    return flows.duration_histogram(_valid(spark, data_dir))


def route_median_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and 90th percentile duration per route with at least 30 trips."""
    return flows.route_median_duration(_valid(spark, data_dir), 30)


def monthly_top_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest origins of every month."""
    return flows.monthly_top_stations(_valid(spark, data_dir), 10)


def rolling_7day_station_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily departures per origin with a trailing seven-day total."""
    return flows.rolling_7day_station_departures(_valid(spark, data_dir))


def year_over_year_station_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly departures per origin against the same month a year earlier."""
    return flows.year_over_year_station_growth(_valid(spark, data_dir))


def trip_count_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean minutes over all combinations of weekday, user type and age range."""
    return flows.trip_count_cube(_valid(spark, data_dir))


def age_user_type_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips by age range, one column per user type."""
    return flows.age_user_type_crosstab(_valid(spark, data_dir))


def daily_trip_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily trips, rider-days and mean minutes, every date from first to last."""
    return flows.daily_trip_totals(_valid(spark, data_dir))


def station_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals and net flow per station and departure hour."""
    return flows.station_hourly_net_flow(_with_hour(spark, data_dir))


def unknown_station_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids used by trips but missing from the station master."""
    return flows.unknown_station_trips(_valid(spark, data_dir), tables.load_stations(spark, data_dir))


def inactive_station_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips at stations that the master lists as not active."""
    return flows.inactive_station_usage(_valid(spark, data_dir), tables.load_stations(spark, data_dir))


def station_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per dock per day for each station and month."""
    return flows.station_utilisation(_valid(spark, data_dir), tables.load_stations(spark, data_dir))


def district_trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures, arrivals, internal trips and mean minutes per district."""
    return districts.district_trip_summary(_valid(spark, data_dir), tables.load_stations(spark, data_dir))


def district_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips between every ordered pair of districts."""
    return districts.district_flow_matrix(_valid(spark, data_dir), tables.load_stations(spark, data_dir))


def district_boundary_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Internal, outbound and inbound trips of the default district's stations."""
    return districts.district_boundary_flows(_valid(spark, data_dir))


def rider_days_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rider-days and trips per rider-day per month."""
    return riders.rider_days_by_month(_valid(spark, data_dir))


def trips_per_rider_day_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rider-days have each number of trips."""
    return riders.trips_per_rider_day_histogram(_valid(spark, data_dir))


def rider_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, seconds, dates and stations per rider-day code."""
    return riders.rider_day_summary(_valid(spark, data_dir))


def linked_rider_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: rider-days whose trips chain from one station to the next."""
    return riders.linked_rider_days(_valid(spark, data_dir))


def zip_code_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per normalised rider postal code with each code's share."""
    trips = history.valid_trips(tables.load_trip_log(spark, data_dir), "zip_code")
    return riders.zip_code_trips(trips)


def duration_quantiles_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile duration per user type."""
    return sketches.duration_quantiles(_valid(spark, data_dir), "user_type")


def approx_distinct_riders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct riders per day."""
    return sketches.approx_distinct_riders_by_day(_valid(spark, data_dir))


def approx_route_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes carrying at least half a percent of all trips."""
    return sketches.route_heavy_hitters(_valid(spark, data_dir), 0.005)


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A one-percent sample of valid trips, drawn per user type."""
    trips = _valid(spark, data_dir)
    return sketches.stratified_sample(trips, "user_type", 0.01).select(
        "trip_oid", "user_day_code", "start_station", "end_station", "trip_date",
        "travel_time_s", "age_range", "user_type",
    )



