"""City-wide station flows, routes and time profiles over valid trips.

All functions take valid trips in the trip shape (plus ``hour`` where noted)
and aggregate with map-side partial aggregation, so a hub station that starts
a large share of all trips is pre-aggregated in every task before the shuffle.
Zero-filled domains are generated with ``sequence``/``explode`` instead of
cross joins. Arrivals are dated by the departure date and hour, the only time
the feed gives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridership.functions.calendar import days_in_month, season, weekday
from ridership.schema import SEASONS, WEEKDAY_CODES
from ridership.session import broadcast_if_small, materialize


def _endpoint_rows(trips: DataFrame, *keep: str | Column) -> DataFrame:
    """Two rows per trip: the origin with ``dep`` 1 and the destination with ``arr`` 1."""
    sides = F.array(
        F.struct(F.col("start_station").alias("station"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
        F.struct(F.col("end_station").alias("station"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
    )
    return trips.select(*keep, F.inline(sides))


def _mean_minutes(seconds: Column, trips: Column) -> Column:
    return F.when(trips > 0, seconds / trips / 60.0)


def trips_by_year_month(trips: DataFrame) -> DataFrame:
    """Trips and mean minutes per calendar month, from the first to the last month, zero-filled."""
    monthly = trips.groupBy(F.trunc("trip_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("travel_time_s").alias("seconds")
    )
    # One row per month: written once so the bounds and the fill read it
    # instead of scanning the trips twice.
    monthly = materialize(monthly, "trips-by-month")
    bounds = monthly.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi"))
    months = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    filled = months.join(monthly, "month_start", "left")
    trips_col = F.coalesce(F.col("trips"), F.lit(0))
    return filled.select(
        F.year("month_start").alias("year"),
        F.month("month_start").alias("month"),
        trips_col.cast("bigint").alias("trips"),
        _mean_minutes(F.col("seconds"), trips_col).alias("mean_minutes"),
    )


def station_flow_matrix(trips: DataFrame) -> DataFrame:
    """Trips and mean seconds for every (origin, destination) pair used."""
    grouped = trips.groupBy("start_station", "end_station").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("travel_time_s").alias("seconds")
    )
    return grouped.select(
        "start_station", "end_station", "trips", (F.col("seconds") / F.col("trips")).alias("mean_seconds")
    )


def top_routes(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest ordered routes, ranked; ties go to the lower origin, then destination.

    Spark plans the ordered limit as a per-partition top-k merged in one
    small final step, so no full sort happens.
    """
    routes = trips.groupBy("start_station", "end_station").agg(F.count(F.lit(1)).alias("trips"))
    order = [F.desc("trips"), F.asc("start_station"), F.asc("end_station")]
    top = routes.orderBy(*order).limit(k)
    # The rank window spans the k kept routes only.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("route_rank"),
        "start_station", "end_station", "trips",
    )


def station_daily_activity(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow per station and trip date."""
    rows = _endpoint_rows(trips, "trip_date")
    grouped = rows.groupBy("station", "trip_date").agg(
        F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals")
    )
    return grouped.withColumn("net_flow", F.col("arrivals") - F.col("departures"))


def station_balance(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Overall departures, arrivals, net flow and service status per station id."""
    grouped = _endpoint_rows(trips).groupBy("station").agg(
        F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals")
    )
    active = broadcast_if_small(
        stations.where(F.col("status") == "active").select(F.col("station_id").alias("station")).distinct()
    ).withColumn("in_service", F.lit(True))
    return grouped.join(active, "station", "left").select(
        "station", "departures", "arrivals",
        (F.col("arrivals") - F.col("departures")).alias("net_flow"),
        F.coalesce(F.col("in_service"), F.lit(False)).alias("in_service"),
    )


def hourly_departure_profile(trips_with_hour: DataFrame) -> DataFrame:
    """Trips per weekday and local departure hour, always 168 rows, with each cell's share."""
    counted = trips_with_hour.where(F.col("hour").isNotNull())
    grouped = counted.groupBy(
        weekday(F.col("trip_date")).alias("weekday"), F.col("hour").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("trips"))
    spark = trips_with_hour.sparkSession
    cells = spark.range(1).select(
        F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday")
    ).select("weekday", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    zeros = cells.select("weekday", "hour", F.lit(0).cast("bigint").alias("trips"))
    filled = zeros.unionByName(grouped).groupBy("weekday", "hour").agg(F.sum("trips").alias("trips"))
    # The window spans the 168 cells only, never the trips.
    total = F.sum("trips").over(Window.partitionBy())
    return filled.select(
        "weekday", "hour", "trips",
        F.when(total > 0, F.col("trips") * 100.0 / total).alias("share_pct"),
    )


def season_weekday_profile(trips: DataFrame) -> DataFrame:
    """Trips and mean minutes per season and weekday, always 28 rows."""
    grouped = trips.groupBy(
        season(F.col("trip_date")).alias("season"), weekday(F.col("trip_date")).alias("weekday")
    ).agg(F.count(F.lit(1)).alias("trips"), F.sum("travel_time_s").alias("seconds"))
    spark = trips.sparkSession
    cells = spark.range(1).select(
        F.explode(F.array(*[F.lit(s) for s in SEASONS])).alias("season")
    ).select("season", F.explode(F.array(*[F.lit(w) for w in WEEKDAY_CODES])).alias("weekday"))
    zeros = cells.select(
        "season", "weekday", F.lit(0).cast("bigint").alias("trips"), F.lit(None).cast("bigint").alias("seconds")
    )
    filled = zeros.unionByName(grouped).groupBy("season", "weekday").agg(
        F.sum("trips").alias("trips"), F.sum("seconds").alias("seconds")
    )
    return filled.select(
        "season", "weekday", "trips", _mean_minutes(F.col("seconds"), F.col("trips")).alias("mean_minutes")
    )


def round_trip_share_by_station(trips: DataFrame) -> DataFrame:
    """Share of each origin's departures that return to the same station."""
    grouped = trips.groupBy(F.col("start_station").alias("station")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(F.col("start_station") == F.col("end_station")).alias("round_trips"),
    )
    return grouped.withColumn("round_trip_share", F.col("round_trips") / F.col("trips"))


def duration_outliers_by_station(trips: DataFrame) -> DataFrame:
    """Implausible durations per origin: negative, under a minute and over a day."""
    t = F.col("travel_time_s")
    grouped = trips.groupBy(F.col("start_station").alias("station")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(t < 0).alias("negative"),
        F.count_if((t >= 0) & (t < 60)).alias("under_minute"),
        F.count_if(t > 86400).alias("over_day"),
    )
    return grouped.withColumn(
        "outlier_share", (F.col("negative") + F.col("under_minute") + F.col("over_day")) / F.col("trips")
    )


def duration_bin(seconds: Column) -> Column:
    """Five-minute bin start: -5 for negatives, 180 for three hours and more."""
    return (
        F.when(seconds < 0, F.lit(-5))
        .when(seconds >= 10800, F.lit(180))
        .otherwise(F.floor(seconds / 300) * 5)
        .cast("int")
    )


def duration_histogram(trips: DataFrame) -> DataFrame:
    """Trips per five-minute duration bin, always 38 bins (-5 to 180)."""
    grouped = trips.groupBy(duration_bin(F.col("travel_time_s")).alias("bin_start_minutes")).agg(
        F.count(F.lit(1)).alias("trips")
    )
    spark = trips.sparkSession
    zeros = spark.range(1).select(
        F.explode(F.sequence(F.lit(-5), F.lit(180), F.lit(5))).alias("bin_start_minutes"),
        F.lit(0).cast("bigint").alias("trips"),
    )
    return zeros.unionByName(grouped).groupBy("bin_start_minutes").agg(F.sum("trips").alias("trips"))


def route_median_duration(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Exact median, 90th percentile and extremes of duration per route with enough trips.

    A quantile is the smallest value with at least that share of values at or
    below it. Trips are counted per route and duration before they are
    shuffled, and running counts give the quantiles, so no route holds its trips.
    """
    route = Window.partitionBy("start_station", "end_station")
    counts = trips.groupBy("start_station", "end_station", "travel_time_s").agg(F.count(F.lit(1)).alias("n"))
    running = counts.withColumn("trips", F.sum("n").over(route)).where(F.col("trips") >= min_trips).withColumn(
        "so_far", F.sum("n").over(route.orderBy("travel_time_s"))
    )
    reached = lambda percent: F.min(F.when(F.col("so_far") * 100 >= F.col("trips") * percent, F.col("travel_time_s")))
    return running.groupBy("start_station", "end_station").agg(
        F.max("trips").alias("trips"),
        reached(50).alias("median_seconds"),
        reached(90).alias("p90_seconds"),
        F.min("travel_time_s").alias("min_seconds"),
        F.max("travel_time_s").alias("max_seconds"),
    )


def monthly_top_stations(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest origins of every month, ranked; ties go to the lower id."""
    monthly = trips.groupBy(
        F.year("trip_date").alias("year"), F.month("trip_date").alias("month"), F.col("start_station").alias("station")
    ).agg(F.count(F.lit(1)).alias("departures"))
    rank = F.row_number().over(
        Window.partitionBy("year", "month").orderBy(F.desc("departures"), F.asc("station"))
    )
    return monthly.select("*", rank.cast("int").alias("station_rank")).where(F.col("station_rank") <= k).select(
        "year", "month", "station_rank", "station", "departures"
    )


def rolling_7day_station_departures(trips: DataFrame) -> DataFrame:
    """Daily departures per origin from its first to its last day, with a trailing 7-day total.

    The window runs over station-days (bounded by stations x days), never
    over trips.
    """
    daily = trips.groupBy(F.col("start_station").alias("station"), "trip_date").agg(
        F.count(F.lit(1)).alias("departures")
    )
    # One row per station and day: written once for the spans and the fill.
    daily = materialize(daily, "station-daily-departures")
    spans = daily.groupBy("station").agg(F.min("trip_date").alias("lo"), F.max("trip_date").alias("hi"))
    days = spans.select("station", F.explode(F.sequence("lo", "hi")).alias("trip_date"))
    filled = days.join(daily, ["station", "trip_date"], "left").select(
        "station", "trip_date", F.coalesce(F.col("departures"), F.lit(0)).cast("bigint").alias("departures")
    )
    trailing = Window.partitionBy("station").orderBy(F.unix_date("trip_date")).rangeBetween(-6, 0)
    return filled.withColumn("rolling_7d", F.sum("departures").over(trailing).cast("bigint"))


def year_over_year_station_growth(trips: DataFrame) -> DataFrame:
    """Departures per origin and month against the same month a year earlier."""
    monthly = trips.groupBy(
        F.col("start_station").alias("station"), F.year("trip_date").alias("year"), F.month("trip_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("departures"))
    # One row per station and month: written once, read by both join sides.
    monthly = materialize(monthly, "station-monthly-departures")
    previous = monthly.select(
        "station", (F.col("year") + 1).alias("year"), "month", F.col("departures").alias("prev")
    )
    joined = monthly.join(previous, ["station", "year", "month"], "left")
    prev = F.coalesce(F.col("prev"), F.lit(0)).cast("bigint")
    return joined.select(
        "station", "year", "month", "departures", prev.alias("prev_year"),
        F.when(prev > 0, (F.col("departures") - prev) * 100.0 / prev).alias("growth_pct"),
    )


def trip_count_cube(trips: DataFrame) -> DataFrame:
    """Trips and mean minutes over every combination of weekday, user type and age range.

    NULL in a code column means all codes; the all-NULL row is the total.
    """
    prepared = trips.select(
        weekday(F.col("trip_date")).alias("weekday"), "user_type", "age_range", "travel_time_s"
    )
    cube = prepared.cube("weekday", "user_type", "age_range").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("travel_time_s").alias("seconds")
    )
    return cube.select(
        "weekday", "user_type", "age_range", "trips",
        (F.col("seconds") / F.col("trips") / 60.0).alias("mean_minutes"),
    )


def age_user_type_crosstab(trips: DataFrame) -> DataFrame:
    """Trips per age range (0-6 plus observed codes) and user type, one column per type."""
    u = F.col("user_type")
    grouped = trips.groupBy("age_range").agg(
        *[F.count_if(u == code).alias(f"trips_type_{code}") for code in range(4)],
        F.count_if(~u.between(0, 3)).alias("trips_other"),
    )
    spark = trips.sparkSession
    columns = [f"trips_type_{c}" for c in range(4)] + ["trips_other"]
    zeros = spark.range(1).select(
        F.explode(F.sequence(F.lit(0), F.lit(6))).alias("age_range"),
        *[F.lit(0).cast("bigint").alias(c) for c in columns],
    )
    return zeros.unionByName(grouped).groupBy("age_range").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in columns]
    )


def daily_trip_totals(trips: DataFrame) -> DataFrame:
    """Trips, distinct rider-day codes and mean minutes per date, gaps filled."""
    daily = trips.groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_distinct("user_day_code").alias("rider_days"),
        F.sum("travel_time_s").alias("seconds"),
    )
    # One row per day: written once for the bounds and the fill.
    daily = materialize(daily, "daily-trip-totals")
    bounds = daily.agg(F.min("trip_date").alias("lo"), F.max("trip_date").alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("trip_date"))
    filled = days.join(daily, "trip_date", "left")
    trips_col = F.coalesce(F.col("trips"), F.lit(0)).cast("bigint")
    return filled.select(
        "trip_date",
        trips_col.alias("trips"),
        F.coalesce(F.col("rider_days"), F.lit(0)).cast("bigint").alias("rider_days"),
        _mean_minutes(F.col("seconds"), trips_col).alias("mean_minutes"),
    )


def station_hourly_net_flow(trips_with_hour: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow per station and local departure hour, pooled over days."""
    counted = trips_with_hour.where(F.col("hour").isNotNull())
    grouped = _endpoint_rows(counted, F.col("hour").cast("int").alias("hour")).groupBy("station", "hour").agg(
        F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals")
    )
    return grouped.withColumn("net_flow", F.col("arrivals") - F.col("departures"))


def unknown_station_trips(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Station ids used by trips but missing from the station master."""
    known = broadcast_if_small(stations.select(F.col("station_id").alias("station")).distinct())
    rows = _endpoint_rows(trips, "trip_date").join(known, "station", "left_anti")
    return rows.groupBy("station").agg(
        F.sum("dep").cast("bigint").alias("as_origin"),
        F.sum("arr").cast("bigint").alias("as_destination"),
        F.min("trip_date").alias("first_date"),
        F.max("trip_date").alias("last_date"),
    )


def inactive_station_usage(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips at every station whose status is not exactly 'active', with or without trips."""
    inactive = stations.where(F.col("status") != "active").select(
        F.col("station_id").alias("station"), "status"
    )
    inactive_ids = broadcast_if_small(inactive.select("station").distinct())
    used = _endpoint_rows(trips, "trip_date").join(inactive_ids, "station", "left_semi")
    grouped = used.groupBy("station").agg(
        F.sum("dep").cast("bigint").alias("departures"),
        F.sum("arr").cast("bigint").alias("arrivals"),
        F.max("trip_date").alias("last_trip_date"),
    )
    return inactive.join(grouped, "station", "left").select(
        "station", "status",
        F.coalesce(F.col("departures"), F.lit(0)).cast("bigint").alias("departures"),
        F.coalesce(F.col("arrivals"), F.lit(0)).cast("bigint").alias("arrivals"),
        "last_trip_date",
    )


def station_utilisation(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Departures per dock per day for each known station and month with departures."""
    monthly = trips.groupBy(
        F.col("start_station").alias("station"), F.year("trip_date").alias("year"), F.month("trip_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("departures"))
    docks = broadcast_if_small(stations.select(F.col("station_id").alias("station"), "total_docks"))
    joined = monthly.join(docks, "station")
    days = days_in_month(F.col("year"), F.col("month"))
    return joined.select(
        "station", "year", "month", "departures", days.cast("int").alias("days"),
        F.try_divide(F.col("departures").cast("double"), F.col("total_docks") * days).alias("per_dock_day"),
    )


def station_pair_imbalance(trips: DataFrame) -> DataFrame:
    """Trips each way between every unordered station pair and the net imbalance.

    One row per pair ``station_a < station_b`` with at least one trip between
    them: ``a_to_b``, ``b_to_a`` and ``net = a_to_b - b_to_a``. A large net
    is a pair where bikes pile up at one end and have to be moved back.
    Round trips have no pair and are left out.
    """
    moving = trips.where(F.col("start_station") != F.col("end_station"))
    forward = F.col("start_station") < F.col("end_station")
    grouped = moving.groupBy(
        F.least("start_station", "end_station").alias("station_a"),
        F.greatest("start_station", "end_station").alias("station_b"),
    ).agg(
        F.count_if(forward).alias("a_to_b"),
        F.count_if(~forward).alias("b_to_a"),
    )
    return grouped.withColumn("net", F.col("a_to_b") - F.col("b_to_a"))
