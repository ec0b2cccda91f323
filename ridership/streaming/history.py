"""Streaming views over trip history rows as they are loaded.

The input is any streaming DataFrame with the trip history's columns (a
folder of Parquet files written by the loader, a message bus, ...). Each
micro-batch is folded into a small summary: counts, or the latest version of
each trip. Readers add the summaries up, so a restart neither loses nor
repeats anything and no state grows with the history.

The event-time view closes hourly windows once the watermark passes them and
appends finished windows to a Parquet sink, whose own log gives exactly-once
output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridership.functions.calendar import weekday
from ridership.operators.scope import in_district
from ridership.schema import DEFAULT_DISTRICT, TRIP_LOG_COLUMNS, TRIP_LOG_SCHEMA, WEEKDAY_CODES
from ridership.sources.history import departure_text, with_hour, valid_trips
from ridership.streaming.batches import read_batches

HOURLY, WEEKDAYS, VERSIONS = "hourly", "weekdays", "versions"
_HOURLY_SCHEMA = "station bigint, trip_date date, hour int, departures bigint"
_WEEKDAY_SCHEMA = "weekday int, station bigint, trips bigint"


def history_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Trip history rows as a stream of Parquet files landing in ``folder``."""
    reader = spark.readStream.schema(TRIP_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


# --- hourly departures ----------------------------------------------------

def departures_by_hour(log: DataFrame) -> DataFrame:
    """Departures per origin, trip date and local hour of some history rows."""
    trips = with_hour(log).where(F.col("hour").isNotNull())
    return trips.groupBy(
        F.col("start_station").alias("station"), "trip_date", F.col("hour").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("departures"))


def read_departures_by_hour(spark: SparkSession, table: str) -> DataFrame:
    """Hourly departure counts of everything loaded so far."""
    counts = read_batches(spark, table, HOURLY, _HOURLY_SCHEMA)
    return counts.groupBy("station", "trip_date", "hour").agg(F.sum("departures").alias("departures"))


# --- busiest origin per weekday -------------------------------------------

def origins_by_weekday(log: DataFrame, stations=DEFAULT_DISTRICT) -> DataFrame:
    """Scoped departures per weekday and origin of some history rows."""
    trips = valid_trips(log).where(in_district(stations))
    return trips.groupBy(
        weekday(F.col("trip_date")).cast("int").alias("weekday"), F.col("start_station").alias("station")
    ).agg(F.count(F.lit(1)).alias("trips"))


def read_top_origin_by_weekday(spark: SparkSession, table: str) -> DataFrame:
    """Busiest origin per weekday of everything loaded so far; ties go to the lowest id."""
    counts = read_batches(spark, table, WEEKDAYS, _WEEKDAY_SCHEMA).groupBy("weekday", "station").agg(F.sum("trips").alias("trips"))
    best = counts.groupBy("weekday").agg(
        F.max(F.struct(F.col("trips"), (-F.col("station")).alias("neg"))).alias("best")
    )
    days = spark.range(1).select(F.explode(F.array(*[F.lit(d) for d in WEEKDAY_CODES])).alias("weekday"))
    return days.join(best, "weekday", "left").select(
        F.col("weekday").cast("int").alias("weekday"),
        (-F.col("best.neg")).cast("bigint").alias("station"),
        F.coalesce(F.col("best.trips"), F.lit(0)).cast("bigint").alias("trips"),
    )


# --- latest version of every trip -------------------------------------------

def latest_versions(log: DataFrame) -> DataFrame:
    """The latest version of each trip id: greatest ``loaded_at``, then ``source_file``."""
    order = ["loaded_at", "source_file"]
    payload = [c for c in TRIP_LOG_COLUMNS if c not in ("trip_oid", *order)]
    latest = log.groupBy("trip_oid").agg(F.max(F.struct(*order, *payload)).alias("version"))
    return latest.select("trip_oid", "version.*").select(*TRIP_LOG_COLUMNS)


def read_latest_versions(spark: SparkSession, table: str) -> DataFrame:
    """The current version of every trip id, with the history's columns."""
    return latest_versions(read_batches(spark, table, VERSIONS, TRIP_LOG_SCHEMA))


# --- event-time windows -----------------------------------------------------

def departure_time(text: Column) -> Column:
    """The departure instant of the feed's date text, with its offset or 'Z'."""
    return F.coalesce(
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSZ")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSX")),
    )


def windowed_departures(log_stream: DataFrame, lateness: str = "35 days", window: str = "1 hour") -> DataFrame:
    """Departures per origin and event-time window; rows later than ``lateness`` are dropped."""
    trips = valid_trips(log_stream, departure_time(departure_text()).alias("event_time")).where(
        F.col("event_time").isNotNull()
    )
    counted = trips.withWatermark("event_time", lateness).groupBy(
        F.window("event_time", window).alias("w"), F.col("start_station").alias("station")
    ).agg(F.count(F.lit(1)).alias("departures"))
    return counted.select(
        "station", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "departures"
    )


def start_windowed_departures(
    log_stream: DataFrame, path: str, checkpoint: str | None = None, lateness: str = "35 days",
    available_now: bool = False, processing_time: str = "1 minute",
) -> StreamingQuery:
    """Append closed windows to a Parquet sink at ``path``."""
    writer = (
        windowed_departures(log_stream, lateness).writeStream.outputMode("append").format("parquet")
        .option("checkpointLocation", checkpoint or f"{path.rstrip('/')}_checkpoint")
        .option("path", path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
