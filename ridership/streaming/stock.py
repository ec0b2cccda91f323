"""Bikes standing at each station, and rides matched from separate reports, as streams.

For the stock, each micro-batch is folded into the last ride of every bike it
names and the stations it names. Only the greatest (departure, ride id) of a bike
counts, so repeated rows and the way rows are grouped on arrival change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridership.streaming.batches import read_batches, start_summaries

RIDE_SCHEMA = T.StructType([
    T.StructField("ride_id", T.LongType()),
    T.StructField("bike_id", T.LongType()),
    T.StructField("start_station", T.LongType()),
    T.StructField("end_station", T.LongType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("ended_at", T.TimestampType()),
])

_LAST_RIDES = T.StructType([
    T.StructField("bike_id", T.LongType()),
    T.StructField("last", T.StructType([RIDE_SCHEMA["started_at"], RIDE_SCHEMA["ride_id"], RIDE_SCHEMA["end_station"]])),
])
_STATIONS = T.StructType([T.StructField("station", T.LongType())])

# How long a bike may be out before it is named as not returned, and how late a report may arrive.
LONGEST_RIDE = "24 hours"
LATENESS = "1 hour"


def ride_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Rides as a stream of Parquet files landing in ``folder``."""
    return spark.readStream.schema(RIDE_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(folder)


def _last_rides(rides: DataFrame) -> DataFrame:
    return rides.groupBy("bike_id").agg(F.max(F.struct("started_at", "ride_id", "end_station")).alias("last"))


def _stations(rides: DataFrame) -> DataFrame:
    return rides.select(F.explode(F.array("start_station", "end_station")).alias("station")).where("station IS NOT NULL").distinct()


def start_station_stock(
    rides: DataFrame, table: str, checkpoint: str | None = None, available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Keep the stock of every station in ``table`` as rides arrive; a restart goes on where it stopped."""
    return start_summaries(rides, {"last_rides": _last_rides, "stations": _stations}, table, checkpoint, available_now, processing_time)


def read_station_stock(spark: SparkSession, table: str) -> DataFrame:
    """Bikes standing at each station that the rides so far name; 0 where none stands."""
    bikes = read_batches(spark, table, "last_rides", _LAST_RIDES).groupBy("bike_id").agg(F.max("last").alias("last"))
    standing = bikes.groupBy(F.col("last.end_station").alias("station")).agg(F.count("*").alias("bikes"))
    places = read_batches(spark, table, "stations", _STATIONS).distinct()
    return places.join(standing, "station", "left").select("station", F.coalesce("bikes", F.lit(0)).alias("bikes"))


def match_returns(departures: DataFrame, returns: DataFrame) -> DataFrame:
    """Rides from a stream of departures and one of returns, joined as they arrive.

    ``departures`` has ride_id, bike_id, start_station and started_at, ``returns``
    ride_id, end_station and ended_at. A return counts up to ``LONGEST_RIDE``
    after its departure. Once that time has passed without one, the ride comes
    out with null end_station and ended_at. Repeated reports count once. The
    slower stream sets the pace, so either may run ahead.
    """
    left = departures.withWatermark("started_at", LATENESS).dropDuplicatesWithinWatermark(["ride_id"])
    right = returns.withWatermark("ended_at", LATENESS).dropDuplicatesWithinWatermark(["ride_id"])
    right = right.withColumnRenamed("ride_id", "returned_id")
    same = F.expr(f"ride_id = returned_id AND ended_at >= started_at AND ended_at <= started_at + INTERVAL {LONGEST_RIDE}")
    return left.join(right, same, "leftOuter").select("ride_id", "bike_id", "start_station", "started_at", "end_station", "ended_at")


def start_return_match(
    departures: DataFrame, returns: DataFrame, path: str, checkpoint: str | None = None, available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Append matched and unreturned rides to a Parquet sink; a restart goes on where it stopped."""
    writer = match_returns(departures, returns).writeStream.outputMode("append").format("parquet").option("path", path)
    writer = writer.option("checkpointLocation", checkpoint or f"{path.rstrip('/')}_checkpoint")
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)).start()
