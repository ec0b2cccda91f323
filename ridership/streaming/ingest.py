"""Landing the monthly JSON trip files as a typed trips table.

A Structured Streaming query watches the landing folder: the file source
picks up each new top-level ``*.json`` file once and records it in the
query's checkpoint, so a restart resumes without losing or repeating a file.
Each micro-batch parses its lines, numbers them, and writes valid trips
(partitioned by year and month) and rejected lines with file, line number and
reason, to a folder that a replay of the batch replaces.

The one-off ingest of :func:`ingest_trip_files` is the same query run with
``availableNow``: it processes what has landed and stops, so running it again
adds nothing and a restart after a stop finishes the remaining files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridership.schema import PARSED_LINE_COLUMNS, TRIP_SCHEMA
from ridership.session import materialize
from ridership.sources.feed import check_lines
from ridership.sources.lines import file_split_lines, number_placed, place_lines
from ridership.streaming.batches import read_batches, start_batches, write_batch

TRIPS_PART = "trips"
QUARANTINE_PART = "quarantine"

INGESTED_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())]
    + list(TRIP_SCHEMA.fields)
    + [T.StructField("year", T.IntegerType()), T.StructField("month", T.IntegerType())]
)
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def landing_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 64) -> DataFrame:
    """A stream of the lines of top-level ``*.json`` files landing in ``folder``."""
    raw = (
        spark.readStream.format("text")
        .option("lineSep", "\n")
        .option("pathGlobFilter", "*.json")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(folder)
    )
    return file_split_lines(raw)


def _ingest_writer(table: str, stream: str):
    """``foreachBatch`` function: number, parse and write one batch of landed lines once."""

    def run(batch: DataFrame, batch_id: int) -> None:
        # Read and parsed once, written with each line's place; the numbers come from that table.
        checked = check_lines(place_lines(batch))
        checked = checked.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
        checked = number_placed(materialize(checked, f"ingest-checked-lines-{batch_id}"))
        trips = checked.where(F.col("reason").isNull()).select(
            *PARSED_LINE_COLUMNS,
            F.year("trip_date").alias("year"),
            F.month("trip_date").alias("month"),
        )
        rejected = checked.where(F.col("reason").isNotNull()).select(
            "source_file", "line_no", "line", "reason"
        )
        write_batch(trips, table, TRIPS_PART, stream, batch_id, ["year", "month"])
        write_batch(rejected, table, QUARANTINE_PART, stream, batch_id)

    return run


def start_ingest(
    spark: SparkSession,
    folder: str,
    table: str,
    checkpoint: str | None = None,
    available_now: bool = False,
    processing_time: str = "1 minute",
) -> StreamingQuery:
    """Start the ingest stream from ``folder`` into ``table``.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps watching the folder.
    """
    checkpoint = checkpoint or f"{table.rstrip('/')}/_checkpoint"
    return start_batches(landing_stream(spark, folder), _ingest_writer(table, checkpoint), checkpoint, available_now, processing_time)


def ingest_trip_files(spark: SparkSession, folder: str, table: str, checkpoint: str | None = None) -> DataFrame:
    """Ingest every file landed so far and return the trips table.

    Running it again, or after an interrupted run, leaves each line exactly once.
    """
    query = start_ingest(spark, folder, table, checkpoint, available_now=True)
    query.awaitTermination()
    return read_ingested_trips(spark, table)


def read_ingested_trips(spark: SparkSession, table: str) -> DataFrame:
    """The trips of an ingest table."""
    return read_batches(spark, table, TRIPS_PART, INGESTED_SCHEMA)


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """The rejected lines of an ingest table."""
    return read_batches(spark, table, QUARANTINE_PART, QUARANTINE_SCHEMA)
