"""Trips written as monthly JSON files in the feed's own format, for every reader of the feed."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridership.schema import TRIP_COLUMNS
from ridership.session import run_folder

_MONTHLY = re.compile(r"trips_\d{4,}\.json")


def _line() -> Column:
    """A trip as a line of the feed. The departure is written as its date; trips have no hour."""
    return F.to_json(F.struct(
        F.struct(F.col("trip_oid").alias("$oid")).alias("_id"),
        "user_day_code",
        F.col("start_station").alias("idunplug_station"),
        F.col("end_station").alias("idplug_station"),
        F.col("travel_time_s").alias("travel_time"),
        F.col("age_range").alias("ageRange"),
        "user_type",
        F.struct(F.date_format("trip_date", "yyyy-MM-dd'T'00:00:00").alias("$date")).alias("unplug_hourTime"),
    ), {"ignoreNullFields": "false"})


def export_trip_files(trips: DataFrame, folder: str) -> DataFrame:
    """Write ``trips`` to ``folder``, one file per month, and return the lines written.

    Each month is written by a task of its own beside the folder and then put in
    place whole, so readers never see half a file. A rerun replaces the files;
    a month that has no trips any more is left as an empty file. A trip that
    lacks a field other than its rider code could not be read back and is left
    out. Columns returned: source_file, trip_oid and line.
    """
    spark = trips.sparkSession
    written = run_folder(spark, "trip-files")
    needed = ["start_station", "end_station", "trip_date", "travel_time_s", "age_range", "user_type"]
    name = F.concat(F.lit("trips_"), F.date_format("trip_date", "yyyyMM"), F.lit(".json"))
    named = trips.dropna(subset=needed).select(*TRIP_COLUMNS, name.alias("source_file"))
    # Trips are moved and sorted as columns; their text is several times as large.
    by_month = named.repartition("source_file").sortWithinPartitions("source_file").select("source_file", _line().alias("value"))
    by_month.write.partitionBy("source_file").options(compression="none", maxRecordsPerFile=0).text(written)

    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsparkSession.sessionState().newHadoopConf()
    source, target = hadoop.Path(written), hadoop.Path(folder)
    files, system = source.getFileSystem(conf), target.getFileSystem(conf)
    system.mkdirs(target)
    earlier = {f.getPath().getName() for f in system.listStatus(target) if _MONTHLY.fullmatch(f.getPath().getName())}
    option = getattr(hadoop, "Options$Rename")
    overwrite = spark.sparkContext._gateway.new_array(option, 1)
    overwrite[0] = option.OVERWRITE
    context = hadoop.FileContext.getFileContext(system.getUri(), conf)
    for month in files.listStatus(source):
        name = month.getPath().getName()
        if not month.isDirectory():
            continue
        name = name.partition("=")[2]
        (part,) = [f.getPath() for f in files.listStatus(month.getPath()) if f.getPath().getName().startswith("part-")]
        # Copied under a hidden name first, as the two folders may lie in different stores.
        arriving = hadoop.Path(target, f".{name}.arriving")
        hadoop.FileUtil.copy(files, part, system, arriving, False, True, conf)
        context.rename(system.makeQualified(arriving), system.makeQualified(hadoop.Path(target, name)), overwrite)
        earlier.discard(name)
    for name in earlier:
        system.create(hadoop.Path(target, name), True).close()
    lines = spark.read.schema("value string, source_file string").text(written)
    trip_oid = F.from_json("value", "_id struct<`$oid`: string>").getField("_id").getField("$oid")
    return lines.select("source_file", trip_oid.alias("trip_oid"), F.col("value").alias("line"))
