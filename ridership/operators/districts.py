"""District views: trips summarised by the districts of the station master.

The station master is a fixed-size dimension (one row per station); it is
broadcast behind a row-count check, so trips are never shuffled to meet it.
A district name is trimmed and upper-cased, so case and outer spaces do not
matter.
"""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridership.schema import DEFAULT_DISTRICT
from ridership.session import broadcast_if_small

NO_DISTRICT = "(NONE)"


def normalized_district(name: Column) -> Column:
    """District name trimmed of white space and upper-cased; NULL stays NULL."""
    return F.upper(F.regexp_replace(name, r"^\s+|\s+$", ""))


def station_districts(stations: DataFrame) -> DataFrame:
    """``(station_id, district)`` for stations with a district."""
    return stations.select(
        "station_id", normalized_district(F.col("district")).alias("district")
    ).where(F.col("district").isNotNull())


def with_districts(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips with ``from_district`` and ``to_district`` ('(NONE)' when unknown)."""
    districts = broadcast_if_small(station_districts(stations))
    origin = districts.select(
        F.col("station_id").alias("start_station"), F.col("district").alias("from_district")
    )
    destination = districts.select(
        F.col("station_id").alias("end_station"), F.col("district").alias("to_district")
    )
    joined = trips.join(origin, "start_station", "left").join(destination, "end_station", "left")
    return joined.withColumn(
        "from_district", F.coalesce("from_district", F.lit(NO_DISTRICT))
    ).withColumn("to_district", F.coalesce("to_district", F.lit(NO_DISTRICT)))


def district_trip_summary(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Departures, arrivals, internal trips and mean departure minutes per district."""
    flows = with_districts(trips, stations)
    sides = F.array(
        F.struct(
            F.col("from_district").alias("district"),
            F.lit(1).alias("dep"),
            F.lit(0).alias("arr"),
            (F.col("from_district") == F.col("to_district")).cast("int").alias("internal"),
            F.col("travel_time_s").alias("seconds"),
        ),
        F.struct(
            F.col("to_district").alias("district"),
            F.lit(0).alias("dep"),
            F.lit(1).alias("arr"),
            F.lit(0).alias("internal"),
            F.lit(None).cast("bigint").alias("seconds"),
        ),
    )
    rows = flows.select(F.inline(sides))
    grouped = rows.groupBy("district").agg(
        F.sum("dep").cast("bigint").alias("departures"),
        F.sum("arr").cast("bigint").alias("arrivals"),
        F.sum("internal").cast("bigint").alias("internal"),
        F.sum("seconds").alias("seconds"),
    )
    return grouped.select(
        "district", "departures", "arrivals", "internal",
        F.when(F.col("departures") > 0, F.col("seconds") / F.col("departures") / 60.0).alias("mean_minutes"),
    )


def district_flow_matrix(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips per ordered pair of districts, same-district pairs included."""
    return with_districts(trips, stations).groupBy("from_district", "to_district").agg(
        F.count(F.lit(1)).alias("trips")
    )


def district_boundary_flows(trips: DataFrame, district: Iterable[int] = DEFAULT_DISTRICT) -> DataFrame:
    """Per station of ``district``: internal and outbound departures, internal and inbound arrivals.

    Shows what an origin-only scope drops: inbound trips end in the district
    but start outside it.
    """
    ids = [int(s) for s in district]
    origin_in = F.col("start_station").isin(ids)
    dest_in = F.col("end_station").isin(ids)
    sides = F.array(
        F.when(origin_in, F.struct(
            F.col("start_station").alias("station"),
            dest_in.cast("int").alias("internal_departures"),
            (~dest_in).cast("int").alias("outbound"),
            F.lit(0).alias("internal_arrivals"),
            F.lit(0).alias("inbound"),
        )),
        F.when(dest_in, F.struct(
            F.col("end_station").alias("station"),
            F.lit(0).alias("internal_departures"),
            F.lit(0).alias("outbound"),
            origin_in.cast("int").alias("internal_arrivals"),
            (~origin_in).cast("int").alias("inbound"),
        )),
    )
    rows = trips.where(origin_in | dest_in).select(F.explode(sides).alias("s")).where(
        F.col("s").isNotNull()
    ).select("s.*")
    return rows.groupBy("station").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("internal_departures", "outbound", "internal_arrivals", "inbound")]
    )
