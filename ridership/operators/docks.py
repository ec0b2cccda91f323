"""Where bikes stand, from the docks' own ride log.

The log has one row per ride with exact times; a ride may be logged more than
once. A bike's rides are ordered by departure, then ride id. Between two rides
it stands where the first one ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridership.session import broadcast_if_small, materialize

_HOUR = 3_600_000_000
_DAY = 24 * _HOUR


def bike_steps(rides: DataFrame) -> DataFrame:
    """Each ride once, with the start of the same bike's next ride (null for its last)."""
    by_bike = Window.partitionBy("bike_id").orderBy("started_at", "ride_id")
    return rides.dropDuplicates(["ride_id"]).select(
        "*",
        F.lead("start_station").over(by_bike).alias("next_station"),
        F.lead("started_at").over(by_bike).alias("next_started_at"),
        (F.row_number().over(by_bike) == 1).alias("is_first"),
    )


def bike_relocations(rides: DataFrame) -> DataFrame:
    """Every time a bike's next ride starts at another station than the last one ended."""
    moved = F.col("end_station") != F.col("next_station")
    return bike_steps(rides).where(moved).select(
        "ride_id",
        "bike_id",
        F.col("end_station").alias("from_station"),
        F.col("next_station").alias("to_station"),
        F.col("ended_at").alias("left_at"),
        F.col("next_started_at").alias("found_at"),
    )


def station_levels(rides: DataFrame) -> DataFrame:
    """How many bikes stand at each station from one change to the next: station, day, at, until, change, bikes.

    Times are microseconds, days count from the log's first departure. See
    :func:`station_empty_time`. Each day of a station starts with a row.
    """
    span = rides.agg(F.min(F.unix_micros("started_at")).alias("a"), F.max(F.unix_micros("started_at")).alias("b")).first()
    first, last = span["a"] or 0, span["b"] or 0
    arrival = F.greatest(F.unix_micros("ended_at"), F.lit(first))
    leaving = F.coalesce(F.unix_micros("next_started_at"), F.lit(last))
    stay = lambda station, begin, end: F.struct(station.alias("station"), begin.alias("begin"), end.alias("end"))
    event = lambda at, change: F.struct(at.alias("at"), F.lit(change).cast("long").alias("change"))
    stays = bike_steps(rides).select(F.inline(F.array(
        stay(F.col("end_station"), F.when(F.col("ended_at").isNotNull(), arrival), leaving),
        stay(F.when(F.col("is_first"), F.col("start_station")), F.lit(first), F.unix_micros("started_at")),
    ))).where(F.col("station").isNotNull() & (F.col("begin") < F.col("end")))
    events = stays.select("station", F.inline(F.array(event(F.col("begin"), 1), event(F.col("end"), -1))))
    stations = rides.select(F.explode(F.array("start_station", "end_station")).alias("station")).distinct()
    mornings = stations.where(F.col("station").isNotNull()).select(
        "station", F.explode(F.sequence(F.lit(first), F.lit(last), F.lit(_DAY))).alias("at"), F.lit(0).cast("long").alias("change")
    )
    day = F.floor((F.col("at") - first) / _DAY)
    changes = events.unionByName(mornings).groupBy("station", day.alias("day"), "at").agg(F.sum("change").alias("change"))

    before = Window.partitionBy("station").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = changes.groupBy("station", "day").agg(F.sum("change").alias("net")).select(
        "station", "day", F.coalesce(F.sum("net").over(before), F.lit(0)).alias("opening")
    )
    in_day = Window.partitionBy("station", "day").orderBy("at")
    day_end = F.least(F.lit(first) + (F.col("day") + 1) * _DAY, F.lit(last))
    levels = changes.select(
        "station", "day", "at", "change",
        F.sum("change").over(in_day).alias("so_far"),
        F.least(F.coalesce(F.lead("at").over(in_day), day_end), F.lit(last)).alias("until"),
    ).join(opening, ["station", "day"])
    return levels.select("station", "day", "at", "until", "change", (F.col("opening") + F.col("so_far")).alias("bikes"))


def station_empty_time(rides: DataFrame) -> DataFrame:
    """Per station: hours that bikes stood there, hours without any, and how many such spells.

    Time counts from the log's first departure to its last. Before its first
    ride a bike stands where that ride starts; one carried elsewhere counts at
    the old station until its next ride.

    Arrivals and departures are summed per station and instant, then per day.
    A day starts with the stock that the days before leave, so a busy
    station's events are spread over as many groups as the log has days.
    """
    first = rides.agg(F.min(F.unix_micros("started_at"))).first()[0]
    levels = station_levels(rides).withColumn("time", F.col("until") - F.col("at"))
    empty = F.col("bikes") == 0
    begins = empty & (F.col("time") > 0) & ((F.col("change") != 0) | (F.col("at") == first))
    return levels.groupBy("station").agg(
        (F.sum(F.col("bikes") * F.col("time")) / _HOUR).alias("bike_hours"),
        (F.sum(F.when(empty, F.col("time")).otherwise(0)) / _HOUR).alias("empty_hours"),
        F.count_if(begins).alias("empty_spells"),
    )


def bike_idle_survival(rides: DataFrame) -> DataFrame:
    """How long returned bikes stand at each station before their next ride.

    A survival estimate: bikes that still stand there when the log ends count
    for as long as they are known to have stood. Stays that a van ended are
    left out. Per station: stays, unfinished, median_hours (null if fewer than
    half are known to have left by any time) and still_after_24h.

    Stays are counted per length first, so a busy station is no larger a
    group than the log has seconds.
    """
    last = rides.agg(F.max(F.unix_seconds("started_at"))).first()[0] or 0
    ended, following = F.unix_seconds("ended_at"), F.unix_seconds("next_started_at")
    steps = bike_steps(rides).where("end_station IS NOT NULL AND ended_at IS NOT NULL")
    steps = steps.where(F.col("next_started_at").isNull() | (F.col("next_station") == F.col("end_station")))
    stays = steps.select(
        F.col("end_station").alias("station"), (F.coalesce(following, F.lit(last)) - ended).alias("length"),
        following.isNotNull().cast("long").alias("finished"),
    ).where("length >= 0")
    lengths = stays.groupBy("station", "length").agg(F.count("*").alias("stays"), F.sum("finished").alias("finished"))
    longest_first = Window.partitionBy("station").orderBy(F.desc("length"))
    shortest_first = Window.partitionBy("station").orderBy("length")
    at_risk = lengths.withColumn("at_risk", F.sum("stays").over(longest_first))
    # The product of the shares that stay on, as a sum of logarithms; none is left where all go.
    all_go = F.max(F.col("finished") == F.col("at_risk")).over(shortest_first)
    kept = F.when(F.col("finished") < F.col("at_risk"), F.log1p(-F.col("finished") / F.col("at_risk"))).otherwise(0.0)
    left = at_risk.withColumn("left", F.when(all_go, 0.0).otherwise(F.exp(F.sum(kept).over(shortest_first))))
    return left.groupBy("station").agg(
        F.sum("stays").alias("stays"),
        F.sum(F.col("stays") - F.col("finished")).alias("unfinished"),
        (F.min(F.when(F.col("left") <= 0.5 + 1e-9, F.col("length"))) / 3600).alias("median_hours"),
        F.coalesce(F.min(F.when(F.col("length") <= 86_400, F.col("left"))), F.lit(1.0)).alias("still_after_24h"),
    )


def frequent_bike_tours(rides: DataFrame, share: float = 0.01, min_bikes: int = 2) -> DataFrame:
    """Sequences of three or more stations that many bikes follow without a van.

    Returns stations, bikes and times (overlapping ones included) of those that
    at least ``min_bikes`` and a ``share`` of all bikes follow. A round trip
    does not repeat its station. Sequences grow by one station at a time: a
    longer one can only be frequent if both its beginning and its end are.
    """
    needed = max(min_bikes, share * rides.select("bike_id").distinct().count())
    by_bike = Window.partitionBy("bike_id").orderBy("started_at", "ride_id")
    steps = rides.dropDuplicates(["ride_id"]).withColumn("before", F.lag("end_station").over(by_bike))
    broken = F.coalesce(F.col("before") != F.col("start_station"), F.lit(True))
    steps = steps.withColumn("tour", F.sum(broken.cast("long")).over(by_bike)).withColumn("first", broken)
    stop = F.filter(F.array(F.when(F.col("first"), F.col("start_station")), F.when(
        F.col("end_station") != F.col("start_station"), F.col("end_station"))), lambda s: s.isNotNull())
    stops = steps.select("bike_id", "tour", "started_at", "ride_id", F.posexplode(stop).alias("part", "station"))
    place = F.row_number().over(Window.partitionBy("bike_id").orderBy("started_at", "ride_id", "part"))
    stops = stops.select("bike_id", "tour", place.alias("place"), F.array("station").alias("stations"))
    found, length = None, 1
    along = Window.partitionBy("bike_id", "tour").orderBy("place")
    while True:
        following = F.when(F.lead("place").over(along) == F.col("place") + 1, F.lead("stations").over(along))
        longer = stops.withColumn("following", following).where("following IS NOT NULL").select(
            "bike_id", "tour", "place", F.concat("stations", F.slice("following", -1, 1)).alias("stations")
        )
        length += 1
        longer = materialize(longer, f"tours-of-{length}")
        counts = longer.groupBy("stations", "bike_id").agg(F.count("*").alias("times")).groupBy("stations").agg(
            F.count("*").alias("bikes"), F.sum("times").alias("times")
        )
        frequent = materialize(counts.where(F.col("bikes") >= needed), f"frequent-tours-of-{length}")
        if length > 2:
            found = frequent if found is None else found.unionByName(frequent)
        if frequent.isEmpty():
            return found if found is not None else frequent
        stops = longer.join(broadcast_if_small(frequent.select("stations")), "stations")
