"""Days on which a station's level of demand changed for good.

A station's level is its share of the whole city's departures, so seasons,
weather and city-wide breaks cancel out. The mean share of the weeks before a
day is held against that of the weeks after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridership.session import materialize

DAYS = 56
MIN_SCORE = 5.0
MIN_CHANGE = 0.3


def station_demand_shifts(trips: DataFrame, days: int = DAYS, min_score: float = MIN_SCORE, min_change: float = MIN_CHANGE) -> DataFrame:
    """station, changed_on, share_before, share_after and score of each shift.

    Shares are of all departures, over ``days`` days on either side. The score
    is the difference in standard errors of a count. A shift is the day with the
    highest score within ``days`` days, if that is at least ``min_score`` and the
    share changed by at least ``min_change`` of the higher level. Days nearer than
    that to the first or last trip have too little on one side to tell.

    Trips are counted per station and day first; a station's days are its only rows from then on.
    """
    daily = materialize(trips.groupBy(F.col("start_station").alias("station"), "trip_date").agg(F.count("*").alias("departures")), "daily-departures")
    first, last = daily.agg(F.min("trip_date"), F.max("trip_date")).first()
    every_day = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("trip_date")
    city = daily.groupBy("trip_date").agg(F.sum("departures").alias("all_departures"))
    calendar = daily.sparkSession.range(1).select(every_day).join(city, "trip_date", "left")
    number = F.datediff("trip_date", F.lit("1970-01-01"))
    around = Window.orderBy("number")
    before, after = (-days, -1), (0, days - 1)
    total = lambda what, window, part: F.coalesce(F.sum(what).over(window.rangeBetween(*part)), F.lit(0))
    # The city's totals are one small row per day; the window over them has no more rows than that.
    city = calendar.select("trip_date", number.alias("number"), "all_departures").select(
        "trip_date", "number", total("all_departures", around, before).alias("all_before"), total("all_departures", around, after).alias("all_after"),
        (F.col("number") - F.min("number").over(Window.partitionBy()) >= days).alias("enough_before"),
        (F.max("number").over(Window.partitionBy()) - F.col("number") >= days - 1).alias("enough_after"),
    )
    own = Window.partitionBy("station").orderBy("number")
    days_of = daily.select("station").distinct().select("station", every_day)
    levels = days_of.join(daily, ["station", "trip_date"], "left").join(city, "trip_date").where("all_before > 0 OR all_after > 0")
    levels = levels.withColumn("n_before", total("departures", own, before)).withColumn("n_after", total("departures", own, after))
    share_before, share_after = F.try_divide("n_before", "all_before"), F.try_divide("n_after", "all_after")
    pooled = (F.col("n_before") + F.col("n_after")) / (F.col("all_before") + F.col("all_after"))
    error = F.sqrt(pooled * (1 - pooled) * (1 / F.col("all_before") + 1 / F.col("all_after")))
    judged = levels.where("enough_before AND enough_after AND all_before > 0 AND all_after > 0").select(
        "station", "number", F.col("trip_date").alias("changed_on"), share_before.alias("share_before"), share_after.alias("share_after"),
        F.coalesce(F.try_divide(F.abs(share_after - share_before), error), F.lit(0.0)).alias("score"),
    )
    near = own.rangeBetween(-days, days)
    best = F.max(F.struct("score", -F.col("number"))).over(near)
    change = F.abs(F.col("share_after") - F.col("share_before")) / F.greatest("share_before", "share_after")
    return judged.withColumn("best", best).where(
        (F.col("score") >= min_score) & (F.col("best") == F.struct("score", -F.col("number"))) & (change >= min_change)
    ).select("station", "changed_on", "share_before", "share_after", "score")
