"""Approximate answers that stay cheap over the whole history.

Quantiles and distinct counts use Spark's mergeable sketches (Greenwald-Khanna
summaries and HyperLogLog++), whose state per group is bounded whatever the
group's size; the sample is a per-row Bernoulli draw.
"""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridership.session import materialize

# Rank accuracy of the quantile sketch: relative rank error about 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def duration_quantiles(trips: DataFrame, by: str = "user_type") -> DataFrame:
    """Exact trip count and approximate 50th, 90th and 99th duration percentiles per code."""
    grouped = trips.groupBy(by).agg(
        F.count(F.lit(1)).alias("trips"),
        F.percentile_approx("travel_time_s", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return grouped.select(
        by, "trips",
        F.col("q")[0].cast("bigint").alias("p50_seconds"),
        F.col("q")[1].cast("bigint").alias("p90_seconds"),
        F.col("q")[2].cast("bigint").alias("p99_seconds"),
    )


def approx_distinct_riders_by_day(trips: DataFrame) -> DataFrame:
    """Exact trips and approximate distinct rider-day codes per trip date."""
    return trips.groupBy("trip_date").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct("user_day_code", DISTINCT_RSD).cast("bigint").alias("riders"),
    )


def route_heavy_hitters(trips: DataFrame, share: float = 0.005, slack: float = 0.0005) -> DataFrame:
    """Routes carrying at least ``share`` of all trips, with their counts, in one pass.

    Route counts are pre-aggregated in every task, so the shuffled table has
    one row per route and task; it is bounded by stations squared, never by
    trips. Routes are kept from ``share - slack`` up, which is within the
    tolerance band of the definition and so needs no second pass.
    """
    routes = trips.groupBy("start_station", "end_station").agg(F.count(F.lit(1)).alias("trips"))
    routes = materialize(routes, "route-counts")
    total = routes.agg(F.sum("trips").alias("n")).first()["n"] or 0
    return routes.where(F.col("trips") >= F.lit((share - slack) * total)).select(
        "start_station", "end_station", "trips"
    )


def stratified_sample(
    trips: DataFrame,
    by: str,
    fraction: float | Mapping[int, float],
    seed: int = 17,
    default_fraction: float | None = None,
) -> DataFrame:
    """A Bernoulli sample per stratum of ``by``: each row kept with its stratum's fraction.

    ``fraction`` is one fraction for every stratum or a mapping per code (with
    ``default_fraction`` for codes not listed). Each row is taken at most once.
    """
    if isinstance(fraction, Mapping):
        expr = None
        for code, f in fraction.items():
            cond = F.col(by) == F.lit(code)
            expr = F.when(cond, F.lit(float(f))) if expr is None else expr.when(cond, F.lit(float(f)))
        keep = expr.otherwise(F.lit(float(default_fraction or 0.0)))
    else:
        keep = F.lit(float(fraction))
    return trips.where(F.rand(seed) < keep)
