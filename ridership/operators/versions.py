"""Trip versions: deduplication, redeliveries, merges and feed quality.

The feed redelivers trips: exact repeats (a line twice in a file) and
corrections (same ``trip_oid`` with other values, later ``loaded_at``). The
winner of a trip id is chosen with one ``max`` over a struct whose leading
fields are the precedence keys, an algebraic aggregate that pre-aggregates
in every task, so a trip id delivered many times is never gathered in one
place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridership.functions.calendar import date_from_text
from ridership.schema import TRIP_COLUMNS, TRIP_LOG_COLUMNS
from ridership.session import broadcast_if_small, materialize
from ridership.sources.history import departure_text, log_trips


def _pick_max(df: DataFrame, key: str, order: list[Column], payload: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` (then payload) values."""
    ordered = F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(order)],
        *[F.col(c).alias(c) for c in payload],
    )
    best = df.groupBy(key).agg(F.max(ordered).alias("_best"))
    return best.select(key, *[F.col(f"_best.{c}").alias(c) for c in payload])


def latest_trip_versions(log: DataFrame) -> DataFrame:
    """One row per trip id: the latest ``loaded_at``, then the greatest ``source_file``.

    Exact repeats collapse; invalid rows and nulls are kept; columns unchanged.
    """
    payload = [c for c in TRIP_LOG_COLUMNS if c != "trip_oid"]
    picked = _pick_max(log, "trip_oid", [F.col("loaded_at"), F.col("source_file")], payload)
    return picked.select(*TRIP_LOG_COLUMNS)


def redelivered_trips(log: DataFrame) -> DataFrame:
    """Trip ids delivered two or more times, with how many distinct versions they carry.

    A version is a distinct combination of the trip fields, NULL equal to NULL.
    """
    version = F.struct(
        "user_day_code", "idunplug_station", "idplug_station", departure_text().alias("date_text"),
        "travel_time", "ageRange", "user_type",
    )
    # Distinct counts multiply their rows, so first only the few ids delivered again are kept.
    again = log.groupBy("trip_oid").agg(F.count(F.lit(1)).alias("n")).where("n >= 2").select(F.col("trip_oid").alias("again"))
    again = broadcast_if_small(materialize(again, "redelivered-ids"))
    grouped = log.join(again, F.col("trip_oid").eqNullSafe(F.col("again")), "left_semi").groupBy("trip_oid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(version).alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        F.count_distinct("source_file").alias("files"),
    )
    return grouped.select(
        "trip_oid", "rows", F.col("versions").cast("bigint"), "first_loaded_at", "last_loaded_at",
        F.col("files").cast("bigint"),
    )


def data_quality_by_file(log: DataFrame) -> DataFrame:
    """Per feed file: rows, distinct ids, missing fields, bad dates, odd codes and invalid rows."""
    trip_date = date_from_text(departure_text())
    valid = (
        F.col("idunplug_station").isNotNull() & F.col("idplug_station").isNotNull()
        & F.col("travel_time").isNotNull() & F.col("ageRange").isNotNull()
        & F.col("user_type").isNotNull() & trip_date.isNotNull()
    )
    odd = (F.col("ageRange").isNotNull() & ~F.col("ageRange").between(0, 6)) | (
        F.col("user_type").isNotNull() & ~F.col("user_type").between(0, 3)
    )
    return log.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("trip_oid").cast("bigint").alias("distinct_oids"),
        F.count_if(F.col("user_day_code").isNull()).alias("null_code"),
        F.count_if(F.col("idplug_station").isNull()).alias("null_destination"),
        F.count_if(F.col("travel_time").isNull()).alias("null_duration"),
        F.count_if(F.col("ageRange").isNull()).alias("null_age"),
        F.count_if(trip_date.isNull()).alias("bad_date"),
        F.count_if(odd).alias("odd_codes"),
        F.count_if(F.col("travel_time") < 0).alias("negative_duration"),
        F.count_if(~valid).alias("invalid_rows"),
    )


def late_loads_by_month(log: DataFrame, late_after_days: float = 10.0) -> DataFrame:
    """How late rows were loaded after their month closed (00:00 UTC of the next month's first day)."""
    trip_date = date_from_text(departure_text())
    due_day = F.add_months(F.trunc(trip_date, "month"), 1)
    lag_days = (F.unix_micros("loaded_at") / 1e6 - F.unix_date(due_day).cast("double") * 86400.0) / 86400.0
    dated = log.select(trip_date.alias("trip_date"), lag_days.alias("lag_days")).where(
        F.col("trip_date").isNotNull()
    )
    return dated.groupBy(F.year("trip_date").alias("year"), F.month("trip_date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lag_days") > late_after_days).alias("late_rows"),
        F.max("lag_days").alias("max_lag_days"),
    )


def merge_trip_feed(log: DataFrame, feed: DataFrame) -> DataFrame:
    """One current version per trip id from the history and newly parsed feed lines.

    A feed version beats any history version; among feed versions the
    greatest ``source_file`` then ``line_no`` wins; among history versions
    the latest ``loaded_at`` then greatest ``source_file``. Merging the same
    feed again gives the same result.
    """
    history = log_trips(log, "loaded_at", "source_file").select(
        F.lit(0).alias("_is_feed"), "loaded_at", "source_file", F.lit(None).cast("bigint").alias("line_no"),
        *TRIP_COLUMNS,
    )
    landed = feed.where(F.col("trip_oid").isNotNull()).select(
        F.lit(1).alias("_is_feed"), F.lit(None).cast("timestamp").alias("loaded_at"), "source_file", "line_no",
        *TRIP_COLUMNS,
    )
    versions = history.unionByName(landed)
    payload = ["_is_feed"] + [c for c in TRIP_COLUMNS if c != "trip_oid"]
    order = [F.col("_is_feed"), F.col("loaded_at"), F.col("source_file"), F.col("line_no")]
    picked = _pick_max(versions, "trip_oid", order, payload)
    return picked.select(
        *TRIP_COLUMNS,
        F.when(F.col("_is_feed") == 1, F.lit("feed")).otherwise(F.lit("log")).alias("origin_table"),
    )


def update_trips(current: DataFrame, feed: DataFrame) -> DataFrame:
    """:func:`merge_trip_feed` from its own earlier result and the lines that came since.

    Only the feed is ranked. Trips that it doesn't name stay where they are: their
    ids are looked up in the feed's, and the history is not shuffled for it.
    """
    landed = materialize(latest_feed_versions(feed).select(*TRIP_COLUMNS), "feed-trips")
    untouched = current.join(broadcast_if_small(landed.select("trip_oid")), "trip_oid", "left_anti")
    return untouched.select(*TRIP_COLUMNS, "origin_table").unionByName(landed.withColumn("origin_table", F.lit("feed")))


def latest_feed_versions(feed: DataFrame) -> DataFrame:
    """Per trip id of parsed feed lines: the line of the greatest file, then line number."""
    payload = [c for c in ("source_file", "line_no") + TRIP_COLUMNS if c != "trip_oid"]
    order = [F.col("source_file"), F.col("line_no")]
    return _pick_max(feed.where(F.col("trip_oid").isNotNull()), "trip_oid", order, payload)


def feed_log_diff(log: DataFrame, feed: DataFrame) -> DataFrame:
    """For trip ids in both the history and the feed: how many fields the feed changes.

    Compared with NULL equal to NULL: rider code, origin, destination, date
    text (first ten characters), duration, age range and user type.
    """
    # Written once: the id check, the semi-join and the comparison all read it.
    landed = materialize(latest_feed_versions(feed), "feed-versions")
    # Only history rows of trip ids that the feed touches are ranked: the
    # id list is semi-joined first, so the rest of the history is never
    # shuffled.
    ids = broadcast_if_small(landed.select("trip_oid"))
    touched = log.join(ids, "trip_oid", "left_semi")
    latest = latest_trip_versions(touched).select(
        "trip_oid",
        F.col("user_day_code").alias("l_code"),
        F.col("idunplug_station").alias("l_start"),
        F.col("idplug_station").alias("l_end"),
        date_from_text(departure_text()).alias("l_date"),
        F.col("travel_time").alias("l_seconds"),
        F.col("ageRange").alias("l_age"),
        F.col("user_type").alias("l_type"),
    )
    newest = landed.select(
        "trip_oid",
        F.col("user_day_code").alias("f_code"),
        F.col("start_station").alias("f_start"),
        F.col("end_station").alias("f_end"),
        F.col("trip_date").alias("f_date"),
        F.col("travel_time_s").alias("f_seconds"),
        F.col("age_range").alias("f_age"),
        F.col("user_type").alias("f_type"),
    )
    joined = latest.join(newest, "trip_oid")
    fields = ("code", "start", "end", "date", "seconds", "age", "type")
    changed = sum((~F.col(f"l_{f}").eqNullSafe(F.col(f"f_{f}"))).cast("int") for f in fields)
    return joined.select(
        "trip_oid",
        changed.cast("int").alias("changed_fields"),
        F.col("l_seconds").alias("log_seconds"),
        F.col("f_seconds").alias("feed_seconds"),
    )
