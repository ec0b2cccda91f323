"""Parsing feed lines into trips, with a reason for every rejected line.

A line is a trip when, after dropping a leading byte-order mark and outer
white space, it is one JSON object that holds all seven report fields:
``ageRange``, ``user_day_code``, ``idunplug_station``, ``idplug_station``,
``travel_time``, ``user_type`` and ``unplug_hourTime`` (an object with
``$date``). All but ``user_day_code`` must be non-null, the five numeric ones
must be integers (a JSON number or a string of decimal digits, so ``"64"`` is
valid and ``"x"`` or ``600.5`` are not), and the first ten characters of
``$date`` must be a real ``yyyy-MM-dd`` date, read as written whatever the
time or offset. Extra keys are ignored.

Everything is one ``from_json`` per line plus column expressions; the key
list of a line is only parsed again when its rider code is NULL, to tell an
explicit null from a missing key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridership.functions.calendar import date_from_text
from ridership.schema import (
    FEED_LINE_SCHEMA,
    INTEGER_FEED_KEYS,
    OID_SCHEMA,
    PARSED_LINE_COLUMNS,
)

_INTEGER_TEXT = r"^-?[0-9]+\z"
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def _clean_text(line: Column) -> Column:
    without_bom = F.regexp_replace(line, r"^\x{FEFF}", "")
    return F.regexp_replace(without_bom, r"^\s+|\s+$", "")


def _integer(value: Column, type_name: str) -> Column:
    return F.when(value.rlike(_INTEGER_TEXT), value.try_cast(type_name))


def _is_one_value(text: Column) -> Column:
    """False where the text closes the brackets put around it and goes on behind them.

    As the value of a key such a text is no valid JSON. Only lines with a ']' behind a '}' are looked at.
    """
    keys = F.json_object_keys(F.concat(F.lit('{"r":'), text, F.lit("}")))
    return F.when(text.rlike(r"\}[^\]]*\]"), F.coalesce(F.size(keys) == 1, F.lit(False))).otherwise(F.lit(True))


def check_lines(lines: DataFrame) -> DataFrame:
    """Parse landed lines and attach a rejection ``reason`` (NULL for a trip).

    Input columns: ``source_file``, ``line_no``, ``line``. Output: those plus
    the trip columns and ``reason``.
    """
    text = _clean_text(F.col("line"))
    # Parsed values are produced by generators: Catalyst does not push the
    # validity filter through a generator, so each line is parsed once
    # instead of once per reference in the rejection reason.
    parsed = lines.select(
        "source_file", "line_no", "line",
        F.inline(F.array(F.struct(
            text.alias("_text"),
            # Inside brackets a second object or any junk on the line shows.
            F.from_json(F.concat(F.lit("["), text, F.lit("]")), FEED_LINE_SCHEMA, _JSON_OPTIONS).alias("_all"),
            _is_one_value(text).alias("_alone"),
        ))),
    )
    j = F.get("_all", F.lit(0))
    # An explicit null rider code is allowed; a missing key is not.
    has_code_key = F.when(j.getField("user_day_code").isNotNull(), F.lit(True)).otherwise(
        F.coalesce(F.array_contains(F.json_object_keys(F.col("_text")), "user_day_code"), F.lit(False))
    )
    parsed = parsed.select(
        "*",
        F.inline(F.array(F.struct(
            j.getField("unplug_hourTime").getField("$date").alias("_date_text"),
            has_code_key.alias("_has_code_key"),
            F.from_json(j.getField("_id"), OID_SCHEMA).getField("$oid").alias("_oid"),
        ))),
    )
    is_object = (
        F.coalesce(F.size("_all") == 1, F.lit(False))
        & j.isNotNull()
        & F.col("_alone")
        & F.col("_text").startswith("{")
        & F.col("_text").endswith("}")
    )
    ints = {
        "ageRange": _integer(j.getField("ageRange"), "int"),
        "user_type": _integer(j.getField("user_type"), "int"),
        "idunplug_station": _integer(j.getField("idunplug_station"), "bigint"),
        "idplug_station": _integer(j.getField("idplug_station"), "bigint"),
        "travel_time": _integer(j.getField("travel_time"), "bigint"),
    }
    date_text = F.col("_date_text")
    trip_date = date_from_text(date_text)
    has_code_key = F.col("_has_code_key")

    reason = F.when(F.col("_text") == "", F.lit("blank line")).when(
        ~is_object, F.lit("not one JSON object")
    )
    for key in INTEGER_FEED_KEYS:
        reason = reason.when(j.getField(key).isNull(), F.lit(f"{key} missing or null"))
    reason = reason.when(j.getField("unplug_hourTime").isNull(), F.lit("unplug_hourTime not an object, missing or null"))
    reason = reason.when(~has_code_key, F.lit("user_day_code missing"))
    for key in INTEGER_FEED_KEYS:
        reason = reason.when(ints[key].isNull(), F.lit(f"{key} is not an integer"))
    reason = reason.when(date_text.isNull(), F.lit("unplug_hourTime has no $date"))
    reason = reason.when(trip_date.isNull(), F.lit("$date does not start with a real yyyy-MM-dd date"))

    return parsed.select(
        "source_file",
        "line_no",
        "line",
        F.col("_oid").alias("trip_oid"),
        j.getField("user_day_code").alias("user_day_code"),
        ints["idunplug_station"].alias("start_station"),
        ints["idplug_station"].alias("end_station"),
        trip_date.alias("trip_date"),
        ints["travel_time"].alias("travel_time_s"),
        ints["ageRange"].alias("age_range"),
        ints["user_type"].alias("user_type"),
        reason.alias("reason"),
    )


class InvalidLinesError(ValueError):
    """Raised by a strict parse when some lines are not trips."""


def parse_trip_lines(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Valid lines as trips: ``source_file, line_no`` plus the trip columns.

    By default invalid lines are left out (see :func:`quarantine_trip_lines`).
    With ``strict`` the lines are checked first, as their own job, and any
    invalid line raises :class:`InvalidLinesError` naming the first few.
    """
    checked = check_lines(lines)
    if strict:
        bad = checked.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason")
        first = bad.limit(5).collect()
        if first:
            listed = "; ".join(f"{r['source_file']}:{r['line_no']} {r['reason']}" for r in first)
            raise InvalidLinesError(f"invalid trip lines, first ones: {listed}")
    return checked.where(F.col("reason").isNull()).select(*PARSED_LINE_COLUMNS)


def quarantine_trip_lines(lines: DataFrame) -> DataFrame:
    """Rejected lines with their original text and a short reason."""
    return check_lines(lines).where(F.col("reason").isNotNull()).select(
        "source_file", "line_no", "line", "reason"
    )


def feed_quality_by_file(lines: DataFrame) -> DataFrame:
    """Per scanned feed file: lines, valid lines, and rejected lines by cause.

    Causes: ``blank``, ``not_json`` (not one JSON object), ``missing_field``
    (a required key missing or null), ``not_integer`` and ``bad_date``.
    """
    reason = F.col("reason")
    checked = check_lines(lines)
    return checked.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(reason.isNull()).alias("valid_lines"),
        F.count_if(reason.isNotNull()).alias("rejected_lines"),
        F.count_if(reason == "blank line").alias("blank"),
        F.count_if(reason == "not one JSON object").alias("not_json"),
        F.count_if(reason.endswith("missing or null") | (reason == "user_day_code missing")).alias("missing_field"),
        F.count_if(reason.endswith("is not an integer")).alias("not_integer"),
        F.count_if(reason.contains("$date")).alias("bad_date"),
    )
