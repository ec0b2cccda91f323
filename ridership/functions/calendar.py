"""Calendar columns derived from the feed's departure text.

The feed writes the local departure time as text such as
``2019-03-04T07:00:00.000+0100``. The report reads the date as written,
ignoring time and offset, so dates never move with the session time zone.
All functions here build JVM-side column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridership.schema import SEASON_BOUNDS, WEEKDAY_NAMES

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_HOUR_TEXT = r"^[0-9]{2}$"


def date_from_text(text: Column) -> Column:
    """The date of the first ten characters of ``text``; NULL unless a real yyyy-MM-dd."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(_DATE_TEXT), F.try_to_date(head, "yyyy-MM-dd"))


def hour_from_text(text: Column) -> Column:
    """Local hour 0-23 written after the 'T' (characters 12-13); NULL when absent."""
    digits = F.substring(text, 12, 2)
    hour = F.when(
        (F.substring(text, 11, 1) == "T") & digits.rlike(_HOUR_TEXT),
        digits.cast("int"),
    )
    return F.when(hour.between(0, 23), hour)


def weekday(date: Column, assume_year: int | None = None) -> Column:
    """Weekday 0 (Monday) to 6 (Sunday).

    With ``assume_year`` the month and day are moved into that year first,
    as the original report did; 29 February then has no weekday in a common
    year.
    """
    if assume_year is not None:
        date = F.try_to_date(
            F.format_string("%04d-%02d-%02d", F.lit(assume_year), F.month(date), F.dayofmonth(date)),
            "yyyy-MM-dd",
        )
    return F.weekday(date)


def month_day(date: Column) -> Column:
    """month * 100 + day, the key the season bounds compare."""
    return F.month(date) * 100 + F.dayofmonth(date)


def season(date: Column) -> Column:
    """Season name by the fixed inclusive bounds; NULL for a NULL date."""
    md = month_day(date)
    expr = None
    fallback = None
    for name, bounds in SEASON_BOUNDS.items():
        if bounds is None:
            fallback = name
            continue
        (m0, d0), (m1, d1) = bounds
        cond = md.between(m0 * 100 + d0, m1 * 100 + d1)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return F.when(date.isNotNull(), expr.otherwise(F.lit(fallback)))


def weekday_name(code: Column) -> Column:
    """Spanish weekday name of a 0-6 code; NULL outside the domain."""
    return F.get(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), code)


def days_in_month(year: Column, month: Column) -> Column:
    """Number of days of a calendar month."""
    first = F.make_date(year, month, F.lit(1))
    return F.dayofmonth(F.last_day(first))
