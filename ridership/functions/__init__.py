"""Column expressions: calendar parts, seasons and code labels."""

from ridership.functions.calendar import (
    date_from_text,
    days_in_month,
    hour_from_text,
    season,
    weekday,
    weekday_name,
)
from ridership.functions.columns import with_calendar, with_labels
from ridership.functions.labels import age_range_label, user_type_label

__all__ = [
    "age_range_label",
    "date_from_text",
    "days_in_month",
    "hour_from_text",
    "season",
    "user_type_label",
    "weekday",
    "weekday_name",
    "with_calendar",
    "with_labels",
]
