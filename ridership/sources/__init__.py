"""Sources: landing-folder lines, feed parsing and the typed trip history."""

from ridership.sources.feed import check_lines, parse_trip_lines, quarantine_trip_lines
from ridership.sources.history import log_trips, union_batches, valid_trips, with_hour
from ridership.sources.lines import read_trip_files, select_trip_files
from ridership.sources.tables import load_stations, load_trip_lines, load_trip_log

__all__ = [
    "check_lines",
    "load_stations",
    "load_trip_lines",
    "load_trip_log",
    "log_trips",
    "parse_trip_lines",
    "quarantine_trip_lines",
    "read_trip_files",
    "select_trip_files",
    "union_batches",
    "valid_trips",
    "with_hour",
]
