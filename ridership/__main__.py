"""Command line: run the usage report or the file ingest.

    python -m ridership report FOLDER [--stations 64-91] [--season Primavera]
                                      [--output PATH] [--quarantine PATH]
    python -m ridership ingest FOLDER TABLE [--watch]

``--stations`` takes a comma-separated list of ids and ranges (``64-91,120``)
or ``all`` for no district scope.
"""

from __future__ import annotations

import argparse
import sys

from ridership.schema import DEFAULT_DISTRICT, SEASONS, check_season


def station_list(text: str) -> list[int] | None:
    """Parse ``64-91,120`` into station ids; ``all`` means no station filter."""
    if text.strip().lower() == "all":
        return None
    ids: list[int] = []
    for part in text.split(","):
        part = part.strip()
        if "-" in part:
            lo, hi = (int(x) for x in part.split("-", 1))
            ids.extend(range(lo, hi + 1))
        elif part:
            ids.append(int(part))
    return ids


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ridership", description="Bike-share trip reports on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("report", help="the usage report over a landing folder of JSON trip files")
    rep.add_argument("folder")
    rep.add_argument("--stations", default=f"{DEFAULT_DISTRICT[0]}-{DEFAULT_DISTRICT[-1]}")
    rep.add_argument("--season", choices=SEASONS, default=None)
    rep.add_argument("--output")
    rep.add_argument("--quarantine")
    ing = sub.add_parser("ingest", help="land the JSON trip files as a typed trips table")
    ing.add_argument("folder")
    ing.add_argument("table")
    ing.add_argument("--watch", action="store_true", help="keep watching the folder for new files")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    if args.command == "report":
        check_season(args.season)
        stations = station_list(args.stations)
        spark = SparkSession.builder.appName("ridership-report").getOrCreate()
        from ridership.plans.report import usage_report, with_group_labels

        report = usage_report(spark, args.folder, stations, args.season, args.output, args.quarantine)
        with_group_labels(report).orderBy("section", "group_key").show(200, truncate=False)
        return 0
    spark = SparkSession.builder.appName("ridership-ingest").getOrCreate()
    from ridership.streaming.ingest import start_ingest

    query = start_ingest(spark, args.folder, args.table, available_now=not args.watch)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
