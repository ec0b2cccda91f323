"""Physical plans: one scan and one shuffle for the report, pushdown, and no Python evaluation."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from ridership.jobs import city, quality, report
from ridership.operators.scope import scope_condition
from ridership.operators.sections import aggregate_sections, report_sections
from ridership.sources import history, tables


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def _count(plan: str, node: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node}\b", plan, re.M))


def test_report_cells_scan_and_shuffle_once(spark, small_dir):
    trips = history.valid_trips(tables.load_trip_log(spark, small_dir))
    agg = aggregate_sections(trips, report_sections(), in_scope=scope_condition(), coverage_keys=[()])
    plan = _plan(agg.table)
    assert _count(plan, "Scan parquet") == 1
    assert _count(plan, "Exchange") == 1
    assert "Expand" not in plan
    # Only the columns the report needs are read, down to the nested date text.
    read = re.search(r"ReadSchema: (struct<.*>)", plan).group(1)
    assert "zip_code" not in read and "loaded_at" not in read and "trip_oid" not in read


def test_district_list_reaches_the_scan(spark, small_dir):
    plan = _plan(report.top_origin_by_weekday(spark, small_dir))
    pushed = re.search(r"PushedFilters: \[(.*)\]", plan).group(1)
    assert "In(idunplug_station" in pushed


@pytest.mark.parametrize("job", [
    report.usage_report_by_season, report.station_counts, report.parse_trip_lines, report.union_batches,
    city.station_flow_matrix, city.linked_rider_days, city.rider_day_summary, city.route_median_duration,
    quality.latest_trip_versions, quality.merge_trip_feed,
])
def test_no_python_evaluation(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan and "MapInPandas" not in plan
