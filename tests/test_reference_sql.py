"""Every job with reference SQL returns what the SQL returns, on clean and odd data."""

from __future__ import annotations

import importlib
import os
import pkgutil

import pytest

import ridership.jobs
from ridership.jobs.reference_sql import reference_sql

from compare import assert_same_rows, duckdb_result


def _job(name):
    for info in pkgutil.iter_modules(ridership.jobs.__path__):
        module = importlib.import_module(f"ridership.jobs.{info.name}")
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


SQL = reference_sql()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, name, folder):
    data_dir = os.path.join(data_root, folder)
    got = _job(name)(spark, data_dir)
    want = duckdb_result(SQL[name], data_dir)
    assert_same_rows(got, want)
