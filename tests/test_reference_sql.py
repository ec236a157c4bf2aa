"""Each batch job equals its reference SQL run in DuckDB."""

from __future__ import annotations

import os

import pytest

import compare
from registry import BATCH_JOBS
from salescope.plans import sql

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections(data_dir):
    return {f: compare.duck(os.path.join(data_dir, f)) for f in FOLDERS if os.path.isdir(os.path.join(data_dir, f))}


def test_every_reference_has_a_job():
    assert set(sql.names()) <= set(BATCH_JOBS)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql(spark, data_dir, connections, folder, name):
    if folder not in connections:
        pytest.skip(f"no {folder} tables")
    path = os.path.join(data_dir, folder)
    got = compare.spark_rows(BATCH_JOBS[name](spark, path))
    want = compare.duck_rows(connections[folder], sql.load(name))
    problem = compare.diff(got, want)
    assert problem is None, problem
