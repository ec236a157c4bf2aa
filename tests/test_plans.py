"""Physical plans: no Python in batch jobs, filters and pruning reach the scan."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from registry import BATCH_JOBS
from salescope.plans import reports, searches

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_batch_plans_run_no_python(spark, folder, name):
    text = plan_text(BATCH_JOBS[name](spark, folder))
    assert not any(node in text for node in PYTHON_NODES), name


def test_term_filter_and_pruning_reach_the_scan(spark, folder):
    text = plan_text(searches.term_match(spark, folder, value="Kenya"))
    assert "EqualTo(country,Kenya)" in text
    assert "ReadSchema: struct<seq:bigint,country:string>" in text


def test_geo_filter_pushes_a_latitude_band(spark, folder):
    text = plan_text(searches.geo_distance(spark, folder))
    assert "GreaterThanOrEqual(latitude," in text and "LessThanOrEqual(latitude," in text


def test_time_filter_is_constant_folded_into_the_scan(spark, folder):
    text = plan_text(searches.time_range(spark, folder))
    assert "GreaterThanOrEqual(timestamp,2024-03-23 00:00:00" in text


def test_spend_reads_only_needed_columns(spark, folder):
    text = plan_text(reports.customer_spend(spark, folder))
    assert "ReadSchema: struct<seq:bigint,customer_id:string,quantity:int,price:double,email:string>" in text
    assert "card_number" not in text


def test_aggregates_combine_map_side(spark, folder):
    text = plan_text(reports.country_counts(spark, folder))
    # One partial aggregate before each shuffle, one final after it.
    assert text.count("HashAggregate") >= 4


def test_time_search_on_the_index_reads_only_its_days(spark, folder, tmp_path):
    from pyspark.sql import functions as F

    from salescope.operators import search
    from salescope.streaming import jobs

    out = str(tmp_path / "idx")
    jobs.wait(jobs.transaction_index_load(spark, folder, out, str(tmp_path / "ck"), "sale_events.parquet"))
    docs = jobs.read_transaction_documents(spark, f"{out}/documents", keep_day=True)
    now = F.to_timestamp(F.lit("2024-03-30 12:00:00"))
    hits = docs.where(search.time_range("timestamp", 7, now, day="day")).select("seq")
    text = plan_text(hits)
    assert "PartitionFilters: [isnotnull(day" in text and "2024-03-23" in text
    plain = docs.where(search.time_range("timestamp", 7, now)).select("seq")
    assert sorted(r[0] for r in hits.collect()) == sorted(r[0] for r in plain.collect())


def test_latest_by_seq_needs_one_shuffle(spark, folder):
    text = plan_text(reports.customer_upsert(spark, folder))
    physical = text.split("\n\n(")[0]
    assert physical.count("Exchange") == 1


def test_saved_requests_cut_hits_before_the_shuffle(spark):
    from salescope.plans.searches import _top_per_request

    pairs = spark.range(10_000).selectExpr("id % 3 AS request_id", "id AS seq", "1.0D AS score")
    plan = _top_per_request(pairs, {0: 5, 1: 10, 2: 0})._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("WindowGroupLimit") > plan.rindex("Exchange hashpartitioning")
