"""Saved requests: totals, ranked hits and buckets agree with the single jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from edge_rows import edge_rows
from feed_files import deliver
from salescope.operators import search
from salescope.plans import loads, searches
from salescope.schemas import SEARCH_REQUEST
from salescope.sources import read_table
from salescope.streaming import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="module")
def results(spark, folder):
    return searches.saved_request_results(spark, folder).collect()


def test_every_request_has_one_summary_row(spark, folder, results):
    requests = {r["request_id"]: r for r in read_table(spark, folder, "search_requests").collect()}
    summaries = [r for r in results if r["rank"] == 0]
    assert sorted(r["request_id"] for r in summaries) == sorted(requests)
    hits = {r["request_id"]: r["hits"] for r in searches.saved_request_hit_counts(spark, folder).collect()}
    for row in summaries:
        if row["request_id"] in hits:
            assert row["total"] == hits[row["request_id"]]


def test_ranked_rows_follow_sizes(spark, folder, results):
    sizes = {r["request_id"]: (r["kind"], r["size"]) for r in read_table(spark, folder, "search_requests").collect()}
    by_request: dict[int, list] = {}
    for r in results:
        if r["rank"] > 0:
            by_request.setdefault(r["request_id"], []).append(r)
    for rid, rows in by_request.items():
        kind, size = sizes[rid]
        limit = size or (searches.DEFAULT_BUCKETS if kind in searches.BUCKET_KINDS else 0)
        assert sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
        assert len(rows) <= limit


def test_text_hits_equal_top_hits(spark, folder, results):
    phone = [r for r in read_table(spark, folder, "search_requests").where(F.col("kind") == "match").collect()
             if r["text"] == "phone"][0]
    got = sorted((r["rank"], r["seq"], round(r["score"], 9)) for r in results if r["request_id"] == phone["request_id"] and r["rank"] > 0)
    want = sorted((r["rank"], r["seq"], round(r["score"], 9)) for r in searches.top_hits(spark, folder, text="phone", size=phone["size"]).collect())
    assert got == want


def test_stored_index_gives_the_same_hits(spark, folder, results):
    got = sorted((r["request_id"], r["rank"], r["seq"], round(r["score"], 9)) for r in loads.stored_index_search(spark, folder).collect())
    want = sorted((r["request_id"], r["rank"], r["seq"], round(r["score"], 9)) for r in results if r["rank"] > 0 and r["seq"] is not None)
    assert got and got == want


def test_index_grows_without_repeats(spark, scratch):
    rows = {r[0]: r for r in edge_rows()}
    requests = spark.createDataFrame(
        [(1, "match_all", 100), (2, "time_range", 100), (3, "match", 100)], "request_id long, kind string, size int"
    )
    empty = {f.name: F.lit(None).cast(f.dataType) for f in SEARCH_REQUEST.fields if f.name not in requests.columns}
    requests = requests.withColumns(empty)

    def search():
        jobs.wait(jobs.transaction_index_load(spark, f"{scratch}/feed", f"{scratch}/index", f"{scratch}/ck"))
        found = searches.search_index(jobs.read_search_index(spark, f"{scratch}/index/documents"), requests).collect()
        return sorted((r["request_id"], r["seq"]) for r in found)

    deliver(f"{scratch}/feed", "b1", [rows[s] for s in (5, 6, 7)], 1)
    assert search() == [(1, 5), (1, 6), (1, 7)]
    deliver(f"{scratch}/feed", "b2", [rows[s] for s in (1, 2, 6)], 2)
    assert search() == [(1, 1), (1, 2), (1, 5), (1, 6), (1, 7)]


def test_hits_are_cut_before_the_shuffle(spark):
    # Documents, some of them twice, and scores are made up for this test.
    docs = spark.range(0, 20000, 1, 4).union(spark.range(0, 50, 1, 1)).select(
        F.col("id").alias("seq"), F.lit(1.0).alias("all"), F.when(F.col("id") % 7 == 0, F.col("id") % 5 + 0.5).alias("some"), F.lit(None).cast("double").alias("none")
    )
    best = searches._best_per_task(docs, {1: 3, 2: 4, 3: 5})
    assert best.count() <= 5 * (3 + 4)
    got = sorted(map(tuple, searches._top_per_request(best.distinct(), {1: 3, 2: 4, 3: 5}).collect()))
    assert got == [(1, 1, 0, 1.0), (1, 2, 1, 1.0), (1, 3, 2, 1.0), (2, 1, 14, 4.5), (2, 2, 49, 4.5), (2, 3, 84, 4.5), (2, 4, 119, 4.5)]


def test_request_texts_are_not_tokenized_per_document(spark):
    docs = spark.createDataFrame([(1, "Café Noir"), (2, "noir")], "seq long, name string")
    for text in ("CAFÉ", "Cafe noir"):
        words = search.many_query_tokens(spark, [text])[text]
        found = docs.where(search.match_text("name", text, F.split(F.lower("name"), " "), words))
        assert "regexp_extract_all" not in found._jdf.queryExecution().optimizedPlan().toString()
        assert found.collect() == docs.where(search.match_text("name", text)).collect() != []
