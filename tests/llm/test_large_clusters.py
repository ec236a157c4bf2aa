"""Large clusters of near-copy candidates are split before texts are compared."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from salescope.llm import jaccard

PASSAGE = " ".join(f"shared{i}" for i in range(20))


@pytest.fixture()
def documents(spark, monkeypatch):
    """Texts made up for the test: 30 have only a passage in common, three more are copies of the last but for a word."""
    monkeypatch.setattr(jaccard, "BLOCK_ROWS", 4)
    own = {i: " ".join(f"w{i}x{k}" for k in range(100)) + " " + PASSAGE for i in range(30)}
    copies = {30 + i: own[29].replace(f"w29x{9 * i + 20}", "other") for i in range(3)}
    return spark.createDataFrame(sorted((own | copies).items()), "doc_id long, text string").repartition(3)


def test_unrelated_documents_leave_a_large_cluster(spark, documents):
    docs = documents.withColumn("key", F.col("doc_id"))
    first = jaccard.gram_sets(documents, 5).select(F.col("doc_id").alias("node"), "n")
    members = first.withColumn("root", F.lit(0).cast("long")).select("node", "root", "n")
    members, _ = jaccard.split_clusters(members, docs, first, 5, 80)
    assert sorted((r["node"], r["root"]) for r in members.collect()) == [(i, 29) for i in range(29, 33)]


def test_links_survive_the_split(documents):
    groups = {r["doc_id"]: r["component_id"] for r in jaccard.similar_groups(documents).collect()}
    assert groups == {i: min(i, 29) for i in range(33)}


def test_tiles_sorted_in_slices_give_the_same_rows(monkeypatch):
    pick = np.random.default_rng(3)
    ids, keys = np.repeat(np.arange(50), 40), pick.integers(0, 300, 2000).astype(np.uint64) << np.uint64(30)
    whole = jaccard.packed_tiles(ids, keys + np.uint64(7), 9)
    monkeypatch.setattr(jaccard, "SORTED_TILES", 100)
    assert jaccard.packed_tiles(ids, keys + np.uint64(7), 9) == whole
