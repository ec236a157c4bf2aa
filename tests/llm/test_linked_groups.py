"""Linked nodes find the smallest one of their group, in few Spark jobs."""

from __future__ import annotations

import random

import pytest

from salescope.llm import tables


def brute_roots(links):
    root = {node: node for link in links for node in link}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


def random_links():
    """A chain in random order, a hub, a few random trees and pairs."""
    pick = random.Random(5)
    chain = pick.sample(range(1000, 2000), 300)
    links = list(zip(chain, chain[1:])) + [(5000, 5001 + i) for i in range(300)]
    links += [(i, pick.randrange(7000, i)) for i in range(7001, 7400) if i % 9] + [(9000 + 2 * i, 9001 + 2 * i) for i in range(50)]
    pick.shuffle(links)
    return [pick.choice((link, link[::-1])) for link in links]


@pytest.mark.parametrize("held, broadcast", [(200_000, 100_000), (7, 100_000), (7, 3)])
def test_linked_groups(spark, monkeypatch, held, broadcast):
    monkeypatch.setattr(tables, "HELD_EDGES", held)
    monkeypatch.setattr(tables, "BROADCAST_ROWS", broadcast)
    monkeypatch.setattr(tables, "HUB_EDGES", 20)
    links = random_links()
    frame = spark.createDataFrame([*links, *links[:40], (3, 3), (None, 4), (5, None)], "a long, b long").repartition(8)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = tables.linked_groups(frame).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected = {node: root for node, root in brute_roots(links).items() if node != root}
    assert len(got) == len(expected)
    assert {r["node"]: r["root"] for r in got} == expected


def test_no_links(spark):
    assert tables.linked_groups(spark.createDataFrame([(3, 3), (None, 4)], "a long, b long")).count() == 0


def test_few_jobs_for_few_links(spark):
    """Spark's driver keeps the plans of all jobs, so a small table must not take many."""
    frame = spark.createDataFrame(random_links(), "a long, b long").repartition(8)
    spark.sparkContext.setJobGroup("linked", "linked groups")
    try:
        tables.linked_groups(frame)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    jobs = len(spark.sparkContext.statusTracker().getJobIdsForGroup("linked"))
    assert 0 < jobs <= 15, jobs
