"""Products bought together, returning customers and stored suggestions, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from edge_rows import edge_rows
from feed_files import deliver
from salescope.operators import autocomplete, baskets
from salescope.plans import loads, searches
from salescope.streaming import jobs


def test_lift_of_pairs(spark):
    orders = {"o1": "abc", "o2": "ab", "o3": "a", "": "cd", "o4": "e"}
    rows = [(o, p) for o, products in orders.items() for p in products]
    got = {(r.product_a, r.product_b): (r.orders, round(r.lift, 9)) for r in baskets.bought_together(spark.createDataFrame(rows, "order_id string, product_id string")).collect()}
    held = Counter(p for products in orders.values() for p in products)
    pairs = Counter(pair for products in orders.values() for pair in itertools.combinations(products, 2))
    assert got == {(a, b): (n, round(n * len(orders) / (held[a] * held[b]), 9)) for (a, b), n in pairs.items()}


def test_retention_by_cohort(spark):
    def at(text):
        return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)

    rows = [
        ("x", at("2024-01-31T23:59:59"), 10.10, 2), ("x", at("2024-02-01T00:00:00"), 5.0, None), ("x", at("2023-12-05T00:00:00"), -1.0, 3),
        ("y", at("2024-02-10T00:00:00"), float("nan"), 1), ("y", at("2024-02-11T00:00:00"), 0.1, 3), ("z", at("2024-02-11T00:00:00"), 0.2, 1),
        ("z", None, 100.0, 1), (None, at("2024-02-11T00:00:00"), 100.0, 1),
    ]
    sales = spark.createDataFrame(rows, "customer_id string, timestamp timestamp, price double, quantity int")
    got = {(str(r.cohort), str(r.month)): (r.customers, r.revenue) for r in baskets.retention(sales).collect()}
    assert got == {
        ("2023-12-01", "2023-12-01"): (1, -3.0), ("2023-12-01", "2024-01-01"): (1, 20.2), ("2023-12-01", "2024-02-01"): (1, 0.0),
        ("2024-02-01", "2024-02-01"): (2, 0.5),
    }
    assert baskets.retention(sales.limit(0)).count() == 0


def test_retention_reads_every_source(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = loads.customer_retention(spark, folder).collect()
    tables = [spark.read.parquet(f"{folder}/{t}.parquet") for t in ("transaction_rows", "legacy_sale_events", "sale_events")]
    known = [t.where("customer_id IS NOT NULL AND timestamp IS NOT NULL").select("customer_id") for t in [*tables, loads.topic_decode(spark, folder)]]
    customers = known[0].union(known[1]).union(known[2]).union(known[3]).distinct().count()
    assert sum(r.customers for r in rows if r.cohort == r.month) == customers
    assert all(r.cohort <= r.month for r in rows)


def test_suggestions_do_not_depend_on_deliveries(spark, scratch):
    names = ["Red Lamp", "red lamp", "Lamp 2", "Lantern", "Ledger", "ÉTUI lamé", "--", None, "La la land"]
    template = edge_rows()[0]
    place = 6  # of the product name in a message
    rows = [(seq, 1, *template[2:place], names[seq * seq % 9 if seq % 4 else 2], *template[place + 1 :]) for seq in range(60)]
    counts = Counter(r[place] for r in rows if r[place] is not None)
    want = defaultdict(list)
    for name, n in sorted(counts.items(), key=lambda item: (-item[1], item[0].encode())):
        words = "".join(c if c.isalnum() else " " for c in name).lower().split()
        for prefix in {w[:i] for w in words for i in range(1, len(w) + 1)}:
            want[prefix].append((name, n))
    for i, part in enumerate((rows[40:], rows[:25], rows[20:45], rows[40:50])):
        deliver(f"{scratch}/feed", f"b{i}", part, i)
    jobs.wait(jobs.autocomplete_load(spark, f"{scratch}/feed", f"{scratch}/names", f"{scratch}/ck", max_files_per_trigger=1))
    found = defaultdict(list)
    for r in jobs.suggest(spark, f"{scratch}/names").orderBy("prefix", "rank").collect():
        found[r.prefix].append((r.suggestion, r.doc_count))
    assert found == want
    assert [r.suggestion for r in jobs.suggest(spark, f"{scratch}/names", "LA").orderBy("rank").collect()] == [name for name, _ in want["la"]]


def test_few_best_names_suffice(spark):
    """With one name kept a prefix, later batches still leave the best one."""
    first = spark.createDataFrame([("lamp", 5), ("lark", 4)], "product_name string, doc_count long")
    second = spark.createDataFrame([("lark", 6), ("lace", 5)], "product_name string, doc_count long")
    stored = autocomplete.suggestions(first, 1).drop("rank").union(autocomplete.suggestions(second, 1).drop("rank"))
    best = autocomplete.latest_suggestions(stored, 1).where(F.col("prefix") == "la").collect()
    assert [(r.suggestion, r.doc_count) for r in best] == [("lark", 6)]


def test_lookup_equals_search(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    table = loads.autocomplete_table(spark, folder).where("prefix = 'wid'").orderBy("rank").collect()
    search = searches.autocomplete_suggestions(spark, folder).orderBy(F.desc("doc_count"), "suggestion").collect()
    assert [(r.suggestion, r.doc_count) for r in table] == [tuple(r) for r in search]
