"""Streaming jobs: crossing across batches, restart, redelivery, evolution."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

import compare
from edge_rows import edge_rows
from feed_files import deliver
from salescope.operators.aggregates import sales_activity
from salescope.plans import loads, reports
from salescope.sources import read_table
from salescope.streaming import jobs, sinks

ROWS = {r[0]: r for r in edge_rows()}


def pick(*seqs):
    return [ROWS[s] for s in seqs]


def run(queries):
    jobs.wait(queries)


def test_crossing_across_batches_rewards_once(spark, scratch):
    src, out = f"{scratch}/feed", f"{scratch}/out"
    deliver(src, "b1", pick(1), 1)
    deliver(src, "b2", pick(2, 3), 2)
    deliver(src, "b3", pick(4, 5, 6, 7, 8), 3)
    run(jobs.reward_job(spark, src, out, f"{scratch}/ck", max_files_per_trigger=1))
    got = {r["customer_id"]: (r["total_spent"], r["email"]) for r in jobs.read_rewards(spark, out).collect()}
    assert got == {"c1": (5000.00, "a@example.com"), "c3": (6000.00, "")}
    state = {r["customer_id"]: (round(r["total_spend"], 2), r["email"], r["rewarded"])
             for r in jobs.read_spend_state(spark, out).collect()}
    assert state["c1"] == (5100.00, "a@example.com", True)
    assert state["c4"] == (1100.01, "", False)
    outbox = jobs.read_outbox(spark, out).collect()
    assert [r["customer_id"] for r in outbox] == ["c1"]


def test_restart_gives_no_second_reward(spark, scratch):
    src, out, ck = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ck"
    deliver(src, "b1", pick(1), 1)
    deliver(src, "b2", pick(2), 2)
    run(jobs.reward_job(spark, src, out, ck, max_files_per_trigger=1))
    assert [r["customer_id"] for r in jobs.read_rewards(spark, out).collect()] == ["c1"]
    deliver(src, "b3", pick(3, 4, 5, 6, 7, 8), 3)
    run(jobs.reward_job(spark, src, out, ck, max_files_per_trigger=1))
    rewards = jobs.read_rewards(spark, out).collect()
    assert sorted(r["customer_id"] for r in rewards) == ["c1", "c3"]
    state = {r["customer_id"]: r for r in jobs.read_spend_state(spark, out).collect()}
    assert round(state["c1"]["total_spend"], 2) == 5100.00


def test_redelivered_batch_changes_nothing(spark, scratch):
    src = f"{scratch}/feed"
    by_batch = {r[0]: r for r in edge_rows(batch_of=lambda seq: 1 if seq <= 3 else 2)}
    first, second = [by_batch[s] for s in (1, 2, 3)], [by_batch[s] for s in (4, 5, 6, 7, 8)]
    deliver(src, "b1", first, 1)
    deliver(src, "b2", second, 2)
    deliver(src, "b3", first, 3)
    empty_counts = spark.createDataFrame([], "country string, count long")
    run(jobs.country_count_load(spark, src, f"{scratch}/counts", f"{scratch}/ck1", empty_counts, max_files_per_trigger=1))
    counts = {r["country"]: r["count"] for r in sinks.read_keyed_table(spark, f"{scratch}/counts", "country").collect()}
    assert counts == {"Kenya": 3, "Uganda": 2, "kenya": 1, "": 1}
    empty_customers = spark.createDataFrame([], "customer_id string, first_name string, last_name string, country string, email string, city string")
    run(jobs.customer_table_load(spark, src, f"{scratch}/customers", f"{scratch}/ck2", empty_customers, max_files_per_trigger=1))
    customers = {r["customer_id"]: r["country"] for r in sinks.read_keyed_table(spark, f"{scratch}/customers", "customer_id").collect()}
    assert customers == {"c1": "Uganda", "c2": None, "c3": "kenya", "c4": "Kenya", "c5": "Uganda"}
    run(jobs.batch_metrics(spark, src, f"{scratch}/metrics", f"{scratch}/ck3", max_files_per_trigger=1))
    metrics = {r["batch_id"]: (r["rows_read"], r["messages"]) for r in jobs.read_batch_metrics(spark, f"{scratch}/metrics").collect()}
    assert metrics == {1: (6, 3), 2: (5, 5)}


def test_customer_table_gains_missing_column(spark, scratch):
    src = f"{scratch}/feed"
    deliver(src, "b1", pick(1, 2, 3, 4), 1)
    old = spark.createDataFrame([("c9", "Z", "Nine", "Chad", "z@example.com")],
                                "customer_id string, first_name string, last_name string, country string, email string")
    run(jobs.customer_table_load(spark, src, f"{scratch}/customers", f"{scratch}/ck", old))
    table = sinks.read_keyed_table(spark, f"{scratch}/customers", "customer_id")
    assert table.columns[-1] == "city"
    rows = {r["customer_id"]: r for r in table.collect()}
    assert rows["c9"]["city"] is None and rows["c9"]["country"] == "Chad"
    assert rows["c1"]["city"] is None and rows["c1"]["country"] == "Uganda"


def test_evolve_table_appends_new_columns(spark, scratch):
    old = spark.createDataFrame([(1, "a")], "id long, name string")
    new = spark.createDataFrame([(2, "b", 3.5)], "id long, name string, score double")
    table = f"{scratch}/t"
    sinks.append_evolving(old, table)
    widened = sinks.append_evolving(new, table)
    assert [f.name for f in widened.fields] == ["id", "name", "score"]
    rows = sorted(tuple(r) for r in sinks.read_with_schema(spark, table, widened).collect())
    assert rows == [(1, "a", None), (2, "b", 3.5)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_and_batch_agree(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    streamed = loads.customer_table_load(spark, path)
    existing = read_table(spark, path, "customer_rows")
    batch = reports.customer_upsert(spark, path)
    kept = existing.join(batch.select("customer_id"), "customer_id", "left_anti")
    assert compare.diff(compare.spark_rows(streamed), compare.spark_rows(kept.unionByName(batch))) is None

    s_rewards = loads.reward_job(spark, path).select("customer_id", "total_spent", "email")
    b_rewards = reports.resumed_rewards(spark, path).select("customer_id", "total_spent", "email")
    assert compare.diff(compare.spark_rows(s_rewards), compare.spark_rows(b_rewards)) is None

    s_counts = loads.country_count_load(spark, path)
    prior = read_table(spark, path, "country_count_rows")
    b_counts = (
        reports.country_counts(spark, path).unionByName(prior)
        .groupBy("country").agg(F.sum("count").cast("long").alias("count"))
    )
    assert compare.diff(compare.spark_rows(s_counts), compare.spark_rows(b_counts)) is None


def test_streaming_spend_matches_batch(spark, scratch, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    run(jobs.customer_spend_load(spark, folder, f"{scratch}/spend", f"{scratch}/ck", "sale_events.parquet"))
    streamed = sinks.read_keyed_table(spark, f"{scratch}/spend", "customer_id").select("customer_id", "email", "total_spend")
    assert compare.diff(compare.spark_rows(streamed), compare.spark_rows(reports.customer_spend(spark, folder))) is None


def test_document_index_is_typed_partitioned_and_whole(spark, scratch, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    run(jobs.transaction_index_load(spark, folder, f"{scratch}/idx", f"{scratch}/ck", "sale_events.parquet"))
    assert any(name.startswith("day=") for name in os.listdir(f"{scratch}/idx/documents"))
    docs = jobs.read_transaction_documents(spark, f"{scratch}/idx/documents")
    assert docs.columns == ["seq", "order_id", "customer_id", "product_name", "product_id", "quantity",
                            "price", "timestamp", "country", "city", "location"]
    assert docs.count() == reports.drop_null_records(spark, folder).count()


def test_feed_streamed_batch_by_batch_ingests_each_message_once(spark, scratch, data_dir):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    feed = pq.read_table(os.path.join(data_dir, "sf0.001", "sale_events.parquet"))
    src = f"{scratch}/feed"
    os.makedirs(src)
    for order, batch_id in enumerate(sorted(set(feed.column("batch_id").to_pylist()))):
        path = f"{src}/batch-{batch_id}.parquet"
        pq.write_table(feed.filter(pc.equal(feed.column("batch_id"), batch_id)), path)
        os.utime(path, (1_700_000_000 + order * 10, 1_700_000_000 + order * 10))
    out = f"{scratch}/out"
    run(jobs.sales_ingest(spark, src, out, f"{scratch}/ck", max_files_per_trigger=1))
    valid = sinks.read_messages(spark, f"{out}/sales")
    rejects = sinks.read_messages(spark, f"{out}/rejects")
    every = len(set(feed.column("seq").to_pylist()))
    assert valid.count() + rejects.count() == every
    assert valid.select("seq").union(rejects.select("seq")).distinct().count() == every
    folder = os.path.join(data_dir, "sf0.001")
    want = reports.valid_sales(spark, folder).select("seq")
    assert valid.select("seq").exceptAll(want).count() == 0 and want.exceptAll(valid.select("seq")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_streamed_spend_state_equals_batch(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    if not os.path.isdir(path):
        pytest.skip("no tables")
    streamed = loads.reward_spend_state(spark, path)
    batch = reports.spend_state_update(spark, path)
    assert compare.diff(compare.spark_rows(streamed), compare.spark_rows(batch)) is None


def test_rejects_of_the_loads(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001")
    located = loads.location_index_load(spark, path).count()
    rejected = loads.location_rejects(spark, path).count()
    assert located + rejected == reports.read_sales_messages(spark, path).count()
    tx = loads.transaction_rejects(spark, path)
    assert set(r["reason"] for r in tx.collect()) <= {
        "null_record", "null_order_id", "null_customer_id", "null_product_id", "null_timestamp", "null_quantity", "null_price",
    }


def test_random_split_stream_equals_batch(spark, scratch, data_dir):
    import random

    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no tables")
    feed = pq.read_table(os.path.join(folder, "sale_events.parquet")).sort_by("seq")
    seqs = sorted(set(feed.column("seq").to_pylist()))
    rng = random.Random(5)
    cuts = sorted(rng.sample(range(1, len(seqs)), 6))
    bounds = [seqs[0]] + [seqs[c] for c in cuts] + [seqs[-1] + 1]
    src = f"{scratch}/feed"
    os.makedirs(src)
    parts = [feed.filter(pc.and_(pc.greater_equal(feed.column("seq"), lo), pc.less(feed.column("seq"), hi)))
             for lo, hi in zip(bounds, bounds[1:])]
    parts.insert(4, parts[2])  # a redelivered part, arriving late
    for order, part in enumerate(parts):
        path = f"{src}/part-{order:02d}.parquet"
        pq.write_table(part, path)
        os.utime(path, (1_700_000_000 + order * 10, 1_700_000_000 + order * 10))
    state = read_table(spark, folder, "spend_state")
    out = f"{scratch}/rewards"
    run(jobs.reward_job(spark, src, out, f"{scratch}/ck", state, max_files_per_trigger=1, state_partitions=4))
    got = jobs.read_rewards(spark, out).select("customer_id", "total_spent", "email")
    want = reports.resumed_rewards(spark, folder).select("customer_id", "total_spent", "email")
    assert compare.diff(compare.spark_rows(got), compare.spark_rows(want)) is None
    counts = f"{scratch}/counts"
    empty = spark.createDataFrame([], "country string, count long")
    run(jobs.country_count_load(spark, src, counts, f"{scratch}/ck2", empty, max_files_per_trigger=1, state_partitions=4))
    got_counts = sinks.read_keyed_table(spark, counts, "country")
    assert compare.diff(compare.spark_rows(got_counts), compare.spark_rows(reports.country_counts(spark, folder))) is None


def test_events_are_published_per_topic(spark, data_dir):
    events = loads.write_events(spark, os.path.join(data_dir, "sf0.001"))
    topics = {r["topic"]: r["n"] for r in events.groupBy("topic").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert set(topics) == {"customer-events", "transactions-events", "location-events",
                           "customer-count-by-country", "rewards-events"}
    assert events.where(F.col("key").isNull() & (F.col("topic") != "customer-count-by-country")).count() == 0
    assert events.where(F.col("value").contains("card_number")).count() == 0


def test_feed_reads_the_same_as_a_stream_and_as_a_table(spark, scratch, data_dir):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    folder = os.path.join(data_dir, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no tables")
    feed = pq.read_table(os.path.join(folder, "sale_events.parquet"))
    src = f"{scratch}/feed"
    os.makedirs(src)
    for order, batch_id in enumerate(sorted(set(feed.column("batch_id").to_pylist()))):
        path = f"{src}/batch-{batch_id}.parquet"
        pq.write_table(feed.filter(pc.equal(feed.column("batch_id"), batch_id)), path)
        os.utime(path, (1_700_000_000 + order * 10, 1_700_000_000 + order * 10))
    run(jobs.sales_table_load(spark, src, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1, state_partitions=4))
    streamed = sinks.read_messages(spark, f"{scratch}/out/messages")
    batch = reports.read_sales_messages(spark, folder)
    assert streamed.columns == batch.columns
    assert compare.diff(compare.spark_rows(streamed), compare.spark_rows(batch)) is None


def test_batches_report_counts_not_rows(spark, scratch):
    src = f"{scratch}/feed"
    deliver(src, "b1", pick(1, 2, 3, 4, 5, 6, 7, 8), 1)
    queries = jobs.sales_ingest(spark, src, f"{scratch}/out", f"{scratch}/ck")
    run(queries)
    observed = {}
    for q in queries:
        for progress in q.recentProgress:
            observed.update(progress.get("observedMetrics") or {})
    assert observed["valid_sales"]["rows"] == 8
    assert observed["sales_rejects"]["rows"] == 0
    assert set(observed["valid_sales"].asDict()) == {"rows"}


def test_late_and_repeated_messages_count_once(spark, scratch):
    """The oldest messages arrive last, far behind the others, and one file arrives twice."""
    far = {k: (k * 1_000_000, *r[1:]) for k, r in ROWS.items()}
    src = f"{scratch}/feed"
    for order, seqs in enumerate([(7, 8), (5, 6), (3, 4), (5, 6), (1, 2)]):
        deliver(src, f"b{order}", [far[k] for k in seqs], order)
    run(jobs.sales_ingest(spark, src, f"{scratch}/ingest", f"{scratch}/ck1", max_files_per_trigger=1))
    assert sinks.read_messages(spark, f"{scratch}/ingest/sales").count() == 8
    empty = spark.createDataFrame([], "country string, count long")
    run(jobs.country_count_load(spark, src, f"{scratch}/counts", f"{scratch}/ck2", empty, max_files_per_trigger=1))
    counts = {r["country"]: r["count"] for r in sinks.read_keyed_table(spark, f"{scratch}/counts", "country").collect()}
    assert counts == {"Kenya": 3, "Uganda": 2, "kenya": 1, "": 1}
    run(jobs.reward_job(spark, src, f"{scratch}/rewards", f"{scratch}/ck3", max_files_per_trigger=1))
    assert sorted(r["customer_id"] for r in jobs.read_rewards(spark, f"{scratch}/rewards").collect()) == ["c1", "c3"]
    state = {r["customer_id"]: (r["total_spend"], r["email"]) for r in jobs.read_spend_state(spark, f"{scratch}/rewards").collect()}
    assert state["c1"] == (5100.0, "a@example.com") and state["c4"] == (1100.01, "")


def test_one_batch_in_two_files_is_measured_whole(spark, scratch):
    src = f"{scratch}/feed"
    deliver(src, "b1", pick(1, 2, 3), 1)
    deliver(src, "b2", pick(4, 5, 6, 7, 8), 2)
    run(jobs.batch_metrics(spark, src, f"{scratch}/metrics", f"{scratch}/ck", max_files_per_trigger=1))
    assert [(r["rows_read"], r["messages"]) for r in jobs.read_batch_metrics(spark, f"{scratch}/metrics").collect()] == [(8, 8)]


def test_an_unfinished_opening_table_is_written_again(spark, scratch):
    path, rows = f"{scratch}/opening", spark.createDataFrame([("a", 1)], "k string, v long")
    os.makedirs(f"{path}/_temporary/0")
    for start in (rows, rows.limit(0)):
        assert sinks.opening_stream(start, path).isStreaming
    assert [tuple(r) for r in spark.read.parquet(path).collect()] == [("a", 1)]


def test_retried_micro_batch_changes_nothing(spark, scratch):
    """A micro-batch that is stored again, whole or in part, gives the same table."""
    table = f"{scratch}/totals"
    for epoch, rows in ((0, [("a", 1, 0), ("b", 1, 0)]), (1, [("a", 2, 1)]), (1, [("a", 2, 1)]), (0, [("a", 1, 0)])):
        sinks.append_changes(spark.createDataFrame(rows, "k string, total long, seq long"), table, epoch)
    assert sorted(map(tuple, sinks.read_keyed_table(spark, table, "k").collect())) == [("a", 2), ("b", 1)]


@pytest.mark.parametrize("seed", [1, 2])
def test_rewards_follow_the_log_whatever_order_messages_arrive_in(spark, scratch, data_dir, seed):
    """The feed cut at random, in random order and with copies gives the batch result, the spend state included."""
    folder = os.path.join(data_dir, "odd" if seed == 1 else "sf0.001")
    sales = read_table(spark, folder, "sale_events")
    parts = sales.withColumn("part", F.pmod(F.xxhash64("seq", F.lit(seed)), F.lit(4)))
    for part in (3, 0, 3, 2, 1):
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    out, published = f"{scratch}/out", []
    state = read_table(spark, folder, "spend_state")
    run(jobs.reward_job(spark, f"{scratch}/feed", out, f"{scratch}/ck", state, max_files_per_trigger=1, state_partitions=4, publish=lambda rows: published.extend(rows.collect())))
    columns = ["customer_id", "total_spent", "email"]
    want = reports.resumed_rewards(spark, folder).select(*columns)
    assert compare.diff(compare.spark_rows(jobs.read_rewards(spark, out).select(*columns)), compare.spark_rows(want)) is None
    assert sorted(r["customer_id"] for r in published) == sorted(r["customer_id"] for r in want.collect())
    spent = jobs.read_spend_state(spark, out).select("customer_id", "email", "total_spend", "rewarded")
    assert compare.diff(compare.spark_rows(spent), compare.spark_rows(reports.spend_state_update(spark, folder))) is None


def test_rewards_appear_while_the_log_goes_on(spark, scratch):
    """Messages further back than the reordering range are settled before the log is closed."""
    src, seen = f"{scratch}/feed", []
    for order, seq in enumerate((2, 1, 3, 4, 5, 6, 7, 8)):
        deliver(src, f"b{order}", pick(seq), order)
    run(jobs.reward_job(spark, src, f"{scratch}/out", f"{scratch}/ck", max_files_per_trigger=1, reorder=3,
                        publish=lambda rows: seen.append([r["customer_id"] for r in rows.collect()])))
    rewarded = [i for i, customers in enumerate(seen) if customers]
    assert sum(map(len, seen)) == 2 and rewarded[0] < 8
    got = {r["customer_id"]: r["total_spent"] for r in jobs.read_rewards(spark, f"{scratch}/out").collect()}
    assert got == {"c1": 5000.0, "c3": 6000.0}


def test_a_complete_log_is_settled_in_its_first_micro_batch(spark, scratch):
    """No message waits; a first micro-batch that is tried again, with new files there, issues the same rewards."""
    src, out, ck, seen = f"{scratch}/feed", f"{scratch}/out", f"{scratch}/ck", []

    def publish(rows):
        seen.append({r["customer_id"]: (r["seq"], r["total_spent"]) for r in rows.collect()})
        if len(seen) == 1:
            raise RuntimeError("made up for the test: the topic can't be reached")

    deliver(src, "b1", pick(3, 1), 1)
    deliver(src, "b2", pick(2), 2)
    with pytest.raises(StreamingQueryException):
        run(jobs.reward_job(spark, src, out, ck, publish=publish))
    deliver(src, "b3", pick(4, 5, 6, 7, 8), 3)
    run(jobs.reward_job(spark, src, out, ck, publish=publish))
    assert seen[0] == seen[1] == {"c1": (2, 5000.0)}
    assert {c: total for batch in seen for c, (_, total) in batch.items()} == {"c1": 5000.0, "c3": 6000.0}
    state = {r["customer_id"]: (r["total_spend"], r["email"]) for r in jobs.read_spend_state(spark, out).collect()}
    assert state["c1"] == (5100.0, "a@example.com") and state["c4"] == (1100.01, "")


def test_topology_reads_the_feed_once(spark, scratch, data_dir):
    """The branches give the tables of the single jobs; a second start adds nothing."""
    folder = os.path.join(data_dir, "sf0.001")
    tables = [read_table(spark, folder, name) for name in ("customer_rows", "transaction_rows", "country_count_rows", "spend_state")]
    out = f"{scratch}/out"
    for _ in range(2):
        run(jobs.sales_processor(spark, folder, out, f"{scratch}/ck", *tables, file_pattern="sale_events.parquet", state_partitions=4))
        for name, key, want in (
            ("customers", "customer_id", loads.customer_table_load), ("transactions", "order_id", loads.transaction_table_load),
            ("country_counts", "country", loads.country_count_load), ("rewards/spend_state", "customer_id", reports.spend_state_update),
        ):
            want = want(spark, folder)
            got = sinks.read_keyed_table(spark, f"{out}/{name}", key).select(*want.columns)
            assert compare.diff(compare.spark_rows(got), compare.spark_rows(want)) is None
    assert spark.read.parquet(f"{out}/messages").count() == read_table(spark, folder, "sale_events").count()


def test_late_sales_correct_their_own_hour(spark, scratch, data_dir):
    sales = read_table(spark, os.path.join(data_dir, "sf0.001"), "sale_events")
    for part in (2, 0, 1, 2):
        sales.where(F.col("seq") % 3 == part).coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    run(jobs.sales_activity_load(spark, f"{scratch}/feed", f"{scratch}/activity", f"{scratch}/ck", max_files_per_trigger=1))
    stored = sinks.read_keyed_table(spark, f"{scratch}/activity", ["hour", "country"])
    want = sales_activity(sales.dropDuplicates(["seq"]))
    assert compare.diff(compare.spark_rows(stored), compare.spark_rows(want)) is None
