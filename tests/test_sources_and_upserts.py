"""Avro files under writer and reader schemas; batch upserts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql.types import StringType

import compare
from edge_rows import edge_frame
from salescope.operators.upserts import latest_per_key, upsert
from salescope.plans import loads, reports
from salescope.schemas import SALES_MESSAGE
from salescope.sources.avro import avro_record_schema, read_avro, write_avro


def test_newer_reader_schema_resolves_older_records(spark, scratch):
    writer = avro_record_schema(SALES_MESSAGE, "SalesMessage")
    reader = avro_record_schema(SALES_MESSAGE, "SalesMessage", extra_optional=[("channel", StringType())])
    edge = edge_frame(spark)
    write_avro(edge, f"{scratch}/avro", writer)
    back = read_avro(spark, f"{scratch}/avro", reader)
    assert back.columns == edge.columns + ["channel"]
    assert back.where(F.col("channel").isNotNull()).count() == 0
    assert compare.diff(compare.spark_rows(back.drop("channel")), compare.spark_rows(edge)) is None


def test_avro_round_trip_keeps_every_message(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    back = loads.avro_round_trip(spark, folder)
    want = reports.read_sales_messages(spark, folder)
    assert compare.diff(compare.spark_rows(back.drop("channel")), compare.spark_rows(want)) is None


def test_upsert_replaces_whole_rows_and_keeps_others(spark):
    existing = spark.createDataFrame(
        [("c1", "old@example.com", "Nairobi"), ("c9", "nine@example.com", "Kampala")],
        "customer_id string, email string, city string",
    )
    updates = spark.createDataFrame(
        [(1, "c1", "a@example.com", "Nairobi"), (3, "c1", None, None), (2, "c2", "b@example.com", None)],
        "seq long, customer_id string, email string, city string",
    )
    rows = {r["customer_id"]: (r["email"], r["city"]) for r in upsert(existing, updates, "customer_id").collect()}
    assert rows == {"c1": (None, None), "c2": ("b@example.com", None), "c9": ("nine@example.com", "Kampala")}
    twice = upsert(existing, updates.unionByName(updates), "customer_id")
    assert compare.diff(compare.spark_rows(twice), compare.spark_rows(upsert(existing, updates, "customer_id"))) is None


def test_latest_per_key_handles_a_hot_key(spark):
    rows = spark.range(0, 50000).select(
        F.col("id").alias("seq"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 97).cast("string"))).alias("k"),
        (F.col("id") * 7).alias("v"),
    )
    latest = {r["k"]: (r["seq"], r["v"]) for r in latest_per_key(rows, "k").collect()}
    assert latest["hot"] == (49998, 49998 * 7)
    assert len(latest) == 98
