"""Framed records of the sales topic are decoded exactly; the rest names its reason."""

from __future__ import annotations

import struct

from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from salescope.schemas import REQUIRED_COLUMNS
from salescope.sources import read_table, topic


def whole_number(n: int) -> bytes:
    n = (n << 1) ^ (n >> 63)
    out = b""
    while n > 0x7F:
        out, n = out + bytes([n & 0x7F | 0x80]), n >> 7
    return out + bytes([n])


def framed(schema_id: int, record: dict) -> bytes:
    """A framed value of a made-up record."""
    out = b"\0" + schema_id.to_bytes(4, "big")
    for field in topic.SALES_SCHEMAS[schema_id].fields:
        value = record.get(field.name)
        if field.name not in REQUIRED_COLUMNS:
            out += whole_number(0 if value is None else 1)
            if value is None:
                continue
        if isinstance(field.dataType, StringType):
            raw = value.encode()
            out += whole_number(len(raw)) + raw
        else:
            out += struct.pack("<d", value) if isinstance(field.dataType, DoubleType) else whole_number(value)
    return out


SALE = {
    "order_id": "o1", "customer_id": "c1", "product_id": "p1", "timestamp": 1_712_000_000_123, "product_name": "Café ☕",
    "quantity": -3, "price": float("inf"), "country": "", "latitude": -1.25,
}


def test_round_trip_and_reasons(spark):
    old = {k: v for k, v in SALE.items() if k != "latitude"}
    values = [framed(11, SALE), framed(3, old), None, b"plain", b"\0\0\0\0\x63abc", framed(11, SALE)[:-20], b""]
    raw = spark.createDataFrame([(i, None, v) for i, v in enumerate(values)], "seq long, key string, value binary")
    rows = topic.decode_messages(raw, topic.SALES_SCHEMAS).withColumn("timestamp", F.unix_millis("timestamp")).orderBy("seq").collect()
    assert [r["reason"] for r in rows] == [None, None, "tombstone", "not_framed", "unknown_schema", "broken_record", "not_framed"]
    for row, sale in ((rows[0], SALE), (rows[1], old)):
        assert {k: v for k, v in row.asDict().items() if k not in ("seq", "key") and v is not None} == sale
    assert all(r["order_id"] is None for r in rows[2:])


def test_every_message_of_the_topic_gives_one_row(spark, data_dir):
    raw = read_table(spark, f"{data_dir}/sf0.01", "raw_sale_messages")
    rows = topic.decode_messages(raw, topic.SALES_SCHEMAS)
    assert rows.select("seq").distinct().count() == raw.count() == rows.count()
    good = rows.where("reason IS NULL")
    assert good.count() > 0.9 * raw.count()
    assert good.where("key != customer_id OR timestamp NOT BETWEEN '2024-04-01' AND '2024-05-01'").count() == 0
