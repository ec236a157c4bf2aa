"""Raw topic messages and their schema-registry framing.

A message value framed by a schema registry starts with a zero byte and a
four-byte schema id, followed by one record in Avro's binary encoding.  The
records here are flat: text and numbers, some of them optional.  They are
decoded in Arrow batches on the executors, with no package beyond Spark itself.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from salescope.schemas import LEGACY_SALES_MESSAGE, PAYLOAD_COLUMNS, REQUIRED_COLUMNS, SALE_EVENT

# The sales records by schema id: the current version and the first one.
SALES_SCHEMAS = {
    11: SALE_EVENT,
    3: StructType([f for f in LEGACY_SALES_MESSAGE.fields if f.name in PAYLOAD_COLUMNS]),
}


def read_topic(spark: SparkSession, servers: str, topic: str, streaming: bool = True, **options: str) -> DataFrame:
    """Raw keyed messages of a Kafka topic (needs the Kafka connector)."""
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(F.col("offset").alias("seq"), F.col("key").cast("string"), "value")


def _take(data: bytes, at: int, size: int) -> tuple[bytes, int]:
    if size < 0 or at + size > len(data):
        raise ValueError("the record ends early")
    return data[at : at + size], at + size


def _whole_number(data: bytes, at: int) -> tuple[int, int]:
    """An Avro int or long: seven bits a byte, lowest first, signs interleaved."""
    bits = shift = 0
    while True:
        (byte,), at = _take(data, at, 1)
        bits |= (byte & 0x7F) << shift
        shift += 7
        if byte < 0x80:
            return (bits >> 1) ^ -(bits & 1), at


def _record(data: bytes, schema: StructType) -> dict:
    """The fields of one record; all but the required ones are unions with null."""
    values, at = {}, 0
    for field in schema.fields:
        if field.name not in REQUIRED_COLUMNS:
            branch, at = _whole_number(data, at)
            if branch == 0:
                continue
        if isinstance(field.dataType, StringType):
            size, at = _whole_number(data, at)
            raw, at = _take(data, at, size)
            values[field.name] = raw.decode("utf-8")
        elif isinstance(field.dataType, DoubleType):
            raw, at = _take(data, at, 8)
            values[field.name] = struct.unpack("<d", raw)[0]
        else:
            values[field.name], at = _whole_number(data, at)
    return values


def decode_value(value: bytes | None, schemas: dict[int, StructType]) -> tuple[dict, str | None]:
    """The record of a framed value, or no fields and the reason why there is none."""
    if value is None:
        return {}, "tombstone"
    if len(value) < 5 or value[0] != 0:
        return {}, "not_framed"
    schema = schemas.get(int.from_bytes(value[1:5], "big"))
    if schema is None:
        return {}, "unknown_schema"
    try:
        return _record(value[5:], schema), None
    except ValueError:
        return {}, "broken_record"


def decode_messages(raw: DataFrame, schemas: dict[int, StructType]) -> DataFrame:
    """Sale rows from the raw messages ``(seq, key, value)`` of the topic.

    Every message gives one row: ``seq``, ``key``, the sale fields (null where its
    schema lacks them) and ``reason``: null, or why the value holds no record
    (``tombstone``, ``not_framed``, ``unknown_schema``, ``broken_record``).
    """
    # Times travel as epoch milliseconds and become timestamps afterwards.
    kinds = {"string": pa.string(), "double": pa.float64(), "int": pa.int32(), "timestamp": pa.int64()}
    columns = {f.name: kinds[f.dataType.simpleString()] for f in SALE_EVENT.fields}

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = [decode_value(v, schemas) for v in batch.column("value").to_pylist()]
            fields = [pa.array([record.get(name) for record, _ in decoded], kind) for name, kind in columns.items()]
            reasons = pa.array([reason for _, reason in decoded], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("seq"), batch.column("key"), *fields, reasons], ["seq", "key", *columns, "reason"]
            )

    types = ", ".join(f"{f.name} {'long' if f.name == 'timestamp' else f.dataType.simpleString()}" for f in SALE_EVENT.fields)
    rows = raw.select("seq", "key", "value").mapInArrow(decode, f"seq long, key string, {types}, reason string")
    return rows.withColumn("timestamp", F.timestamp_millis("timestamp"))
