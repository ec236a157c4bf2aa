"""Schema-governed Avro files.

Records are written under an explicit Avro writer schema and read under a
reader schema; Avro schema resolution fills fields the writer lacked with
their declared defaults, so older data reads under a newer schema.  The
short format name ``avro`` needs the spark-avro package registered; the
file format class itself is addressed by name so that it also works where
only the class is on the classpath.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def _avro_type(dtype: DataType):
    if isinstance(dtype, StringType):
        return "string"
    if isinstance(dtype, LongType):
        return "long"
    if isinstance(dtype, IntegerType):
        return "int"
    if isinstance(dtype, DoubleType):
        return "double"
    if isinstance(dtype, BooleanType):
        return "boolean"
    if isinstance(dtype, TimestampType):
        return {"type": "long", "logicalType": "timestamp-millis"}
    raise TypeError(f"no Avro mapping for {dtype}")


def avro_record_schema(
    schema: StructType,
    name: str,
    namespace: str = "salescope",
    extra_optional: list[tuple[str, DataType]] = (),
) -> str:
    """An Avro record schema (JSON) for a Spark schema.

    Every field is a union with null and defaults to null, as Spark columns
    read from files are nullable; ``extra_optional`` appends optional fields
    (a newer reader schema).
    """
    fields = [
        {"name": f.name, "type": ["null", _avro_type(f.dataType)], "default": None}
        for f in schema.fields
    ] + [{"name": n, "type": ["null", _avro_type(t)], "default": None} for n, t in extra_optional]
    return json.dumps({"type": "record", "name": name, "namespace": namespace, "fields": fields})


def write_avro(df: DataFrame, path: str, writer_schema: str) -> None:
    """Write ``df`` as Avro files under the writer schema (a new folder)."""
    df.write.format(AVRO_FORMAT).option("avroSchema", writer_schema).mode("errorifexists").save(path)


def read_avro(spark: SparkSession, path: str, reader_schema: str) -> DataFrame:
    """Read Avro files under a reader schema, resolving older records."""
    return spark.read.format(AVRO_FORMAT).option("avroSchema", reader_schema).load(path)
