"""Tables written by the streaming jobs: plain Parquet folders.

A message table comes straight from a stream through Spark's file sink, whose
commit log makes every micro-batch land exactly once.  The feed itself may
deliver a message again, any time later; :func:`read_messages` returns each
``seq`` once.

A keyed table has a folder per micro-batch with the rows that changed in it.
Each row carries a ``seq``: that of its message or, for running totals, the
number of the micro-batch.  The table is the row with the highest ``seq`` of each
key, so a micro-batch that is tried again adds rows that are there already and
changes nothing.  What jobs need to remember lies in Spark's state store.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from salescope.operators.upserts import latest_per_key

# Column that orders the rows of one key.
ORDER = "seq"
# Order value of rows from before the stream: below every log position.
OPENING = -(2**63)


def read_if_present(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing was stored yet."""
    try:
        return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def opening_stream(existing: DataFrame, path: str) -> DataFrame:
    """Rows that a table held before its stream, as a stream of their own.

    They are stored below ``path`` at the first start; the query's checkpoint
    makes them count once, however often it is started again.
    """
    spark = existing.sparkSession
    if read_if_present(spark, path) is None:
        existing.write.mode("append").parquet(path)
    return spark.readStream.schema(existing.schema).parquet(path)


def append_changes(changes: DataFrame, path: str, epoch_id: int) -> None:
    """Add the rows that changed in a micro-batch, each with its ``seq``, to a keyed table."""
    changes.write.mode("append").parquet(f"{path}/epoch={int(epoch_id)}")


def read_keyed_table(spark: SparkSession, path: str, key: str | list[str]) -> DataFrame:
    """The latest row of each key, in the order of the stored columns."""
    rows = spark.read.parquet(path).drop("epoch")
    return latest_per_key(rows, key, ORDER).select(*(c for c in rows.columns if c != ORDER))


def read_messages(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A message table with every ``seq`` once."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).dropDuplicates([ORDER])


def append_evolving(batch: DataFrame, path: str) -> StructType:
    """Append ``batch`` to the Parquet table at ``path``, widening its schema.

    Existing columns keep their type (batch values are cast to it); new
    batch columns are added as nullable.  Returns the widened schema, whose
    column order is the existing order followed by the new columns.
    """
    spark = batch.sparkSession
    existing = read_if_present(spark, path, merge_schema=True)
    if existing is not None:
        have = {f.name: f for f in existing.schema.fields}
        aligned = batch.select(
            *[
                (F.col(f.name).cast(have[f.name].dataType) if f.name in have else F.col(f.name)).alias(f.name)
                for f in batch.schema.fields
            ]
        )
        widened = StructType(
            list(existing.schema.fields) + [f for f in aligned.schema.fields if f.name not in have]
        )
    else:
        aligned = batch
        widened = batch.schema
    aligned.write.mode("append").parquet(path)
    return widened


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet table read under ``schema``; files lacking a column read null."""
    return spark.read.schema(schema).parquet(path)
