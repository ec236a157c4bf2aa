"""Turning delivered rows into messages and searchable documents.

The feed may deliver the same message more than once: rows that share a
``seq`` are copies, identical in every column.  Because copies are identical,
filtering before or after de-duplication gives the same rows, so jobs filter
first (letting Parquet skip data) and de-duplicate what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions import is_tombstone


def messages(rows: DataFrame, exact: bool = False) -> DataFrame:
    """One row per distinct ``seq``.

    Copies are identical in every column, so de-duplicating whole rows is
    the same as de-duplicating by ``seq`` -- and plans as a hash aggregate
    with the columns as keys (map-side partial de-duplication, then one
    shuffle spread by ``seq``, which is never skewed).  Keying by ``seq``
    alone would carry string columns in aggregation buffers and force a
    sort-based aggregate.  Project to the needed columns first: only those
    are read and shuffled.

    Grouping normalises floating-point keys (``-0.0`` reads back as
    ``0.0``).  ``exact=True`` keys by ``seq`` alone and passes every value
    through bit for bit, at the price of a sort-based aggregate; jobs that
    promise unchanged values use it.
    """
    return rows.dropDuplicates(["seq"]) if exact else rows.distinct()


def not_tombstone() -> Column:
    """Messages that carry at least one payload field."""
    return ~is_tombstone()


def documents(rows: DataFrame, where: Column | None = None, columns: list[str] | None = None) -> DataFrame:
    """Distinct non-tombstone messages, optionally filtered and projected.

    A ``where`` that needs a non-null payload field (every search predicate
    does) already excludes tombstones, so the all-columns tombstone test is
    only applied without one; ``columns`` (``seq`` is always kept) are then
    the only columns read.
    """
    picked = rows.where(not_tombstone() if where is None else where)
    if columns is not None:
        picked = picked.select(*dict.fromkeys(["seq", *columns]))
    return messages(picked)


def drop_null_records(rows: DataFrame) -> DataFrame:
    """``seq`` of every message with at least one payload field.

    A record whose whole value is null deletes nothing in the index; it is
    simply skipped.
    """
    return messages(rows.where(not_tombstone()).select("seq"))
