"""Keyed tables: latest row per key, and schema evolution on append.

An upsert keeps, per primary key, the row of the highest ``seq``; the whole
row is replaced, so nulls overwrite older values.  Expressed as a ``max_by``
aggregate, so map-side partial aggregation folds a hot key before the
shuffle, and applying the same rows twice gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(rows: DataFrame, key: str | list[str], order: str = "seq") -> DataFrame:
    """The highest-``order`` row of each key, all columns kept."""
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in rows.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in others])
    return (
        rows.groupBy(*keys)
        .agg(F.max_by(packed, F.col(order)).alias("_row"))
        .select(*keys, *[F.col("_row")[c].alias(c) for c in others])
    )


def upsert(existing: DataFrame, updates: DataFrame, key: str | list[str], order: str = "seq") -> DataFrame:
    """Apply ``updates`` to ``existing`` keyed by ``key``.

    Keys present in ``updates`` take their latest update row entirely; other
    keys keep their existing row.  Column order follows ``existing`` and any
    new update columns are appended.
    """
    keys = [key] if isinstance(key, str) else list(key)
    latest = latest_per_key(updates, keys, order).drop(order)
    kept = existing.join(latest.select(*keys), keys, "left_anti")
    return evolve_table(kept, latest)


def evolve_table(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Append ``batch`` to ``existing``, adding the batch's new columns.

    Existing columns keep their order and type; new nullable columns follow
    in batch order and read null on existing rows.  Nothing is dropped or
    retyped; a batch column whose type differs is cast to the existing type.
    """
    have = {f.name: f.dataType for f in existing.schema.fields}
    added = [f for f in batch.schema.fields if f.name not in have]
    left = existing.select(
        *existing.columns, *[F.lit(None).cast(f.dataType).alias(f.name) for f in added]
    )
    right = batch.select(
        *[
            (F.col(c).cast(t) if c in batch.columns else F.lit(None).cast(t)).alias(c)
            for c, t in have.items()
        ],
        *[F.col(f.name) for f in added],
    )
    return left.unionByName(right)
