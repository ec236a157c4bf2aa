"""The best product names for everything a user can type at the start of a word.

Counts of documents only grow.  A name that isn't among the best of a prefix
when its count changes therefore can't be among them later without changing
again.  So a table of suggestions needs only the best of the names that changed,
never a look at what it holds: reading takes the highest count of each name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions import tokens

SIZE = 10


def best_names(candidates: DataFrame, size: int = SIZE) -> DataFrame:
    """The ``size`` names with most documents per prefix, ties in binary order.

    ``candidates`` has ``prefix``, ``suggestion`` and ``doc_count``; adds
    ``rank`` from 1.  Spark cuts to ``size`` rows a prefix before the shuffle, so
    short prefixes that most names share stay small.
    """
    order = Window.partitionBy("prefix").orderBy(F.desc("doc_count"), "suggestion")
    return candidates.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= size)


def suggestions(counts: DataFrame, size: int = SIZE) -> DataFrame:
    """Suggestions per prefix from ``counts`` (``product_name``, ``doc_count``), one row a name.

    A prefix is any beginning of any search token of a name, the whole token
    included.  Null names and names without a letter or digit give none.
    """
    starts = F.flatten(F.transform(tokens("product_name"), lambda t: F.transform(F.sequence(F.lit(1), F.length(t)), lambda n: F.substring(t, 1, n))))
    candidates = counts.select(F.explode(F.array_distinct(starts)).alias("prefix"), F.col("product_name").alias("suggestion"), "doc_count")
    return best_names(candidates, size)


def latest_suggestions(stored: DataFrame, size: int = SIZE) -> DataFrame:
    """Suggestions from all rows ever stored; filter ``stored`` by ``prefix`` to look up what was typed."""
    return best_names(stored.groupBy("prefix", "suggestion").agg(F.max("doc_count").alias("doc_count")), size)
