"""Mixing sources to target weights by nested hash histograms.

Every document has a fixed place on a line of hashes.  A source's budget of
words becomes a threshold on that line: documents below it are in the mix.
The threshold is found from sums of words per source and hash bucket: the
bucket in which the budget runs out is cut into finer buckets, again and
again, while all others stay summed.  Nothing is sorted, and the same
documents give the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salescope.llm.tables import small_side, word_count
from salescope.session import cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)

# Each level cuts a bucket into 2**BITS finer ones.
BITS, LEVELS = 12, 3


def _place(bits: int) -> Column:
    """The first ``bits`` bits of a document's place on the line of hashes."""
    return F.shiftrightunsigned(F.xxhash64("doc_id"), 64 - bits)


def source_targets(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """Words that the mix should take from each source.

    ``sized`` has ``source`` and ``size``.  Sources in code-point order, null
    last, get the ``weights`` in turn and share all words by them.  No target
    exceeds ``most`` times its source's words; what is above is shared among
    the others by weight until none is.  That is a common level: a source gets
    the smaller of weight x level and its cap, and sorting the sources by
    cap / weight finds the level in one pass over one row per source.
    """
    every = W.orderBy(F.col("source").asc_nulls_last())
    turn = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(F.row_number().over(every) - 1, F.lit(len(weights))) + 1)
    rising = W.orderBy("full_at", F.col("source").asc_nulls_last())
    everything = W.partitionBy()
    return (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", turn)
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("capped", F.sum("cap").over(rising.rowsBetween(W.unboundedPreceding, W.currentRow)) - F.col("cap"))
        .withColumn("open", F.sum("weight").over(rising.rowsBetween(W.currentRow, W.unboundedFollowing)))
        .withColumn("level", (F.sum("source_size").over(everything) - F.col("capped")) / F.col("open"))
        .withColumn("level", F.min(F.when(F.col("level") <= F.col("full_at") * (1 + 1e-12), F.struct("full_at", "level"))).over(everything)["level"])
        .select("source", "source_size", F.least("cap", F.coalesce(F.col("weight") * F.col("level"), "cap")).alias("target"))
    )


def mix_thresholds(sized: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """What the mix takes from each source, as a rule on hashes.

    ``sized`` is a written table with ``doc_id``, ``source`` and ``size``.
    Returns ``source``, ``source_size``, ``target``, ``copies`` (every document
    is taken so often) and ``threshold`` (documents placed below it once more).
    """
    targets = source_targets(sized, weights, most)
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-12)).otherwise(0)
    state = targets.withColumn("copies", copies.cast("int")).select(
        "*", F.greatest(F.lit(0.0), F.col("target") - F.col("copies") * F.col("source_size")).alias("budget"), F.lit(0).cast("long").alias("threshold")
    )
    for level in range(1, LEVELS + 1):
        state = cut_lineage(state, "mix")
        now = F.floor(_place(level * BITS) / F.lit(2**BITS)).cast("long")
        open_rows = sized.select(F.col("source").alias("of"), "size", now.alias("bucket"), _place(level * BITS).alias("finer"))
        edge = small_side(state.select("source", "budget", "threshold"))
        sums = (
            open_rows.join(edge, F.col("of").eqNullSafe(F.col("source")) & (F.col("bucket") == F.col("threshold")))
            .groupBy("source", "budget", "finer").agg(F.sum("size").alias("words"))
        )
        upto = F.sum("words").over(W.partitionBy("source").orderBy("finer").rowsBetween(W.unboundedPreceding, W.currentRow))
        left = F.col("budget") - F.col("upto") + F.col("words")
        if level == LEVELS:  # the last bucket is taken whole if that comes nearer to the budget
            fits = left >= F.col("words") / 2
        else:
            fits = left >= F.col("words")
        # The first bucket that doesn't fit holds the threshold; if all fit, it lies behind the last.
        found = sums.withColumn("upto", upto).groupBy("source").agg(
            F.min(F.when(~fits, F.struct("finer", left.alias("left")))).alias("stop"), F.max("finer").alias("last"), F.min(left - F.col("words")).alias("rest")
        )
        found = found.select(
            F.col("source").alias("of"), F.coalesce("stop.finer", F.col("last") + 1).alias("next"), F.coalesce("stop.left", "rest").alias("left")
        )
        state = state.join(found, F.col("of").eqNullSafe(F.col("source")), "left").select(
            "source", "source_size", "target", "copies", F.coalesce("left", "budget").alias("budget"),
            F.coalesce("next", F.col("threshold") * F.lit(2**BITS)).alias("threshold"),
        )
    return cut_lineage(state.drop("budget"), "mix")


def with_copies(docs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """``docs`` as ``doc``, with their source's rule and ``times``, how often the mix takes each."""
    rule = small_side(thresholds.withColumnRenamed("source", "of"))
    times = F.col("copies") + (_place(LEVELS * BITS) < F.col("threshold")).cast("int")
    packed = docs.select("doc_id", "source", F.struct("*").alias("doc"))
    return packed.join(rule, F.col("of").eqNullSafe(F.col("source"))).select("doc", "source_size", "target", times.alias("times"))


def sizes(docs: DataFrame) -> DataFrame:
    """Id, source and number of words of every document, written once."""
    return cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix")


def mix_shares(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """How many words of every document the mix takes.

    Returns ``doc_id``, ``size``, ``source_size``, ``target`` (of the source)
    and ``taken`` (repeats counted, at most ``most`` times the size, rounded up).

    A null text has no words; documents without a source form one of their
    own.  Rows with the same id are taken or left together.  Other columns are
    ignored.  An empty table gives an empty result.
    """
    sized = sizes(docs)
    taken = with_copies(sized, mix_thresholds(sized, weights, most))
    return taken.select("doc.doc_id", "doc.size", "source_size", "target", (F.col("doc.size") * F.col("times")).alias("taken"))


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, most: float = 3.0) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as often as the mix takes them."""
    taken = with_copies(docs, mix_thresholds(sizes(docs), weights, most))
    return taken.where("times > 0").select("doc", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")
