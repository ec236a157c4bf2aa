"""Sharding by a weighted hash tree of regions, racks and shards.

A document goes down the tree level by level.  At each level every child
draws ``-ln(u) / weight``, where ``u`` is a hash of the document's id and the
child's name, and the smallest draw wins.  A child's chance is its share of
the weights, and a draw depends on nothing but that child: when a weight
changes, documents move only into or out of the subtrees whose weight changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

# region -> rack -> shard number -> weight
Tree = dict[str, dict[str, dict[int, float]]]

# Documents of a shard are numbered in so many blocks, each sorted by itself.
BLOCKS = 1024


def even_tree(regions: int = 3, racks: int = 4, shards: int = 2) -> Tree:
    """A tree of equal weights whose shards are numbered from 0."""
    number = iter(range(regions * racks * shards))
    return {f"region{r}": {f"rack{k}": {next(number): 1.0 for _ in range(shards)} for k in range(racks)} for r in range(regions)}


def with_new_shard(tree: Tree, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard, in a region of its own.

    No other region changes its weight, so the new shard takes documents only
    into itself and none move between the others.
    """
    number = 1 + max((s for racks in tree.values() for shards in racks.values() for s in shards), default=-1)
    return tree | {f"region-of-{number}": {"rack0": {number: weight}}}


def _nodes(tree: Tree) -> Column:
    """The tree as a constant array of structs; children without weight are left out."""
    regions = []
    for region, racks in tree.items():
        below = []
        for rack, shards in racks.items():
            leaves = [F.struct(F.lit(f"{region}/{rack}/{s}").alias("name"), F.lit(float(w)).alias("weight"), F.lit(s).alias("shard")) for s, w in shards.items() if w > 0]
            if leaves:
                below.append((sum(w for w in shards.values() if w > 0), f"{region}/{rack}", leaves))
        if below:
            inner = [F.struct(F.lit(name).alias("name"), F.lit(float(w)).alias("weight"), F.array(*leaves).alias("below")) for w, name, leaves in below]
            regions.append(F.struct(F.lit(region).alias("name"), F.lit(float(sum(w for w, _, _ in below))).alias("weight"), F.array(*inner).alias("below")))
    if not regions:
        raise ValueError("the tree has no shard with a weight above 0")
    return F.array(*regions)


def _winner(children: Column, key: Column) -> Column:
    """The child with the smallest weighted draw for ``key``."""

    def drawn(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + 1) / F.lit(2.0**53)
        return F.struct((-F.log(uniform) / child["weight"]).alias("draw"), child.alias("child"))

    return F.array_min(F.transform(children, drawn))["child"]


def shard_of(key: Column, tree: Tree) -> Column:
    """Number of the shard that ``key`` descends to in ``tree``."""
    return _winner(_winner(_winner(_nodes(tree), key)["below"], key)["below"], key)["shard"]


def assign_shards(docs: DataFrame, tree: Tree, blocks: int = BLOCKS) -> DataFrame:
    """Shard and place of every row of ``docs`` (columns ``doc_id``, ``text``).

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8),
    ``text_crc32``, ``law`` (``key``: the id and the tree alone decide),
    ``shard``, ``slot`` (gapless from 0 within the shard) and ``grown_shard``
    (the shard after one more is added).

    A null text counts as empty.  Rows with the same id, or with none, share a
    shard and get slots of their own, in the order of their texts' checksums.
    Other columns are ignored.  An empty table gives an empty result.

    A shard is numbered in blocks of ids: block sizes come from the ids alone,
    and each block is sorted by itself, so no task holds a whole shard.
    """
    place = (shard_of(F.col("doc_id"), tree).alias("shard"), F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int").alias("block"))
    before = W.partitionBy("shard").orderBy("block")
    # One row per shard and block at most: its size is set by the parameters.
    starts = docs.select(*place).groupBy("shard", "block").count().select("shard", "block", (F.sum("count").over(before) - F.col("count")).alias("start"))
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.select("doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    within = W.partitionBy("shard", "block").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.select("*", *place)
        .withColumn("rank", F.row_number().over(within))
        .join(F.broadcast(starts), ["shard", "block"])
        .select(
            "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
            (F.col("start") + F.col("rank") - 1).cast("long").alias("slot"),
            shard_of(F.col("doc_id"), with_new_shard(tree)).alias("grown_shard"),
        )
    )
