"""Join of documents whose word n-grams overlap, and the groups they form.

The join is exact.  It narrows down in three steps:

1. Documents fall into bands of set size.  In a band, the hash line is cut
   into more tiles than two linked documents can have differing n-grams, so
   linked documents agree in whole tiles.  Documents that share a tile's
   content become neighbours of one of them, never of all.
2. Linked neighbours are gathered into clusters.  Large ones, which passages
   shared by unrelated documents hold together, lose documents with too many
   n-grams of their own and are split by the rarest n-grams of the others.  What stays large is dealt out as pairs of blocks.  Within a block pair, the differing bits of hashed
   bitmaps bound the overlap from above and rule out most pairs.
3. The rest is settled by intersecting sorted arrays of n-gram hashes.

Documents already known to be in one group aren't compared again.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.shared import share, shared
from salescope.llm.tables import linked_groups, small_side
from salescope.llm.text_hashes import mix, texts, window_hashes, word_hashes
from salescope.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BAND = 1.25  # ratio of a band's largest to its smallest set size
SPARE = 0.25  # tiles beyond those that may differ, as a share of these
COMMON_DOCS, SAMPLE = 3, 5000  # n-grams in so many of so many sampled documents don't count for tiles
COMMON_BITS = 24
PART_GRAMS = 1_000_000  # n-grams to a part of the tiles, on average
TILE_BYTES = 5
PACKED_ROWS = 2000  # documents whose tiles are packed together
SORTED_TILES = 100_000  # tiles of these that are sorted at a time, on average
BITS = 2048
BLOCK_ROWS, BLOCK_ITEMS = 1000, 2_000_000
HELD_TIES = 500_000  # pairs that a task gathers before it passes them on
MOST_COPIES = 2_000_000  # keys of copies that are sent to every executor, 16 MB
HASHED = 1 << 62  # keys from here on are hashes, not ids


def most_apart(total: int, percent: int) -> int:
    """Most n-grams that two sets of ``total`` in all can have unshared and still be linked.

    With overlap i and difference d, 100 i >= p (i + d) and total = 2 i + d.
    """
    return total * (100 - percent) // (100 + percent)


def band_of(size: int, percent: int) -> tuple[int, int]:
    """Number of a set size's band, and the band's largest size.

    Linked sets lie in one band or in two neighbouring ones.
    """
    ratio = max(BAND, 100 / percent)
    number = int(np.log(size) / np.log(ratio))
    return number, int(ratio ** (number + 1))


def tile_keys(grams: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Keys of the tiles of a sorted set of n-gram hashes.

    A document is tiled for its own band, and for the next one if it may be
    linked to the smallest sets there.  ``common`` says by the first bits of a
    hash which n-grams to leave out.  Two sets differ no more without them, so
    no link is lost whatever they are, and passages that many unrelated
    documents share don't tie these together.
    """
    size = len(grams)
    if size == 0:
        return np.empty(0, np.uint64)
    grams = grams[~common[(grams >> np.uint64(64 - COMMON_BITS)).astype(np.int64)]]
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(grams, 2))))
    number, largest = band_of(size, percent)
    bands = [(number, largest)]
    if (largest + 1) * percent <= 100 * size:
        bands.append(band_of(largest + 1, percent))
    keys = []
    for number, largest in bands:
        apart = most_apart(2 * largest, percent)
        spare = int(np.ceil(SPARE * (apart + 1))) + 2
        tiles = apart + 1 + spare
        edges = np.searchsorted(grams >> np.uint64(32), (np.arange(tiles + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(tiles))
        content = mix(sums[edges[1:]] - sums[edges[:-1]] + mix(np.arange(tiles, dtype=np.uint64), number + 3), 1)
        empty = edges[1:] == edges[:-1]
        # Linked documents agree in more than ``spare`` tiles: if no more are empty, one of these has content.
        keys.append(content if np.count_nonzero(empty) > spare else content[~empty])
    return np.concatenate(keys)


def rare_keys(grams: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """The n-grams of a set of which any linked set has one among its own.

    A linked set lacks at most ``100 - percent`` % of these n-grams.  With all
    n-grams in one order, whatever it is, the first ones of both sets, one more
    than either may lack, have an n-gram in common.  Those that ``common`` names
    come last, so a passage that many documents share ties only those that hold
    little else.
    """
    often = common[(grams >> np.uint64(64 - COMMON_BITS)).astype(np.int64)]
    keys = mix(grams, 6)
    return keys[np.lexsort((keys, often))[: len(grams) * (100 - percent) // 100 + 1]]


def common_grams(docs: DataFrame, width: int) -> np.ndarray:
    """Which first bits of n-gram hashes several of at most ``SAMPLE`` documents share, one bit each.

    This only steers which documents are compared, never the result.
    """
    chosen = cut_lineage(docs.select("key").orderBy(F.xxhash64("key")).limit(SAMPLE).distinct(), "jaccard")

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in texts(batch.column(0)):
                grams = window_hashes(word_hashes(text), width)
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(grams >> np.uint64(64 - COMMON_BITS)).astype(np.int64))], ["bits"])

    counts = docs.join(small_side(chosen), "key", "left_semi").select("text").mapInArrow(each, "bits long").groupBy("bits").count()
    # 64 answers to a row: at most 2**COMMON_BITS / 64 rows reach the driver.
    packed = counts.where(F.col("count") >= COMMON_DOCS).groupBy(F.floor(F.col("bits") / 64).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(bits % 64))")).alias("bits")
    )
    words = np.zeros(2**COMMON_BITS // 64, np.int64)
    for row in packed.collect():
        words[row["word"]] = row["bits"]
    return words


def row_hash() -> Column:
    """Hash of a row's id and text."""
    return F.xxhash64("doc_id", "text")


def gram_sets(docs: DataFrame, width: int) -> DataFrame:
    """``doc_id``, ``row`` (hash of id and text), ``n`` (distinct n-grams), ``set1`` and ``set2`` (hashes of the set)."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(window_hashes(word_hashes(text), width)) for text in texts(batch.column(2))]
            sums = [np.array([mix(grams, salt).sum(dtype=np.uint64) for grams in sets], np.uint64).view(np.int64) for salt in (4, 5)]
            columns = [batch.column(0), batch.column(1), pa.array([len(g) for g in sets], pa.int64()), *map(pa.array, sums)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "row", "n", "set1", "set2"])

    return docs.select("doc_id", row_hash().alias("row"), "text").mapInArrow(each, "doc_id long, row long, n long, set1 long, set2 long")


def row_keys(sets: DataFrame) -> Callable[[DataFrame, Column], DataFrame]:
    """How to add ``key``, which tells rows with different ids or texts apart.

    It is the id, except for rows without one and for ids that stand for
    several texts.  These take a hash of id and text, beyond all ids.  The
    result is called with rows that have ``doc_id``, and with that hash.
    """
    several = sets.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("row").alias("a"), F.max("row").alias("b"))
    several = cut_lineage(several.where("a != b").select("doc_id", F.lit(True).alias("several")), "jaccard")
    none = several.isEmpty()

    def add(rows: DataFrame, row: Column) -> DataFrame:
        hashed = row.bitwiseAND(F.lit(HASHED - 1)).bitwiseOR(F.lit(HASHED))
        if none:
            return rows.withColumn("key", F.coalesce("doc_id", hashed))
        marked = rows.join(small_side(several), "doc_id", "left")
        return marked.withColumn("key", F.when(F.col("doc_id").isNull() | F.col("several"), hashed).otherwise(F.col("doc_id"))).drop("several")

    return add


def packed(values: np.ndarray, width: int = 8) -> bytes:
    """The lowest ``width`` bytes of 64-bit integers, all lowest bytes first: ids near each other compress well so."""
    return np.ascontiguousarray(values.astype(np.int64).view(np.uint8).reshape(-1, 8)[:, :width].T).tobytes()


def unpacked(data: bytes, width: int = 8) -> np.ndarray:
    """The integers that :func:`packed` was given, without their higher bytes."""
    values = np.zeros((len(data) // width, 8), np.uint8)
    values[:, :width] = np.frombuffer(data, np.uint8).reshape(width, -1).T
    return values.view(np.int64).ravel()


def tied(ids: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The smallest id of every key, the keys, and pairs of that id with each other one."""
    order = np.lexsort((ids, keys))
    ids, keys = ids[order], keys[order]
    first = np.concatenate(([True], keys[1:] != keys[:-1]))[: len(keys)]
    least = ids[first][np.cumsum(first) - 1]
    return ids[first], keys[first], np.unique(np.stack((least, ids))[:, least != ids], axis=1)


def packed_tiles(ids: np.ndarray, keys: np.ndarray, parts: int) -> list[tuple[int, bytes, bytes, bytes]]:
    """Rows that :func:`tile_neighbours` sends for some documents: ``keys`` are their tiles, ``ids`` says whose.

    Only the tiles of a few parts are sorted at a time.  Sorting takes ten
    times the memory of what is sorted, in every Python worker.
    """
    part = (keys % np.uint64(parts)).astype(np.int32)
    step = max(1, parts * SORTED_TILES // max(1, len(keys)))
    rows, ties = [], np.empty((2, 0), np.int64)
    for first in range(0, parts, step):
        chosen = (part >= first) & (part < first + step)
        if not chosen.any():
            continue
        least, tiles, pairs = tied(ids[chosen], keys[chosen])
        ties = np.unique(np.concatenate((ties, pairs), axis=1), axis=1)
        of = (tiles % np.uint64(parts)).astype(np.int64)
        order = np.lexsort((least, of))
        least, tiles, of = least[order], tiles[order] >> np.uint64(64 - 8 * TILE_BYTES), of[order]
        found, starts = np.unique(of, return_index=True)
        for at, begin, end in zip(found, starts, [*starts[1:], len(of)]):
            # Tiles of one document follow each other: its id is sent once, with their number.
            owners, counts = np.unique(least[begin:end], return_counts=True)
            rows.append((at, packed(tiles[begin:end], TILE_BYTES), packed(owners), packed(counts)))
    if ties.size:
        rows.append((int(ties[0, 0]) % parts, b"", packed(ties[0]), packed(ties[1])))
    return rows


def tile_neighbours(docs: DataFrame, width: int, percent: int, grams: int, keys_of: Callable[..., np.ndarray] = tile_keys) -> DataFrame:
    """Pairs ``a``, ``b`` that tie together all documents that share a tile, or another key that ``keys_of`` gives.

    Documents of one batch that share a tile are tied to the smallest id among
    them before the shuffle.  Only that id travels on with the tile, so a tile
    that a third of all documents share is there once per batch.  Tiles travel
    packed, by parts of the hash range; ``grams``, the number of n-grams in all,
    says how many parts keep each of them small.  Within a part, ``TILE_BYTES``
    of a tile's hash are enough: the few documents that they tie by chance are
    told apart when texts are compared.
    """
    sent = share(docs.sparkSession, common_grams(docs, width))
    parts = 1 + grams // PART_GRAMS

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.unpackbits(shared(sent).view(np.uint8), bitorder="little").view(bool)
        for batch in (whole.slice(at, PACKED_ROWS) for whole in batches for at in range(0, whole.num_rows, PACKED_ROWS)):
            keys = [keys_of(np.unique(window_hashes(word_hashes(text), width)), percent, common) for text in texts(batch.column(1))]
            ids = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), list(map(len, keys)))
            keys = np.concatenate(keys) if keys else np.empty(0, np.uint64)
            rows = packed_tiles(ids, keys, parts)
            columns = zip(*rows) if rows else [()] * 4
            types = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["part", "tiles", "ids", "others"])

    def tie(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty((2, 0), np.int64)  # near copies meet in many parts, and are passed on once
        # Rows are large: one at a time leaves the batch.
        rows = ([column[i].as_py() for column in batch.columns] for batch in batches for i in range(batch.num_rows))
        for _, part in groupby(rows, key=lambda row: row[0]):
            ids, keys, pairs = [], [], []
            for _, tiles, owners, others in part:
                owners, others = unpacked(owners), unpacked(others)
                if tiles:
                    keys.append(unpacked(tiles, TILE_BYTES))
                    ids.append(np.repeat(owners, others))
                else:
                    pairs.append(np.stack((owners, others)))
            if keys:
                pairs.append(tied(np.concatenate(ids), np.concatenate(keys))[2])
            held = np.unique(np.concatenate((held, *pairs), axis=1), axis=1)
            if held.shape[1] > HELD_TIES:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, held)), ["a", "b"])
                held = held[:, :0]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, held)), ["a", "b"])

    sent_tiles = docs.select("key", "text").mapInArrow(pack, "part long, tiles binary, ids binary, others binary")
    return sent_tiles.repartition("part").sortWithinPartitions("part").mapInArrow(tie, "a long, b long").distinct()


def linked_in_cell(cell: pa.Table, width: int, percent: int) -> np.ndarray:
    """Links that join all linked documents of a cell into groups, as rows of two ids.

    ``cell`` has ``id``, ``text`` and ``side``: 0 and 1 for the two blocks of
    a pair, of which only documents on different sides are compared, or 2
    throughout for a block compared with itself.
    """
    ids, side = cell["id"].to_numpy(), cell["side"].to_numpy()
    grams = [np.unique(window_hashes(word_hashes(t), width)) for chunk in cell["text"].chunks for t in texts(chunk)]
    size = np.array([len(g) for g in grams])
    order = np.argsort(size, kind="stable")
    ids, side, size, grams = ids[order], side[order], size[order], [grams[i] for i in order]
    odd = np.zeros((len(ids), BITS // 8), np.uint8)
    for row, g in zip(odd, grams):  # a bit says whether an odd number of n-grams hash to it
        row[:] = np.packbits(np.bincount((g % np.uint64(BITS)).astype(np.int64), minlength=BITS) & 1)
    odd = odd.view(np.uint64)
    group, links = np.arange(len(ids)), []
    for i in range(len(ids)):
        end = np.searchsorted(size, size[i] * 100 // percent, "right")
        near = np.arange(i + 1, end)
        near = near[(group[near] != group[i]) & ((side[near] != side[i]) | (side[i] == 2))]
        unshared = np.bitwise_count(odd[near] ^ odd[i]).sum(1, dtype=np.int64)
        for j in near[unshared * (100 + percent) <= (size[near] + size[i]) * (100 - percent)]:
            if group[j] == group[i]:
                continue
            at = np.searchsorted(grams[j], grams[i])
            overlap = np.count_nonzero(grams[j][np.minimum(at, size[j] - 1)] == grams[i])
            if 100 * overlap >= percent * (size[i] + size[j] - overlap):
                links.append((ids[i], ids[j]))
                group[group == group[j]] = group[i]
    return np.array(links, np.int64).reshape(-1, 2)


def cluster_members(ties: DataFrame, first: DataFrame) -> DataFrame:
    """``node``, ``root`` and ``n`` of the documents in ``first`` that ``ties`` join into clusters."""
    clusters = linked_groups(ties)
    members = clusters.select("node", "root").union(clusters.select("root", "root").distinct())
    return cut_lineage(members.join(first, "node"), "jaccard")


def own_grams(docs: DataFrame, width: int) -> DataFrame:
    """``key`` and ``own``, the number of n-grams that no other row has, where there are any."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(texts(batch.column(1))):
                grams = np.unique(window_hashes(word_hashes(text), width)).view(np.int64)
                keys = np.full(len(grams), batch.column(0)[i].as_py(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(keys)], ["gram", "key"])

    grams = docs.select("key", "text").mapInArrow(each, "gram long, key long")
    once = grams.groupBy("gram").agg(F.count("*").alias("rows"), F.min("key").alias("key")).where("rows = 1")
    return once.groupBy("key").agg(F.count("*").alias("own"))


def split_clusters(members: DataFrame, docs: DataFrame, first: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """``members`` with large clusters split where no link can be, and the number of ``blocks`` of every ``root``."""
    sent = None
    while True:
        blocks = F.ceil(F.greatest(F.count("*") / BLOCK_ROWS, F.sum("n") / BLOCK_ITEMS)).cast("int")
        blocks = cut_lineage(members.groupBy("root").agg(blocks.alias("blocks"), F.count("*").alias("sets"), F.sum("n").alias("n")).where("sets > 1"), "jaccard")
        # Each block of a cluster meets all others: what is sent grows with the square of its size.
        large = blocks.where("blocks > 1")
        before, sent = sent, large.agg(F.sum(F.col("n") * F.col("blocks"))).first()[0]
        if not sent or before and 2 * sent > before:
            return members, blocks.select("root", "blocks")
        nodes = cut_lineage(members.join(large.select("root"), "root", "left_semi").select(F.col("node").alias("key"), "n"), "jaccard")
        own = own_grams(docs.join(small_side(nodes), "key", "left_semi"), width)
        # A linked set has at least ``percent`` % of its n-grams in common with another one.
        near = cut_lineage(nodes.join(own, "key", "left").where(F.coalesce("own", F.lit(0)) * 100 <= F.col("n") * (100 - percent)), "jaccard")
        near_docs = docs.join(small_side(near.select("key")), "key", "left_semi")
        split = cluster_members(tile_neighbours(near_docs, width, percent, near.agg(F.sum("n")).first()[0] or 0, rare_keys), first)
        members = cut_lineage(members.join(large.select("root"), "root", "left_anti").unionByName(split), "jaccard")


def grouped_rows(docs: DataFrame, width: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """``docs`` with ``key`` (see :func:`row_keys`), and the group of every row.

    Groups have ``doc_id``, ``key``, ``n`` (size of the set), ``root`` (smallest
    key of the group) and ``copies`` (rows with the same set).
    """
    sets = cut_lineage(gram_sets(docs, width), "jaccard")
    keyed = row_keys(sets)
    docs, sets = keyed(docs, row_hash()), keyed(sets, F.col("row"))
    same = ["n", "set1", "set2"]
    classes = cut_lineage(sets.where("n > 0").groupBy(*same).agg(F.min("key").alias("first"), F.count("*").alias("copies")), "jaccard")

    grams = sets.agg(F.sum("n")).first()[0] or 0
    # Copies of a set have the tiles of the first.  Beyond the bound they are tiled as well, which ties nothing more.
    copies = sets.join(classes.where("copies > 1"), same).where("key != first").select("key")
    copies = cut_lineage(copies.distinct(), "jaccard")
    tiled = docs if copies.count() > MOST_COPIES else docs.join(F.broadcast(copies), "key", "left_anti")
    # Of documents with the same set, the first stands for all.
    first = classes.select(F.col("first").alias("node"), "n")
    members = cluster_members(tile_neighbours(tiled, width, percent, grams), first)
    members, blocks = split_clusters(members, docs, first, width, percent)
    dealt = small_side(cut_lineage(members.select("root", "node").join(blocks, "root"), "jaccard"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    cells = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(
            F.least(own, other).alias("x"), F.greatest(own, other).alias("y"),
            F.when(own == other, 2).when(own < other, 0).otherwise(1).alias("side"),
        ),
    )
    found = docs.select(F.col("key").alias("node"), "text").join(dealt, "node")
    # Repeated rows have the same key and text; only theirs need bringing together to keep one.
    repeated = cut_lineage(sets.groupBy("key").count().where("count > 1").select(F.col("key").alias("node")), "jaccard")
    if not repeated.isEmpty():
        repeated = small_side(repeated)
        found = found.join(repeated, "node", "left_anti").unionByName(found.join(repeated, "node", "left_semi").dropDuplicates(["node"]))
    cells = found.select("root", F.col("node").alias("id"), "text", F.explode(cells).alias("cell")).select("root", "cell.x", "cell.y", "id", "text", "cell.side")

    def compare(cell: pa.Table) -> pa.Table:
        return pa.table(list(linked_in_cell(cell, width, percent).T), names=["a", "b"])

    links = cells.groupBy("root", "x", "y").applyInArrow(compare, "a long, b long")
    groups = linked_groups(links)
    rooted = classes.join(groups, F.col("node") == F.col("first"), "left").select(*same, F.coalesce("root", "first").alias("root"), "copies")
    rows = sets.select("doc_id", "key", *same).join(rooted, same, "left")
    return docs, rows.select("doc_id", "key", "n", F.coalesce("root", "key").alias("root"), F.coalesce("copies", F.lit(1)).alias("copies"))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents reachable by links, for all rows of ``docs`` (``doc_id``, ``text``).

    A document's set holds the distinct windows of ``width`` words, A to Z in
    lower case; with fewer words, all of them as one.  Two documents are linked
    if the overlap of their sets is at least ``percent`` of the union.

    Returns ``doc_id``, ``n_shingles`` (size of the set), ``component_id`` (the
    smallest id in the group) and ``copies`` (documents with the same set).
    Null texts and texts without a word have an empty set and are linked with
    nothing.  Every row is returned.  Rows that share an id but not the text
    are documents of their own, and so are rows without an id; a group where no
    row has one has a null ``component_id``.  An empty table gives an empty
    result.  Other columns are ignored.
    """
    _, rows = grouped_rows(docs.select("doc_id", "text"), width, percent)
    # A hashed key says nothing about the id behind it.
    hashed = rows.where(F.col("key") >= HASHED)
    least = cut_lineage(hashed.groupBy("root").agg(F.min("doc_id").alias("least")), "jaccard")
    component = F.when(F.col("root") < HASHED, F.col("root"))
    if not least.isEmpty():
        rows = rows.join(small_side(least), "root", "left")
        component = F.least(component, F.col("least"))
    return rows.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"), "copies")


def one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without near copies: one document of each group stays, that with the smallest id.

    Rows that repeat id and text stay once.  Documents without an id, and those
    that share one with other texts, are compared like all others; one of them
    stays if its group has no other.
    """
    whole = docs.select("doc_id", "text", F.struct("*").alias("whole"))
    keyed, rows = grouped_rows(whole, width, percent)
    groups = rows.groupBy("key").agg(F.min("root").alias("root"), F.count("*").alias("rows"))
    groups = cut_lineage(groups.where("key != root OR rows > 1"), "jaccard")
    repeated = keyed.join(small_side(groups.where("key = root").select("key")), "key", "left_semi").dropDuplicates(["key"])
    return keyed.join(small_side(groups.select("key")), "key", "left_anti").unionByName(repeated).select("whole.*")
