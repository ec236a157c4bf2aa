"""What the corpus operators share: word patterns, joins of checked size, linked groups."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# A side of a join is copied to every executor up to this many rows.
BROADCAST_ROWS = 100_000

# A node with more edges than this, and than one in MOST_HUBS of all, is a hub.
HUB_EDGES, MOST_HUBS = 1000, 50_000

HELD_EDGES = 200_000  # edges that a task gathers before it joins them


def ascii_lower(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is."""
    return F.translate(text, UPPER, LOWER)


def word_count(text: Column) -> Column:
    """Number of words in ``text``; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def small_side(stored: DataFrame, most_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``stored`` marked for a broadcast join if it has at most ``most_rows`` rows.

    ``stored`` should be a written table, so that counting it reads only file
    footers.  A larger one is left to the join that Spark picks.
    """
    return F.broadcast(stored) if stored.limit(most_rows + 1).count() <= most_rows else stored


def stars(edges: np.ndarray) -> np.ndarray:
    """Every node of ``edges`` (two rows of ids) over the smallest one that it is connected to, except these."""
    nodes, ends = np.unique(edges, return_inverse=True)
    a, b = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while (apart := root[a] != root[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return np.stack((nodes, nodes[root]))[:, root != np.arange(len(nodes))]


def joined_in_tasks(edges: DataFrame) -> DataFrame:
    """Edges ``hi``, ``lo`` that connect the same nodes as ``edges``, with what meets in a task made into stars.

    Before the shuffle this leaves one edge to a node and task, so a node with
    very many neighbours doesn't fill the task that it goes to.
    """

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, new = np.empty((2, 0), np.int64), []
        for batch in batches:
            new.append(np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns]))
            if sum(part.shape[1] for part in new) >= HELD_EDGES:
                new = np.concatenate((held, *new), axis=1)
                held, last, new = stars(new), new[0, -1], []
                if held.shape[1] >= HELD_EDGES:
                    yield pa.RecordBatch.from_arrays(list(map(pa.array, held)), ["hi", "lo"])
                    held = held[:, held[0] == last]  # more edges of this node may follow
        yield pa.RecordBatch.from_arrays(list(map(pa.array, stars(np.concatenate((held, *new), axis=1)))), ["hi", "lo"])

    types = "hi long, lo long"
    return edges.select("hi", "lo").mapInArrow(each, types).repartition("hi").sortWithinPartitions("hi").mapInArrow(each, types)


def linked_groups(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Smallest node reachable from every linked node: columns ``node`` and ``root``.

    Nodes are long ids.  Tasks join the edges that they hold, first as they
    come and then by larger end.  While a node still has both a smaller
    neighbour and another one, its larger neighbours are handed to the smallest
    that it knows, and tasks join edges again.  Few links are done at once, and
    the rounds grow with the logarithm of the longest chain at most, so Spark's
    driver has few plans to keep.  Nodes with very many neighbours, of which
    there can be only few, are joined by broadcast, so that no task gathers the
    neighbours of one.
    Rows with a null end and links of a node to itself are ignored; a node
    without any other link isn't in the result.
    """
    edges = links.where(F.col(left) != F.col(right)).select(F.greatest(left, right).alias("hi"), F.least(left, right).alias("lo"))
    edges = cut_lineage(edges, "links")  # else tasks that find links in Python would run a second worker each
    while True:
        edges = cut_lineage(joined_in_tasks(edges), "links")
        both = edges.union(edges.select("lo", "hi")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("root"), F.max("other").alias("last"), F.count("*").alias("degree"))
        least = cut_lineage(least, "links")
        between = least.where("root < node AND last > root").select(F.col("node").alias("lo"), "root", "degree")
        left_over = between.count()
        if not left_over:
            return least.where("root < node").select("node", "root")
        # Every edge counts for two nodes: at most 2 * MOST_HUBS of them lie above this.
        hub = F.lit(True) if left_over <= BROADCAST_ROWS else F.col("degree") > HUB_EDGES + edges.count() // MOST_HUBS
        edges = edges.join(F.broadcast(between.where(hub)), "lo", "left").select("hi", F.coalesce("root", "lo").alias("lo"))
        if left_over > BROADCAST_ROWS:
            edges = edges.join(between.where(~hub), "lo", "left").select("hi", F.coalesce("root", "lo").alias("lo"))
