"""Benchmark decontamination by greedy string tiling.

A benchmark item counts as leaked into a document if tiles cover enough of it.
A tile is a run of words that both hold, in any order of the runs, so passages
whose sentences were moved around are found as well.  Shared windows of a few
words pick the pairs of item and document to look at.  In each pair the longest
common run of words not yet covered is marked, again and again; rolling
Karp-Rabin hashes find it.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.shared import share, shared
from salescope.llm.tables import small_side
from salescope.llm.text_hashes import texts, window_hashes, word_hashes
from salescope.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Benchmark text that is sent to the executors at a time.
BLOCK_BYTES = 16_000_000

# Only letters, digits and characters beyond ASCII tell words apart.
_PLAIN = np.full(256, 0x20, np.uint8)
for _kept in (range(48, 58), range(65, 91), range(97, 123), range(128, 256)):
    _PLAIN[_kept] = _kept

_BASE = np.uint64(0xD6E8FEB86659FD93)
_GAP = np.uint64(1)


def plain_words(text: np.ndarray) -> np.ndarray:
    """Hashes of the words of UTF-8 bytes, without case and punctuation."""
    return word_hashes(_PLAIN[text])


def tile_words(item: np.ndarray, doc: np.ndarray, least: int) -> int:
    """Words of ``item`` that are covered by tiles of at least ``least`` words of ``doc``."""
    n = max(len(item), len(doc)) + 1
    power = np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(n, _BASE, np.uint64))))
    sides = [(np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * power[: len(words)]))), np.zeros(len(words), bool)) for words in (item, doc)]

    def runs(length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``length`` uncovered words of either side, and where they begin in the item and the document."""
        found = []
        for sums, covered in sides:
            taken = np.concatenate(([0], np.cumsum(covered)))
            at = np.flatnonzero(taken[length:] == taken[:-length]) if len(covered) >= length else np.empty(0, np.int64)
            # Scaled to a common power instead of divided by their own.
            found.append((at, (sums[at + length] - sums[at]) * power[n - at - 1]))
        (a, x), (b, y) = found
        _, i, j = np.intersect1d(x, y, return_indices=True)
        return a[i], b[j]

    while True:
        low, high, best = least, min(len(item), len(doc)), None
        while low <= high:
            length = (low + high) // 2 if best else low
            a, b = runs(length)
            if len(a):
                best, low = (length, a, b), length + 1
            else:
                high = length - 1
        if best is None:
            return int(sides[0][1].sum())
        length, a, b = best
        for i, j in zip(a, b):
            if not sides[0][1][i : i + length].any() and not sides[1][1][j : j + length].any():
                sides[0][1][i : i + length] = sides[1][1][j : j + length] = True


class Items:
    """A block of benchmark items, and which of them hold a given window of words."""

    def __init__(self, ids: list, texts_: list[str], seed: int):
        self.ids, self.seed = ids, seed
        self.words = [plain_words(np.frombuffer(t.lower().encode(), np.uint8)) for t in texts_]
        windows = [window_hashes(w, seed) if len(w) >= seed else w[:0] for w in self.words]
        of = np.repeat(np.arange(len(ids)), list(map(len, windows)))
        windows = np.concatenate(windows) if windows else np.empty(0, np.uint64)
        order = np.argsort(windows, kind="stable")
        self.windows, self.of = windows[order], of[order]
        self.bits = np.zeros(1 << 22, bool)
        self.bits[windows >> np.uint64(42)] = True
        # Items too short for a window count as one themselves: their hashes and numbers, by length.
        self.short = {}
        for length in sorted({len(w) for w in self.words if 0 < len(w) < seed}):
            of = np.array([i for i, w in enumerate(self.words) if len(w) == length])
            self.short[length] = np.concatenate([window_hashes(self.words[i], length) for i in of]), of

    def leaks(self, words: np.ndarray, coverage: float) -> Iterator[tuple[int, int]]:
        """Items covered to at least ``coverage`` by a document's words, and how many of their words are."""
        for length, (hashes, of) in self.short.items():
            if len(words) >= length:
                yield from ((int(i), length) for i in of[np.isin(hashes, window_hashes(words, length))])
        if len(words) < self.seed or not len(self.windows):
            return
        windows = window_hashes(words, self.seed)
        at = np.flatnonzero(self.bits[windows >> np.uint64(42)])
        first, last = (np.searchsorted(self.windows, windows[at], side) for side in ("left", "right"))
        at, first, last = (x[last > first] for x in (at, first, last))
        if not len(at):
            return
        held = last - first
        item = self.of[np.repeat(first - np.concatenate(([0], np.cumsum(held)[:-1])), held) + np.arange(held.sum())]
        place = np.repeat(at, held)
        order = np.argsort(item, kind="stable")
        item, place = item[order], place[order]
        for i, places in zip(np.unique(item), np.split(place, np.flatnonzero(np.diff(item)) + 1)):
            near = np.unique(places[:, None] + np.arange(self.seed))
            # A hash that no word of an item has stands between runs that aren't adjacent.
            gaps = np.flatnonzero(np.diff(near) > 1) + 1
            shared = np.insert(words[near], gaps, _GAP)
            covered = tile_words(self.words[i], shared, self.seed)
            if covered >= coverage * len(self.words[i]):
                yield int(i), covered


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5, seed: int = 5) -> DataFrame:
    """Benchmark items that leaked into the rows of ``docs`` (``doc_id``, ``text``).

    ``benchmark`` has ``item_id`` and ``text``.  Returns one row per document
    and item covered to at least ``coverage`` by common runs of ``seed`` words
    or more: ``doc_id``, ``item_id``, ``item_words``, ``covered_words``.

    Case and punctuation don't count.  Items with fewer than ``seed`` words
    have to be there as a whole.  Null texts, and those without a word, match
    nothing.
    Repeated documents and items are reported each.  Other columns are ignored.
    The benchmark is sent to the executors in blocks of bounded size, and every
    block is held against all documents.
    """
    held = benchmark.where("text IS NOT NULL").select("item_id", "text")
    size = held.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = []
    for block in range(blocks):
        rows = held.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        items = share(docs.sparkSession, Items([r[0] for r in rows], [r[1] for r in rows], seed))

        def each(batches: Iterator[pa.RecordBatch], items=items) -> Iterator[pa.RecordBatch]:
            known = shared(items)
            for batch in batches:
                ids = batch.column(0)
                hits = [(row, i, n) for row, text in enumerate(texts(batch.column(1))) for i, n in known.leaks(plain_words(text), coverage)]
                columns = [
                    ids.take(pa.array([h[0] for h in hits], pa.int64())), pa.array([known.ids[h[1]] for h in hits], pa.int64()),
                    pa.array([len(known.words[h[1]]) for h in hits], pa.int64()), pa.array([h[2] for h in hits], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "item_words", "covered_words"])

        found.append(docs.select("doc_id", F.lower("text").alias("text")).mapInArrow(each, "doc_id long, item_id long, item_words long, covered_words long"))
    result = found[0]
    for more in found[1:]:
        result = result.union(more)
    return result


def without_leaks(docs: DataFrame, benchmark: DataFrame, coverage: float = 0.5, seed: int = 5) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    leaked = cut_lineage(benchmark_leaks(docs, benchmark, coverage, seed).select("doc_id").distinct(), "tiling")
    return docs.join(small_side(leaked), "doc_id", "left_anti")
