"""Spelling variants of a corpus vocabulary by finite-state composition.

Two words are near if one edit (a code point inserted, deleted or replaced)
turns one into the other.  Such pairs are what the vocabulary's acceptor accepts
on both sides of a transducer that makes exactly one edit.  The composition is
cut into parts that start in states of their own: near words share everything
before and behind the edit, so words are dealt by where the edit may lie and by
all that lies outside that window.  Each part holds the middles of words with
the same beginning and end; its minimised acceptor is composed with the
transducer and with itself, and the accepted pairs are listed.

Windows are half a word at first.  Parts of more than ``PART_WORDS`` words are
handed back and dealt again by half the window, until it is one code point wide
and the alphabet bounds the part.  No part is cut short.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import chain, combinations, groupby, islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.tables import ascii_lower
from salescope.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LETTERS = r"[A-Za-zÀ-ÿ]"
PART_WORDS = 5_000
WIDEST = 200  # letters of a window that an acceptor is built for


def count_words(docs: DataFrame, least_length: int = 7, least_count: int = 2, typo_every: int = 31) -> DataFrame:
    """``word`` and ``n``: how often each word occurs in the texts of ``docs``.

    Words are runs of letters with A to Z in lower case.  With ``typo_every``, a
    word loses one letter in about one of so many documents, always in the same
    ones, which plants misspellings of known origin; 0 leaves words as they are.
    """
    runs = F.explode(F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(f"({LETTERS}{{{int(least_length)},}})")))
    words = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("id"), runs.alias("word"))
    if typo_every:
        drawn = words.withColumn("h", F.crc32(F.concat_ws(":", "id", "word").cast("binary")))
        at = (F.col("h") % F.length("word")).cast("int")
        shorter = F.concat(F.substring("word", F.lit(1), at), F.substring("word", at + 2, F.length("word")))
        words = drawn.select(F.when(F.col("h") % typo_every == 0, shorter).otherwise(F.col("word")).alias("word"))
    counts = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


class Acceptor:
    """Minimised acceptor of some words; states that accept the same endings are one."""

    def __init__(self, words: list[str]):
        self.states: dict[tuple, int] = {}
        self.final: list[bool] = []
        self.arcs: list[dict[str, int]] = []
        self.endings: dict[tuple[int, int], list[str]] = {}
        self.edits: dict[int, list[tuple[str, str]]] = {}
        self.start = self._state(sorted(words), 0)

    def _state(self, words: list[str], depth: int) -> int:
        final = len(words[0]) == depth
        rest = words[1:] if final else words
        arcs = {c: self._state(list(group), depth + 1) for c, group in groupby(rest, key=lambda w: w[depth])}
        key = (final, *arcs.items())
        if key not in self.states:
            self.states[key] = len(self.final)
            self.final.append(final)
            self.arcs.append(arcs)
        return self.states[key]

    def shared(self, p: int, q: int) -> list[str]:
        """Endings accepted from both states."""
        key = (p, q) if p < q else (q, p)
        if key not in self.endings:
            ours, theirs = self.arcs[p], self.arcs[q]
            found = [""] if self.final[p] and self.final[q] else []
            for c in ours.keys() & theirs.keys():
                found += [c + ending for ending in self.shared(ours[c], theirs[c])]
            self.endings[key] = found
        return self.endings[key]

    def near(self, p: int) -> list[tuple[str, str]]:
        """Pairs of endings accepted from a state, one edit apart, each once; the longer one comes first."""
        if p not in self.edits:
            arcs, found = self.arcs[p], []
            for c, to in arcs.items():
                found += [(c + a, c + b) for a, b in self.near(to)]
                # In a run of one letter, the last is the deleted one.
                found += [(c + ending, ending) for ending in self.shared(to, p) if ending[:1] != c]
            for (c, to), (d, other) in combinations(arcs.items(), 2):
                found += [(c + ending, d + ending) for ending in self.shared(to, other)]
            self.edits[p] = found
        return self.edits[p]


def _deal(words: DataFrame) -> DataFrame:
    """Every word once for each window that an edit of it may lie in.

    ``longest`` is the length of the longer word of a pair; an edit lies at
    ``low`` or later and before ``high`` in that word.
    """
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    halves = F.array(F.struct(F.col("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high")))
    dealt = words.withColumn("half", F.explode(halves)).select("word", "n", "longest", "half.low", "half.high")
    tail = F.substring("word", F.length("word") - F.col("longest") + F.col("high") + 1, F.length("word"))
    return dealt.withColumn("part", F.concat_ws("|", "longest", "low", F.substring("word", F.lit(1), F.col("low")), tail))


def near_words(words: DataFrame, part_words: int = PART_WORDS) -> DataFrame:
    """``word``, ``near`` and ``near_n``: both directions of every pair of near words, each once.

    ``words`` holds each ``word`` once with its count ``n``.
    """
    lengths = F.explode(F.array(F.length("word"), F.length("word") + 1))
    waiting = words.select("word", "n", lengths.alias("longest")).select("*", F.lit(0).alias("low"), F.col("longest").alias("high"))
    found = None
    while True:
        results = cut_lineage(_near_in_parts(_deal(waiting), part_words), "near_words")
        pairs = results.where("near IS NOT NULL").select("word", "near", "near_n")
        found = pairs if found is None else found.union(pairs)
        waiting = results.where("near IS NULL").select("word", F.col("near_n").alias("n"), "longest", "low", "high")
        if waiting.isEmpty():
            return found


def _near_in_parts(dealt: DataFrame, part_words: int) -> DataFrame:
    """The near words of every part, and the words of parts that are too big, with a null for ``near``."""
    names = ["word", "near", "near_n", "longest", "low", "high"]
    types = [pa.string(), pa.string(), pa.int64(), pa.int32(), pa.int32(), pa.int32()]

    def table(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        out: list[tuple] = []
        for _, part in groupby(rows, key=lambda row: row[0]):
            held = list(islice(part, part_words + 1))
            _, word, _, longest, low, high = held[0]
            if len(held) > 1 and high - low > 1 and (len(held) > part_words or high - low > WIDEST):
                for _, word, n, *window in chain(held, part):
                    out.append((word, None, n, *window))
                    if len(out) > 50_000:
                        yield table(out)
                        out = []
            elif len(held) > 1:
                behind = longest - high
                head, tail = word[:low], word[len(word) - behind :]
                counts = {w[low : len(w) - behind]: n for _, w, n, *_ in chain(held, part)}
                acceptor = Acceptor(list(counts))
                for a, b in acceptor.near(acceptor.start):
                    # Pairs of two shorter words belong to the parts of their own length.
                    if len(a) < high - low:
                        continue
                    # If a run of one letter goes on behind the window, so does the edit.
                    if a[:-1] == b and a[-1] == tail[:1]:
                        continue
                    one, other = head + a + tail, head + b + tail
                    out += [(one, other, counts[b], None, None, None), (other, one, counts[a], None, None, None)]
            if len(out) > 50_000:
                yield table(out)
                out = []
        yield table(out)

    ordered = dealt.select("part", "word", "n", "longest", "low", "high").repartition("part").sortWithinPartitions("part")
    return ordered.mapInArrow(each, "word string, near string, near_n long, longest int, low int, high int")


def spelling_forms(words: DataFrame, ratio: int = 10, part_words: int = PART_WORDS) -> DataFrame:
    """The usual form of every word: columns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``words`` holds each ``word`` once with its count ``n``; rows with a null are
    left out, and an empty table gives an empty result.  A word's ``form`` is its
    most frequent near word (of equal ones the first in code-point order) if that
    is at least ``ratio`` times as frequent, else null.  ``root`` follows forms
    to the last.
    """
    words = cut_lineage(words.select("word", "n").dropna(), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best")
    near = near_words(words, part_words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.minus_n") >= ratio * F.col("n")
    forms = cut_lineage(
        words.join(near, "word", "left").select(
            "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(usual, -F.col("best.minus_n")).alias("form_n")
        ),
        "spelling_forms",
    )
    # Every step doubles the length of the chains that are followed.  Counts rise
    # by the ratio from form to form, so chains are short.
    roots = cut_lineage(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "spelling_roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = cut_lineage(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling_roots")
        roots = steps.drop("moved")
        if steps.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
