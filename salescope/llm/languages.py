"""Language identification by rank-order profiles.

A language's profile lists its most frequent runs of one to three letters by
rank.  A text's own list is compared with each profile: every run counts how
far it is out of place, and the language with the smallest sum is the answer.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salescope.llm.shared import share, shared
from salescope.llm.tables import small_side
from salescope.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNKNOWN = "und"
RANKS = 400
SLICES = 256


class Letters:
    """Which code points are letters; filled in as they are met."""

    def __init__(self):
        self.known = np.zeros(0x110000, np.uint8)

    def runs(self, text: str) -> np.ndarray:
        """Codes of all runs of one to three characters in ``text``; a space stands for any gap between words."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
        kind = self.known[points]
        if (new := points[kind == 0]).size:
            for p in np.unique(new):
                self.known[p] = 1 + chr(p).isalpha()
            kind = self.known[points]
        letter = kind == 2
        if not letter.any():
            return np.empty(0, np.int64)
        chars = np.where(letter, points, 32).astype(np.int64)
        chars = np.concatenate(([32], chars[letter | np.concatenate(([False], letter[:-1]))], [32]))
        one, two = chars, chars[:-1] | chars[1:] << 21
        return np.concatenate((one[one != 32], two, two[:-1] | chars[2:] << 42))


def top_runs(runs: np.ndarray, ranks: int = RANKS) -> np.ndarray:
    """The most frequent runs, most frequent first, ties by code."""
    codes, counts = np.unique(runs, return_counts=True)
    return codes[np.argsort(-counts, kind="stable")[:ranks]]


class Profiles:
    """Ranked runs of every language, and the comparison with a text's."""

    def __init__(self, profiles: dict[str, list[int]]):
        self.names = sorted(profiles)
        self.codes = np.unique(np.concatenate([np.array(p, np.int64) for p in profiles.values()] or [np.empty(0, np.int64)]))
        self.ranks = np.full((len(self.names), len(self.codes) + 1), -1, np.int64)
        for row, name in zip(self.ranks, self.names):
            row[np.searchsorted(self.codes, profiles[name])] = np.arange(len(profiles[name]))
        self.letters = Letters()

    def predict(self, text: str | None) -> tuple[str, float]:
        """The nearest language, and 1 minus its distance as a share of the largest possible one."""
        top = top_runs(self.letters.runs(text)) if text else ()
        if not len(top) or not self.names:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.codes, top)
        at[self.codes[np.minimum(at, len(self.codes) - 1)] != top] = len(self.codes)
        ranks = self.ranks[:, at]
        apart = np.where(ranks < 0, RANKS, np.abs(ranks - np.arange(len(top)))).sum(1)
        best = int(apart.argmin())
        return self.names[best], 1 - float(apart[best]) / (RANKS * len(top))


def learn_profiles(labelled: DataFrame, sample: int = 2000) -> Profiles:
    """Profiles from ``labelled`` (``doc_id``, ``text``, ``lang``).

    Counts the runs in whole texts of at most ``sample`` documents per
    language, those whose ids have the smallest hashes.
    """
    chosen = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).alias("slice"))
    # First within slices, so that no task ranks all ids of a common language.
    for group in (["lang", "slice"], ["lang"]):
        place = F.row_number().over(W.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id"))
        chosen = chosen.withColumn("place", place).where(F.col("place") <= sample).drop("place")
    chosen = cut_lineage(chosen.select("doc_id", "lang").distinct(), "languages")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters = Letters()
        for batch in batches:
            langs = batch.column(0).to_pylist()
            runs: dict[str, list[np.ndarray]] = {}
            for lang, text in zip(langs, batch.column(1).to_pylist()):
                runs.setdefault(lang, []).append(letters.runs(text))
            for lang, own in runs.items():
                codes, counts = np.unique(np.concatenate(own), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(codes), pa.string()), pa.array(codes), pa.array(counts)], ["lang", "run", "n"])

    texts = labelled.where("text IS NOT NULL").select("doc_id", "lang", "text").join(small_side(chosen), ["doc_id", "lang"])
    counts = texts.select("lang", "text").mapInArrow(count, "lang string, run long, n long").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(W.partitionBy("lang").orderBy(F.desc("n"), "run"))
    profiles: dict[str, list[int]] = {}
    for row in sorted(counts.select("lang", "run", rank.alias("rank")).where(F.col("rank") <= RANKS).collect(), key=lambda r: r["rank"]):
        profiles.setdefault(row["lang"], []).append(row["run"])
    return Profiles(profiles)


def held_out() -> Column:
    """Whether a document is kept out of learning, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Language of every row of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score`` (0 to 1).
    Null texts and texts without a letter are ``und`` with score 0, as is
    everything if nothing was learned.  Repeated rows get the same answer, and
    other columns are ignored.
    """
    sent = share(docs.sparkSession, profiles)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared(sent)
        for batch in batches:
            answers = [known.predict(text.as_py()) for text in batch.column(2)]
            columns = [batch.column(0), batch.column(1), pa.array([a[0] for a in answers], pa.string()), pa.array([a[1] for a in answers], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "lang_pred", "score"])

    return docs.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(each, "doc_id long, held_out boolean, lang_pred string, score double")


def with_known_language(docs: DataFrame, profiles: Profiles, least: float = 0.35) -> DataFrame:
    """Rows of ``docs`` whose language is identified with a score of at least ``least``.

    Texts in languages that weren't learned, and random letters, score up to
    about 0.34 even if they share their alphabet with a learned one; texts like
    those learned from score 0.36 or more, short ones included.
    """
    unsure = identify_languages(docs, profiles).where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < least))
    rejected = cut_lineage(unsure.select("doc_id").distinct(), "languages")
    return docs.join(small_side(rejected), "doc_id", "left_anti")
