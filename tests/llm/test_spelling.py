"""Spelling variants against a plain version.  The texts are made up for these tests."""

from __future__ import annotations

import collections
import os
import re
import zlib

import numpy as np
import pytest

from salescope.llm import jobs, spelling

RUN = re.compile("[A-Za-zÀ-ÿ]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(rows: list[tuple]) -> dict[str, int]:
    """Words as ``count_words`` gives them, one by one."""
    words = collections.Counter()
    for doc, text in rows:
        for word in RUN.findall((text or "").translate(LOWER)):
            h = zlib.crc32(f"{'' if doc is None else doc}:{word}".encode())
            if h % 31 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            words[word] += 1
    return {w: n for w, n in words.items() if len(w) >= 7 and n >= 2}


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_forms(words: dict[str, int]) -> set[tuple]:
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        if best and words[best] >= 10 * words[w]:
            form[w] = best

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), words.get(form.get(w))) for w, n in words.items()}


@pytest.mark.parametrize("part_words", [2, 5_000])
def test_forms_against_all_pairs(spark, part_words):
    """Few letters and long runs of one make many near words; small parts are dealt again and again."""
    random = np.random.default_rng(5)
    words = {"".join(random.choice(list("aab"), random.integers(7, 11))): int(10 ** random.uniform(0.4, 4)) for _ in range(150)}
    words |= {"aaaaaaa": 5, "aaaaaaaa": 50, "aaaaaaaaa": 500, "zürichsee": 40, "zurichsee": 4, "züürichsee": 4, "y" * 3000: 20, "y" * 2999: 2}
    rows = spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)
    assert set(map(tuple, spelling.spelling_forms(rows, part_words=part_words).collect())) == plain_forms(words)


def test_words_of_odd_documents(spark):
    texts = ["Straßburg STRASSBURG strassburg, Strassburg x1strassburg", "aaaaaaab " * 40, None, "", "short ones", "été été" + "é" * 20_000, "naïveté" * 3]
    rows = [(i, t) for i, t in enumerate(texts)] * 2 + [(None, texts[0])]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, word string, n int")
    assert {r.word: r.n for r in spelling.count_words(docs).collect()} == counted(rows)
    assert spelling.count_words(docs.limit(0)).count() == 0
    assert spelling.spelling_forms(spark.createDataFrame([(None, 3)], "word string, n long")).count() == 0


def test_whole_table(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = [(r.doc_id, r.text) for r in jobs.documents(spark, folder).select("doc_id", "text").collect()]
    assert set(map(tuple, jobs.spelling_variants(spark, folder).collect())) == plain_forms(counted(rows))
