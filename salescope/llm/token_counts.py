"""Token counts by a tokenizer compiled to a finite-state transducer.

Byte-pair encoding can be read from left to right: the last token of every
prefix of a word follows from the last tokens of its shorter prefixes, and only
those matter whose end is followed by the beginning of some token.  That set
is the state of a deterministic transducer.  Each transition carries by how
much the count of tokens changes.  States are compiled as texts need them.

Every word begins in the same state.  A chunk of text that ends with a word
therefore maps any state to the start state and one count, and such maps
compose by addition: prefix sums over the chunks of a batch give the counts of
all its texts.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.shared import share, shared

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# How byte-level vocabularies cut text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

KEPT_CHUNKS, KEPT_STATES = 1_000_000, 300_000


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies: printable ones for themselves, others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Transducer:
    """Counts the tokens of words, byte by byte."""

    def __init__(self, tokens: list[bytes], merges: list[tuple[int, int, int]]):
        """``tokens`` by id; ``merges`` as (left, right, result) in order of priority."""
        self.parts = {result: (left, right) for left, right, result in merges}
        self.priority = {result: i for i, (_, _, result) in enumerate(merges)}
        self.merged = {(left, right): result for left, right, result in merges}
        self.next: dict[tuple[int, int], int] = {}
        self.token: list[int | None] = [None]
        for i, data in enumerate(tokens):
            node = 0
            for byte in data:
                if (node, byte) not in self.next:
                    self.next[node, byte] = len(self.token)
                    self.token.append(None)
                node = self.next[node, byte]
            self.token[node] = i
        self.inner = {node for node, _ in self.next}
        self.reset()

    def reset(self) -> None:
        """Forget compiled states."""
        self.states = {((0, None, 0),): 0}
        self.contents = [((0, None, 0),)]
        self.moves: list[dict[int, tuple[int, int]]] = [{}]

    def _rank(self, token: int) -> int:
        """When a token is made; single bytes are there from the start."""
        return self.priority.get(token, -1)

    def adjacent(self, left: int | None, right: int) -> bool:
        """Whether encoding leaves ``left`` and ``right`` side by side.

        Undoes their merges, latest first.  At each stage the two parts that
        touch must not have had a merge due before the one just undone.
        """
        if left is None:
            return True
        due = len(self.priority)
        while True:
            joined = self.merged.get((left, right))
            if joined is not None and self._rank(joined) < due:
                return False
            a, b = self._rank(left), self._rank(right)
            if a < 0 and b < 0:
                return True
            # Of equal merges the left one comes first, so the right one is undone first.
            if a > b:
                due, left = a, self.parts[left][1]
            else:
                due, right = b + 1, self.parts[right][0]

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        """The next state, and how many tokens more the longer prefix has."""
        found, going = None, []
        for node, last, more in self.contents[state]:
            after = self.next.get((node, byte))
            if after is None:
                continue
            token = self.token[after]
            if token is not None and found is None and self.adjacent(last, token):
                found = token, more + 1
            if after in self.inner:
                going.append((after, last, more))
        if found is None:
            raise ValueError("the vocabulary has no encoding for a word")
        token, change = found
        key = (*((node, last, more - change) for node, last, more in going), (0, token, 0))
        target = self.states.get(key)
        if target is None:
            target = self.states[key] = len(self.contents)
            self.contents.append(key)
            self.moves.append({})
        self.moves[state][byte] = target, change
        return target, change

    def count(self, word: bytes) -> int:
        """Number of tokens of one word."""
        if len(self.contents) > KEPT_STATES:
            self.reset()
        state = total = 0
        for byte in word:
            move = self.moves[state].get(byte)
            state, change = move if move is not None else self._compile(state, byte)
            total += change
        return total


class ChunkCounts(dict):
    """Counts by chunk: the text between two spaces, with the first of them; None if it can't stand alone."""

    def __init__(self, spec: str):
        import regex

        spec = json.loads(spec)
        split, model = spec.get("pre_tokenizer") or {}, spec["model"]
        if split.get("type") != "ByteLevel" or not split.get("use_regex", True) or split.get("add_prefix_space") or spec.get("normalizer") or model["type"] != "BPE":
            raise ValueError("only byte-level BPE vocabularies without a normalizer can be compiled")
        byte_of = byte_characters()
        special = {t["content"] for t in spec["added_tokens"]}
        vocabulary = {t: i for t, i in model["vocab"].items() if t not in special}
        tokens = [b""] * (1 + max(vocabulary.values()))
        for token, i in vocabulary.items():
            tokens[i] = bytes(byte_of[c] for c in token)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.transducer = Transducer(tokens, [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs])
        self.words = regex.compile(SPLIT).findall
        self.special = regex.compile("|".join(regex.escape(s) for s in sorted(special, key=len, reverse=True)) or r"(?!)")

    def whole(self, text: str) -> int:
        """Tokens of any text; a special string inside it is one token."""
        parts = self.special.split(text)
        return len(parts) - 1 + sum(self.transducer.count(word.encode()) for part in parts for word in self.words(part))

    def __missing__(self, chunk: str) -> int | None:
        if len(self) > KEPT_CHUNKS:
            self.clear()
        # White space right behind a space belongs to the same run as what came before.
        self[chunk] = value = None if not chunk or chunk[0].isspace() else self.whole(" " + chunk)
        return value

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of every text."""
        counts, ends = [], [0]
        for text in texts:
            first, *chunks = text.split(" ")
            own = list(map(self.__getitem__, chunks))
            if None in own or first[-1:].isspace():
                counts.append(self.whole(text))
            else:
                counts.append(self.whole(first))
                counts += own
            ends.append(len(counts))
        sums = np.concatenate(([0], np.cumsum(np.array(counts, np.int64))))
        return np.diff(sums[ends])


class Counter:
    """A tokenizer file, compiled where it is used."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.spec = file.read()
        self.compiled = None

    def count(self, texts: list[str]) -> np.ndarray:
        if self.compiled is None:
            self.compiled = ChunkCounts(self.spec)
        return self.compiled.count(texts)


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Tokens of every row of ``docs`` (``doc_id``, ``text``) under a byte-level BPE file.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.
    The counts are those of the tokenizers library without added special
    tokens.  A null text counts as empty, repeated rows are counted alike, and
    other columns are ignored.
    """
    counter = share(docs.sparkSession, Counter(tokenizer))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = shared(counter).count([t or "" for t in batch.column(2).to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = docs.select("doc_id", size, "text").mapInArrow(each, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
