"""Token ids of documents as ORC files.

Documents lie in the files in ascending order of their ids, one row each.  ORC
run-length encodes the integers, cuts a file into stripes that are read in
parallel, and keeps per stripe and row group the range of ``doc_id`` and a
Bloom filter on it, so that a lookup reads only the row groups that may hold
the document.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from salescope.llm.shared import share, shared
from salescope.llm.tables import small_side
from salescope.session import cut_lineage, small_batches

cloudpickle.register_pickle_by_value(sys.modules[__name__])

KEPT_BYTES = 32_000_000  # of words and their ids that a worker remembers
TEXT_BYTES = 8_000_000  # encoded at a time


def byte_level(spec: dict) -> bool:
    """Whether a tokenizer treats what follows a space alike wherever it stands.

    True for byte-level vocabularies with the usual split pattern, which never
    puts a space after a word into that word's token.
    """
    split = spec.get("pre_tokenizer") or {}
    plain = split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
    return bool(plain and not spec.get("normalizer") and all(" " not in t["content"] and not t["lstrip"] and not t["rstrip"] and not t["single_word"] for t in spec["added_tokens"]))


def lists(parts: list[np.ndarray]) -> pa.ListArray:
    """One list of token ids for each array."""
    ends = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *parts])))


class Encoder:
    """The tokenizers library with a memory of words that it has encoded, bounded in bytes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            self.spec = file.read()
        self.tokenizer = None

    def _load(self) -> None:
        import json

        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(self.spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = byte_level(json.loads(self.spec))
        self.words, self.ids = pa.array([], pa.string()), lists([])
        added = self.tokenizer.get_added_tokens_decoder()
        self.marks = [c for c in ".," if all(c not in t.content for t in added.values())]
        self.tails = lists([self._whole(c) for c in ["", *self.marks]])
        self.lengths = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.lengths[i] = len(token)  # a byte-level token has one character per byte
        for i, token in added.items():
            self.lengths[i] = len(token.content.encode())

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32)

    def _learn(self, words: pa.StringArray) -> pa.ListArray:
        """Encode new words, many at a time; tokens are dealt to them by their bytes."""
        held = words.to_pylist()
        parts = [" " + " ".join(held[i : i + 2000]) for i in range(0, len(held), 2000)]
        ids = np.concatenate([np.empty(0, np.int32), *(np.array(self.tokenizer.encode_batch_fast([p], add_special_tokens=False)[0].ids, np.int32) for p in parts)])
        ends = np.cumsum(pc.binary_length(words).to_numpy().astype(np.int64) + 1)
        cuts = np.searchsorted(np.cumsum(self.lengths[ids]), ends, "right")
        return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], cuts)).astype(np.int32)), pa.array(ids))

    def _look_up(self, words: pa.StringArray) -> tuple[pa.ListArray, np.ndarray]:
        """Token ids of different words that follow a space, and which words can't be encoded by themselves."""
        # Full stops and commas behind a letter are tokens of their own: the word before them is learned alone.
        tail = np.zeros(len(words), np.int64)
        for i, mark in enumerate(self.marks, 1):
            tail[pc.match_substring_regex(words, rf"\pL\{mark}$").to_numpy(zero_copy_only=False)] = i
        stems = pc.if_else(pa.array(tail > 0), pc.utf8_slice_codeunits(words, 0, -1), words).dictionary_encode()
        stem, stems = stems.indices.to_numpy(), stems.dictionary
        at = pc.index_in(stems, self.words)
        unknown = at.is_null().to_numpy(zero_copy_only=False)
        # White space at a word's start joins what came before.
        joins = np.zeros(len(stems), bool)
        joins[unknown] = [not w or w[0].isspace() for w in stems.filter(pa.array(unknown)).to_pylist()]
        new = stems.filter(pa.array(unknown & ~joins))
        known, ids = pa.concat_arrays([self.words, new]), pa.concat_arrays([self.ids, self._learn(new)])
        place = at.fill_null(len(known)).to_numpy().astype(np.int64)  # what is behind the known words has no ids
        place[unknown & ~joins] = len(self.words) + np.arange(len(new))
        both = pa.concat_arrays([ids, self.tails]).take(pa.array(np.column_stack((place[stem], len(known) + tail)).ravel()))
        if known.nbytes + ids.nbytes > KEPT_BYTES:  # only the words just used stay
            known, ids = (x.take(pa.array(place[~joins])) for x in (known, ids))
        self.words, self.ids = known, ids
        return pa.ListArray.from_arrays(pa.array(both.offsets.to_numpy()[::2]), both.values), joins[stem]

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Token ids of every text; there are no nulls among ``texts``."""
        if self.tokenizer is None:
            self._load()
        if not self.by_word:
            return lists([self._whole(text) for text in texts.to_pylist()])
        split = pc.split_pattern(texts, " ")
        ends, words = split.offsets.to_numpy(), split.values.dictionary_encode()
        ids, joins = self._look_up(words.dictionary)
        place, begin = words.indices.to_numpy().astype(np.int64), ends[:-1]
        # The first word has no space before it, so it is encoded by itself.
        first = words.dictionary.take(pa.array(place[begin])).to_pylist()
        joined = joins[place]
        joined[begin] = [word[-1:].isspace() for word in first]
        whole = np.logical_or.reduceat(joined, begin)
        own = lists([*(self._whole(texts[i].as_py() if whole[i] else word) for i, word in enumerate(first)), np.empty(0, np.int32)])
        place[np.repeat(whole, np.diff(ends))] = len(ids) + len(first)
        place[begin] = len(ids) + np.arange(len(first))
        found = pa.concat_arrays([ids, own]).take(pa.array(place))
        return pa.ListArray.from_arrays(pa.array(found.offsets.to_numpy()[ends]), found.values)


def slices(column: pa.Array, size: int) -> Iterator[tuple[int, int]]:
    """First row and number of rows of consecutive pieces of about ``size`` bytes of text, one row at least."""
    ends = np.cumsum(pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64))
    start = 0
    while start < len(ends):
        stop = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + size, "right")))
        yield start, stop - start
        start = stop


def write_token_ids(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Encode every row of ``docs`` (``doc_id``, ``text``) and write ORC files to the folder ``path``.

    ``tokenizer`` is a file of the tokenizers library.  Special strings inside a
    text are encoded as the library does by default; no special tokens are
    added but ``end_id`` behind each document.  A null text counts as empty.
    Rows with the same id lie next to each other; rows without one come first.
    """
    encoder = share(docs.sparkSession, Encoder(tokenizer))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, rows in slices(batch.column(1), TEXT_BYTES):
                part = batch.slice(start, rows)
                ids = shared(encoder).encode(part.column(1).cast(pa.string()).fill_null(""))
                ends = ids.offsets.to_numpy()
                values = np.insert(ids.values.to_numpy(), ends[1:], end_id)
                tokens = pa.ListArray.from_arrays(pa.array(ends + np.arange(len(ends), dtype=np.int32)), pa.array(values))
                yield pa.RecordBatch.from_arrays([part.column(0), tokens], ["doc_id", "tokens"])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.crc32(F.col("text").cast("binary")))
    encoded = ordered.mapInArrow(each, "doc_id long, tokens array<int>")
    with small_batches(docs.sparkSession):
        encoded.write.option("compression", "zstd").option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01").option(
            "orc.row.index.stride", "1000"
        ).orc(path)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id`` and ``tokens`` from the files; filters on ``doc_id`` skip stripes and row groups."""
    return spark.read.schema("doc_id long, tokens array<int>").orc(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where every document lies in the whole row of token ids, read back from the files.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``
    and ``ids_crc32`` of its little-endian ids.  Files hold ranges of ids, so a
    document's start is the total of earlier files plus that of earlier rows.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(2)
            ends, data = tokens.offsets.to_numpy(), memoryview(np.ascontiguousarray(tokens.values.to_numpy(), "<i4")).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(np.diff(ends).astype(np.int64)), pa.array(sums, pa.int64())], ["file", "doc_id", "n_tokens", "ids_crc32"])

    rows = read_token_ids(spark, path).select(F.col("_metadata.file_name").alias("file"), "doc_id", "tokens")
    rows = cut_lineage(rows.mapInArrow(measure, "file string, doc_id long, n_tokens long, ids_crc32 long"), "token_files")
    totals = rows.groupBy("file").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.sum("n_tokens").alias("total"))
    in_order = W.orderBy(F.col("least").asc_nulls_first(), "most", "file")
    before = small_side(cut_lineage(totals.select("file", (F.sum("total").over(in_order) - F.col("total")).alias("before")), "token_files"))
    within = W.partitionBy("file").orderBy("doc_id", "ids_crc32", "n_tokens").rowsBetween(W.unboundedPreceding, W.currentRow)
    return rows.join(before, "file").select(
        "doc_id", (F.col("before") + F.sum("n_tokens").over(within) - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32"
    )
