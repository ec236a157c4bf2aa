"""Hashes of words and word windows, computed on whole columns of text at once.

A word's hash is a polynomial of its bytes modulo 2**64, read off running sums
and then mixed; a window's hash combines those of its words.  A to Z count as
a to z.  Two different words or windows share a hash with a chance of about
2**-64.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Executors get this code with the plan and need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEPARATORS = np.zeros(256, bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
PIECE = 1 << 20  # bytes that are hashed at a time

_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit values evenly; another ``salt`` gives independent values."""
    x = x + np.uint64((0x632BE59BD9B4E019 * (salt + 1)) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mix(np.arange(256, dtype=np.uint64)) | np.uint64(1)
_VALUES[65:91] = _VALUES[97:123]
_VALUES[SEPARATORS] = 0


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the base and of its inverse up to ``n``, kept from call to call."""
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, PIECE), base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


def word_hashes(data: np.ndarray) -> np.ndarray:
    """Hashes of the words in UTF-8 bytes, in order."""
    out, begin = [], 0
    while begin < len(data):
        end = begin + PIECE
        while end < len(data):  # a piece ends behind a separator, however long the word
            gap = np.flatnonzero(SEPARATORS[data[max(begin, end - 4096) : end]])
            if len(gap):
                end = max(begin, end - 4096) + int(gap[-1]) + 1
                break
            end += PIECE
        piece = data[begin:end]
        begin = end
        inside = ~SEPARATORS[piece]
        starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
        if len(starts):
            power, inverse = _power_tables(len(piece))
            sums = np.add.reduceat(_VALUES[piece] * power[: len(piece)], starts)
            out.append(mix(sums * inverse[starts]))
    return np.concatenate(out) if out else np.empty(0, np.uint64)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all windows of ``width`` words; of all words together if they are fewer."""
    if len(words) == 0:
        return words
    width = min(width, len(words))
    last = len(words) - width + 1
    total = np.full(last, width, np.uint64)
    for k in range(width):
        total = total * _BASE + words[k : k + last]
    return mix(total)


def texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of every value of a string column, empty for null, without copying."""
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(column)):
        yield data[offsets[i] : offsets[i + 1]] if valid[i] else data[:0]
