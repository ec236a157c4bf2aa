"""Whitening of embeddings by spectrum slicing.

The leading principal components are found one by one.  For a shift s, the
pivots of the factorisation V - sI = LDLᵀ tell how many eigenvalues of the
covariance V lie above s.  Bisection by these counts encloses each leading
eigenvalue in an interval of its own; Rayleigh quotient iteration, which
converges cubically, then gives eigenvalue and vector, and the interval certifies
that it is the one with this number.

Spark removes repeated vectors and adds up counts, sums and covariances, each
partition for itself before they meet.  Only matrices of the embedding's
dimension squared reach the driver, whatever the number of rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STEPS, OFFSET = 64, 1_000_000  # an entry c becomes floor(64 c) + 1,000,000
LARGEST = 2.0**40  # entries beyond this (in steps) don't fit exact sums
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def usable(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite and not null."""
    return F.coalesce(F.size(vector) > 0, F.lit(False)) & F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) * STEPS < LARGEST, F.lit(False)))


def count_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: the positive pivots of ``matrix - shift * I = LDLᵀ``."""
    rest = matrix - shift * np.eye(len(matrix))
    tiny = np.finfo(float).eps * max(np.abs(matrix).max(), np.finfo(float).tiny)
    above = 0
    for k in range(len(rest)):
        pivot = rest[k, k]
        if abs(pivot) < tiny:  # the shift is an eigenvalue of a leading block: move it by a rounding error
            pivot = -tiny
        above += pivot > 0
        row = rest[k, k + 1 :]
        rest[k + 1 :, k + 1 :] -= np.outer(row / pivot, row)
    return above


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues of a covariance matrix, falling, and their unit vectors as rows.

    Eigenvalues that can't be told from 0 are left out.
    """
    size = len(matrix)
    norm = float(np.abs(matrix).sum(axis=1).max()) if size else 0.0
    floor = norm * size * np.finfo(float).eps * 8
    values: list[float] = []
    vectors = np.empty((0, size))
    random = np.random.default_rng(0)
    for number in range(1, min(most, count_above(matrix, floor) if norm else 0) + 1):
        # Enclose this eigenvalue: at least ``number`` lie above low, fewer above high.
        low, high = floor, norm * 1.001
        while high - low > floor and not (count_above(matrix, low) == number and count_above(matrix, high) == number - 1 and high - low < 0.05 * high):
            middle = (low + high) / 2
            if count_above(matrix, middle) >= number:
                low = middle
            else:
                high = middle
        value, vector = _rayleigh(matrix, (low + high) / 2, vectors, random, floor)
        # The iteration may run to a neighbour: narrow the interval until it doesn't.
        while not low - floor <= value <= high + floor and high - low > floor:
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(matrix, middle) >= number else (low, middle)
            value, vector = _rayleigh(matrix, (low + high) / 2, vectors, random, floor)
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _rayleigh(matrix: np.ndarray, shift: float, known: np.ndarray, random: np.random.Generator, floor: float) -> tuple[float, np.ndarray]:
    """Eigenvalue next to ``shift`` and its unit vector, at right angles to the known ones."""

    def unit(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - known.T @ (known @ v)
            v = v / np.linalg.norm(v)
        return v

    def solve(s: float, v: np.ndarray) -> np.ndarray:
        try:
            return np.linalg.solve(matrix - s * np.eye(len(matrix)), v)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            return np.linalg.solve(matrix - (s + floor / 8) * np.eye(len(matrix)), v)

    vector = unit(random.standard_normal(len(matrix)))
    for _ in range(3):  # a fixed shift first, so that the nearest eigenvalue wins
        vector = unit(solve(shift, vector))
    for _ in range(8):
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= floor / 8:
            break
        vector = unit(solve(value, vector))
    return float(vector @ matrix @ vector), vector


def _vectors(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _summed(vectors: DataFrame, size: int, measure, width: int) -> np.ndarray:
    """``measure`` of all rows' vectors, a matrix of ``width`` columns that adds up over batches."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((measure(_vectors(b.column(0), size)) for b in batches if b.num_rows), np.zeros((width, width)))
        at = np.arange(width * width, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total.ravel())], ["at", "value"])

    rows = vectors.select("x").mapInArrow(each, "at int, value double").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(width * width)
    out[rows["at"]] = rows["value"]
    return out.reshape(width, width)


def _sums(vectors: DataFrame, size: int) -> tuple[int, np.ndarray]:
    """Number of vectors and the exact sum of every dimension, less the offset."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = (_vectors(batch.column(0), size) - OFFSET).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(sums), pa.array(np.full(size, batch.num_rows))], ["at", "value", "n"])

    parts = vectors.select("x").mapInArrow(each, "at int, value long, n long")
    rows = parts.groupBy("at").agg(F.sum(F.col("value").cast("decimal(20,0)")).alias("value"), F.sum("n").alias("n")).orderBy("at").collect()
    return rows[0]["n"], np.array([int(r["value"]) for r in rows], object)


def whiten(embeddings: DataFrame, components: int = 16) -> DataFrame:
    """Whitened coordinates of every usable vector along the leading components.

    ``embeddings`` holds ``vec_id`` and ``embedding``.  Entries are put on a grid of
    1/64; the fit uses every distinct vector of the grid once.  Returns a row per
    vector and component: ``n`` (vectors of the fit), ``deviation`` (exact sum of
    (n x - S)² over the dimensions, S being the sums of the fit; null beyond a
    long), ``whitened`` (coordinate with variance 1), ``explained`` (share of the
    whole variance) and ``identity_error`` (largest difference between the
    covariance of ``whitened`` over the fit and the identity).

    Vectors that are null, empty or hold a null or non-finite entry are left out,
    as are those of another length than most.  Components without variance don't
    exist, so equal vectors, like an empty table, give an empty result.
    """
    spark = embeddings.sparkSession
    none = spark.createDataFrame([], RESULT)
    grid = F.transform("embedding", lambda c: F.floor(c.cast("double") * STEPS).cast("long") + OFFSET)
    rows = embeddings.select("vec_id", F.when(usable(F.col("embedding")), grid).alias("x")).where("x IS NOT NULL")
    common = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return none
    size = common["size"]
    rows = rows.where(F.size("x") == size)
    fit = cut_lineage(rows.select("x").distinct(), "whitening_fit")
    n, shifted = _sums(fit, size)
    mean = np.array([s / n for s in shifted], float)  # of x less the offset

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - OFFSET).astype(float) - mean

    covariance = _summed(fit, size, lambda x: centred(x).T @ centred(x), size) / n
    values, vectors = leading_components(covariance, components)
    if not len(values):
        return none
    scaled = (vectors / np.sqrt(values)[:, None]).T
    found = len(values)
    whitened_covariance = _summed(fit, size, lambda x: (centred(x) @ scaled).T @ (centred(x) @ scaled), found) / n
    error = float(np.abs(whitened_covariance - np.eye(found)).max())
    explained = values / np.trace(covariance)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _vectors(batch.column(1), size)
            whitened = centred(x) @ scaled
            deviation = _deviations(x - OFFSET, n, shifted)
            many = len(x)
            columns = [
                batch.column(0).take(pa.array(np.repeat(np.arange(many), found))),
                pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), many)),
                pa.array(np.full(many * found, n)),
                pa.array(deviation, pa.int64()).take(pa.array(np.repeat(np.arange(many), found))),
                pa.array(whitened.ravel()),
                pa.array(np.tile(explained, many)),
                pa.array(np.full(many * found, error)),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(each, RESULT)


def _deviations(x: np.ndarray, n: int, sums: np.ndarray) -> list[int | None] | np.ndarray:
    """Exact sum of (n x - S)² for every row, None where it exceeds a long."""
    rough = ((n * x.astype(float) - sums.astype(float)) ** 2).sum(axis=1)
    if rough.max() < 2.0**62 and np.abs(sums).max() < 2**62 and np.abs(x).max() * float(n) < 2.0**62:
        return ((n * x - sums.astype(np.int64)) ** 2).sum(axis=1)
    exact = [sum((n * int(v) - s) ** 2 for v, s in zip(row, sums)) for row in x]
    return [d if d < 2**63 else None for d in exact]
