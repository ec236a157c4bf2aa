"""Whitened embeddings against numpy's decomposition.  The vectors are made up for these tests."""

from __future__ import annotations

import os

import numpy as np
import pytest

from salescope.llm import jobs, whitening

SCHEMA = "vec_id long, embedding array<float>, x string, n int"


def expected(vectors: np.ndarray, components: int = 16):
    """Distinct grid vectors, exact deviations and absolute whitened coordinates."""
    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    return len(fit), ((len(fit) * x - fit.sum(0)) ** 2).sum(1), np.abs((x - fit.mean(0)) @ axes / np.sqrt(values))


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_whole_table(spark, data_dir, folder):
    path = os.path.join(data_dir, folder)
    rows = spark.read.parquet(f"{path}/embeddings.parquet").orderBy("vec_id").collect()
    n, deviation, whitened = expected(np.array([r.embedding for r in rows], float))
    got = jobs.whitened_embeddings(spark, path).toPandas().sort_values(["vec_id", "component"])
    assert set(got.n) == {n} and got.identity_error.max() < 1e-9
    assert got.deviation[got.component == 1].tolist() == deviation.tolist()
    assert np.abs(np.abs(got.whitened.to_numpy().reshape(len(rows), -1)) - whitened).max() < 1e-8


def test_odd_vectors(spark):
    random = np.random.default_rng(1)
    good = [[float(v) for v in random.normal(0, [3, 1, 0.5])] for _ in range(50)]
    bad = [None, [], [1.0, None, 2.0], [1.0, float("nan"), 2.0], [float("inf"), 0.0, 0.0], [1.0, 2.0]]
    rows = [(i, v, "x", 1) for i, v in enumerate(good + bad + [good[0]] * 40)] + [(None, good[1], None, None)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(4)).toPandas()
    assert len(got) == 3 * 91 and set(got.n) == {50} and got.identity_error.max() < 1e-9
    assert got.vec_id.isna().sum() == 3


def test_equal_vectors_and_empty_tables(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "x", 1) for i in range(5)], SCHEMA)
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.limit(0)).count() == 0


def test_close_eigenvalues_are_numbered_by_size():
    """Equal, nearly equal and vanishing eigenvalues."""
    values = np.array([5.0, 5.0, 5.0, 5 - 1e-9, 2.0, 1.0, 1e-3, 0.0])
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((8, 8)))
    matrix = turn @ np.diag(values) @ turn.T
    found, axes = whitening.leading_components((matrix + matrix.T) / 2, 8)
    assert np.allclose(found, values[:7], rtol=0, atol=1e-12)
    assert np.allclose(axes @ axes.T, np.eye(7), atol=1e-10)
    assert np.allclose(axes @ matrix, found[:, None] * axes, atol=1e-10)
    assert whitening.count_above(matrix, 1.5) == 5


def test_deviations_beyond_a_long():
    x, sums = np.array([[2**39, 0], [3, 4]]), np.array([0, 0], object)
    assert list(whitening._deviations(x, 10**6, sums)) == [None, 25 * 10**12]
