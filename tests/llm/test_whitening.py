"""Eigenvalues, eigenvectors and whitened vectors, held against the defining equations."""

from __future__ import annotations

import numpy as np
import pytest

from tidewatch.llm import queries, whitening


def matrices():
    random = np.random.default_rng(4)
    for size in (1, 2, 3, 10, 60):
        some = random.normal(size=(2 * size, size))
        yield some.T @ some
        yield np.eye(size) * 7                        # one eigenvalue only
        yield np.zeros((size, size))
        some[:, size // 2:] = 0                       # no variance in half of the directions
        yield some.T @ some


def test_components_solve_the_eigenproblem():
    for matrix in matrices():
        values, vectors = whitening.principal_components(matrix, 32)
        scale, count = max(np.abs(matrix).max() * len(matrix), 1), min(32, len(matrix))
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:count], atol=1e-13 * scale, rtol=0)
        assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13 * scale, rtol=0)
        assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)


def test_whitened_vectors_have_unit_covariance(spark, tmp_dir):
    random = np.random.default_rng(5)
    some = random.normal(size=(300, 6)) @ random.normal(size=(6, 6))
    rows = [(i, v.tolist(), -1) for i, v in enumerate(some)] + [(7, some[7].tolist(), -1)]
    odd = [(500, None, 0), (501, [1.0, None, 0.0], 0), (502, [float("nan")] * 6, 0), (503, [float("inf")] * 6, 0),
           (504, [1e300] * 6, 0), (505, [], 0)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, component int").repartition(5).write.parquet(
        f"{tmp_dir}/embeddings.parquet")
    found = queries.whitened_vectors(spark, tmp_dir).orderBy("vec_id", "component").collect()
    grid = np.floor(64 * np.array([v for _, v, _ in rows])).astype(np.int64) + 1_000_000
    grid = grid[np.argsort([i for i, _, _ in rows], kind="stable")]
    exact = ((len(grid) * grid - grid.sum(0)) ** 2).sum(1)
    assert len(found) == 301 * 6 and {r.n for r in found} == {301}
    values = {(r.vec_id, r.component): r.whitened for r in found}
    white = np.array([[values[i, k] for k in range(1, 7)] for i in sorted(i for i, _, _ in rows)])
    assert np.abs(white.T @ white / 301 - np.eye(6)).max() < 1e-10 and found[0].identity_error < 1e-10
    assert sum(r.explained for r in found[:6]) == pytest.approx(1)
    assert [r.deviation for r in found if r.component == 1] == exact.tolist()


def test_lengths_are_whitened_apart(spark):
    rows = [([i, -i * i],) for i in range(9)] + [([i],) for i in range(4)] + [([5, 5, 5],), (None,), ([],)]
    table = spark.createDataFrame(rows, "vector array<long>")
    models = whitening.fit(table)
    assert {length: (m.n, len(m.explained)) for length, m in models.items()} == {1: (4, 1), 2: (9, 2), 3: (1, 0)}
    found = [r.whitened and len(r.whitened) for r in whitening.whiten(table, models).collect()]
    assert sorted(found, key=str) == sorted([2] * 9 + [1] * 4 + [[], None, None], key=str)


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vector array<long>")
    assert whitening.fit(none) == {} and whitening.whiten(none, {}).collect() == []


def test_deviations_beyond_a_long_stay_exact():
    model = whitening.Whitening(10**9, np.array([10**15]), np.ones((1, 1)), np.ones(1))
    assert model.deviations(np.array([[10**6], [10**7]])) == [0, (9 * 10**15) ** 2]
