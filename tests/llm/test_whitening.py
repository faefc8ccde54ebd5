"""Whitening against numpy's own eigenvectors and plain integer sums."""

import numpy as np
import pytest

from shoptide.llm import eigen, whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string"


@pytest.mark.parametrize("values", [[5.0], [3.0, 1.0], [4.0, 4.0, 4.0, 1.0], [9.0, 9.0 - 1e-9, 9.0 - 2e-9, 2.0, 2.0, 1.0, 0.0], [0.0, 0.0, 0.0], list(np.linspace(1, 2, 70))])
def test_components_of_known_matrices(values):
    turn = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))[0]
    matrix = turn @ np.diag(values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigen.leading_components(matrix, 6)
    assert np.allclose(found, sorted(values, reverse=True)[:6], atol=1e-12)
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * found, atol=1e-12)


def test_components_of_diagonal_matrix():
    found, vectors = eigen.leading_components(np.diag([1.0, 7.0, 3.0]), 3)
    assert np.allclose(found, [7, 3, 1]) and np.allclose(np.abs(vectors), np.eye(3)[[1, 2, 0]])


def test_whitened_embeddings(spark, scratch_dir):
    rng = np.random.default_rng(5)
    vectors = (rng.standard_normal((400, 12)) * np.arange(1, 13) / 10).astype(np.float32)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)] + [(None, vectors[0].tolist(), None), (3, vectors[3].tolist(), None)]
    odd = [(900, None, None), (901, [None] * 12, None), (902, [float("nan")] * 12, None), (903, [float("inf")] + [0.0] * 11, None), (904, [1.0], None), (905, [], None)]
    spark.createDataFrame(rows + odd, SCHEMA).repartition(5).write.parquet(f"{scratch_dir}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, scratch_dir).collect()
    assert len(got) == 402 * 8 and {r.n for r in got} == {402} and {r.vec_id for r in got} == {None, *range(400)}
    whole = np.floor(np.vstack([vectors, vectors[[0, 3]]]).astype(float) * 1024).astype(int) + 100_000
    total = whole.sum(axis=0)
    values, components = np.linalg.eigh(np.cov(whole.T, bias=True))
    want = (whole - total / 402) @ components[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    for r in got:
        i = 400 if r.vec_id is None else r.vec_id
        assert r.deviation == sum((402 * int(x) - int(s)) ** 2 for x, s in zip(whole[i], total))
        assert abs(abs(r.whitened) - abs(want[i, r.component - 1])) < 1e-9
        assert abs(r.explained - values[-r.component] / values.sum()) < 1e-12 and r.identity_error < 1e-12


def test_vectors_without_variance(spark, scratch_dir):
    for name, rows in {"none": [], "null": [(1, None, None)], "same": [(1, [0.5, 2.0], None)] * 3}.items():
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/{name}/embeddings.parquet")
        assert whitening.whitened_embeddings(spark, f"{scratch_dir}/{name}").count() == 0
