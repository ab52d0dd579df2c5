"""Sparse PCA against a dense eigendecomposition of the same covariance matrix."""

import numpy as np
import pytest

from tabreg.operators import pca


def sparse_rows(rng, n, d):
    rows = []
    for i in range(n):
        # Two numeric slots on very different scales, then one-hot blocks.
        idx = [0, 1, 2 + int(rng.integers(0, 4)), 6 + int(rng.integers(0, 30))]
        vals = [float(rng.normal(2015, 3)), float(abs(rng.normal(40000, 20000))), 1.0, 1.0]
        if idx[2] == 5:
            idx, vals = [0, 1, idx[3]], [vals[0], vals[1], 1.0]
        rows.append((i, idx, vals))
    rows += [rows[0], rows[0], rows[1]]
    return rows


def dense(rows, d):
    x = np.zeros((len(rows), d))
    for r, (_, idx, vals) in enumerate(rows):
        x[r, idx] = vals
    return x


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(3)
    d = 36
    rows = sparse_rows(rng, 400, d)
    df = spark.createDataFrame(rows, "id long, slot_indices array<int>, slot_values array<double>")
    return df, rows, d


def test_eigenvalues_and_total_variance_match_dense(data):
    df, rows, d = data
    model = pca.fit_sparse_pca(df, d, 5)
    c = np.cov(dense(rows, d), rowvar=False)
    ref = np.sort(np.linalg.eigvalsh(c))[::-1][:5]
    assert model.total_variance == pytest.approx(np.trace(c), rel=1e-10)
    assert model.eigenvalues == pytest.approx(ref, rel=1e-7)
    assert model.explained_variance()[0] > 0.99


def test_components_and_uncentred_projection(data):
    df, rows, d = data
    model = pca.fit_sparse_pca(df, d, 2)
    x = dense(rows, d)
    c = np.cov(x, rowvar=False)
    vals, vecs = np.linalg.eigh(c)
    order = np.argsort(vals)[::-1][:2]
    ref = vecs[:, order]
    for j in range(2):
        if ref[np.argmax(np.abs(ref[:, j])), j] < 0:
            ref[:, j] = -ref[:, j]
        assert model.components[:, j] == pytest.approx(ref[:, j], abs=1e-6)
    out = pca.project(df, model, ["id"], ["pc1", "pc2"]).collect()
    got = sorted((r["id"], r["pc1"], r["pc2"]) for r in out)
    expected = sorted((rows[i][0], *(x[i] @ ref)) for i in range(len(rows)))
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert g[0] == e[0]
        assert g[1] == pytest.approx(e[1], rel=1e-6, abs=1e-6) and g[2] == pytest.approx(e[2], rel=1e-5, abs=1e-5)


def test_duplicates_collapse_into_weights(data):
    df, rows, _ = data
    weighted = pca.collapse_duplicates(df)
    assert weighted.agg({"w": "sum"}).collect()[0][0] == len(rows)
    assert weighted.count() == len(rows) - 3


def test_passes_read_blocks_of_rows(spark):
    rows = spark.range(40_000).selectExpr("array(0, cast(1 + id % 20000 as int)) slot_indices", "array(cast(id as double), 1.0D) slot_values")
    weighted = pca.collapse_duplicates(rows)
    packed = pca._packed(weighted, "slot_indices", "slot_values")
    assert packed.count() < 100
    basis, mean = np.eye(20_001, 2), np.zeros(20_001)
    found = pca._times_covariance(packed, basis, mean, 2.0)
    ids = np.arange(40_000.0)
    assert found[0, 0] == pytest.approx((ids**2).sum()) and found[1:, 0] == pytest.approx(ids[:20_000] + ids[20_000:])
