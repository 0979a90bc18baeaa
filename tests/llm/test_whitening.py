"""Whitening: eigenvectors against a direct solution, and results against plain numpy."""

from __future__ import annotations

import numpy as np
import pytest

from vantage.llm.jobs import whitened_components
from vantage.llm.whitening import fit_moments, is_usable, refined_eigenvectors


@pytest.mark.parametrize(
    "values",
    [
        np.arange(40, 0, -1.0),
        np.r_[[1e6, 5.0, 5.0, 5.0], np.full(20, 1.0), np.zeros(6)],
        np.r_[3.0, 2 + 1e-9, 2.0, 2 - 1e-9, 1 + 1e-13, 1.0],
        np.geomspace(1e8, 1e-8, 30),
        np.zeros(4),
        [7.0],
    ],
    ids=["apart", "equal", "close", "wide", "none", "single"],
)
def test_eigenvectors_are_right_to_double_precision(values):
    values = np.asarray(values)
    basis = np.linalg.qr(np.random.default_rng(3).normal(size=(len(values), len(values))))[0]
    matrix = basis * values @ basis.T
    found, vectors = refined_eigenvectors(matrix)
    allowed = 1e-14 * len(values) * max(values.max(), 1e-300)
    assert np.abs(found - values).max() <= allowed
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-13
    assert np.abs(matrix @ vectors - vectors * found).max() <= 2 * allowed


def test_equals_plain_numpy(spark):
    x = np.floor(np.random.default_rng(1).normal(size=(700, 12)) @ np.diag(np.arange(30, 42)) * 20) + 100_000
    rows = [(i, v.astype(int).tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, []), (902, [None] * 12), (903, [1, 2, 3])]
    vectors = spark.createDataFrame(rows + odd, "vec_id bigint, vector array<bigint>").repartition(5)
    found = whitened_components(vectors).toPandas()
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, basis = np.linalg.eigh(centred.T @ centred / n)
    values, basis = values[::-1], basis[:, ::-1]
    assert len(found) == 8 * n and set(found.n) == {n}
    assert found.identity_error.max() < 1e-12
    table = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = (centred @ basis / np.sqrt(values))[:, :8]
    signs = np.sign((table * expected).sum(axis=0))
    assert np.abs(table - signs * expected).max() < 1e-9
    exact = [sum((n * int(c) - int(s)) ** 2 for c, s in zip(v, sums, strict=True)) for v in x]
    assert found[found.component == 1].sort_values("vec_id").deviation.tolist() == exact
    explained = found.groupby("component").explained.first()
    assert np.allclose(explained, (values / values.sum())[:8], rtol=1e-12)


def test_repeated_single_and_missing_vectors(spark):
    same = spark.createDataFrame([(1, [5, 5]), (1, [5, 5]), (2, [5, 5])], "vec_id bigint, vector array<bigint>")
    assert {(r.whitened, r.deviation) for r in whitened_components(same).collect()} == {(0.0, 0)}
    assert whitened_components(same.limit(0)).count() == 0


def test_unusable_vectors(spark):
    rows = [([1.0, None],), ([float("nan")],), ([float("inf")],), ([float("-inf")],), ([],), (None,), ([0.0],)]
    vectors = spark.createDataFrame(rows, "v array<double>")
    assert [r[0] for r in vectors.select(is_usable(vectors.v)).collect()] == [False] * 6 + [True]


def test_a_large_offset_costs_no_digits(spark):
    x = np.random.default_rng(2).normal(size=(500, 3))
    vectors = spark.createDataFrame([((v + 1e6).tolist(),) for v in x], "vector array<double>")
    assert np.abs(fit_moments(vectors, 3).covariance - np.cov(x.T, bias=True)).max() < 1e-9
