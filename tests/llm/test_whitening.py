"""Whitening against a full eigendecomposition in memory, over small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from siftwork.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, x string"


def table(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "n", "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def check(got, vectors, ids, components):
    x = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(0)
    values, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    for i, vec_id in enumerate(ids):
        row = got[vec_id]
        assert row["n"] == n and row["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], fit.sum(0)))
    white = np.array([got[i]["whitened"] for i in ids])
    direct = (x - mean) @ axes / np.sqrt(values)
    signs = np.sign((white * direct).sum(0))
    assert np.abs(white * signs - direct).max() < 1e-7
    total = ((fit - mean) ** 2).sum() / n
    assert np.allclose(got[ids[0]]["explained"], values / total, rtol=1e-9)
    assert got[ids[0]]["identity_error"] < 1e-9


def test_matches_eigendecomposition(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(400, 24)) * np.linspace(3, 0.2, 24)).tolist()
    vectors += vectors[:30] + [None, [None] * 24, [float("nan")] * 24, [float("inf")] + [0.0] * 23]
    got = {r["vec_id"]: r for r in whitening.whiten(table(spark, vectors), 16).collect()}
    assert sorted(got) == list(range(430))
    check(got, vectors[:430], list(range(430)), 16)


def test_lengths_are_whitened_apart(spark):
    rng = np.random.default_rng(3)
    short, long = rng.normal(size=(40, 3)).tolist(), rng.normal(size=(60, 5)).tolist()
    got = {r["vec_id"]: r for r in whitening.whiten(table(spark, short + long + [[]]), 4).collect()}
    check(got, short, list(range(40)), 3)
    check(got, long, list(range(40, 100)), 4)
    assert got[100]["whitened"] == []


@pytest.mark.parametrize("vectors, left", [([], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 5, 0), ([[0.0, 1.0], [1.0, 2.0], [2.0, 3.0]], 1)])
def test_directions_without_variance_are_no_components(spark, vectors, left):
    rows = whitening.whiten(table(spark, vectors), 2).collect()
    assert len(rows) == len(vectors) and all(len(r["whitened"]) == left for r in rows)


def test_sums_of_squares_beyond_64_bits():
    assert whitening.squares(np.array([[2**31, 3], [2**32, 5]])).to_pylist() == [2**62 + 9, None]
