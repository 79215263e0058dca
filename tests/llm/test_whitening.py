"""Whitened embeddings against the eigenvectors of the whole covariance matrix."""

from __future__ import annotations

import math

import numpy as np
import pytest

from staffline.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, component int, x string"


def made_up(n: int, d: int) -> list:
    rng = np.random.default_rng(4)
    spread = rng.normal(size=(d, d)) * np.linspace(2, 0.1, d)
    vectors = (rng.normal(size=(n, d)) @ spread + 3).astype(np.float32)
    vectors[:, 3] = vectors[:, 2]  # a dimension that says nothing new
    vectors[:, 5] = 0.25
    return [v.tolist() for v in vectors]


def test_components_of_the_covariance(spark):
    vectors = made_up(700, 12)
    copies = [vectors[0]] * 300
    odd = [None, [], [None] * 12, [math.nan] * 12, [math.inf] + [1.0] * 11, [1.0, 2.0]]
    rows = [(i, v, 9, "kept out") for i, v in enumerate([*vectors, *copies, *odd])]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()

    whole = np.floor(256 * np.array(vectors + copies)).astype(int)
    distinct = np.unique(whole, axis=0)
    n = len(distinct)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, directions = values[::-1], directions[:, ::-1]
    assert len(got) == 4 * len(whole)
    by_component = {k: {r.vec_id: r for r in got if r.component == k} for k in range(1, 5)}
    for k, found in by_component.items():
        expected = (whole - distinct.mean(axis=0)) @ directions[:, k - 1] / np.sqrt(values[k - 1])
        ours = np.array([found[i].whitened for i in range(len(whole))])
        sign = np.sign(ours[0] * expected[0])
        assert np.allclose(ours * sign, expected, atol=1e-9)
        assert found[0].explained == pytest.approx(values[k - 1] / values.sum(), rel=1e-9)
    for i in (0, 5, 999):
        deviation = sum((n * int(a) - int(s)) ** 2 for a, s in zip(whole[i], distinct.sum(axis=0)))
        assert (by_component[1][i].n, by_component[1][i].deviation) == (n, deviation)
    assert max(r.identity_error for r in got) < 1e-9


@pytest.mark.parametrize("vectors, components", [([], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [2.0, 4.0], None], 1)])
def test_few_or_equal_vectors(spark, vectors, components):
    rows = [(i, v, None, None) for i, v in enumerate(vectors)]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == components * sum(v is not None for v in vectors)
