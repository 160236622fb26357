"""Whitened coordinates against a full eigendecomposition of the covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from salesmart.llm.whitening import whiten

SCHEMA = "vec_id long, vector array<long>, n string"


def _compare(spark, rows, k):
    found = whiten(spark.createDataFrame([(i, v, "other") for i, v in rows], SCHEMA), k).toPandas()
    used = [(i, v) for i, v in rows if v and None not in v]
    x = np.array([v for _, v in used], dtype=float)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1], directions[:, ::-1]
    assert len(found) == len(used) * min(k, x.shape[1])
    sums = [sum(int(v[j]) for _, v in used) for j in range(x.shape[1])]
    exact = {i: sum((len(used) * v[j] - sums[j]) ** 2 for j in range(len(sums))) for i, v in used}
    assert {r.vec_id: int(r.deviation) for r in found.itertuples()} == exact
    for number, part in found.groupby("component"):
        mine = part.sort_values("vec_id").whitened.to_numpy()
        order = np.argsort([i for i, _ in used])
        expected = (centred @ directions[:, number - 1])[order] / np.sqrt(values[number - 1])
        assert min(np.abs(mine - expected).max(), np.abs(mine + expected).max()) < 1e-8
        assert part.explained.iloc[0] == pytest.approx(values[number - 1] / values.sum(), rel=1e-9)
    assert found.identity_error.max() < 1e-9


def test_odd_rows_match_a_full_eigendecomposition(spark):
    chance = np.random.default_rng(5)
    points = np.floor(1024 * chance.standard_normal((300, 40)) * np.linspace(2, 1, 40)).astype(int) + 100_000
    rows = [(i, v) for i, v in enumerate(points.tolist())]
    rows += [(300, None), (301, []), (302, [None, *rows[0][1][1:]]), (303, rows[3][1])]
    _compare(spark, rows, k=3)


def test_few_and_huge_entries(spark):
    """Deviations beyond 64 bits stay exact, and short vectors have fewer components."""
    _compare(spark, [(i, [i * 3_000_000_000, (i * i) % 7 * 5_000_000_000]) for i in range(9)], k=8)


def test_vectors_without_variance_or_rows(spark):
    alike = whiten(spark.createDataFrame([(i, [5, 6], None) for i in range(3)], SCHEMA)).collect()
    assert len(alike) == 6 and all(r.whitened is None and r.deviation == 0 and r.identity_error is None for r in alike)
    line = whiten(spark.createDataFrame([(i, [i, 2 * i], None) for i in range(3)], SCHEMA)).collect()
    assert [r.whitened is None for r in sorted(line, key=lambda r: (r.vec_id, r.component))] == [False, True] * 3
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
