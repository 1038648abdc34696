"""Whitened embeddings against plain Python and NumPy."""

from __future__ import annotations

from collections import defaultdict
from math import floor, inf, nan

import numpy as np
import pytest

from questrank.llm.whitening import whiten


def vectors(seed: int = 5, count: int = 60, size: int = 5) -> list[list[float]]:
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(count, size)) * np.arange(1, size + 1) + 3).tolist()


@pytest.mark.parametrize("copies_count", [True, False])
def test_whitening_matches_all_rows_written_out(spark, copies_count):
    base = vectors()
    rows = [(i, v) for i, v in enumerate(base)] + [(100 + i, base[0]) for i in range(40)] + [(3, base[3]), (None, base[4])]
    unusable = [(900, None), (901, [1.0, None, 0.0, 0.0, 0.0]), (902, [nan] * 5), (903, [0.0, 0.0, -inf, 0.0, 0.0])]
    df = spark.createDataFrame([(i, v, 7, "clash") for i, v in rows + unusable], "vec_id long, embedding array<double>, component int, key string")
    got = defaultdict(list)
    for r in whiten(df.repartition(7), 3, copies_count).collect():
        got[r.vec_id].append(r)
    assert set(got) == {i for i, _ in rows} and len(got[3]) == 6

    x = [[floor(1024 * c) + 100_000 for c in v] for _, v in rows]
    used = x if copies_count else [list(v) for v in {tuple(v) for v in x}]
    n, sums = len(used), [sum(c) for c in zip(*used)]
    covariance = np.cov(np.array(used).T, bias=True)
    values, directions = np.linalg.eigh(covariance)
    for (i, _), v in zip(rows, x):
        parts = sorted(got[i], key=lambda r: r.component)[::2 if i == 3 else 1]
        assert [r.component for r in parts] == [1, 2, 3] and parts[0].n == n
        assert parts[0].deviation == sum((n * c - s)**2 for c, s in zip(v, sums))
        for r in parts:
            e, u = values[-r.component], directions[:, -r.component]
            assert abs(r.whitened) == pytest.approx(abs((np.array(v) - np.array(sums) / n) @ u) / e**0.5, abs=1e-9)
            assert r.explained == pytest.approx(e / values.sum()) and r.identity_error < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    flat = [[a, 1.0, 2 * a] for a in (0.5, 1.0, 4.0, 4.0)]  # all on one line
    df = spark.createDataFrame(list(enumerate(flat)), "vec_id long, embedding array<double>")
    assert {r.component for r in whiten(df).collect()} == {1}
    for some in (df.limit(0), df.where("vec_id = 0"), df.where("vec_id >= 2"), df.selectExpr("vec_id", "array() embedding")):
        assert whiten(some.selectExpr("vec_id", "cast(embedding as array<float>) embedding")).count() == 0


def test_huge_and_short_vectors(spark):
    df = spark.createDataFrame([(1, [1e300, 0.0]), (2, [1.0]), (3, []), (4, [5.0, 2.0])], "vec_id long, embedding array<double>")
    got = whiten(df).collect()
    assert {r.vec_id for r in got} == {1, 2, 3, 4} and all(r.deviation is None and abs(r.whitened) < 9 for r in got)
